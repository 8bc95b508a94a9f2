"""Physical plans of every analysis: no Python in the plan, no cartesian products, and a
single-partition exchange only where a global aggregate or a small ranked table needs one."""

import importlib
import os
import pkgutil

import pytest

import unitwise.plans

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Global aggregates (a term spine's bounds, the latest year, a cohort's size, survey-wide means, an overall mean) and small
# ranked tables of categories reach one partition after partial aggregation; nothing else may.
SINGLE_PARTITION_ALLOWED = {
    "share_overall_mean", "category_order", "enrollment_overrides", "enrollment_series", "fill_term_gaps",
    "workload_means", "segment_filter", "entry_class_progress", "elective_pairs", "project_enrollment_forecast",
}


def _runners():
    out = []
    for info in pkgutil.iter_modules(unitwise.plans.__path__):
        mod = importlib.import_module(f"unitwise.plans.{info.name}")
        out += [pytest.param(attr[4:], getattr(mod, attr), id=attr[4:]) for attr in dir(mod) if attr.startswith("run_")]
    return out


@pytest.mark.parametrize("name, run", _runners())
def test_plan_shape(spark, data_dir, name, run):
    df = run(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan]
    assert "CartesianProduct" not in plan
    if name not in SINGLE_PARTITION_ALLOWED:
        assert "SinglePartition" not in plan
