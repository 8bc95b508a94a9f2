"""Every analysis that has reference SQL beside it gives the same rows as that SQL.

Pairs are found by name: ``run_<query>`` in a plans module and ``<QUERY>_SQL`` next to it.
They run over the smallest scale and over the odd tables (nulls, repeated rows and keys).
"""

import importlib
import os
import pkgutil

import pytest

import unitwise.plans
from tests.compare import spark_vs_sql


def _pairs():
    out = []
    for info in pkgutil.iter_modules(unitwise.plans.__path__):
        mod = importlib.import_module(f"unitwise.plans.{info.name}")
        for attr in dir(mod):
            if attr.startswith("run_"):
                sql = getattr(mod, attr[4:].upper() + "_SQL", None)
                if isinstance(sql, str):
                    out.append(pytest.param(getattr(mod, attr), sql, id=f"{info.name}.{attr[4:]}"))
    return out


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("run, sql", PAIRS)
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, run, sql, sf):
    tables = os.path.join(data_dir, sf)
    ok, msg = spark_vs_sql(run(spark, tables), sql, tables)
    assert ok, msg
