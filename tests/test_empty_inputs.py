"""Every analysis runs on input tables that have their columns but no rows."""

import importlib
import os
import pkgutil

import pyarrow.parquet as pq
import pytest

import unitwise.plans


@pytest.fixture(scope="module")
def empty_tables(data_dir, tmp_path_factory):
    out = tmp_path_factory.mktemp("empty")
    src = os.path.join(data_dir, "sf0.001")
    for name in os.listdir(src):
        table = pq.read_table(os.path.join(src, name))
        pq.write_table(table.slice(0, 0), str(out / name))
    return str(out)


def _runners():
    out = []
    for info in pkgutil.iter_modules(unitwise.plans.__path__):
        mod = importlib.import_module(f"unitwise.plans.{info.name}")
        out += [pytest.param(getattr(mod, a), id=a[4:]) for a in dir(mod) if a.startswith("run_")]
    return out


@pytest.mark.parametrize("run", _runners())
def test_runs_on_empty_tables(spark, empty_tables, run):
    df = run(spark, empty_tables)
    assert df.count() >= 0
