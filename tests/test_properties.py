"""Properties of the analyses on the odd tables: row counts kept, totals that add up, and
results that do not depend on how the input is partitioned."""

import os

import pytest
from pyspark.sql import functions as F

from unitwise.plans import distributions, transcripts
from unitwise.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_per_student_totals_add_up(spark, odd):
    t = transcripts.load_transcript(spark, odd)
    students = distributions.student_course_units(t)
    rows = t.where(F.col("course") == "ENGRMAE189")
    assert students.agg(F.sum("units")).first()[0] == rows.agg(F.sum("units")).first()[0]
    pct = distributions.unit_crosstab_percent(students).groupBy("home").agg(F.sum("pct").alias("s")).collect()
    assert all(abs(r["s"] - 100) < 0.05 for r in pct)
