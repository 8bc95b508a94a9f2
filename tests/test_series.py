"""Term spines, zero rows, keyed overrides and right-closed share bins on hand-built rows."""

from pyspark.sql import functions as F

from unitwise.operators.series import apply_overrides, corrections_frame, fill_gaps, term_spine
from unitwise.plans.credits import share_bin


def test_spine_skips_summers_and_stays_in_range(spark):
    terms = spark.createDataFrame([(201914,), (202003,), (202051,)], "term int")
    got = [r["term"] for r in term_spine(terms).orderBy("term").collect()]
    assert got == [201914, 201992, 202003, 202014]
    with_summers = [r["term"] for r in term_spine(terms, summers=True).orderBy("term").collect()]
    assert with_summers[:4] == [201914, 201925, 201939, 201951] and with_summers[-1] == 202051


def test_zero_rows_and_overrides(spark):
    spine = spark.createDataFrame([("ud", 202092), ("ud", 202103), ("ld", 202092)], "course_group string, term int")
    counts = spark.createDataFrame([("ud", 202092, 5)], "course_group string, term int, enrollments long")
    filled = fill_gaps(counts, spine, ["course_group", "term"], {"enrollments": 0})
    got = {(r["course_group"], r["term"]): (r["enrollments"], r["filled"]) for r in filled.collect()}
    assert got == {("ud", 202092): (5, False), ("ud", 202103): (0, True), ("ld", 202092): (0, True)}
    # Made-up manual counts: one replaces a computed key, one adds a newer term.
    fixes = corrections_frame(spark, [("ud", 202103, 233), ("ld", 202192, 317)])
    out = apply_overrides(filled.drop("filled"), fixes, ["course_group", "term"], "enrollments")
    got = {(r["course_group"], r["term"]): (r["enrollments"], r["_override"]) for r in out.collect()}
    assert got == {("ud", 202092): (5, False), ("ud", 202103): (233, True), ("ld", 202092): (0, False),
                   ("ld", 202192): (317, True)}


def test_share_bins_are_right_closed(spark):
    df = spark.createDataFrame([(12.5,), (12.5 + 1e-12,), (12.6,), (-0.5,), (0.0,), (142.105,)], "share double")
    got = [r["b"] for r in df.select(share_bin("share").alias("b")).collect()]
    assert got == [12, 12, 13, -1, 0, 142]
    assert df.where(F.col("share") > 12.5 + 1e-6).count() == 2
