"""Column expressions on hand-built rows, including boundary and dirty values."""

from pyspark.sql import functions as F

from unitwise.functions import (
    academic_year_label,
    clean_string,
    course_key,
    flip_name,
    guarded_sum,
    normalize_key,
    round_half_even,
    safe_divide,
    term_label,
)


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_academic_year_bounds(spark):
    cases = {
        199992: "AY99-00", 200003: "AY99-00", 200076: "AY99-00", 202114: "AY20-21",
        196592: "AY65-66", 196503: None, 205092: "AY50-51", 205114: "AY50-51", 205192: None,
        202110: None, None: None,
    }
    for term, want in cases.items():
        assert _one(spark, academic_year_label(F.col("t")), term, "t int") == want, term


def test_term_label(spark):
    assert _one(spark, term_label(F.col("t")), 202114, "t int") == "2021Sp"
    assert _one(spark, term_label(F.col("t")), 201976, "t int") == "2019SuQ"
    assert _one(spark, term_label(F.col("t")), 201977, "t int") is None


def test_cleaning_and_keys(spark):
    assert _one(spark, clean_string(F.col("s")), "  277 ", "s string") == "277"
    assert _one(spark, clean_string(F.col("s")), " \t", "s string") is None
    assert _one(spark, normalize_key(F.col("s")), " mAbc1 ", "s string") == "MABC1"
    df = spark.createDataFrame([(" ENGRMAE", "189 "), (None, "93"), (None, None)], "d string, n string")
    got = [r["c"] for r in df.select(course_key("d", "n").alias("c")).collect()]
    assert got == ["ENGRMAE189", "93", None]


def test_flip_name(spark):
    df = spark.createDataFrame([("Doran, Zoë",), ("Zoë Doran",), ("A, B, C",), (None,)], "n string")
    got = [r["f"] for r in df.select(flip_name("n").alias("f")).collect()]
    assert got == ["Zoë Doran", "Zoë Doran", "B, C A", None]


def test_guarded_sum_is_null_with_any_null(spark):
    df = spark.createDataFrame([(1, 2.0, True), (1, None, False), (2, 3.0, True), (2, 4.0, True)], "k int, x double, c boolean")
    rows = {r["k"]: r for r in df.groupBy("k").agg(
        guarded_sum("x").alias("all"), guarded_sum("x", F.col("c")).alias("when")
    ).collect()}
    assert rows[1]["all"] is None and rows[1]["when"] == 2.0
    assert rows[2]["all"] == 7.0 and rows[2]["when"] == 7.0


def test_round_half_even_and_safe_divide(spark):
    df = spark.createDataFrame([(31.4 / 8,), (2.675,), (0.125,), (-0.125,)], "x double")
    got = [r["r"] for r in df.select(round_half_even("x", 2).alias("r")).collect()]
    assert got == [3.92, 2.68, 0.12, -0.12]
    assert _one(spark, safe_divide(F.col("x"), F.lit(0.0)), 1.0, "x double") is None
