"""Null-safe joins and one dimension looked up in several roles, on hand-built rows."""

from unitwise.operators.joins import join_nullsafe


def test_null_keys_match_each_other(spark):
    left = spark.createDataFrame([("a", 1, "x"), (None, 2, "y"), ("b", None, "z")], "k1 string, k2 int, v string")
    right = spark.createDataFrame([("a", 1, 10), (None, 2, 20), ("b", None, 30), ("b", 1, 40)], "k1 string, k2 int, w int")
    got = sorted((r["v"], r["w"]) for r in join_nullsafe(left, right, ["k1", "k2"]).collect())
    assert got == [("x", 10), ("y", 20), ("z", 30)]
    assert join_nullsafe(left, right, ["k1", "k2"]).columns == ["k1", "k2", "v", "w"]
