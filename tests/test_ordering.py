"""Occurrence numbers and first rows: bucketed computation equals brute force for every bucket width."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.transcripts import raw_transcript
from unitwise.operators.ordering import first_per_key, occurrence_counts, ordinal_within_group, repeated_rows
from unitwise.plans.transcripts import duplicate_enrollments


def _rows(seed):
    rnd = random.Random(seed)
    order = rnd.sample(range(1, 400), 120)
    # One hot key holds about a third of the rows; null keys match each other.
    keys = [("hot", 1) if rnd.random() < 0.35 else (rnd.choice(["a", "b", None]), rnd.choice([1, 2, None])) for _ in order]
    return [(k[0], k[1], o) for k, o in zip(keys, order)]


def _brute(rows):
    groups = {}
    for k1, k2, o in rows:
        groups.setdefault((k1, k2), []).append(o)
    out = {}
    for os_ in groups.values():
        os_.sort()
        for i, o in enumerate(os_):
            out[o] = (os_[0], i + 1)
    return out


@pytest.mark.parametrize("width", [1, 3, 17, 1 << 20])
@pytest.mark.parametrize("seed", [1, 2])
def test_occurrence_matches_brute_force(spark, width, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k1 string, k2 int, o long").repartition(5)
    got = {r["o"]: (r["first_order"], r["occurrence"]) for r in ordinal_within_group(df, ["k1", "k2"], "o", width).collect()}
    assert got == _brute(rows)
    rep = {r["o"] for r in repeated_rows(df, ["k1", "k2"], "o", width).collect()}
    assert rep == {o for o, (_, occ) in _brute(rows).items() if occ > 1}


def test_first_per_key_orders_nulls_last(spark):
    df = spark.createDataFrame([(1, None, 1, "x"), (1, 201914, 5, "y"), (1, 201914, 3, "z"), (2, None, 9, "w")],
                               "id int, degterm int, row_no int, v string")
    order = F.struct(F.col("degterm").isNull(), F.col("degterm"), F.col("row_no"))
    got = {r["id"]: r["v"] for r in first_per_key(df, ["id"], order, ["v"]).collect()}
    assert got == {1: "z", 2: "w"}


def test_occurrence_counts(spark):
    a = spark.createDataFrame([("A",), ("A",), ("B",)], "value string")
    b = spark.createDataFrame([("B",), ("C",), ("D",)], "value string")
    got = {r["value"]: (r["n_a"], r["n_b"]) for r in occurrence_counts({"a": a, "b": b}).collect()}
    assert got == {"A": (2, 0), "B": (1, 1), "C": (0, 1), "D": (0, 1)}


@pytest.mark.parametrize("spread", [1, 4, 64])
def test_top_per_group_matches_brute_force(spark, spread):
    from unitwise.operators.ordering import top_per_group

    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.4 else rnd.choice("abc"), rnd.randint(0, 20), i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = {(r["g"], r["rank"]): r["id"] for r in top_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 3, spread).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:3]
        want.update({(g, i + 1): r[2] for i, r in enumerate(ranked)})
    assert got == want


def test_copies_of_enrollments_are_found_by_numbers_alone(spark, capsys):
    rows = [{"id": 1, "majcd2": "277", "majcd3": None}, {"id": 1, "majcd2": None, "majcd3": "277"}, {"id": 1, "majcd2": "277", "majcd3": None}]
    copies = duplicate_enrollments(raw_transcript(spark, rows))
    first, _, third = [r.row_no for r in raw_transcript(spark, rows).collect()]
    assert [tuple(r) for r in copies.collect()] == [(third, first, 2)]
    capsys.readouterr()
    copies.explain("formatted")
    shuffled = re.findall(r"\) Exchange\s*\nInput[^:]*: (.*)", capsys.readouterr().out)
    assert shuffled and not any(re.search("majcd|grade", columns) for columns in shuffled)
