"""Class progress, elective pairs, forecasts and shared extracts on rows made up for the test."""

from collections import Counter, defaultdict

import pytest

from tests.transcripts import raw_transcript, transcript
from unitwise.plans.electives import elective_pairs
from unitwise.plans.forecast import project_enrollment_forecast
from unitwise.plans.progress import entry_class_progress
from unitwise.plans.sharing import BACKGROUND, shareable_extract, with_pseudonym


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_class_is_followed_to_the_latest_year(spark):
    me = {"firstregtermcd": 201592, "degmajor": "277"}
    rows = transcript(spark, [
        {"id": 1, **me, "term": 201592, "degterm": 201714}, {"id": 1, **me, "term": 201714, "degterm": 201714},
        {"id": 2, **me, "term": 201603, "degterm": None}, {"id": 2, **me, "term": 201803, "degterm": None},
        {"id": 3, "firstregtermcd": None, "term": 201803}, {"id": 4, "firstregtermcd": 202092, "term": 201803},
    ])
    assert _rows(entry_class_progress(rows)) == [
        ("AY15-16", "277", 1, 2, 0, 2, 0), ("AY15-16", "277", 2, 2, 1, 0, 1), ("AY15-16", "277", 3, 2, 1, 1, 0),
    ]


def test_pairs_count_students_once(spark):
    gate = {"course": "ENGRMAE 151", "grade": "F"}
    a, b = {"course": "MATH 112A"}, {"course": "MATH 112B"}
    rows = transcript(spark, [
        {"id": 1, **gate}, {"id": 1, **a}, {"id": 1, **a}, {"id": 1, **b, "grade": "W"},
        {"id": 2, **gate}, {"id": 2, **a}, {"id": 2, **b, "term": 201814, "units": None},
        {"id": 3, **gate}, {"id": 3, **a}, {"id": 4, **a}, {"id": 4, **b},
    ])
    got = [r for r in _rows(elective_pairs(rows)) if r[:2] == ("MATH112A", "MATH112B")]
    assert got == [("MATH112A", "MATH112B", 3, 2, 2, 1, pytest.approx(1.0))]


def _history(spark, group, counts, year=2015):
    terms = [(year + i // 3) * 100 + (3, 14, 92)[i % 3] for i in range(len(counts))]
    return spark.createDataFrame([(group, t, n) for t, n in zip(terms, counts, strict=True)], "course_group string, term int, enrollments long")


def test_forecast_follows_growth_only_where_that_did_better(spark):
    growing = _history(spark, "a", [10, 20, 30, 20, 40, 60, 40, 80, 120])
    back = _history(spark, "b", [10, 10, 10, 20, 20, 20, 10, 10, 10])
    assert _rows(project_enrollment_forecast(growing.union(back))) == [
        ("a", 201803, 60.0, 40, 20.0, 40.0), ("a", 201814, 120.0, 80, 20.0, 40.0), ("a", 201892, 180.0, 120, 20.0, 40.0),
        ("b", 201803, 10.0, 10, 10.0, 10.0), ("b", 201814, 10.0, 10, 10.0, 10.0), ("b", 201892, 10.0, 10, 10.0, 10.0),
    ]


def test_short_history_still_gets_a_forecast(spark):
    assert _rows(project_enrollment_forecast(_history(spark, "a", [4, 8]))) == [
        ("a", 201592, 6.0, None, None, None), ("a", 201603, 6.0, 4, None, None), ("a", 201614, 6.0, 8, None, None),
    ]


def test_pseudonyms_are_distinct_and_follow_the_secret(spark):
    ids = spark.range(-500, 5000).union(spark.sql("SELECT explode(array(999999L, 9223372036854775807L, -9223372036854775808L, NULL))"))
    copies = ids.selectExpr("id", "id AS one", "id AS same", "id AS other")
    for column, secret in {"one": "one", "same": "one", "other": "two"}.items():
        copies = with_pseudonym(copies, column, secret)
    got = copies.collect()
    assert all(r[1] == r[2] and (r[0] is None) == (r[1] is None) for r in got)
    assert len({r[1] for r in got}) == len({r[3] for r in got}) == len(got)
    assert not {r[1] for r in got if r[0] is not None} & ({r[0] for r in got} | {r[3] for r in got})


def test_rare_backgrounds_are_hidden_and_the_rest_stays(spark, scratch):
    def student(i, sex, **more):
        return {"id": i, "sex": sex, "ethnic_intl": "A, B", "grade": " B+", **more}

    rows = [student(i, "F") for i in (1, 2, 3)] + [student(i, "M") for i in (4, 4, 4, 5)] + [student(i, None) for i in (5, 6, 7)]
    raw = raw_transcript(spark, rows)
    out = shareable_extract(raw, "made-up secret", least_students=3, out_dir=scratch)
    assert out.columns == [c for c in raw.columns if c not in ("row_no", "pulled_at")]
    got = out.collect()
    assert Counter((r.sex, r.ethnic_intl, r.grade) for r in got) == {("F", "A, B", " B+"): 3, (None, None, " B+"): 4, (None, "A, B", " B+"): 3}
    assert sorted(Counter(r.id for r in got).values()) == [1, 1, 1, 1, 1, 2, 3]
    members = defaultdict(set)
    for r in got:
        members[tuple(r[c] for c in BACKGROUND)].add(r.id)
    assert all(len(ids) >= 3 for background, ids in members.items() if any(v is not None for v in background))
    files = spark.read.csv(f"{scratch}/extract/run-*", header=True)
    assert files.count() == len(rows) and files.columns == out.columns
