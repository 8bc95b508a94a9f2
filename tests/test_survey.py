"""Workload survey on hand-built responses (made up for the test)."""

from pyspark.sql import functions as F

from unitwise.plans.survey import (
    hire_year_counts,
    segment_filter,
    survey_threshold_cells,
    workload_by_segment,
    workload_means,
)
from unitwise.sources.tables import SCHEMAS


def _responses(spark, rows):
    cols = SCHEMAS["survey_responses"].fieldNames()
    full = []
    for rid, rank, year, answers in rows:
        r = dict.fromkeys(cols)
        r.update(response_id=rid, rank=rank, hire_year=year, hire_quarter="Fall", **answers)
        full.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(full, SCHEMAS["survey_responses"])


def test_means_counts_and_segments(spark):
    df = _responses(spark, [
        ("r1", "Assistant", 2016, {"q2_2_1": 20.0, "q2_6_2": 120.0}),
        ("r2", "Full ", 2001, {"q2_2_1": None}),
        ("r3", "Associate", None, {"q2_2_1": 40.0}),
        ("r3", "Associate", None, {"q2_2_1": 40.0}),
    ])
    means = {(r["who"], r["activity"]): r for r in workload_means(df).collect()}
    assert means[("Actual", "Research")]["mean"] == 100 / 3 and means[("Actual", "Research")]["respondents"] == 3
    assert means[("Preferred", "Teaching")]["who_order"] == 2 and means[("Preferred", "Teaching")]["mean"] == 120.0
    assert len(means) == 2
    seg = {(r["segment"], r["who"], r["activity"]): (r["mean"], r["respondents"]) for r in workload_by_segment(df).collect()}
    assert seg[("assistant", "Actual", "Research")] == (20.0, 1)
    assert seg[("associate_full", "Actual", "Research")] == (40.0, 2)      # 'Full ' is not 'Full'
    assert ("hired_before_2015", "Actual", "Research") not in seg
    assert seg[("hired_2015_on", "Preferred", "Teaching")] == (120.0, 1)
    cells = sorted(tuple(r) for r in survey_threshold_cells(df, 40.0).collect())
    assert cells == [("r1", "q2_6_2", 120.0), ("r3", "q2_2_1", 40.0), ("r3", "q2_2_1", 40.0)]
    picked = segment_filter(df, F.col("hire_year") < 2010).collect()
    assert [(r["response_id"], r["answered"]) for r in picked] == [("r2", 0)]
    counts = sorted(tuple(r) for r in hire_year_counts(df).collect())
    assert counts == [("quarter", 2001, "Fall", 1), ("quarter", 2016, "Fall", 1),
                      ("rank", 2001, "Full ", 1), ("rank", 2016, "Assistant", 1)]
