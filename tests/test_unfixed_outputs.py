"""Analyses without reference SQL, checked against brute force on the small tables."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from unitwise.plans.exams import run_exam_quantiles_approx
from unitwise.plans.transcripts import run_late_pulled_rows


def test_approximate_deciles_within_rank_error(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    got = run_exam_quantiles_approx(spark, tables).toPandas()
    scores = pd.read_parquet(os.path.join(tables, "exam_scores.parquet"))
    for exam, g in scores.dropna(subset=["total_points"]).groupby("exam"):
        xs = sorted(g["total_points"])
        n = len(xs)
        rows = got[got["exam"] == exam]
        assert sorted(round(p, 1) for p in rows["p"]) == [round(0.1 * i, 1) for i in range(1, 10)]
        for p, v in zip(rows["p"], rows["value"]):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (exam, p, v)
            # In a small exam no rank may lie within 1% of p * n; the nearest rank is the best possible.
            best = min(abs(r - p * n) for r in range(1, n + 1))
            assert min(abs(r - p * n) for r in ranks) <= max(0.01 * n, best) + 1e-9, (exam, p, v)


def _term_end(term):
    year, session = divmod(term, 100)
    month = {3: 3, 14: 6, 92: 12}.get(session, 9 if session in (25, 39, 51, 76) else None)
    if month is None:
        return None
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def test_late_pulled_rows_brute_force(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    got = set(run_late_pulled_rows(spark, tables).toPandas()["row_no"])
    t = pd.read_parquet(os.path.join(tables, "transcript.parquet"))
    want = set()
    for row_no, term, pulled in zip(t["row_no"], t["term"], t["pulled_at"]):
        end = _term_end(int(term)) if pd.notna(term) else None
        if end is not None and pd.notna(pulled) and (pulled.tz_convert("UTC").date() - end).days > 180:
            want.add(row_no)
    assert got == want and want


def test_large_exam_within_one_percent(spark):
    from pyspark.sql import functions as F

    from unitwise.plans.exams import exam_quantiles_approx

    # 5000 generated totals with repeats.
    scores = spark.range(5000).select(
        F.lit("BIG").alias("exam"), (F.pmod(F.col("id") * 7919, F.lit(1000)) / 10.0).alias("total_points")
    )
    got = exam_quantiles_approx(scores).collect()
    xs = sorted(r["total_points"] for r in scores.collect())
    n = len(xs)
    for r in got:
        ranks = [i + 1 for i, x in enumerate(xs) if x == r["value"]]
        assert min(abs(k - r["p"] * n) for k in ranks) <= 0.01 * n


def test_late_pulled_rows_hand_built(spark):
    from unitwise.plans.transcripts import late_pulled_rows

    # Made-up pulls: on time, just inside and just past 180 days after the term's end,
    # a summer term, a fall term pulled four years late, and an unknown session.
    rows = [
        (1, 202114, dt.datetime(2021, 7, 1)),    # spring ends 2021-06-30: 1 day
        (2, 202114, dt.datetime(2021, 12, 27)),  # 180 days: not late
        (3, 202114, dt.datetime(2021, 12, 28)),  # 181 days: late
        (4, 202039, dt.datetime(2021, 4, 1)),    # summer ends 2020-09-30: 183 days
        (5, 201792, dt.datetime(2021, 12, 1)),   # fall 2017, four years later
        (6, 202110, dt.datetime(2030, 1, 1)),    # unknown session: no term end
    ]
    df = spark.createDataFrame(rows, "row_no long, term int, pulled_at timestamp").withColumn("id", F.lit(1))
    got = {r["row_no"]: r["days_after_term"] for r in late_pulled_rows(df).collect()}
    assert got == {3: 181, 4: 183, 5: 1431}
