"""Exam score statistics per exam: summaries, histograms, box statistics and approximate deciles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitwise.operators.distribution import box_quantiles, describe, edge_bins, equal_bins
from unitwise.sources.tables import read_table

DEFAULT_EDGES: tuple[float, ...] = tuple(float(x) for x in range(0, 101, 10))
DECILES: tuple[float, ...] = tuple(round(0.1 * i, 1) for i in range(1, 10))


def exam_score_report(scores: DataFrame, value: str = "total_points") -> DataFrame:
    """Per exam: n, missing count, mean, median, sample variance and sd, se and cv of the totals."""
    stats = describe(scores, ["exam"], value)
    missing = scores.groupBy("exam").agg(F.count(F.when(F.col(value).isNull(), 1)).alias("n_missing"))
    out = missing.join(stats, "exam", "left")
    return out.select(
        "exam", F.coalesce("n", F.lit(0)).alias("n"), "n_missing", "mean", "median", "variance", "sd", "se", "cv"
    )


def describe_scores(
    scores: DataFrame, measures: Sequence[str] = ("midterm", "final_score"), t_critical: float | None = None
) -> DataFrame:
    """Descriptive statistics per exam and measure over non-null values, in one aggregate."""
    long = scores.select(
        "exam",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("v")) for m in measures])).alias("m"),
    ).select("exam", "m.measure", "m.v")
    return describe(long, ["exam", "measure"], "v", t_critical)


def exam_histogram_breaks(
    scores: DataFrame, edges: Sequence[float] | None = DEFAULT_EDGES, bins: int | None = None
) -> DataFrame:
    """Counts of totals per bin: explicit right-closed edges, or ``bins`` equal bins per exam."""
    if bins is not None:
        return equal_bins(scores, ["exam"], "total_points", bins)
    return edge_bins(scores, ["exam"], "total_points", edges)


def exam_box_stats(scores: DataFrame) -> DataFrame:
    """Box statistics of exam totals per exam with interpolated quartiles and the mean."""
    return box_quantiles(scores, ["exam"], "total_points")


def exam_quantiles_approx(scores: DataFrame, probabilities: Sequence[float] = DECILES) -> DataFrame:
    """Deciles per exam: the score at the rank nearest to ``p * n``, by one method for every size.

    Scores are counted by value first, so the running count goes over the distinct scores of an
    exam and not over its students.
    """
    counts = scores.where(F.col("total_points").isNotNull()).groupBy("exam", "total_points").count()
    by_score = Window.partitionBy("exam").orderBy("total_points")
    ranked = counts.withColumn("last_rank", F.sum("count").over(by_score)).withColumn(
        "n", F.sum("count").over(Window.partitionBy("exam"))
    )

    def at(p: float) -> Column:
        rank = F.greatest(F.lit(1), F.least(F.col("n"), F.round(F.lit(p) * F.col("n")).cast("long")))
        return F.min(F.when(F.col("last_rank") >= rank, F.col("total_points")))

    found = ranked.groupBy("exam").agg(F.array(*[F.struct(F.lit(float(p)).alias("p"), at(float(p)).alias("value")) for p in probabilities]).alias("q"))
    return found.select("exam", F.explode("q").alias("q")).select("exam", "q.p", "q.value")


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exam_scores")


def run_exam_score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exam_score_report(_scores(spark, tables_dir))


def run_describe_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_scores(_scores(spark, tables_dir))


def run_exam_histogram_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exam_histogram_breaks(_scores(spark, tables_dir))


def run_exam_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exam_box_stats(_scores(spark, tables_dir))


def run_exam_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exam_quantiles_approx(_scores(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

EXAM_SCORE_REPORT_SQL = """
SELECT exam, count(total_points) AS n, count(*) - count(total_points) AS n_missing, avg(total_points) AS mean,
  quantile_cont(total_points, 0.5) AS median,
  CASE WHEN count(total_points) >= 2 THEN var_samp(total_points) END AS variance,
  CASE WHEN count(total_points) >= 2 THEN stddev_samp(total_points) END AS sd,
  CASE WHEN count(total_points) >= 2 THEN stddev_samp(total_points) / sqrt(count(total_points)) END AS se,
  CASE WHEN count(total_points) >= 2 AND avg(total_points) <> 0 THEN stddev_samp(total_points) / avg(total_points) END AS cv
FROM exam_scores GROUP BY exam
"""

DESCRIBE_SCORES_SQL = """
WITH l AS (SELECT exam, 'midterm' AS measure, midterm AS v FROM exam_scores
           UNION ALL SELECT exam, 'final_score', final_score FROM exam_scores)
SELECT exam, measure, count(v) AS n, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
  CASE WHEN count(v) >= 2 THEN stddev_samp(v) / sqrt(count(v)) END AS se, CAST(NULL AS DOUBLE) AS ci95,
  CASE WHEN count(v) >= 2 THEN var_samp(v) END AS variance,
  CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS sd,
  CASE WHEN count(v) >= 2 AND avg(v) <> 0 THEN stddev_samp(v) / avg(v) END AS cv
FROM l WHERE v IS NOT NULL GROUP BY 1, 2
"""

EXAM_HISTOGRAM_BREAKS_SQL = """
WITH b AS (SELECT CAST(i AS INTEGER) AS bin, (i - 1) * 10.0 AS lower, i * 10.0 AS upper FROM range(1, 11) r(i)),
e AS (SELECT DISTINCT exam FROM exam_scores)
SELECT e.exam, b.bin, b.lower, b.upper,
  (SELECT count(*) FROM exam_scores s WHERE s.exam = e.exam AND
     (s.total_points > b.lower OR (b.bin = 1 AND s.total_points >= b.lower)) AND s.total_points <= b.upper) AS n
FROM e, b
"""

EXAM_BOX_STATS_SQL = """
WITH q AS (SELECT exam, count(total_points) AS n, quantile_cont(total_points, 0.25) AS q1,
             quantile_cont(total_points, 0.5) AS median, quantile_cont(total_points, 0.75) AS q3,
             avg(total_points) AS mean
           FROM exam_scores WHERE total_points IS NOT NULL GROUP BY 1)
SELECT q.exam, q.n, q1, median, q3,
  min(total_points) FILTER (WHERE total_points >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(total_points) FILTER (WHERE total_points <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE total_points < q1 - 1.5 * (q3 - q1) OR total_points > q3 + 1.5 * (q3 - q1)) AS outliers,
  mean
FROM q JOIN exam_scores s ON s.exam = q.exam AND s.total_points IS NOT NULL
GROUP BY q.exam, q.n, q1, median, q3, mean
"""
