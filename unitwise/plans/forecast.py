"""Expected project enrollments of the coming terms, so that sections and advisors can be planned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitwise.plans.enrollment import group_term_counts
from unitwise.plans.transcripts import load_transcript
from unitwise.rules import REGULAR_SESSIONS

# Regular terms of a year; so many are forecast.
YEAR = len(REGULAR_SESSIONS)


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda total, n: total + n)


def _last_year(counts: Column) -> Column:
    """Each term as one year earlier; with less than a year of history, the mean of what there is."""
    repeated = F.transform(F.slice(counts, -YEAR, YEAR), lambda n: n.cast("double"))
    return F.when(F.size(counts) >= YEAR, repeated).otherwise(F.array_repeat(_total(counts) / F.size(counts), YEAR))


def _with_growth(counts: Column) -> Column:
    """Last year's terms, changed by half of the last year's growth over the year before."""
    before = _total(F.slice(counts, -2 * YEAR, YEAR))
    growth = F.when((F.size(counts) >= 2 * YEAR) & (before > 0), (_total(F.slice(counts, -YEAR, YEAR)) / before + 1) / 2).otherwise(1.0)
    return F.transform(_last_year(counts), lambda n: n * growth)


def _mean_error(forecast: Column, true: Column) -> Column:
    return _total(F.zip_with(forecast, true, lambda a, b: F.abs(a - b))) / YEAR


def project_enrollment_forecast(history: DataFrame) -> DataFrame:
    """Forecast of the next three regular terms from ``history(course_group, term, enrollments)`` without gaps.

    The last three terms are forecast from the earlier ones as a trial. Where growth does worse there than
    plain repetition of the year before, repetition is used. ``trial_error`` and ``plain_error`` are the mean
    absolute errors of the method used and of repetition, null with under two years of history.

    A group's history is one small array: the academic calendar bounds its length.
    """
    series = history.groupBy("course_group").agg(F.sort_array(F.collect_list(F.struct("term", "enrollments"))).alias("series"))
    series = series.select("course_group", F.col("series.term").alias("terms"), F.col("series.enrollments").alias("counts"))
    earlier, true = F.slice("counts", 1, F.greatest(F.size("counts") - YEAR, F.lit(0))), F.slice("counts", -YEAR, YEAR)
    long_enough = F.size("counts") >= 2 * YEAR
    series = series.withColumns({
        "growth_error": F.when(long_enough, _mean_error(_with_growth(earlier), true)),
        "plain_error": F.when(long_enough, _mean_error(_last_year(earlier), true)),
    })
    last = F.element_at("terms", -1)
    year = F.floor(last / 100).cast("int")
    coming = F.array(*[(year + y) * 100 + session for y in (0, 1) for session in sorted(REGULAR_SESSIONS)])
    forecast = F.when(F.col("growth_error") > F.col("plain_error"), _last_year(F.col("counts"))).otherwise(_with_growth(F.col("counts")))
    next_terms = F.slice(F.filter(coming, lambda term: term > last), 1, YEAR)
    rows = series.select("*", F.inline(F.arrays_zip(next_terms.alias("next_term"), forecast.alias("forecast"))).alias("next_term", "forecast"))
    return rows.select(
        "course_group", F.col("next_term").alias("term"), "forecast",
        F.try_element_at(F.map_from_arrays("terms", "counts"), F.col("next_term") - 100).alias("last_year"),
        F.least("growth_error", "plain_error").alias("trial_error"), "plain_error",
    )


def run_project_enrollment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_enrollment_forecast(group_term_counts(load_transcript(spark, tables_dir)).select("course_group", "term", "enrollments"))
