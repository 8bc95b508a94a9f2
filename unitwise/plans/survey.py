"""Faculty workload survey: how effort splits between research, teaching and service, per segment.

Answers sit in 15 wide columns ``q2_W_A`` (who ``W``, activity ``A``). Means are taken in
one aggregate over the wide rows (partial aggregation happens before any shuffle) and the
small result is unpivoted afterwards, so the number of responses never multiplies.
Segments overlap: a response is exploded into every segment it belongs to, then grouped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitwise.rules import SURVEY_ACTIVITY, SURVEY_WHO, SURVEY_WHO_ORDER
from unitwise.session import child_dir, new_run_dir
from unitwise.sources.csv import read_csv_multiheader
from unitwise.sources.tables import SCHEMAS, publish_table, read_table

# The answer column counted as "respondents": the actual research share.
RESPONDENT_COLUMN = "q2_2_1"
DEFAULT_THRESHOLD = 50.0


def answer_columns() -> list[tuple[str, str, str]]:
    """(column, who, activity) of the 15 effort-share columns, in question order."""
    return [(f"q2_{w}_{a}", who, act) for w, who in SURVEY_WHO.items() for a, act in SURVEY_ACTIVITY.items()]


# Overlapping faculty segments as SQL predicates over a response row; null counts as outside.
SEGMENTS: dict[str, str] = {
    "all": "true",
    "hired_2015_on": "hire_year >= 2015",
    "hired_before_2015": "hire_year < 2015",
    "assistant": "rank = 'Assistant'",
    "associate_full": "rank IN ('Associate', 'Full')",
}


def _who_order() -> Column:
    out = None
    for who, k in SURVEY_WHO_ORDER.items():
        out = F.when(F.col("who") == who, F.lit(k)) if out is None else out.when(F.col("who") == who, F.lit(k))
    return out


def _means_long(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot one row of means per key into (who, activity, mean), dropping undefined means."""
    pairs = F.array(*[
        F.struct(F.lit(who).alias("who"), F.lit(act).alias("activity"), F.col(f"_m_{c}").alias("mean"))
        for c, who, act in answer_columns()
    ])
    return (
        wide.select(*keys, "respondents", F.explode(pairs).alias("p"))
        .select(*keys, "p.who", "p.activity", "p.mean", "respondents")
        .where(F.col("mean").isNotNull())
        .withColumn("who_order", _who_order())
    )


def _segment_means(rows: DataFrame, keys: list[str]) -> DataFrame:
    aggs = [F.avg(c).alias(f"_m_{c}") for c, _, _ in answer_columns()]
    wide = rows.groupBy(*keys).agg(F.count(RESPONDENT_COLUMN).alias("respondents"), *aggs)
    return _means_long(wide, keys)


def workload_means(responses: DataFrame, condition: str | Column | None = None) -> DataFrame:
    """Mean share per who and activity over the responses meeting ``condition`` (all by default)."""
    rows = responses if condition is None else segment_rows(responses, condition)
    return _segment_means(rows, []).select("who", "activity", "mean", "respondents", "who_order")


def workload_by_segment(responses: DataFrame, segments: Mapping[str, str] = SEGMENTS) -> DataFrame:
    """Workload means of every segment in one aggregate; a response counts in each segment it meets."""
    member = F.array(*[F.when(F.expr(pred), F.lit(name)) for name, pred in segments.items()])
    tagged = responses.withColumn("segment", F.explode(F.array_compact(member)))
    return _segment_means(tagged, ["segment"]).select(
        "segment", "who", "activity", "mean", "respondents", "who_order"
    )


def survey_workload_report(responses: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The segment report, written as a table when ``out_dir`` is given."""
    return publish_table(workload_by_segment(responses), child_dir(out_dir, "workload_by_segment"))


def hire_year_counts(responses: DataFrame) -> DataFrame:
    """Respondents per hire year by hire quarter and by rank, each value as given (null its own group)."""
    splits = F.array(
        F.struct(F.lit("quarter").alias("split"), F.col("hire_quarter").alias("category")),
        F.struct(F.lit("rank").alias("split"), F.col("rank").alias("category")),
    )
    return (
        responses.where(F.col("hire_year").isNotNull())
        .select("hire_year", F.explode(splits).alias("s"))
        .groupBy("s.split", "hire_year", "s.category")
        .agg(F.count(F.lit(1)).alias("respondents"))
    )


def survey_long(responses: DataFrame) -> DataFrame:
    """One row per response and answered column, with who and activity names."""
    cells = F.array(*[
        F.struct(F.lit(who).alias("who"), F.lit(act).alias("activity"), F.col(c).alias("value"))
        for c, who, act in answer_columns()
    ])
    return (
        responses.select("response_id", F.explode(cells).alias("c"))
        .select("response_id", "c.who", "c.activity", "c.value")
        .where(F.col("value").isNotNull())
    )


def survey_threshold_cells(responses: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Cells at or above ``threshold`` as (response, column, value): the cells a report would highlight."""
    cols = [c for c, _, _ in answer_columns()]
    long = responses.unpivot("response_id", cols, "column", "value")
    return long.where(F.col("value") >= F.lit(threshold))


def segment_rows(responses: DataFrame, condition: str | Column) -> DataFrame:
    """Responses meeting ``condition`` (a Column or SQL text); a null result counts as not met."""
    pred = F.expr(condition) if isinstance(condition, str) else condition
    return responses.where(F.coalesce(pred, F.lit(False)))


def segment_filter(responses: DataFrame, condition: str | Column = "rank = 'Assistant'") -> DataFrame:
    """Rows meeting a caller's predicate (a Column or SQL text, never Python code), with the answered count."""
    rows = segment_rows(responses, condition)
    answered = rows.agg(F.count(RESPONDENT_COLUMN).alias("answered"))
    # ``answered`` is a global aggregate of exactly one row, so broadcasting it is bounded.
    return rows.crossJoin(F.broadcast(answered))


def survey_exports(spark: SparkSession, path: str) -> DataFrame:
    """Typed survey responses from a folder of survey exports with three header rows."""
    return read_csv_multiheader(spark, path, schema=SCHEMAS["survey_responses"])


# ---------------------------------------------------------------- runners

def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_responses")


def run_workload_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload_means(_responses(spark, tables_dir))


def run_workload_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload_by_segment(_responses(spark, tables_dir))


def run_survey_workload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_workload_report(_responses(spark, tables_dir), new_run_dir(spark, "survey_workload_report"))


def run_hire_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hire_year_counts(_responses(spark, tables_dir))


def run_survey_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_long(_responses(spark, tables_dir))


def run_survey_threshold_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_threshold_cells(_responses(spark, tables_dir))


def run_segment_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_filter(_responses(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LONG = " UNION ALL ".join(
    f"SELECT response_id, rank, hire_year, q2_2_1, '{who}' AS who, '{act}' AS activity, {c} AS value, "
    f"{SURVEY_WHO_ORDER[who]} AS who_order FROM survey_responses"
    for c, who, act in answer_columns()
)
_SEG = " UNION ALL ".join(
    f"SELECT '{name}' AS segment, * FROM l WHERE coalesce({pred}, false)" for name, pred in SEGMENTS.items()
)
_RESP = " UNION ALL ".join(
    f"SELECT '{name}' AS segment, count(q2_2_1) AS respondents FROM survey_responses WHERE coalesce({pred}, false)"
    for name, pred in SEGMENTS.items()
)

WORKLOAD_BY_SEGMENT_SQL = f"""
WITH l AS ({_LONG}), s AS ({_SEG}), r AS ({_RESP})
SELECT s.segment, who, activity, avg(value) AS mean, any_value(r.respondents) AS respondents, any_value(who_order) AS who_order
FROM s JOIN r ON r.segment = s.segment WHERE value IS NOT NULL GROUP BY s.segment, who, activity
"""

SURVEY_WORKLOAD_REPORT_SQL = WORKLOAD_BY_SEGMENT_SQL

WORKLOAD_MEANS_SQL = f"""
WITH l AS ({_LONG})
SELECT who, activity, avg(value) AS mean, (SELECT count(q2_2_1) FROM survey_responses) AS respondents,
  any_value(who_order) AS who_order
FROM l WHERE value IS NOT NULL GROUP BY who, activity
"""

HIRE_YEAR_COUNTS_SQL = """
SELECT 'quarter' AS split, hire_year, hire_quarter AS category, count(*) AS respondents
FROM survey_responses WHERE hire_year IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'rank', hire_year, rank, count(*) FROM survey_responses WHERE hire_year IS NOT NULL GROUP BY 2, 3
"""

SURVEY_LONG_SQL = f"WITH l AS ({_LONG}) SELECT response_id, who, activity, value FROM l WHERE value IS NOT NULL"

SURVEY_THRESHOLD_CELLS_SQL = " UNION ALL ".join(
    f"SELECT response_id, '{c}' AS column, {c} AS value FROM survey_responses WHERE {c} >= 50"
    for c, _, _ in answer_columns()
)

SEGMENT_FILTER_SQL = """
SELECT *,
  (SELECT count(q2_2_1) FROM survey_responses WHERE rank = 'Assistant') AS answered
FROM survey_responses WHERE rank = 'Assistant'
"""
