"""Enrollment over time: per-term series of project courses, period totals and chart tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitwise.functions import academic_year_label, guarded_sum, session_of
from unitwise.operators.series import apply_overrides, fill_gaps, term_spine
from unitwise.plans.cohorts import in_group
from unitwise.plans.transcripts import load_transcript
from unitwise.rules import HAND_COUNTS, LD_PROJECT, SUMMER_SESSIONS, UD_PROJECT, UD_PROJECT_NARROW, CourseGroup
from unitwise.session import child_dir, new_run_dir
from unitwise.sources.tables import publish_table

PROJECT_GROUPS: tuple[CourseGroup, ...] = (UD_PROJECT, LD_PROJECT)
# Yearly counts leave the special sections out.
YEARLY_GROUPS: tuple[CourseGroup, ...] = (UD_PROJECT_NARROW, LD_PROJECT)


def tag_group(transcript: DataFrame, groups: Sequence[CourseGroup] = PROJECT_GROUPS) -> DataFrame:
    """Rows of any of the groups, with ``course_group`` set to the first group that matches."""
    tag = None
    for g in reversed(groups):
        tag = F.when(in_group(g), F.lit(g.name)) if tag is None else F.when(in_group(g), F.lit(g.name)).otherwise(tag)
    return transcript.withColumn("course_group", tag).where(F.col("course_group").isNotNull())


def _group_spine(transcript: DataFrame, groups: Sequence[CourseGroup], summers: bool) -> DataFrame:
    spine = term_spine(transcript, summers=summers)
    names = F.array(*[F.lit(g.name) for g in groups])
    return spine.select(F.explode(names).alias("course_group"), "term")


def fill_term_gaps(transcript: DataFrame, course: str = "ENGRMAE189", summers: bool = False) -> DataFrame:
    """Per-term enrollments of one course with explicit zero rows on the term spine."""
    rows = transcript.where(F.col("course") == course)
    if not summers:
        rows = rows.where(~session_of("term").isin(*SUMMER_SESSIONS))
    counts = rows.groupBy("term").agg(F.count(F.lit(1)).alias("enrollments"))
    filled = fill_gaps(counts, term_spine(transcript, summers=summers), ["term"], {"enrollments": 0})
    return filled.select("term", "enrollments", (F.col("enrollments") == 0).alias("filled"))


def group_term_counts(
    transcript: DataFrame, groups: Sequence[CourseGroup] = PROJECT_GROUPS, summers: bool = False
) -> DataFrame:
    """Per (course_group, term) on the spine: enrollments and units (0 where none); ``filled`` marks zero rows."""
    rows = tag_group(transcript, groups)
    if not summers:
        rows = rows.where(~session_of("term").isin(*SUMMER_SESSIONS))
    counts = rows.groupBy("course_group", "term").agg(
        F.count(F.lit(1)).alias("enrollments"), F.sum("units").alias("units")
    )
    return fill_gaps(
        counts, _group_spine(transcript, groups, summers), ["course_group", "term"],
        {"enrollments": 0, "units": 0.0},
    )


def enrollment_series(
    transcript: DataFrame,
    corrections: DataFrame | None = None,
    groups: Sequence[CourseGroup] = PROJECT_GROUPS,
) -> DataFrame:
    """Enrollments per group and term with zero rows and keyed manual corrections.

    ``source`` is 'manual' for corrected or added keys, 'zero' for filled rows, else 'data'.
    """
    base = group_term_counts(transcript, groups).select("course_group", "term", "enrollments", "filled")
    if corrections is None:
        return base.select(
            "course_group", "term", "enrollments",
            F.when(F.col("filled"), F.lit("zero")).otherwise(F.lit("data")).alias("source"),
        )
    out = apply_overrides(base, corrections, ["course_group", "term"], "enrollments")
    return out.select(
        "course_group", "term", "enrollments",
        F.when(F.col("_override"), F.lit("manual"))
        .when(F.col("filled"), F.lit("zero"))
        .otherwise(F.lit("data"))
        .alias("source"),
    )


def enrollment_overrides(
    transcript: DataFrame, overrides: DataFrame | None = None, groups: Sequence[CourseGroup] = PROJECT_GROUPS
) -> DataFrame:
    """The zero-filled group series with manual counts: 'override' rows replaced or appended."""
    base = group_term_counts(transcript, groups).select("course_group", "term", "enrollments")
    if overrides is None:
        return base.withColumn("source", F.lit("data"))
    out = apply_overrides(base, overrides, ["course_group", "term"], "enrollments")
    return out.select(
        "course_group", "term", "enrollments",
        F.when(F.col("_override"), F.lit("override")).otherwise(F.lit("data")).alias("source"),
    )


def enrollment_series_report(transcript: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Per-term enrollments and units of the project groups, summers out, zero rows in; written when asked."""
    series = group_term_counts(transcript).select("course_group", "term", "enrollments", "units")
    return publish_table(series, child_dir(out_dir, "series"))


def yearly_enrollments(
    transcript: DataFrame, hand_counts: Sequence[tuple[str, str, int]] = HAND_COUNTS, groups: Sequence[CourseGroup] = YEARLY_GROUPS
) -> DataFrame:
    """Project enrollments per course group and academic year, with hand counts where there are any.

    ``hand_counts`` are ``(course_group, c_ay, enrollments)``, each key once. ``counted`` keeps the
    number of rows, and ``source`` says which of the two ``enrollments`` is ('manual' or 'data'). Terms
    outside the calendar form a year null, which no hand count matches.
    """
    rows = tag_group(transcript, groups).groupBy("course_group", academic_year_label("term").alias("c_ay"))
    counted = rows.agg(F.count(F.lit(1)).alias("enrollments")).withColumn("counted", F.col("enrollments"))
    by_hand = transcript.sparkSession.createDataFrame(list(hand_counts), "course_group string, c_ay string, enrollments long")
    out = apply_overrides(counted, by_hand, ["course_group", "c_ay"], "enrollments")
    source = F.when(F.col("_override"), "manual").otherwise("data")
    return out.select("course_group", "c_ay", F.coalesce("counted", F.lit(0)).alias("counted"), "enrollments", source.alias("source"))


PERIODS = ("term", "ay", "year")


def units_by_period(
    transcript: DataFrame,
    period: str = "term",
    group: CourseGroup = UD_PROJECT,
    cohort_ids: DataFrame | None = None,
) -> DataFrame:
    """Enrollments, distinct students and units (null if any unit is null) per period."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")
    rows = transcript.where(in_group(group))
    if cohort_ids is not None:
        rows = rows.join(cohort_ids, "id", "left_semi")
    value = {
        "term": F.col("term").cast("string"),
        "ay": academic_year_label("term"),
        "year": F.floor(F.col("term") / 100).cast("string"),
    }[period]
    return rows.groupBy(value.alias("period_value")).agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.count_distinct("id").alias("students"),
        guarded_sum("units").alias("units"),
    )


# ---------------------------------------------------------------- chart tables


def category_order(transcript: DataFrame, ud: str = "ENGRMAE189", ld: str = "ENGRMAE93") -> DataFrame:
    """Majors ranked for a two-series bar chart: no 'ud' rows first by name, then by 'ud' count."""
    rows = transcript.where(F.col("course").isin(ud, ld) & F.col("majcd").isNotNull())
    counts = rows.groupBy(F.col("majcd").alias("category")).agg(
        F.count(F.when(F.col("course") == ud, 1)).alias("ud"),
        F.count(F.when(F.col("course") == ld, 1)).alias("ld"),
    )
    # One row per category: a global window over this small table.
    order = Window.orderBy((F.col("ud") > 0), "ud", "category")
    return counts.withColumn("rank", F.row_number().over(order))


def stacked_offsets(transcript: DataFrame, course: str = "ENGRMAE189") -> DataFrame:
    """Start, end and midpoint of each pascd segment of each academic-year bar."""
    rows = transcript.where(F.col("course") == course)
    counts = rows.groupBy(
        academic_year_label("term").alias("c_ay"), F.coalesce(F.col("pascd"), F.lit("NA")).alias("pascd"),
        F.col("pascd").isNull().alias("_na"),
    ).agg(F.count(F.lit(1)).alias("value"))
    w = Window.partitionBy("c_ay").orderBy("_na", "pascd").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("value").over(w), F.lit(0))
    out = counts.withColumn("start", start).withColumn("end", F.col("start") + F.col("value"))
    return out.select("c_ay", "pascd", "value", "start", "end", ((F.col("start") + F.col("end")) / 2).alias("mid"))


def signed_counts(transcript: DataFrame, course: str = "ENGRMAE189", negative: str = "F") -> DataFrame:
    """Enrollments per academic year and sex, one sex negated for a back-to-back chart."""
    rows = transcript.where((F.col("course") == course) & F.col("sex").isNotNull())
    counts = rows.groupBy(academic_year_label("term").alias("c_ay"), "sex").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("signed", F.when(F.col("sex") == negative, -F.col("n")).otherwise(F.col("n")))


# ---------------------------------------------------------------- run jobs


def run_fill_term_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_term_gaps(load_transcript(spark, tables_dir))


def run_enrollment_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment_series(load_transcript(spark, tables_dir))


def run_enrollment_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment_overrides(load_transcript(spark, tables_dir))


def run_enrollment_series_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment_series_report(load_transcript(spark, tables_dir), new_run_dir(spark, "enrollment_series_report"))


def run_units_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return units_by_period(load_transcript(spark, tables_dir))


def run_category_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_order(load_transcript(spark, tables_dir))


def run_stacked_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stacked_offsets(load_transcript(spark, tables_dir))


def run_signed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signed_counts(load_transcript(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_T = """t AS (
  SELECT id, term, units, coursecode, nullif(trim(majcd), '') AS majcd, nullif(trim(pascd), '') AS pascd,
    nullif(trim(sex), '') AS sex,
    nullif(concat_ws('', nullif(trim(deptname), ''), nullif(trim(coursenumber), '')), '') AS course
  FROM transcript)"""
_SPINE = """spine AS (
  SELECT y * 100 + s AS term FROM (SELECT min(term) lo, max(term) hi FROM transcript) b,
    range(CAST(lo // 100 AS BIGINT), CAST(hi // 100 + 1 AS BIGINT)) r(y), (VALUES (3), (14), (92)) v(s)
  WHERE y * 100 + s BETWEEN lo AND hi)"""
_GROUPED = """g AS (
  SELECT CASE WHEN course IN ('ENGRMAE188', 'ENGRMAE189', 'ENGRMAE193')
      OR (course = 'ENGRMAE195' AND coursecode IN (18500, 18560, 18610, 18660)) THEN 'ud'
    WHEN course = 'ENGRMAE93' THEN 'ld' END AS course_group, term, units
  FROM t WHERE term % 100 NOT IN (25, 39, 51, 76)),
c AS (SELECT course_group, term, count(*) AS n, sum(units) AS u FROM g WHERE course_group IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT course_group, CAST(term AS INTEGER) AS term FROM spine, (VALUES ('ud'), ('ld')) x(course_group))"""

FILL_TERM_GAPS_SQL = f"""
WITH {_T}, {_SPINE},
c AS (SELECT term, count(*) AS n FROM t WHERE course = 'ENGRMAE189' AND term % 100 NOT IN (25, 39, 51, 76) GROUP BY 1)
SELECT CAST(spine.term AS INTEGER) AS term, coalesce(c.n, 0) AS enrollments, coalesce(c.n, 0) = 0 AS filled
FROM spine LEFT JOIN c ON c.term = spine.term
"""

ENROLLMENT_SERIES_SQL = f"""
WITH {_T}, {_SPINE}, {_GROUPED}
SELECT grid.course_group, grid.term, coalesce(c.n, 0) AS enrollments,
  CASE WHEN c.n IS NULL THEN 'zero' ELSE 'data' END AS source
FROM grid LEFT JOIN c ON c.course_group = grid.course_group AND c.term = grid.term
"""

ENROLLMENT_OVERRIDES_SQL = f"""
WITH {_T}, {_SPINE}, {_GROUPED}
SELECT grid.course_group, grid.term, coalesce(c.n, 0) AS enrollments, 'data' AS source
FROM grid LEFT JOIN c ON c.course_group = grid.course_group AND c.term = grid.term
"""

ENROLLMENT_SERIES_REPORT_SQL = f"""
WITH {_T}, {_SPINE}, {_GROUPED}
SELECT grid.course_group, grid.term, coalesce(c.n, 0) AS enrollments, coalesce(c.u, 0.0) AS units
FROM grid LEFT JOIN c ON c.course_group = grid.course_group AND c.term = grid.term
"""

UNITS_BY_PERIOD_SQL = f"""
WITH {_T}
SELECT CAST(term AS VARCHAR) AS period_value, count(*) AS enrollments, count(DISTINCT id) AS students,
  CASE WHEN count(units) = count(*) THEN sum(units) END AS units
FROM t WHERE course IN ('ENGRMAE188', 'ENGRMAE189', 'ENGRMAE193')
  OR (course = 'ENGRMAE195' AND coursecode IN (18500, 18560, 18610, 18660))
GROUP BY 1
"""

CATEGORY_ORDER_SQL = f"""
WITH {_T},
c AS (SELECT majcd AS category, count(*) FILTER (WHERE course = 'ENGRMAE189') AS ud,
        count(*) FILTER (WHERE course = 'ENGRMAE93') AS ld
      FROM t WHERE course IN ('ENGRMAE189', 'ENGRMAE93') AND majcd IS NOT NULL GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY ud > 0, ud, category) AS INTEGER) AS rank FROM c
"""

_AY = """CASE WHEN (CASE WHEN term % 100 = 92 THEN term // 100
  WHEN term % 100 IN (3, 14, 25, 39, 51, 76) THEN term // 100 - 1 END) BETWEEN 1965 AND 2050
  THEN 'AY' || lpad(CAST((CASE WHEN term % 100 = 92 THEN term // 100 ELSE term // 100 - 1 END) % 100 AS VARCHAR), 2, '0')
  || '-' || lpad(CAST((CASE WHEN term % 100 = 92 THEN term // 100 + 1 ELSE term // 100 END) % 100 AS VARCHAR), 2, '0') END"""

STACKED_OFFSETS_SQL = f"""
WITH {_T},
c AS (SELECT {_AY} AS c_ay, coalesce(pascd, 'NA') AS pascd, pascd IS NULL AS na, count(*) AS value
      FROM t WHERE course = 'ENGRMAE189' GROUP BY 1, 2, 3),
s AS (SELECT *, coalesce(sum(value) OVER (PARTITION BY c_ay ORDER BY na, pascd
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM c)
SELECT c_ay, pascd, value, CAST(start AS BIGINT) AS start, CAST(start + value AS BIGINT) AS "end",
  (start + start + value) / 2.0 AS mid FROM s
"""

SIGNED_COUNTS_SQL = f"""
WITH {_T}
SELECT {_AY} AS c_ay, sex, count(*) AS n, CASE WHEN sex = 'F' THEN -count(*) ELSE count(*) END AS signed
FROM t WHERE course = 'ENGRMAE189' AND sex IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------------- from project to project


def project_continuation(
    transcript: DataFrame, first: CourseGroup = LD_PROJECT, later: CourseGroup = UD_PROJECT_NARROW
) -> DataFrame:
    """Per year in which students first took ``first``: how many took ``later`` in a term after that.

    A student's start is the first term with a row in ``first``; rows of ``later`` count from the next term
    on, in whatever year. ``mean_units`` is over those who continued, null units adding nothing. A start outside
    the calendar is in a year null.

    Rows are summed per student and term first, so a student with very many rows is a short list of terms.
    """
    rows = transcript.where((in_group(first) | in_group(later)) & F.col("term").isNotNull())
    terms = rows.groupBy("id", "term").agg(
        F.max(in_group(first)).alias("first"), F.count_if(in_group(later)).alias("n"),
        F.coalesce(F.sum(F.when(in_group(later), F.col("units"))), F.lit(0.0)).alias("units"),
    )
    students = terms.groupBy("id").agg(
        F.min(F.when(F.col("first"), F.col("term"))).alias("start"),
        F.collect_list(F.when(F.col("n") > 0, F.struct("term", "units"))).alias("later"),
    ).where("start IS NOT NULL")
    after = F.filter("later", lambda x: x["term"] > F.col("start"))
    units = F.aggregate(after, F.lit(0.0), lambda total, x: total + x["units"])
    students = students.select(academic_year_label("start").alias("c_ay"), F.when(F.size(after) > 0, units).alias("units"))
    per_year = students.groupBy("c_ay").agg(F.count(F.lit(1)).alias("students"), F.count("units").alias("continued"), F.avg("units").alias("mean_units"))
    return per_year.select("c_ay", "students", "continued", (100 * F.col("continued") / F.col("students")).alias("share"), "mean_units")


def run_corrected_yearly_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_enrollments(load_transcript(spark, tables_dir))


def run_project_continuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_continuation(load_transcript(spark, tables_dir))


_LABELLED = """
t AS (
  SELECT id, term, units, trim(deptname) || trim(coursenumber) AS course,
    CASE WHEN term % 100 = 92 THEN term // 100 WHEN term % 100 IN (3, 14, 25, 39, 51, 76) THEN term // 100 - 1 END AS y
  FROM transcript
), g AS (
  SELECT *, CASE WHEN y BETWEEN 1965 AND 2050 THEN printf('AY%02d-%02d', y % 100, (y + 1) % 100) END AS c_ay,
    CASE WHEN course IN ('ENGRMAE188', 'ENGRMAE189', 'ENGRMAE193') THEN 'ud' WHEN course = 'ENGRMAE93' THEN 'ld' END AS course_group
  FROM t
)
"""

CORRECTED_YEARLY_ENROLLMENTS_SQL = "WITH " + _LABELLED + """,
c AS (SELECT course_group, c_ay, count(*) AS n FROM g WHERE course_group IS NOT NULL GROUP BY ALL),
h AS (SELECT * FROM (VALUES ('ud', 'AY20-21', 583), ('ld', 'AY20-21', 789)) h(course_group, c_ay, m))
SELECT course_group, c_ay, coalesce(n, 0) AS counted, coalesce(m, n) AS enrollments,
  CASE WHEN m IS NULL THEN 'data' ELSE 'manual' END AS source
FROM c FULL JOIN h USING (course_group, c_ay)
"""

PROJECT_CONTINUATION_SQL = "WITH " + _LABELLED + """,
s AS (SELECT id, min(term) AS start, arg_min(c_ay, term) AS c_ay FROM g WHERE course_group = 'ld' GROUP BY id),
l AS (SELECT s.id, coalesce(sum(units), 0) AS units FROM s JOIN g ON g.id = s.id AND course_group = 'ud' AND term > start GROUP BY s.id)
SELECT c_ay, count(*) AS students, count(l.id) AS continued, 100.0 * count(l.id) / count(*) AS share, avg(units) AS mean_units
FROM s LEFT JOIN l USING (id) GROUP BY c_ay
"""
