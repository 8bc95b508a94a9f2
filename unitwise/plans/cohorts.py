"""Course groups, cohorts and populations: which rows and which students an analysis reads."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitwise.functions import clean_string
from unitwise.plans.transcripts import load_transcript
from unitwise.rules import (
    DEPARTMENT_MAJORS,
    ELECTIVE_STRINGS,
    FINISHED_ME,
    UD_PROJECT,
    UD_PROJECT_NARROW,
    CohortRule,
    CourseGroup,
)


def in_group(group: CourseGroup, course: str = "course", section: str = "coursecode") -> Column:
    """Row predicate of a course group: listed courses, or the section course in a listed section."""
    pred = F.col(course).isin(*group.courses)
    if group.section_course:
        pred = pred | ((F.col(course) == group.section_course) & F.col(section).isin(*group.sections))
    return F.coalesce(pred, F.lit(False))


def _alternation(strings: Iterable[str]) -> str:
    """Pattern of any of the strings; those of one department share its name, so it is compared once."""
    parts = sorted(re.match(r"(\D*)(.*)", s, re.DOTALL).groups() for s in strings)
    return "|".join(
        f"\\Q{name}\\E(?:" + "|".join(f"\\Q{rest}\\E" for _, rest in group) + ")" for name, group in groupby(parts, key=lambda x: x[0])
    )


def is_elective(strings: Iterable[str] = ELECTIVE_STRINGS, course: str = "course") -> Column:
    """Course contains, case-sensitively, any elective string (so 'ENGRCEE160' counts as 'CEE160')."""
    return F.coalesce(F.col(course).rlike(_alternation(strings)), F.lit(False))


def gateway_row(rule: CohortRule) -> Column:
    """A row that by itself admits its student to the cohort."""
    window = F.col("degterm") >= rule.first_degterm
    if rule.last_degterm is not None:
        window = window & (F.col("degterm") <= rule.last_degterm)
    pred = (F.col("course") == rule.gateway) & (F.col("degmajor") == rule.degmajor) & window
    return F.coalesce(pred, F.lit(False))


def cohort_ids(transcript: DataFrame, rule: CohortRule = FINISHED_ME) -> DataFrame:
    """Distinct ids of the cohort (partial aggregation before the shuffle)."""
    return transcript.where(gateway_row(rule)).select("id").distinct()


def gateway_cohort(transcript: DataFrame, rule: CohortRule = FINISHED_ME) -> DataFrame:
    """Every row of every cohort student, repeated rows included (a semi join on id)."""
    return transcript.join(cohort_ids(transcript, rule), "id", "left_semi")


def population_rows(
    transcript: DataFrame,
    courses: tuple[str, ...] | None = ("ENGRMAE189", "ENGRMAE93"),
    excluded_majors: tuple[str, ...] | None = DEPARTMENT_MAJORS,
    title_pattern: str | None = None,
    degterm_window: tuple[int, int] | None = None,
) -> DataFrame:
    """Rows of the given courses taken by a population chosen row by row (never per student).

    The population is any combination of: major code not in ``excluded_majors`` (a null or
    blank code is dropped); degree-major title matching ``title_pattern`` case-insensitively
    (needs the ``degmajcd`` title column of the enriched transcript; a null title is
    dropped); degree term inside the inclusive ``degterm_window``. ``courses=None`` keeps
    every course.
    """
    keep = F.lit(True)
    if courses is not None:
        keep = keep & F.col("course").isin(*courses)
    if excluded_majors is not None:
        keep = keep & F.col("majcd").isNotNull() & ~F.col("majcd").isin(*excluded_majors)
    if title_pattern is not None:
        keep = keep & F.col("degmajcd").rlike("(?i)" + title_pattern)
    if degterm_window is not None:
        keep = keep & F.col("degterm").between(*degterm_window)
    return transcript.where(F.coalesce(keep, F.lit(False)))


def project_enrollments(
    transcript: DataFrame, wide: CourseGroup = UD_PROJECT, narrow: CourseGroup = UD_PROJECT_NARROW
) -> DataFrame:
    """Rows of the wide project set, flagged when they are also in the narrow set."""
    return transcript.where(in_group(wide)).withColumn("is_narrow", in_group(narrow))


def student_drilldown(
    transcript: DataFrame,
    ids: DataFrame | Iterable[int],
    te_only: bool = False,
    electives: Iterable[str] = ELECTIVE_STRINGS,
) -> DataFrame:
    """Rows of the chosen students (exact id match), optionally only their elective rows.

    ``ids`` is a table with the column ``id``, of any size, or a short list.
    """
    if isinstance(ids, DataFrame):
        rows = transcript.join(ids, "id", "left_semi")
    else:
        rows = transcript.where(F.col("id").isin(*list(ids)))
    if te_only:
        rows = rows.where(is_elective(electives))
    return rows


def elective_course_match(transcript: DataFrame, electives: Iterable[str] = ELECTIVE_STRINGS) -> DataFrame:
    """Per distinct course: whether it is an elective, and the longest matching string (ties alphabetical)."""
    strings = F.array(*[F.lit(s) for s in electives])
    courses = transcript.select("course").where(F.col("course").isNotNull()).distinct()
    hits = F.filter(strings, lambda s: F.col("course").contains(s))
    ranked = F.sort_array(F.transform(hits, lambda s: F.struct((-F.length(s)).alias("k"), s.alias("s"))))
    return courses.select(
        "course",
        (F.size(hits) > 0).alias("is_te"),
        F.when(F.size(hits) > 0, ranked[0]["s"]).alias("matched"),
    )


def run_gateway_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_transcript(spark, tables_dir)
    return gateway_cohort(t).select("row_no", "id", "term", "course", "units", "degterm")


def run_population_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_transcript(spark, tables_dir)
    return population_rows(t).select("row_no", "id", "majcd", "course", "term", "units")


def run_project_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_transcript(spark, tables_dir)
    return project_enrollments(t).select("row_no", "id", "course", "coursecode", "term", "units", "is_narrow")


def run_elective_course_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elective_course_match(load_transcript(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COURSE_EXPR = "nullif(concat_ws('', nullif(trim(deptname), ''), nullif(trim(coursenumber), '')), '')"

GATEWAY_COHORT_SQL = f"""
WITH t AS (SELECT *, {_COURSE_EXPR} AS course FROM transcript),
ids AS (SELECT DISTINCT id FROM t
        WHERE course = 'ENGRMAE151' AND trim(degmajor) = '277' AND degterm BETWEEN 201414 AND 202076)
SELECT row_no, id, term, course, units, degterm FROM t WHERE id IN (SELECT id FROM ids)
"""

POPULATION_ROWS_SQL = f"""
WITH t AS (SELECT *, {_COURSE_EXPR} AS course, nullif(trim(majcd), '') AS m FROM transcript)
SELECT row_no, id, m AS majcd, course, term, units FROM t
WHERE course IN ('ENGRMAE189', 'ENGRMAE93') AND m IS NOT NULL AND m NOT IN ('277', '279')
"""

PROJECT_ENROLLMENTS_SQL = f"""
WITH t AS (SELECT *, {_COURSE_EXPR} AS course FROM transcript)
SELECT row_no, id, course, coursecode, term, units,
  course IN ('ENGRMAE188', 'ENGRMAE189', 'ENGRMAE193') AS is_narrow
FROM t
WHERE course IN ('ENGRMAE188', 'ENGRMAE189', 'ENGRMAE193')
   OR (course = 'ENGRMAE195' AND coursecode IN (18500, 18560, 18610, 18660))
"""

_ELECTIVE_LIST = "[" + ", ".join(f"'{s}'" for s in ELECTIVE_STRINGS) + "]"

ELECTIVE_COURSE_MATCH_SQL = f"""
WITH c AS (SELECT DISTINCT {_COURSE_EXPR} AS course FROM transcript),
e AS (SELECT unnest({_ELECTIVE_LIST}) AS s),
m AS (SELECT course, s, row_number() OVER (PARTITION BY course ORDER BY length(s) DESC, s) AS r
      FROM c JOIN e ON contains(c.course, e.s))
SELECT c.course, m.s IS NOT NULL AS is_te, m.s AS matched
FROM c LEFT JOIN m ON c.course = m.course AND m.r = 1
WHERE c.course IS NOT NULL
"""
