"""Electives that students combine, so that timetables can keep them apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitwise.plans.cohorts import cohort_ids, is_elective
from unitwise.plans.credits import _profile_sql
from unitwise.plans.transcripts import load_transcript
from unitwise.rules import FINISHED_ME, CohortRule


def _pairs(courses: Column) -> Column:
    """Each pair of a student's sorted courses once, with whether one term has both."""

    def with_later(a: Column, i: Column) -> Column:
        later = F.slice(courses, i + 2, F.size(courses))
        return F.transform(later, lambda b: F.struct(
            a["course"].alias("course_a"), b["course"].alias("course_b"), F.arrays_overlap(a["terms"], b["terms"]).alias("together")
        ))

    return F.flatten(F.transform(courses, with_later))


def elective_pairs(transcript: DataFrame, cohort: CohortRule = FINISHED_ME) -> DataFrame:
    """Pairs of electives that a cohort's students took both of, and how often in the same term.

    ``lift`` compares the students with both to what chance would give: above 1 they go together. Any row
    counts as taking a course, whatever its grade or units, and repeated rows change nothing.

    Rows are reduced to a student's distinct courses first. So even a placeholder id with very many
    rows brings no more pairs than the catalogue of electives has.
    """
    rows = transcript.where(is_elective()).select("id", "course", "term")
    took = rows.join(cohort_ids(transcript, cohort), "id", "left_semi").groupBy("id", "course").agg(F.collect_set("term").alias("terms"))
    students = took.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("course", "terms"))).alias("courses"))
    pairs = students.select(F.inline(_pairs(F.col("courses")))).groupBy("course_a", "course_b").agg(
        F.count(F.lit(1)).alias("both"), F.count_if("together").alias("same_term")
    )
    takers = took.groupBy("course").agg(F.count(F.lit(1)).alias("students"))
    for side in ("a", "b"):
        pairs = pairs.join(takers.select(F.col("course").alias(f"course_{side}"), F.col("students").alias(f"students_{side}")), f"course_{side}")
    n = students.select(F.count(F.lit(1))).scalar()
    lift = F.col("both") * n / (F.col("students_a") * F.col("students_b"))
    return pairs.select("course_a", "course_b", "students_a", "students_b", "both", "same_term", lift.alias("lift"))


def run_elective_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elective_pairs(load_transcript(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ELECTIVE_PAIRS_SQL = _profile_sql() + """
, e AS (SELECT DISTINCT id, course, term FROM f WHERE is_te),
k AS (SELECT course, count(DISTINCT id) AS students FROM e GROUP BY 1),
p AS (
  SELECT a.course AS course_a, b.course AS course_b, count(DISTINCT a.id) AS both_,
    count(DISTINCT CASE WHEN a.term = b.term THEN a.id END) AS same_term
  FROM e a JOIN e b ON a.id = b.id AND a.course < b.course GROUP BY 1, 2
)
SELECT course_a, course_b, ka.students AS students_a, kb.students AS students_b, both_ AS "both", same_term,
  both_ * (SELECT count(DISTINCT id) FROM e) / (ka.students * kb.students) AS lift
FROM p JOIN k ka ON ka.course = course_a JOIN k kb ON kb.course = course_b
"""
