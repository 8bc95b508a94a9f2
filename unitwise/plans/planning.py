"""Cohort reports for planning: grades per graduation year, yearly project work side by side, and caps on project credit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitwise.functions import academic_year_label, grade_points
from unitwise.plans.cohorts import gateway_row, in_group, is_elective
from unitwise.plans.credits import _profile_sql, ay_sql, student_credit_profile
from unitwise.plans.enrollment import YEARLY_GROUPS, tag_group
from unitwise.plans.transcripts import GRADE_POINTS_SQL, load_transcript
from unitwise.rules import ALL_AE, ALL_ME, DEFAULT_POLICY, ELECTIVE_STRINGS, FINISHED_AE, FINISHED_ME, CohortRule, CreditPolicy

# Mechanical and aerospace students that yearly projects are compared for, by course group.
COMPARED: dict[str, tuple[CohortRule, CohortRule]] = {"ud": (ALL_ME, ALL_AE), "ld": (FINISHED_ME, FINISHED_AE)}
# Caps on project units as elective credit, and the adjusted elective units that a degree needs.
PROJECT_CAPS, NEEDED_UNITS = (0, 4, 8, 12), 16


def grade_points_by_cohort_year(
    transcript: DataFrame, cohort: CohortRule = FINISHED_ME, policy: CreditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Mean grade points of a cohort's project and elective enrollments per graduation year.

    A row can count as both. All rows of a student fall in the year of their earliest degree term; null is a
    year of its own. Grades without points count as enrollments only; each graded row weighs the same.
    """
    rows = transcript.select(
        "id", "degterm", gateway_row(cohort).alias("gate"), grade_points("grade").alias("points"),
        in_group(policy.projects).alias("project"), is_elective(policy.electives).alias("elective"),
    )
    measures = ("project", "elective")

    def totals(measure: str) -> Column:
        points = F.when(F.col(measure), F.col("points"))
        return F.struct(F.lit(measure).alias("measure"), F.count_if(measure).alias("n"), F.count(points).alias("graded"), F.sum(points).alias("points"))

    students = rows.groupBy("id").agg(F.max("gate").alias("gate"), F.min("degterm").alias("degterm"), F.array(*map(totals, measures)).alias("totals"))
    per = students.where("gate").select(academic_year_label("degterm").alias("grad_ay"), F.inline("totals")).groupBy("measure", "grad_ay")
    out = per.agg(F.sum("n").alias("enrollments"), F.sum("graded").alias("graded"), F.try_divide(F.sum("points"), F.sum("graded")).alias("mean_points"))
    return out.where("enrollments > 0")


def yearly_project_comparison(transcript: DataFrame, compared: Mapping[str, tuple[CohortRule, CohortRule]] = COMPARED) -> DataFrame:
    """Yearly project units and enrollments of mechanical, aerospace and all students side by side.

    Years appear in which the mechanical students of a course group have a row; the aerospace columns are null
    where those have none. Null units add nothing. A student can be in both cohorts.

    Rows are summed per student before they meet the cohorts, so a student with very many rows is a few.
    """
    rules = {f"{set_}_{group}": rule for group, pair in compared.items() for set_, rule in zip(("me", "ae"), pair, strict=True)}
    cohorts = transcript.groupBy("id").agg(*[F.max(gateway_row(rule)).alias(name) for name, rule in rules.items()])
    cohorts = cohorts.where(" OR ".join(rules))
    rows = tag_group(transcript, YEARLY_GROUPS).groupBy("id", "course_group", academic_year_label("term").alias("c_ay")).agg(
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"), F.count(F.lit(1)).alias("n")
    )
    sums = []
    for set_ in ("me", "ae", "all"):
        member = F.lit(True)
        if set_ != "all":
            member = F.coalesce(*[F.when(F.col("course_group") == group, F.col(f"{set_}_{group}")) for group in compared], F.lit(False))
        sums += [F.sum(F.when(member, F.col("units"))).alias(f"{set_}_units"), F.sum(F.when(member, F.col("n"))).alias(f"{set_}_enrollments")]
    return rows.join(cohorts, "id", "left").groupBy("course_group", "c_ay").agg(*sums).where("me_enrollments IS NOT NULL")


def project_cap_impact(
    profile: DataFrame, caps: tuple[int, ...] = PROJECT_CAPS, needed: float = NEEDED_UNITS, policy: CreditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """What a cap on project units as elective credit would have cost a cohort, per graduation year and cap.

    ``profile`` is a :func:`~unitwise.plans.credits.student_credit_profile`. A student loses the project units
    beyond the allowance and the cap. ``met`` counts students with the ``needed`` adjusted elective units, and
    ``still_met`` those who have them after the loss. Students with unknown units are left out.
    """
    extra = F.when(F.col("proj_n") == 0, 0.0).otherwise(F.when(F.col("proj_units").isNotNull(), F.greatest(F.col("proj_units") - policy.project_allowance, F.lit(0.0))))
    students = profile.where("te_n > 0").select(
        academic_year_label("te_degterm").alias("grad_ay"), (F.col("te_units") - policy.elective_allowance).alias("adjusted"), extra.alias("extra"),
        F.explode(F.array(*map(F.lit, caps))).alias("cap"),
    ).where("adjusted IS NOT NULL AND extra IS NOT NULL")
    lost = F.greatest(F.col("extra") - F.col("cap"), F.lit(0.0))
    return students.groupBy("grad_ay", "cap").agg(
        F.count(F.lit(1)).alias("students"), F.count_if(lost > 0).alias("affected"), F.sum(lost).alias("lost_units"),
        F.count_if(F.col("adjusted") >= needed).alias("met"), F.count_if(F.col("adjusted") - lost >= needed).alias("still_met"),
    )


def run_grade_points_by_cohort_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grade_points_by_cohort_year(load_transcript(spark, tables_dir))


def run_yearly_project_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_project_comparison(load_transcript(spark, tables_dir))


def run_project_cap_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_cap_impact(student_credit_profile(load_transcript(spark, tables_dir)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COURSES = "t AS (SELECT *, trim(deptname) || trim(coursenumber) AS course, trim(degmajor) AS major FROM transcript)"


def _cohort_sql(rule: CohortRule) -> str:
    last = "" if rule.last_degterm is None else f" AND degterm <= {rule.last_degterm}"
    return f"SELECT id FROM t WHERE course = '{rule.gateway}' AND major = '{rule.degmajor}' AND degterm >= {rule.first_degterm}{last}"


GRADE_POINTS_BY_COHORT_YEAR_SQL = f"""
WITH {_COURSES}, g AS ({GRADE_POINTS_SQL}),
y AS (SELECT id, {ay_sql("min(degterm)")} AS grad_ay FROM t WHERE id IN ({_cohort_sql(FINISHED_ME)}) GROUP BY id),
r AS (
  SELECT 'project' AS measure, id, row_no FROM t WHERE course IN ('ENGRMAE188', 'ENGRMAE189', 'ENGRMAE193')
    OR (course = 'ENGRMAE195' AND coursecode IN (18500, 18560, 18610, 18660))
  UNION ALL SELECT 'elective', id, row_no FROM t WHERE regexp_matches(course, '{"|".join(ELECTIVE_STRINGS)}')
)
SELECT measure, grad_ay, count(*) AS enrollments, count(numgrade) AS graded, avg(numgrade) AS mean_points
FROM r JOIN y USING (id) JOIN g USING (row_no) GROUP BY 1, 2
"""

YEARLY_PROJECT_COMPARISON_SQL = f"""
WITH {_COURSES}, p AS (
  SELECT CASE WHEN course = 'ENGRMAE93' THEN 'ld' ELSE 'ud' END AS course_group, {ay_sql("term")} AS c_ay, coalesce(units, 0) AS units,
    CASE WHEN course = 'ENGRMAE93' THEN id IN ({_cohort_sql(FINISHED_ME)}) ELSE id IN ({_cohort_sql(ALL_ME)}) END AS me,
    CASE WHEN course = 'ENGRMAE93' THEN id IN ({_cohort_sql(FINISHED_AE)}) ELSE id IN ({_cohort_sql(ALL_AE)}) END AS ae
  FROM t WHERE course IN ('ENGRMAE188', 'ENGRMAE189', 'ENGRMAE193', 'ENGRMAE93')
)
SELECT course_group, c_ay, sum(units) FILTER (me) AS me_units, count(*) FILTER (me) AS me_enrollments,
  sum(units) FILTER (ae) AS ae_units, nullif(count(*) FILTER (ae), 0) AS ae_enrollments, sum(units) AS all_units, count(*) AS all_enrollments
FROM p GROUP BY 1, 2 HAVING bool_or(me)
"""

PROJECT_CAP_IMPACT_SQL = _profile_sql() + f"""
, s AS (
  SELECT {ay_sql("te.degterm")} AS grad_ay, te.units - 11 AS adjusted, CASE WHEN proj.id IS NULL THEN 0 ELSE greatest(proj.units - 3, 0) END AS extra
  FROM te LEFT JOIN proj ON proj.id = te.id WHERE te.units IS NOT NULL AND (proj.id IS NULL OR proj.units IS NOT NULL)
), l AS (SELECT *, greatest(extra - cap, 0) AS lost FROM s, (SELECT unnest([0, 4, 8, 12]) AS cap))
SELECT grad_ay, cap, count(*) AS students, count(*) FILTER (lost > 0) AS affected, sum(lost) AS lost_units,
  count(*) FILTER (adjusted >= 16) AS met, count(*) FILTER (adjusted - lost >= 16) AS still_met
FROM l GROUP BY 1, 2
"""
