"""Project and technical-elective credit of a graduating cohort.

The core question: per graduating student, how many project and elective units were
taken, and how much of the elective load beyond the required allowance was project work?

Everything per student comes from one ``groupBy('id')`` over the transcript with
conditional aggregates (:func:`student_credit_profile`). Partial aggregation runs before
the shuffle, so a student id that holds a large share of all rows never lands whole in
one task, and cohort membership is a flag of the same pass instead of a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitwise.functions import academic_year_label, guarded_sum, safe_divide
from unitwise.operators.ordering import top_per_group
from unitwise.functions import clean_string
from unitwise.plans.cohorts import gateway_cohort, gateway_row, in_group, is_elective, student_drilldown
from unitwise.plans.transcripts import first_row_key, load_transcript
from unitwise.rules import (
    DEFAULT_POLICY,
    ELECTIVE_STRINGS,
    FINISHED_AE,
    FINISHED_ME,
    HOME_DEPARTMENT,
    PAIRED_COURSES,
    REQUIRED_POOLS,
    CohortRule,
    CreditPolicy,
    RequiredPool,
)
from unitwise.sources.tables import publish_table
from unitwise.session import child_dir, new_run_dir

# Bin edges within this distance above a right-closed edge count as on the edge.
EDGE_TOLERANCE = 1e-8


def _first(cond: Column) -> Column:
    """Attributes of the first row meeting ``cond``: degterm ascending, nulls last, then row_no."""
    return F.min(F.when(cond, F.struct(first_row_key().alias("k"), "degterm", "pascd")))


def student_credit_profile(
    transcript: DataFrame,
    cohort: CohortRule = FINISHED_ME,
    policy: CreditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """One row per cohort student with project and elective totals and carried attributes.

    Columns: id, proj_n, proj_units, proj_degterm, proj_pascd, te_n, te_units, te_degterm,
    te_pascd. A unit total is null when any of its rows has a null unit. Rows that are neither gateway,
    project nor elective rows go through the aggregate too: a filter would compute the flags twice.
    """
    # Row flags are projected once, so the elective pattern runs once per row and not once
    # per aggregate that uses it.
    flagged = transcript.select(
        "id", "units", "degterm", "pascd", "row_no",
        gateway_row(cohort).alias("_gate"),
        in_group(policy.projects).alias("_proj"),
        is_elective(policy.electives).alias("_te"),
    )
    proj, te = F.col("_proj"), F.col("_te")
    prof = (
        flagged.groupBy("id")
        .agg(
            F.max("_gate").alias("in_cohort"),
            F.count(F.when(proj, 1)).alias("proj_n"),
            guarded_sum("units", proj).alias("proj_units"),
            _first(proj).alias("pf"),
            F.count(F.when(te, 1)).alias("te_n"),
            guarded_sum("units", te).alias("te_units"),
            _first(te).alias("tf"),
        )
        .where("in_cohort")
    )
    return prof.select(
        "id",
        "proj_n",
        "proj_units",
        F.col("pf.degterm").alias("proj_degterm"),
        F.col("pf.pascd").alias("proj_pascd"),
        "te_n",
        "te_units",
        F.col("tf.degterm").alias("te_degterm"),
        F.col("tf.pascd").alias("te_pascd"),
    )


def cohort_degree_terms(transcript: DataFrame, cohort: CohortRule = FINISHED_ME) -> DataFrame:
    """``id`` and ``first_degterm`` (the earliest degree term on any row) of each cohort student."""
    rows = transcript.select("id", "degterm", gateway_row(cohort).alias("_gate"))
    terms = rows.groupBy("id").agg(F.max("_gate").alias("in_cohort"), F.min("degterm").alias("first_degterm"))
    return terms.where("in_cohort").select("id", "first_degterm")


def student_project_units(profile: DataFrame, policy: CreditPolicy = DEFAULT_POLICY) -> DataFrame:
    """Project units per cohort student with at least one project row; less the allowance, no floor."""
    return profile.where("proj_n > 0").select(
        "id",
        F.col("proj_units").alias("units"),
        F.col("proj_n").alias("n"),
        (F.col("proj_units") - policy.project_allowance).alias("project_te_units"),
        F.col("proj_degterm").alias("degterm"),
        academic_year_label("proj_degterm").alias("grad_ay"),
        F.col("proj_pascd").alias("pascd"),
    )


def student_elective_units(profile: DataFrame, policy: CreditPolicy = DEFAULT_POLICY) -> DataFrame:
    """Elective units per cohort student with an elective row, and the same less the allowance."""
    return profile.where("te_n > 0").select(
        "id",
        F.col("te_units").alias("units"),
        F.col("te_n").alias("n"),
        (F.col("te_units") - policy.elective_allowance).alias("adjusted"),
        F.col("te_degterm").alias("degterm"),
        academic_year_label("te_degterm").alias("grad_ay"),
        F.col("te_pascd").alias("pascd"),
    )


def _sides_agree() -> Column:
    """Both sides carry the same non-null degterm, graduation year and pascd."""
    return (
        (F.col("te_degterm") == F.col("proj_degterm"))
        & (academic_year_label("te_degterm") == academic_year_label("proj_degterm"))
        & (F.col("te_pascd") == F.col("proj_pascd"))
    )


def project_share_of_electives(
    profile: DataFrame, policy: CreditPolicy = DEFAULT_POLICY, complete_cases: bool = True
) -> DataFrame:
    """Per eligible student: 100 * (project - allowance) / (electives - allowance).

    Eligible: adjusted electives at least the minimum and project units at least the
    minimum. With ``complete_cases`` (the default) both sides must also carry equal,
    non-null degterm, graduation year and pascd. The share can exceed 100.
    """
    adjusted = F.col("te_units") - policy.elective_allowance
    eligible = (
        (F.col("proj_n") > 0)
        & (F.col("te_n") > 0)
        & (adjusted >= policy.min_adjusted_electives)
        & (F.col("proj_units") >= policy.min_project_units)
    )
    rows = profile.where(eligible & _sides_agree() if complete_cases else eligible)
    share = 100 * safe_divide(F.col("proj_units") - policy.project_allowance, adjusted)
    out = rows.select(
        "id",
        academic_year_label("proj_degterm").alias("grad_ay"),
        F.col("proj_pascd").alias("pascd"),
        F.col("te_units"),
        F.col("proj_units"),
        share.alias("share"),
    )
    if complete_cases:
        out = out.dropna()
    return out


def elective_to_project_ratio(profile: DataFrame, policy: CreditPolicy = DEFAULT_POLICY) -> DataFrame:
    """Earlier form of the share: adjusted electives per adjusted project unit, no thresholds.

    A zero adjusted project total gives a null ratio instead of an infinity.
    """
    te_adj = F.col("te_units") - policy.elective_allowance
    proj_adj = F.col("proj_units") - policy.project_allowance
    return profile.where(
        (F.col("proj_n") > 0) & (F.col("te_n") > 0) & _sides_agree()
    ).select(
        "id",
        academic_year_label("proj_degterm").alias("grad_ay"),
        te_adj.alias("te_adjusted"),
        proj_adj.alias("proj_adjusted"),
        safe_divide(te_adj, proj_adj).alias("ratio"),
    )


def unit_outlier_trim(elective_units: DataFrame, low: float = 0, high: float = 40) -> DataFrame:
    """Keep adjusted elective units that are whole numbers within ``[low, high]``."""
    a = F.col("adjusted")
    return elective_units.where(a.between(low, high) & (a == F.floor(a))).select("id", "adjusted")


def avg_units_by_grad_year(project_units: DataFrame, elective_units: DataFrame) -> DataFrame:
    """Mean per-student project units and adjusted elective units per graduation year."""
    proj = project_units.groupBy("grad_ay").agg(
        F.count(F.lit(1)).alias("students"), F.avg("units").alias("mean_units")
    ).withColumn("measure", F.lit("project"))
    te = elective_units.groupBy("grad_ay").agg(
        F.count(F.lit(1)).alias("students"), F.avg("adjusted").alias("mean_units")
    ).withColumn("measure", F.lit("elective"))
    return proj.unionByName(te).select("measure", "grad_ay", "students", "mean_units")


def headcount_by_grad_year(degree_terms: DataFrame) -> DataFrame:
    """Students of :func:`cohort_degree_terms` per graduation year, with a chart label."""
    counts = degree_terms.groupBy(academic_year_label("first_degterm").alias("grad_ay")).count()
    return counts.select(
        "grad_ay",
        F.col("count").alias("students"),
        F.format_string("%s (%d students)", F.col("grad_ay"), F.col("count")).alias("label"),
    ).withColumn("label", F.when(F.col("grad_ay").isNotNull(), F.col("label")))


def share_bin(share: str | Column = "share", width: float = 1.0, center: float = 0.0) -> Column:
    """Right-closed bins of the given width centred on multiples of it: b - w/2 < x <= b + w/2."""
    x = F.col(share) if isinstance(share, str) else share
    return F.ceil((x - center) / width - 0.5 - EDGE_TOLERANCE).cast("int")


def share_histogram(shares: DataFrame) -> DataFrame:
    """Unit-wide histogram of the project share per graduation year (non-empty bins)."""
    return shares.groupBy("grad_ay", share_bin("share").alias("bin")).agg(
        F.count(F.lit(1)).alias("students")
    )


def share_overall_mean(shares: DataFrame) -> DataFrame:
    """Per-year and overall mean share; the overall mean is repeated on every row."""
    per_year = shares.groupBy("grad_ay").agg(
        F.count(F.lit(1)).alias("students"), F.avg("share").alias("mean_share")
    )
    overall = shares.agg(
        F.lit("all").alias("grad_ay"), F.count(F.lit(1)).alias("students"), F.avg("share").alias("mean_share")
    )
    both = per_year.unionByName(overall)
    # One row per graduation year plus one: a window over this small table spreads the overall mean.
    line = F.max(F.when(F.col("grad_ay") == "all", F.col("mean_share"))).over(Window.partitionBy())
    return both.withColumn("overall_mean", line)


def cohort_comparison(
    transcript: DataFrame,
    first: CohortRule = FINISHED_ME,
    second: CohortRule = FINISHED_AE,
    policy: CreditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Yearly project units of two cohorts side by side, on the first cohort's years."""
    flags = (
        transcript.groupBy("id")
        .agg(F.max(gateway_row(first)).alias("in_first"), F.max(gateway_row(second)).alias("in_second"))
        .where("in_first OR in_second")
    )
    rows = transcript.where(in_group(policy.projects)).join(flags, "id")
    c_ay = academic_year_label("term").alias("c_ay")
    agg = rows.groupBy(c_ay).agg(
        F.count(F.when(F.col("in_first"), 1)).alias("n1"),
        F.sum(F.when(F.col("in_first"), F.col("units"))).alias("first_units"),
        F.count(F.when(F.col("in_second"), 1)).alias("n2"),
        F.sum(F.when(F.col("in_second"), F.col("units"))).alias("second_units"),
    )
    return agg.where("n1 > 0").select("c_ay", "first_units", "second_units")


def cohort_share_comparison(
    transcript: DataFrame,
    first: CohortRule = FINISHED_ME,
    second: CohortRule = FINISHED_AE,
    policy: CreditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Eligible students and mean project share of two cohorts side by side per graduation year.

    Every year of either cohort appears; the other cohort's columns are null there. A
    student in both cohorts counts in both.
    """
    def per_year(cohort: CohortRule, prefix: str) -> DataFrame:
        shares = project_share_of_electives(student_credit_profile(transcript, cohort, policy), policy)
        return shares.groupBy("grad_ay").agg(
            F.count(F.lit(1)).alias(f"{prefix}_students"), F.avg("share").alias(f"{prefix}_mean_share")
        )

    return per_year(first, "first").join(per_year(second, "second"), "grad_ay", "full_outer").select(
        "grad_ay", "first_students", "first_mean_share", "second_students", "second_mean_share"
    )


# ---------------------------------------------------------------- run jobs


def _profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_credit_profile(load_transcript(spark, tables_dir))


def run_student_project_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_project_units(_profile(spark, tables_dir))


def run_student_elective_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_elective_units(_profile(spark, tables_dir))


def run_project_share_of_electives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_share_of_electives(_profile(spark, tables_dir))


def run_elective_to_project_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elective_to_project_ratio(_profile(spark, tables_dir))


def run_unit_outlier_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_outlier_trim(student_elective_units(_profile(spark, tables_dir)))


def run_avg_units_by_grad_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof = _profile(spark, tables_dir)
    return avg_units_by_grad_year(student_project_units(prof), student_elective_units(prof))


def run_headcount_by_grad_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headcount_by_grad_year(cohort_degree_terms(load_transcript(spark, tables_dir)))


def run_share_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return share_histogram(project_share_of_electives(_profile(spark, tables_dir)))


def elective_units_by_course(transcript: DataFrame, cohort: CohortRule = FINISHED_ME) -> DataFrame:
    """Elective units of a cohort per course and graduation year (the year of each student's first row).

    Shows which electives carry the elective load beside project work: students, enrollments
    and units (non-null units summed) per (course, grad_ay).
    """
    grad = cohort_degree_terms(transcript, cohort).select(
        "id", academic_year_label("first_degterm").alias("grad_ay")
    )
    rows = transcript.where(is_elective()).join(grad, "id")
    return rows.groupBy("course", "grad_ay").agg(
        F.count_distinct("id").alias("students"), F.count(F.lit(1)).alias("enrollments"), F.sum("units").alias("units")
    )


def elective_mix_by_department(transcript: DataFrame, cohort: CohortRule = FINISHED_ME) -> DataFrame:
    """A cohort's elective units per graduation year and department of the elective course.

    ``inside`` marks the home department. Students, enrollments and units (non-null units
    summed) per (grad_ay, deptname).
    """
    grad = cohort_degree_terms(transcript, cohort).select(
        "id", academic_year_label("first_degterm").alias("grad_ay")
    )
    rows = transcript.where(is_elective()).join(grad, "id")
    out = rows.groupBy("grad_ay", "deptname").agg(
        F.count_distinct("id").alias("students"), F.count(F.lit(1)).alias("enrollments"), F.sum("units").alias("units")
    )
    return out.select(
        "grad_ay", "deptname", F.coalesce(F.col("deptname") == HOME_DEPARTMENT, F.lit(False)).alias("inside"),
        "students", "enrollments", "units",
    )


def run_elective_mix_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elective_mix_by_department(load_transcript(spark, tables_dir))


def run_elective_units_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elective_units_by_course(load_transcript(spark, tables_dir))


def project_share_by_pascd(shares: DataFrame) -> DataFrame:
    """Students, mean and median project share per graduation year and pascd group.

    Shares are ratios of unit totals, so each group holds few distinct values and the
    median is exact.
    """
    return shares.groupBy("grad_ay", "pascd").agg(
        F.count(F.lit(1)).alias("students"), F.avg("share").alias("mean_share"), F.median("share").alias("median_share")
    )


def run_project_share_by_pascd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_share_by_pascd(project_share_of_electives(_profile(spark, tables_dir)))


def project_load_by_term(
    transcript: DataFrame, cohort: CohortRule = FINISHED_ME, policy: CreditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Per enrollment term, a cohort's project units against its elective units, and who took them.

    Shows when in their studies the cohort takes project work. Project courses also count as
    electives, as they do in the share. Units are sums of non-null units; a term appears
    when the cohort has a project or elective row in it.
    """
    rows = gateway_cohort(transcript, cohort).select(
        "id", "term", "units", in_group(policy.projects).alias("_proj"), is_elective(policy.electives).alias("_te")
    ).where(F.col("_proj") | F.col("_te"))
    # One row per student and term first: students are then counted without copying rows for each distinct count.
    per_student = rows.groupBy("term", "id").agg(
        F.max("_proj").alias("_proj"), F.sum(F.when(F.col("_proj"), F.col("units"))).alias("project_units"),
        F.max("_te").alias("_te"), F.sum(F.when(F.col("_te"), F.col("units"))).alias("elective_units"),
    )
    return per_student.groupBy("term").agg(
        F.sum("project_units").alias("project_units"),
        F.sum("elective_units").alias("elective_units"),
        F.count_if("_proj").alias("project_students"),
        F.count_if("_te").alias("elective_students"),
    )


def run_project_load_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_load_by_term(load_transcript(spark, tables_dir))


def top_project_shares(shares: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` students with the largest project share in each graduation year (ties by id).

    The students whose transcripts are worth reading first; the limit is the report's purpose.
    """
    order = [F.col("share").desc(), F.col("id").asc()]
    return top_per_group(shares, ["grad_ay"], order, k).select(
        "grad_ay", "rank", "id", "pascd", "te_units", "proj_units", "share"
    )


def run_top_project_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_project_shares(project_share_of_electives(_profile(spark, tables_dir)))


def run_student_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drill-down of the students whose project share is highest in each graduation year.

    The ids are chosen by Spark from the data (top student per year by share), so the job
    reads the whole transcript; callers with ids of their own use :func:`cohorts.student_drilldown`.
    """
    t = load_transcript(spark, tables_dir)
    share = project_share_of_electives(student_credit_profile(t))
    top = share.groupBy("grad_ay").agg(
        F.max_by("id", F.struct("share", (-F.col("id")).alias("tie"))).alias("id")
    ).select("id")
    rows = student_drilldown(t, top)
    return rows.select("row_no", "id", "term", "course", "units", clean_string("grade").alias("grade"))


def run_cohort_share_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_share_comparison(load_transcript(spark, tables_dir))


def run_share_overall_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return share_overall_mean(project_share_of_electives(_profile(spark, tables_dir)))


def run_cohort_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_comparison(load_transcript(spark, tables_dir))


def project_share_report(transcript: DataFrame, out_dir: str | None = None) -> DataFrame:
    """End to end: cohort, per-student share, and its histogram per graduation year.

    With ``out_dir`` the per-student share table and the histogram are written there
    (restartable, see :func:`publish_table`) and the written histogram is returned.
    """
    shares = project_share_of_electives(student_credit_profile(transcript))
    shares = publish_table(shares, child_dir(out_dir, "student_share"))
    return publish_table(share_histogram(shares), child_dir(out_dir, "share_histogram"))


def run_project_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_share_report(load_transcript(spark, tables_dir), new_run_dir(spark, "project_share_report"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PROFILE_SQL = """
WITH t AS (
  SELECT row_no, id, term, coursecode, units, degterm,
         nullif(trim(pascd), '') AS pascd, nullif(trim(degmajor), '') AS degmajor,
         nullif(concat_ws('', nullif(trim(deptname), ''), nullif(trim(coursenumber), '')), '') AS course
  FROM transcript
), c AS (
  SELECT DISTINCT id FROM t
  WHERE course = 'ENGRMAE151' AND degmajor = '277' AND degterm BETWEEN 201414 AND 202076
), f AS (
  SELECT t.*,
    coalesce(course IN ('ENGRMAE188', 'ENGRMAE189', 'ENGRMAE193')
      OR (course = 'ENGRMAE195' AND coursecode IN (18500, 18560, 18610, 18660)), false) AS is_proj,
    coalesce(regexp_matches(course, '{electives}'), false) AS is_te
  FROM t WHERE id IN (SELECT id FROM c)
), ranked AS (
  SELECT f.*,
    row_number() OVER (PARTITION BY id, is_proj ORDER BY degterm NULLS LAST, row_no) AS rp,
    row_number() OVER (PARTITION BY id, is_te ORDER BY degterm NULLS LAST, row_no) AS rt
  FROM f
), proj AS (
  SELECT id, CASE WHEN count(units) = count(*) THEN sum(units) END AS units, count(*) AS n,
    max(CASE WHEN rp = 1 THEN degterm END) AS degterm, max(CASE WHEN rp = 1 THEN pascd END) AS pascd
  FROM ranked WHERE is_proj GROUP BY id
), te AS (
  SELECT id, CASE WHEN count(units) = count(*) THEN sum(units) END AS units, count(*) AS n,
    max(CASE WHEN rt = 1 THEN degterm END) AS degterm, max(CASE WHEN rt = 1 THEN pascd END) AS pascd
  FROM ranked WHERE is_te GROUP BY id
)
"""

_AY_SQL = """CASE WHEN (CASE WHEN {t} % 100 = 92 THEN {t} // 100
  WHEN {t} % 100 IN (3, 14, 25, 39, 51, 76) THEN {t} // 100 - 1 END) BETWEEN 1965 AND 2050
  THEN 'AY' || lpad(CAST((CASE WHEN {t} % 100 = 92 THEN {t} // 100 ELSE {t} // 100 - 1 END) % 100 AS VARCHAR), 2, '0')
  || '-' || lpad(CAST((CASE WHEN {t} % 100 = 92 THEN {t} // 100 + 1 ELSE {t} // 100 END) % 100 AS VARCHAR), 2, '0') END"""


def ay_sql(term: str) -> str:
    """DuckDB expression of the academic-year label of a term column."""
    return _AY_SQL.format(t=term)


def _profile_sql() -> str:
    from unitwise.rules import ELECTIVE_STRINGS

    return _PROFILE_SQL.replace("{electives}", "|".join(ELECTIVE_STRINGS))


STUDENT_PROJECT_UNITS_SQL = _profile_sql() + f"""
SELECT id, units, n, units - 3 AS project_te_units, degterm, {ay_sql('degterm')} AS grad_ay, pascd FROM proj
"""

STUDENT_ELECTIVE_UNITS_SQL = _profile_sql() + f"""
SELECT id, units, n, units - 11 AS adjusted, degterm, {ay_sql('degterm')} AS grad_ay, pascd FROM te
"""

PROJECT_SHARE_OF_ELECTIVES_SQL = _profile_sql() + f"""
, j AS (
  SELECT p.id, {ay_sql('p.degterm')} AS grad_ay, p.pascd, te.units AS te_units, p.units AS proj_units,
    100 * (p.units - 3) / (te.units - 11) AS share
  FROM proj p JOIN te ON p.id = te.id
  WHERE te.units - 11 >= 16 AND p.units >= 3 AND p.degterm = te.degterm AND p.pascd = te.pascd
)
SELECT * FROM j WHERE grad_ay IS NOT NULL AND pascd IS NOT NULL AND share IS NOT NULL
"""

ELECTIVE_UNITS_BY_COURSE_SQL = _profile_sql() + f"""
, first_rows AS (
  SELECT id, degterm, row_number() OVER (PARTITION BY id ORDER BY degterm NULLS LAST, row_no) AS r
  FROM t WHERE id IN (SELECT id FROM c)
), g AS (SELECT id, {ay_sql('degterm')} AS grad_ay FROM first_rows WHERE r = 1)
SELECT t.course, g.grad_ay, count(DISTINCT t.id) AS students, count(*) AS enrollments, sum(t.units) AS units
FROM t JOIN g ON g.id = t.id
WHERE regexp_matches(t.course, '""" + "|".join(ELECTIVE_STRINGS) + """')
GROUP BY 1, 2
"""

PROJECT_SHARE_BY_PASCD_SQL = PROJECT_SHARE_OF_ELECTIVES_SQL.replace(
    "SELECT * FROM j WHERE grad_ay IS NOT NULL AND pascd IS NOT NULL AND share IS NOT NULL",
    """, s AS (SELECT * FROM j WHERE grad_ay IS NOT NULL AND pascd IS NOT NULL AND share IS NOT NULL)
SELECT grad_ay, pascd, count(*) AS students, avg(share) AS mean_share, quantile_cont(share, 0.5) AS median_share
FROM s GROUP BY grad_ay, pascd""",
)

_AE_SHARES_SQL = PROJECT_SHARE_OF_ELECTIVES_SQL.replace(
    "WHERE course = 'ENGRMAE151' AND degmajor = '277'", "WHERE course = 'ENGRMAE158' AND degmajor = '279'"
)

COHORT_SHARE_COMPARISON_SQL = f"""
SELECT coalesce(a.grad_ay, b.grad_ay) AS grad_ay, a.students AS first_students, a.mean_share AS first_mean_share,
  b.students AS second_students, b.mean_share AS second_mean_share
FROM (SELECT grad_ay, count(*) AS students, avg(share) AS mean_share FROM ({PROJECT_SHARE_OF_ELECTIVES_SQL}) GROUP BY 1) a
FULL OUTER JOIN (SELECT grad_ay, count(*) AS students, avg(share) AS mean_share FROM ({_AE_SHARES_SQL}) GROUP BY 1) b
  ON a.grad_ay = b.grad_ay
"""

PROJECT_LOAD_BY_TERM_SQL = _profile_sql() + """
SELECT term, sum(CASE WHEN is_proj THEN units END) AS project_units, sum(CASE WHEN is_te THEN units END) AS elective_units,
  count(DISTINCT CASE WHEN is_proj THEN id END) AS project_students,
  count(DISTINCT CASE WHEN is_te THEN id END) AS elective_students
FROM f WHERE is_proj OR is_te GROUP BY term
"""

ELECTIVE_MIX_BY_DEPARTMENT_SQL = _profile_sql() + f"""
, first_rows AS (
  SELECT id, degterm, row_number() OVER (PARTITION BY id ORDER BY degterm NULLS LAST, row_no) AS r
  FROM t WHERE id IN (SELECT id FROM c)
), g AS (SELECT id, {ay_sql('degterm')} AS grad_ay FROM first_rows WHERE r = 1),
d AS (SELECT row_no, nullif(trim(deptname), '') AS deptname FROM transcript)
SELECT g.grad_ay, d.deptname, coalesce(d.deptname = 'ENGRMAE', false) AS inside, count(DISTINCT t.id) AS students,
  count(*) AS enrollments, sum(t.units) AS units
FROM t JOIN g ON g.id = t.id JOIN d ON d.row_no = t.row_no
WHERE regexp_matches(t.course, '""" + "|".join(ELECTIVE_STRINGS) + """')
GROUP BY 1, 2
"""

TOP_PROJECT_SHARES_SQL = PROJECT_SHARE_OF_ELECTIVES_SQL.replace(
    "SELECT * FROM j WHERE grad_ay IS NOT NULL AND pascd IS NOT NULL AND share IS NOT NULL",
    """, s AS (SELECT * FROM j WHERE grad_ay IS NOT NULL AND pascd IS NOT NULL AND share IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY grad_ay ORDER BY share DESC, id) AS rank FROM s)
SELECT grad_ay, rank, id, pascd, te_units, proj_units, share FROM r WHERE rank <= 10""",
)

STUDENT_DRILLDOWN_SQL = PROJECT_SHARE_OF_ELECTIVES_SQL.replace(
    "SELECT * FROM j WHERE grad_ay IS NOT NULL AND pascd IS NOT NULL AND share IS NOT NULL",
    """, s AS (SELECT * FROM j WHERE grad_ay IS NOT NULL AND pascd IS NOT NULL AND share IS NOT NULL),
top AS (SELECT id FROM (SELECT id, row_number() OVER (PARTITION BY grad_ay ORDER BY share DESC, id) AS r FROM s)
        WHERE r = 1),
tr AS (SELECT row_no, id, term, units, nullif(trim(grade), '') AS grade,
         nullif(concat_ws('', nullif(trim(deptname), ''), nullif(trim(coursenumber), '')), '') AS course FROM transcript)
SELECT row_no, id, term, course, units, grade FROM tr
WHERE id IN (SELECT id FROM top)""",
)

ELECTIVE_TO_PROJECT_RATIO_SQL = _profile_sql() + f"""
SELECT p.id, {ay_sql('p.degterm')} AS grad_ay, te.units - 11 AS te_adjusted, p.units - 3 AS proj_adjusted,
  (te.units - 11) / nullif(p.units - 3, 0) AS ratio
FROM proj p JOIN te ON p.id = te.id
WHERE p.degterm = te.degterm AND p.pascd = te.pascd AND {ay_sql('p.degterm')} IS NOT NULL
"""

UNIT_OUTLIER_TRIM_SQL = _profile_sql() + """
SELECT id, units - 11 AS adjusted FROM te
WHERE units - 11 BETWEEN 0 AND 40 AND units - 11 = floor(units - 11)
"""

AVG_UNITS_BY_GRAD_YEAR_SQL = _profile_sql() + f"""
SELECT 'project' AS measure, {ay_sql('degterm')} AS grad_ay, count(*) AS students, avg(units) AS mean_units
FROM proj GROUP BY 2
UNION ALL
SELECT 'elective', {ay_sql('degterm')}, count(*), avg(units - 11) FROM te GROUP BY 2
"""

HEADCOUNT_BY_GRAD_YEAR_SQL = f"""
WITH t AS (
  SELECT row_no, id, degterm, nullif(trim(degmajor), '') AS degmajor,
         nullif(concat_ws('', nullif(trim(deptname), ''), nullif(trim(coursenumber), '')), '') AS course
  FROM transcript
), c AS (
  SELECT DISTINCT id FROM t
  WHERE course = 'ENGRMAE151' AND degmajor = '277' AND degterm BETWEEN 201414 AND 202076
), firsts AS (
  SELECT id, degterm, row_number() OVER (PARTITION BY id ORDER BY degterm NULLS LAST, row_no) AS r
  FROM t WHERE id IN (SELECT id FROM c)
), g AS (
  SELECT {ay_sql('degterm')} AS grad_ay, count(*) AS students FROM firsts WHERE r = 1 GROUP BY 1
)
SELECT grad_ay, students, CASE WHEN grad_ay IS NOT NULL
  THEN grad_ay || ' (' || CAST(students AS VARCHAR) || ' students)' END AS label FROM g
"""

SHARE_HISTOGRAM_SQL = f"""
WITH s AS ({PROJECT_SHARE_OF_ELECTIVES_SQL})
SELECT grad_ay, CAST(ceil(share - 0.5 - 1e-8) AS INTEGER) AS bin, count(*) AS students FROM s GROUP BY 1, 2
"""

PROJECT_SHARE_REPORT_SQL = SHARE_HISTOGRAM_SQL

SHARE_OVERALL_MEAN_SQL = f"""
WITH s AS ({PROJECT_SHARE_OF_ELECTIVES_SQL}),
g AS (SELECT grad_ay, count(*) AS students, avg(share) AS mean_share FROM s GROUP BY 1
      UNION ALL SELECT 'all', count(*), avg(share) FROM s)
SELECT g.*, (SELECT avg(share) FROM s) AS overall_mean FROM g
"""

COHORT_COMPARISON_SQL = f"""
WITH t AS (
  SELECT id, term, coursecode, units, degterm, nullif(trim(degmajor), '') AS degmajor,
         nullif(concat_ws('', nullif(trim(deptname), ''), nullif(trim(coursenumber), '')), '') AS course
  FROM transcript
), c1 AS (SELECT DISTINCT id FROM t WHERE course = 'ENGRMAE151' AND degmajor = '277' AND degterm BETWEEN 201414 AND 202076),
c2 AS (SELECT DISTINCT id FROM t WHERE course = 'ENGRMAE158' AND degmajor = '279' AND degterm BETWEEN 201414 AND 202076),
p AS (
  SELECT *, {ay_sql('term')} AS c_ay FROM t
  WHERE course IN ('ENGRMAE188', 'ENGRMAE189', 'ENGRMAE193')
     OR (course = 'ENGRMAE195' AND coursecode IN (18500, 18560, 18610, 18660))
), a AS (SELECT c_ay, sum(units) AS first_units FROM p WHERE id IN (SELECT id FROM c1) GROUP BY 1),
b AS (SELECT c_ay, sum(units) AS second_units FROM p WHERE id IN (SELECT id FROM c2) GROUP BY 1)
SELECT a.c_ay, a.first_units, b.second_units FROM a LEFT JOIN b ON a.c_ay IS NOT DISTINCT FROM b.c_ay
"""


# ---------------------------------------------------------------- credit by the degree's requirements


def elective_credit_audit(
    transcript: DataFrame,
    cohort: CohortRule = FINISHED_ME,
    policy: CreditPolicy = DEFAULT_POLICY,
    pools: tuple[RequiredPool, ...] = REQUIRED_POOLS,
    pair: tuple[str, str] = PAIRED_COURSES,
) -> DataFrame:
    """Elective credit of each cohort student by the degree's requirements, beside the flat allowance.

    Of the electives' units, the degree takes the first ones of each pool (``required_units``), and the two
    ``pair`` courses count only for those who took both (``unpaired_units`` are taken off otherwise).
    ``credit_units`` is what is left; ``flat_units`` is all units less the flat allowance. A missing units value
    in any elective row leaves all five unknown.
    """
    flagged = transcript.select("id", "units", "course", gateway_row(cohort).alias("_gate"), is_elective(policy.electives).alias("_te"))
    te, course = F.col("_te"), F.col("course")

    def units_of(*courses: str) -> Column:
        return F.coalesce(F.sum(F.when(te & course.isin(*courses), F.col("units"))), F.lit(0.0))

    students = flagged.groupBy("id").agg(
        F.max("_gate").alias("in_cohort"), F.max(te).alias("has_te"), guarded_sum("units", te).alias("te_units"),
        *[F.least(units_of(*pool.courses), F.lit(pool.units)).alias(f"_pool{i}") for i, pool in enumerate(pools)],
        *[F.max(te & (course == c)).alias(f"_took{i}") for i, c in enumerate(pair)], units_of(*pair).alias("_pair_units"),
    ).where("in_cohort AND has_te")
    known = F.col("te_units").isNotNull()
    required = sum((F.col(f"_pool{i}") for i in range(len(pools))), F.lit(0.0))
    unpaired = F.when(F.col("_took0") != F.col("_took1"), F.col("_pair_units")).otherwise(0.0)
    return students.select(
        "id", "te_units", F.when(known, required).alias("required_units"), F.when(known, unpaired).alias("unpaired_units"),
        (F.col("te_units") - required - unpaired).alias("credit_units"), (F.col("te_units") - policy.elective_allowance).alias("flat_units"),
    )


def run_elective_credit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elective_credit_audit(load_transcript(spark, tables_dir))


ELECTIVE_CREDIT_AUDIT_SQL = f"""
WITH t AS (SELECT *, trim(deptname) || trim(coursenumber) AS course FROM transcript),
e AS (
  SELECT id, course, units FROM t
  WHERE id IN (SELECT id FROM t WHERE course = 'ENGRMAE151' AND trim(degmajor) = '277' AND degterm BETWEEN 201414 AND 202076)
    AND regexp_matches(course, '{"|".join(ELECTIVE_STRINGS)}')
), s AS (
  SELECT id, CASE WHEN count(units) = count(*) THEN sum(units) END AS te_units,
    least(4, coalesce(sum(units) FILTER (course IN ('ENGRMAE155', 'ENGRMAE156', 'ENGRMAE157')), 0))
    + least(4, coalesce(sum(units) FILTER (course IN ('ENGRMAE112', 'ENGRMAE115')), 0))
    + least(3, coalesce(sum(units) FILTER (course IN ('ENGRMAE188', 'ENGRMAE189')), 0)) AS r,
    CASE WHEN bool_or(course = 'ENGR7A') <> bool_or(course = 'ENGR7B')
      THEN sum(units) FILTER (course IN ('ENGR7A', 'ENGR7B')) ELSE 0 END AS u
  FROM e GROUP BY id
)
SELECT id, te_units, CASE WHEN te_units IS NOT NULL THEN r END AS required_units, CASE WHEN te_units IS NOT NULL THEN u END AS unpaired_units,
  te_units - r - u AS credit_units, te_units - 11 AS flat_units
FROM s
"""
