"""Registrar extracts as they come in: what a newer one adds, and which faults it has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitwise.functions import academic_year_label, clean_string, grade_points
from unitwise.plans.codebook import DIMENSION_SQL, major_titles
from unitwise.plans.enrich import MAJOR_ROLES, lookup_roles
from unitwise.plans.transcripts import COPY_KEY_EXCLUDED, DUPLICATE_ENROLLMENTS_SQL
from unitwise.sources.tables import add_new_rows, read_batches, read_table, stored_batches


def update_stored_extract(table_dir: str, extract: DataFrame) -> DataFrame:
    """Merge a newer, complete extract into the stored enrollment table; report the rows per term.

    ``row_no`` identifies a row, so rows that are stored already stay as they are, and merging the same
    extract again adds nothing. Late rows of terms long past are added like any other. Returns, for each
    term of the table, the rows ``stored`` before, ``added`` now and in ``total``.
    """
    spark = extract.sparkSession
    before = stored_batches(spark, table_dir)
    batch = add_new_rows(table_dir, extract, "row_no")
    old = read_batches(spark, before, extract.schema).select("term", F.lit(0).alias("new"))
    new = read_batches(spark, [batch] if batch else [], extract.schema).select("term", F.lit(1).alias("new"))
    return old.unionByName(new).groupBy("term").agg(
        F.count_if(F.col("new") == 0).alias("stored"), F.count_if(F.col("new") == 1).alias("added"), F.count(F.lit(1)).alias("total")
    )


def extract_quality_report(transcript: DataFrame, majors: DataFrame) -> DataFrame:
    """Rows and students behind each known fault of an extract, taken as read; a row can have several.

    ``unknown_grade``: no grade points. ``unlisted_major``: a major code that ``majors(code, title)`` lacks.
    ``unknown_term``: a term outside the academic calendar. ``missing_units``. ``repeated_row``: equal to an
    earlier row but for line number and pull time. ``changing_degree_term``: every row of a student
    with several degree terms. All six are listed, with zeros where an extract has no such row.

    Equal rows are counted first, then the counts are summed up for each student, so one pass over the
    extract answers all checks, and students are counted without a distinct aggregate.
    """
    columns = [c for c in transcript.columns if c not in COPY_KEY_EXCLUDED]
    groups = transcript.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    listed = majors.select("code", F.lit(True).alias("listed"))
    codes = {c: f"_{c}" for c in MAJOR_ROLES}
    groups = groups.select("id", "n", "degterm", "units", "term", "grade", *[clean_string(c).alias(c) for c in codes])
    groups = lookup_roles(groups, listed, "code", "listed", codes)
    unlisted = F.lit(False)
    for code, known in codes.items():
        unlisted = unlisted | (F.col(code).isNotNull() & F.col(known).isNull())
    faults = {
        "unknown_grade": grade_points("grade").isNull(),
        "unlisted_major": unlisted,
        "unknown_term": academic_year_label("term").isNull(),
        "missing_units": F.col("units").isNull(),
    }
    counts = {name: F.sum(F.when(fault, F.col("n")).otherwise(0)) for name, fault in faults.items()}
    counts["repeated_row"] = F.sum(F.col("n") - 1)
    counts["changing_degree_term"] = F.when(F.min("degterm") < F.max("degterm"), F.sum("n")).otherwise(0)
    per_student = groups.groupBy("id").agg(*[c.alias(name) for name, c in counts.items()])
    found = F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).alias("rows"), F.lit(1).alias("students")) for name in counts])
    found = per_student.select(F.inline(F.filter(found, lambda x: x["rows"] > 0)))
    # Every check is listed, with or without a find.
    listed = transcript.sparkSession.createDataFrame([(name, 0, 0) for name in counts], "check string, rows long, students int")
    return found.unionByName(listed).groupBy("check").agg(F.sum("rows").alias("rows"), F.sum("students").alias("students"))


def run_extract_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_quality_report(read_table(spark, tables_dir, "transcript"), major_titles(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

EXTRACT_QUALITY_REPORT_SQL = DIMENSION_SQL.rstrip() + f""",
codes AS (SELECT code FROM d WHERE kind = 'major'),
dup AS ({DUPLICATE_ENROLLMENTS_SQL}),
several AS (SELECT id FROM transcript GROUP BY id HAVING count(DISTINCT degterm) > 1),
f AS (
  SELECT 'unknown_grade' AS "check", id FROM transcript WHERE grade IS NULL OR trim(grade) NOT IN ('A+', 'A', 'A-', 'B+', 'B', 'B-',
    'C+', 'C', 'C-', 'D+', 'D', 'D-', 'F', 'P', 'W', 'UR', 'I', 'IP', 'NP', 'NR')
  UNION ALL
  SELECT 'unlisted_major', id FROM transcript
  WHERE EXISTS (SELECT 1 FROM unnest([majcd, majcd2, majcd3, degmajor]) u(c) WHERE trim(c) <> '' AND trim(c) NOT IN (SELECT code FROM codes))
  UNION ALL
  SELECT 'unknown_term', id FROM transcript
  WHERE term % 100 NOT IN (3, 14, 25, 39, 51, 76, 92) OR term NOT BETWEEN 196592 AND 205176
  UNION ALL
  SELECT 'missing_units', id FROM transcript WHERE units IS NULL
  UNION ALL
  SELECT 'repeated_row', id FROM transcript WHERE row_no IN (SELECT row_no FROM dup)
  UNION ALL
  SELECT 'changing_degree_term', id FROM transcript WHERE id IN (SELECT id FROM several)
),
names AS (SELECT unnest(['unknown_grade', 'unlisted_major', 'unknown_term', 'missing_units', 'repeated_row', 'changing_degree_term']) AS "check")
SELECT "check", count(id) AS rows, count(DISTINCT id) AS students FROM names LEFT JOIN f USING ("check") GROUP BY 1
"""
