"""What becomes of each entering class: finished, still enrolled or gone, year by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitwise.functions import academic_year_label, academic_year_start
from unitwise.plans.transcripts import first_row_key, load_transcript


def entry_class_progress(transcript: DataFrame) -> DataFrame:
    """Students of each entering class and degree major, per academic year since they entered.

    Class, degree year and major come from a student's first row. ``year_no`` 1 is the class's own year; the
    last one is the latest year with an enrollment. A student is ``finished`` from the degree year on,
    else ``enrolled`` in a year with a row, else ``away``. Students without a class year are left out.

    A student is one row with the set of their years, however many enrollments they have.
    """
    first = F.min(F.struct(first_row_key().alias("key"), "firstregtermcd", "degterm", "degmajor"))
    students = transcript.withColumn("year", academic_year_start("term")).groupBy("id").agg(first.alias("first"), F.collect_set("year").alias("years"))
    students = students.select(
        academic_year_label("first.firstregtermcd").alias("class_ay"), academic_year_start("first.firstregtermcd").alias("entered"),
        academic_year_start("first.degterm").alias("degree_year"), "first.degmajor", "years",
    )
    latest = transcript.select(F.max(academic_year_start("term"))).scalar()
    students = students.withColumn("latest", latest).where("entered <= latest")
    each = students.withColumn("year", F.explode(F.sequence("entered", "latest")))
    finished = F.coalesce(F.col("degree_year") <= F.col("year"), F.lit(False))
    enrolled = ~finished & F.array_contains("years", F.col("year"))
    return each.groupBy("class_ay", "degmajor", (F.col("year") - F.col("entered") + 1).alias("year_no")).agg(
        F.count(F.lit(1)).alias("students"), F.count_if(finished).alias("finished"), F.count_if(enrolled).alias("enrolled"),
        F.count_if(~finished & ~enrolled).alias("away"),
    )


def run_entry_class_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entry_class_progress(load_transcript(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ENTRY_CLASS_PROGRESS_SQL = """
WITH calendar AS (
  SELECT y * 100 + s AS term, CAST(CASE WHEN s = 92 THEN y ELSE y - 1 END AS INTEGER) AS year
  FROM range(1965, 2052) r(y), (VALUES (3), (14), (25), (39), (51), (76), (92)) v(s)
  WHERE CASE WHEN s = 92 THEN y ELSE y - 1 END BETWEEN 1965 AND 2050
), first_rows AS (
  SELECT id, firstregtermcd, degterm, nullif(trim(degmajor), '') AS degmajor
  FROM transcript QUALIFY row_number() OVER (PARTITION BY id ORDER BY degterm NULLS LAST, row_no) = 1
), s AS (
  SELECT f.id, f.degmajor, c.year AS entered, d.year AS degree_year
  FROM first_rows f JOIN calendar c ON c.term = f.firstregtermcd LEFT JOIN calendar d ON d.term = f.degterm
), attended AS (
  SELECT DISTINCT t.id, c.year FROM transcript t JOIN calendar c ON c.term = t.term
), years AS (
  SELECT CAST(y AS INTEGER) AS year FROM range(1965, 2051) r(y) WHERE y <= (SELECT max(year) FROM attended)
), each AS (
  SELECT s.*, y.year, coalesce(s.degree_year <= y.year, false) AS finished, a.id IS NOT NULL AS present
  FROM s JOIN years y ON y.year >= s.entered
  LEFT JOIN attended a ON a.id IS NOT DISTINCT FROM s.id AND a.year = y.year
)
SELECT 'AY' || lpad(CAST(entered % 100 AS VARCHAR), 2, '0') || '-' || lpad(CAST((entered + 1) % 100 AS VARCHAR), 2, '0') AS class_ay,
  degmajor, year - entered + 1 AS year_no, count(*) AS students, count(*) FILTER (finished) AS finished,
  count(*) FILTER (NOT finished AND present) AS enrolled, count(*) FILTER (NOT finished AND NOT present) AS away
FROM each GROUP BY entered, degmajor, year
"""
