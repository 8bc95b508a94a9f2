"""Per-student units in one course, distributed by pascd group inside and outside the major."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitwise.operators.distribution import box_hinges, box_quantiles, column_percent
from unitwise.plans.transcripts import load_transcript
from unitwise.rules import HOME_MAJOR_CODES
from unitwise.sources.tables import checked_broadcast, read_table


def student_course_units(
    transcript: DataFrame, course: str = "ENGRMAE189", home_codes: tuple[str, ...] = HOME_MAJOR_CODES
) -> DataFrame:
    """Per student with rows in the course: units (sum of non-null), and pascd and home from the first row."""
    rows = transcript.where(F.col("course") == course)
    home = F.coalesce(F.col("majcd").isin(*home_codes), F.lit(False))
    per = rows.groupBy("id").agg(
        F.sum("units").alias("units"),
        F.min(F.struct(F.col("row_no"), F.col("pascd"), home.alias("home"))).alias("_f"),
    )
    return per.select("id", "units", F.col("_f.pascd").alias("pascd"), F.col("_f.home").alias("home"))


def unit_distribution_by_group(students: DataFrame) -> DataFrame:
    """Students per (population, pascd, units) for populations all, home and outside."""
    pop = F.explode(
        F.array(F.lit("all"), F.when(F.col("home"), F.lit("home")).otherwise(F.lit("outside")))
    ).alias("population")
    return students.select(pop, "pascd", "units").groupBy("population", "pascd", "units").agg(
        F.count(F.lit(1)).alias("students")
    )


def unit_distribution_by_level(transcript: DataFrame, course_levels: DataFrame) -> DataFrame:
    """Students per (level, pascd, units): each student's units at one course level, over all courses.

    ``course_levels(course, level)`` is matched exactly; rows of other courses have a null level, which is
    a level of its own. Null units add nothing. ``pascd`` is that of the student's first row at the level.
    """
    per = transcript.join(course_levels, "course", "left").groupBy("id", "level").agg(
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"), F.min(F.struct("row_no", "pascd"))["pascd"].alias("pascd")
    )
    return per.groupBy("level", "pascd", "units").agg(F.count(F.lit(1)).alias("students"))


def unit_crosstab_percent(students: DataFrame) -> DataFrame:
    """Students by pascd and home flag on the dense grid of observed values, with column percentages."""
    s = students.where(F.col("pascd").isNotNull())
    wide = s.groupBy("pascd").agg(
        F.count(F.when(F.col("home"), 1)).alias("t"), F.count(F.when(~F.col("home"), 1)).alias("f")
    )
    long = wide.select(
        "pascd",
        F.explode(F.array(
            F.struct(F.lit(True).alias("home"), F.col("t").alias("n")),
            F.struct(F.lit(False).alias("home"), F.col("f").alias("n")),
        )).alias("c"),
    ).select("pascd", "c.home", "c.n")
    long = long.withColumn("_seen", F.sum("n").over(Window.partitionBy("home")) > 0).where("_seen")
    return column_percent(long, "pascd", "home").select("pascd", "home", "n", "pct")


def unit_box_hinges(students: DataFrame) -> DataFrame:
    """Tukey box statistics of per-student units per pascd group."""
    return box_hinges(students, ["pascd"], "units")


def unit_box_quantiles(students: DataFrame) -> DataFrame:
    """Box statistics with interpolated quartiles and the mean of per-student units per pascd group."""
    return box_quantiles(students, ["pascd"], "units")


def _students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_course_units(load_transcript(spark, tables_dir))


def run_unit_distribution_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_distribution_by_group(_students(spark, tables_dir))


def run_unit_distribution_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    levels = checked_broadcast(read_table(spark, tables_dir, "course_levels"))
    return unit_distribution_by_level(load_transcript(spark, tables_dir), levels)


def run_unit_crosstab_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_crosstab_percent(_students(spark, tables_dir))


def run_unit_box_hinges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_box_hinges(_students(spark, tables_dir))


def run_unit_box_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_box_quantiles(_students(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STUDENTS = """s AS (
  SELECT id, sum(units) AS units,
    arg_min(nullif(trim(pascd), ''), row_no) AS pascd,
    arg_min(coalesce(trim(majcd) IN ('2', '277'), false), row_no) AS home
  FROM transcript
  WHERE nullif(concat_ws('', nullif(trim(deptname), ''), nullif(trim(coursenumber), '')), '') = 'ENGRMAE189'
  GROUP BY id)"""
_STUDENTS_NULLSAFE = _STUDENTS.replace("arg_min(", "arg_min_null(")

UNIT_DISTRIBUTION_BY_GROUP_SQL = f"""
WITH {_STUDENTS_NULLSAFE}
SELECT 'all' AS population, pascd, units, count(*) AS students FROM s GROUP BY 2, 3
UNION ALL
SELECT CASE WHEN home THEN 'home' ELSE 'outside' END, pascd, units, count(*) FROM s GROUP BY 1, 2, 3
"""

UNIT_CROSSTAB_PERCENT_SQL = f"""
WITH {_STUDENTS_NULLSAFE},
p AS (SELECT DISTINCT pascd FROM s WHERE pascd IS NOT NULL),
h AS (SELECT DISTINCT home FROM s WHERE pascd IS NOT NULL),
c AS (SELECT p.pascd, h.home, count(s.id) AS n FROM p CROSS JOIN h
      LEFT JOIN s ON s.pascd = p.pascd AND s.home = h.home GROUP BY 1, 2)
SELECT pascd, home, n, round_even(100.0 * n / sum(n) OVER (PARTITION BY home), 2) AS pct FROM c
"""

UNIT_BOX_QUANTILES_SQL = f"""
WITH {_STUDENTS_NULLSAFE},
q AS (SELECT pascd, count(units) AS n, quantile_cont(units, 0.25) AS q1, quantile_cont(units, 0.5) AS median,
        quantile_cont(units, 0.75) AS q3, avg(units) AS mean FROM s WHERE units IS NOT NULL GROUP BY 1)
SELECT q.pascd, q.n, q1, median, q3,
  min(units) FILTER (WHERE units >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(units) FILTER (WHERE units <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE units < q1 - 1.5 * (q3 - q1) OR units > q3 + 1.5 * (q3 - q1)) AS outliers, mean
FROM q JOIN s ON s.pascd IS NOT DISTINCT FROM q.pascd AND s.units IS NOT NULL
GROUP BY q.pascd, q.n, q1, median, q3, mean
"""

UNIT_BOX_HINGES_SQL = f"""
WITH {_STUDENTS_NULLSAFE},
r AS (SELECT pascd, units, row_number() OVER (PARTITION BY pascd ORDER BY units) AS k,
        count(*) OVER (PARTITION BY pascd) AS n FROM s WHERE units IS NOT NULL),
d AS (SELECT DISTINCT pascd, n, floor((n + 3) / 2) / 2 AS d FROM r),
h AS (
  SELECT d.pascd, d.n,
    (max(units) FILTER (WHERE k = floor(d.d)) + max(units) FILTER (WHERE k = ceil(d.d))) / 2 AS lower_hinge,
    (max(units) FILTER (WHERE k = floor((d.n + 1) / 2)) + max(units) FILTER (WHERE k = ceil((d.n + 1) / 2))) / 2 AS median,
    (max(units) FILTER (WHERE k = d.n + 1 - floor(d.d)) + max(units) FILTER (WHERE k = d.n + 1 - ceil(d.d))) / 2 AS upper_hinge
  FROM d JOIN r ON r.pascd IS NOT DISTINCT FROM d.pascd GROUP BY d.pascd, d.n
)
SELECT h.pascd, h.n, lower_hinge, median, upper_hinge,
  min(units) FILTER (WHERE units >= lower_hinge - 1.5 * (upper_hinge - lower_hinge)) AS lower_whisker,
  max(units) FILTER (WHERE units <= upper_hinge + 1.5 * (upper_hinge - lower_hinge)) AS upper_whisker,
  count(*) FILTER (WHERE units < lower_hinge - 1.5 * (upper_hinge - lower_hinge)
                      OR units > upper_hinge + 1.5 * (upper_hinge - lower_hinge)) AS outliers
FROM h JOIN r ON r.pascd IS NOT DISTINCT FROM h.pascd
GROUP BY h.pascd, h.n, lower_hinge, median, upper_hinge
"""

UNIT_DISTRIBUTION_BY_LEVEL_SQL = """
WITH t AS (
  SELECT t.*, l.level, nullif(trim(t.pascd), '') AS p
  FROM transcript t LEFT JOIN course_levels l ON l.course = trim(t.deptname) || trim(t.coursenumber)
), s AS (
  SELECT id, level, coalesce(sum(units), 0) AS units, arg_min_null(p, row_no) AS pascd FROM t GROUP BY id, level
)
SELECT level, pascd, units, count(*) AS students FROM s GROUP BY ALL
"""
