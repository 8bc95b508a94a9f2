"""The enrollment fact table: cleaning, enrichment and row-level lookups.

The transcript has one row per enrollment with student attributes repeated on every row.
All analyses start from :func:`clean_transcript`, which trims every string and turns
blanks into nulls, and add the course key ``deptname || coursenumber``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitwise.functions import (
    academic_year_label,
    academic_year_start,
    clean_string,
    course_key,
    grade_points,
    quarter_name,
    session_of,
    term_label,
)
from unitwise.rules import DEFAULT_CALENDAR, HOME_MAJOR_CODES, SESSIONS, SUMMER_SESSIONS, TermCalendar
from unitwise.session import child_dir, input_run_dir
from unitwise.sources.tables import publish_table, read_table, table_path


def clean_transcript(raw: DataFrame, *added: Column) -> DataFrame:
    """Trim every string column; a blank string becomes null. Other columns pass unchanged.

    ``added`` columns are computed from the columns as read.
    """
    return raw.select(
        *[
            clean_string(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in raw.schema.fields
        ],
        *added,
    )


def with_course(df: DataFrame) -> DataFrame:
    """Add the course key ``deptname || coursenumber``."""
    return df.withColumn("course", course_key("deptname", "coursenumber"))


def load_transcript(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned transcript with the ``course`` key."""
    return clean_transcript(read_table(spark, tables_dir, "transcript"), course_key().alias("course"))


def first_row_key(degterm: str | Column = "degterm", row_no: str | Column = "row_no") -> Column:
    """Orderable key of the 'first row': degterm ascending with nulls last, then row number."""
    d = F.col(degterm) if isinstance(degterm, str) else degterm
    r = F.col(row_no) if isinstance(row_no, str) else row_no
    return F.struct(d.isNull().alias("_dnull"), d.alias("_d"), r.alias("_r"))


# ---------------------------------------------------------------- row-level lookups


def course_keys(transcript: DataFrame) -> DataFrame:
    """Course key of every row."""
    return transcript.select("row_no", course_key("deptname", "coursenumber").alias("course"))


def grade_point_rows(transcript: DataFrame) -> DataFrame:
    """Grade points of every row (trimmed, case-sensitive grade; unknown gives null)."""
    return transcript.select("row_no", clean_string("grade").alias("grade"), grade_points("grade").alias("numgrade"))


def major_flags(transcript: DataFrame, home_codes: tuple[str, ...] = HOME_MAJOR_CODES) -> DataFrame:
    """1 when the trimmed major code is a home code, else 0 (null and blank included)."""
    home = F.coalesce(clean_string("majcd").isin(*home_codes), F.lit(False))
    return transcript.select("row_no", home.cast("int").alias("home"))


def summer_enrollments(transcript: DataFrame) -> DataFrame:
    """Rows taken in a summer session, with the session's short name."""
    short = F.create_map(*[x for s in SUMMER_SESSIONS for x in (F.lit(s), F.lit(SESSIONS[s][1]))])
    return transcript.where(session_of("term").isin(*SUMMER_SESSIONS)).select(
        "row_no", "id", "term", F.element_at(short, session_of("term")).alias("session")
    )


def late_pulled_rows(transcript: DataFrame, min_days_after_term: int = 180) -> DataFrame:
    """Rows pulled long after their term ended.

    A term's end is approximated from its session: winter ends in March, spring in June,
    summer sessions by September, fall in December. A row is late when it was pulled more
    than ``min_days_after_term`` days after that end.
    """
    year = F.floor(F.col("term") / 100).cast("int")
    end_month = (
        F.when(session_of("term") == 3, 3)
        .when(session_of("term") == 14, 6)
        .when(session_of("term").isin(*SUMMER_SESSIONS), 9)
        .when(session_of("term") == 92, 12)
    )
    term_end = F.last_day(F.make_date(year, end_month, F.lit(1)))
    days = F.datediff(F.to_date("pulled_at"), term_end)
    return transcript.where(days > min_days_after_term).select(
        "row_no", "id", "term", term_end.alias("term_end"), "pulled_at", days.alias("days_after_term")
    )


# ---------------------------------------------------------------- term dimensions


def academic_calendar(transcript: DataFrame, calendar: TermCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Academic year of every distinct enrollment or degree term in the transcript."""
    terms = transcript.select(F.explode(F.array("term", "degterm")).alias("term")).where(
        F.col("term").isNotNull()
    ).distinct()
    return terms.select(
        "term",
        academic_year_label("term", calendar).alias("ay"),
        academic_year_start("term", calendar).alias("ay_start"),
    )


def term_parts(transcript: DataFrame) -> DataFrame:
    """Year, quarter name, short label and summer flag of every distinct term code used."""
    terms = transcript.select(
        F.explode(F.array("term", "firstregtermcd", "degterm")).alias("term")
    ).where(F.col("term").isNotNull()).distinct()
    return terms.select(
        "term",
        F.floor(F.col("term") / 100).cast("int").alias("year"),
        quarter_name("term").alias("quarter"),
        term_label("term").alias("label"),
        session_of("term").isin(*SUMMER_SESSIONS).alias("is_summer"),
    )


# ---------------------------------------------------------------- run jobs


def run_course_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_keys(read_table(spark, tables_dir, "transcript"))


def run_grade_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grade_point_rows(read_table(spark, tables_dir, "transcript"))


def run_major_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return major_flags(read_table(spark, tables_dir, "transcript"))


def run_summer_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summer_enrollments(read_table(spark, tables_dir, "transcript"))


def run_late_pulled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_pulled_rows(read_table(spark, tables_dir, "transcript"))


def run_academic_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return academic_calendar(read_table(spark, tables_dir, "transcript"))


def run_term_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return term_parts(read_table(spark, tables_dir, "transcript"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

COURSE_KEY_SQL = """
SELECT row_no, nullif(concat_ws('', nullif(trim(deptname), ''), nullif(trim(coursenumber), '')), '') AS course
FROM transcript
"""

GRADE_POINTS_SQL = """
SELECT row_no, nullif(trim(grade), '') AS grade,
  CASE trim(grade)
    WHEN 'A+' THEN 4.0 WHEN 'A' THEN 4.0 WHEN 'A-' THEN 3.666667 WHEN 'B+' THEN 3.333333
    WHEN 'B' THEN 3.0 WHEN 'B-' THEN 2.66667 WHEN 'C+' THEN 2.333333 WHEN 'C' THEN 2.0
    WHEN 'C-' THEN 1.666667 WHEN 'D+' THEN 1.333333 WHEN 'D' THEN 1.0 WHEN 'D-' THEN 0.666667
    WHEN 'F' THEN 0.0 WHEN 'P' THEN 0.0 WHEN 'W' THEN 0.0 WHEN 'UR' THEN 0.0 WHEN 'I' THEN 0.0
    WHEN 'IP' THEN 0.0 WHEN 'NP' THEN 0.0 WHEN 'NR' THEN 0.0 END AS numgrade
FROM transcript
"""

MAJOR_FLAGS_SQL = """
SELECT row_no, CASE WHEN trim(majcd) IN ('2', '277') THEN 1 ELSE 0 END AS home FROM transcript
"""

SUMMER_ENROLLMENTS_SQL = """
SELECT row_no, id, term,
  CASE term % 100 WHEN 25 THEN 'Su1' WHEN 39 THEN 'Su10' WHEN 51 THEN 'Su2' WHEN 76 THEN 'SuQ' END AS session
FROM transcript WHERE term % 100 IN (25, 39, 51, 76)
"""

ACADEMIC_CALENDAR_SQL = """
WITH t AS (
  SELECT DISTINCT term FROM (SELECT term FROM transcript UNION ALL SELECT degterm FROM transcript)
  WHERE term IS NOT NULL
), y AS (
  SELECT term, CASE WHEN term % 100 = 92 THEN term // 100
                    WHEN term % 100 IN (3, 14, 25, 39, 51, 76) THEN term // 100 - 1 END AS y
  FROM t
)
SELECT term,
  CASE WHEN y BETWEEN 1965 AND 2050 THEN 'AY' || lpad(CAST(y % 100 AS VARCHAR), 2, '0') || '-'
       || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') END AS ay,
  CAST(CASE WHEN y BETWEEN 1965 AND 2050 THEN y END AS INTEGER) AS ay_start
FROM y
"""

TERM_PARTS_SQL = """
WITH t AS (
  SELECT DISTINCT term FROM (
    SELECT term FROM transcript UNION ALL SELECT firstregtermcd FROM transcript
    UNION ALL SELECT degterm FROM transcript)
  WHERE term IS NOT NULL
), s AS (
  SELECT term, CAST(term // 100 AS INTEGER) AS year,
    CASE term % 100 WHEN 3 THEN 'Winter' WHEN 14 THEN 'Spring' WHEN 25 THEN 'Summer Session 1'
      WHEN 39 THEN '10-Week Summer' WHEN 51 THEN 'Summer Session 2' WHEN 76 THEN 'Summer Quarter'
      WHEN 92 THEN 'Fall' END AS quarter,
    CASE term % 100 WHEN 3 THEN 'W' WHEN 14 THEN 'Sp' WHEN 25 THEN 'Su1' WHEN 39 THEN 'Su10'
      WHEN 51 THEN 'Su2' WHEN 76 THEN 'SuQ' WHEN 92 THEN 'F' END AS suffix
  FROM t
)
SELECT term, year, quarter, CAST(year AS VARCHAR) || suffix AS label,
  term % 100 IN (25, 39, 51, 76) AS is_summer
FROM s
"""


# ---------------------------------------------------------------- student and row reports


def student_first_row(transcript: DataFrame) -> DataFrame:
    """One attribute row per student: the first by degterm (nulls last), then row_no."""
    from unitwise.operators.ordering import first_per_key

    return first_per_key(
        transcript, ["id"], first_row_key(), ["row_no", "degterm", "degmajor", "majcd", "pascd"]
    )


# Columns that define a copy of an extract row: all but the line number and the pull time.
COPY_KEY_EXCLUDED = ("row_no", "pulled_at")


def duplicate_enrollments(raw: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row in every column but the line number and pull time.

    Values are compared exactly as extracted (no trimming), nulls equal to nulls. A row is known by two
    independent 64-bit hashes of all its values and of which are null, so that only three numbers of each row
    are shuffled; two different rows that agree in both are not to be expected in any extract.
    """
    from unitwise.operators.ordering import repeated_rows

    keys = [c for c in raw.columns if c not in COPY_KEY_EXCLUDED]
    values = [x for c in keys for x in (F.col(c), F.col(c).isNull())]
    hashed = raw.select("row_no", F.xxhash64(*values).alias("_key"), F.xxhash64(*reversed(values)).alias("_check"))
    several = hashed.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_key")
    rep = repeated_rows(hashed.join(several, "_key", "left_semi"), ["_key", "_check"], "row_no")
    return rep.select("row_no", F.col("first_order").alias("first_row_no"), "occurrence")


def course_repeats(transcript: DataFrame) -> DataFrame:
    """Enrollments and distinct terms per student and course."""
    from unitwise.operators.ordering import deal_by_key

    return deal_by_key(transcript.select("id", "course", "term"), ["id", "course"]).groupBy("id", "course").agg(
        F.count(F.lit(1)).alias("times"), F.count_distinct("term").alias("terms")
    )


def grade_frequencies(transcript: DataFrame, all_label: str = "ALL") -> DataFrame:
    """Rows per (course, grade), plus each grade's total over all courses under ``all_label``."""
    g = transcript.groupingSets([["course", "grade"], ["grade"]], "course", "grade").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("course").alias("_all")
    )
    return g.select(
        F.when(F.col("_all") == 1, F.lit(all_label)).otherwise(F.col("course")).alias("course"), "grade", "n"
    )


def distinct_students_per_course(transcript: DataFrame) -> DataFrame:
    """Exact distinct students and enrollments per course and academic year."""
    from unitwise.operators.ordering import deal_by_key

    taken = transcript.select("course", academic_year_label("term").alias("c_ay"), "id")
    return deal_by_key(taken, ["course", "c_ay", "id"]).groupBy("course", "c_ay").agg(
        F.count_distinct("id").alias("students"), F.count(F.lit(1)).alias("enrollments")
    )


VALID_SESSIONS = (3, 14, 25, 39, 51, 76, 92)
REQUIRED_COLUMNS = ("row_no", "id", "term", "coursecode")


def ingest_checks(raw: DataFrame) -> DataFrame:
    """Cleaned rows with ``reject_reason``: the first failed check, or null for a valid row."""
    reason = F.lit(None).cast("string")
    checks = [(F.col(c).isNull(), f"missing_{c}") for c in REQUIRED_COLUMNS]
    checks.append((~session_of("term").isin(*VALID_SESSIONS), "bad_term_session"))
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return clean_transcript(raw).withColumn("reject_reason", reason)


def ingest_transcript(raw: DataFrame, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Write the cleaned enrollment table and the quarantine; return both, read back.

    Rerunning with the same ``out_dir`` after a stop reuses what was committed and writes
    the rest, so the tables never hold a row twice.
    """
    checked = ingest_checks(raw)
    clean = publish_table(checked.where("reject_reason IS NULL").drop("reject_reason"), child_dir(out_dir, "enrollments"))
    quarantine = publish_table(checked.where("reject_reason IS NOT NULL"), child_dir(out_dir, "quarantine"))
    return clean, quarantine


def run_transcript_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the transcript; started again after a stop, it goes on with what is written already.

    The target follows from the input, so a changed extract gets a table of its own.
    """
    out = input_run_dir(spark, "transcript_ingest", table_path(tables_dir, "transcript"))
    clean, _ = ingest_transcript(read_table(spark, tables_dir, "transcript"), out)
    return clean


def run_student_first_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_first_row(load_transcript(spark, tables_dir))


def run_duplicate_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_enrollments(read_table(spark, tables_dir, "transcript"))


def run_course_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_repeats(load_transcript(spark, tables_dir))


def run_grade_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grade_frequencies(load_transcript(spark, tables_dir))


def run_distinct_students_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_students_per_course(load_transcript(spark, tables_dir))


_COURSE = "nullif(concat_ws('', nullif(trim(deptname), ''), nullif(trim(coursenumber), '')), '')"
_AY = """CASE WHEN (CASE WHEN term % 100 = 92 THEN term // 100
  WHEN term % 100 IN (3, 14, 25, 39, 51, 76) THEN term // 100 - 1 END) BETWEEN 1965 AND 2050
  THEN 'AY' || lpad(CAST((CASE WHEN term % 100 = 92 THEN term // 100 ELSE term // 100 - 1 END) % 100 AS VARCHAR), 2, '0')
  || '-' || lpad(CAST((CASE WHEN term % 100 = 92 THEN term // 100 + 1 ELSE term // 100 END) % 100 AS VARCHAR), 2, '0') END"""

STUDENT_FIRST_ROW_SQL = """
WITH r AS (
  SELECT id, row_no, degterm, nullif(trim(degmajor), '') AS degmajor, nullif(trim(majcd), '') AS majcd,
    nullif(trim(pascd), '') AS pascd,
    row_number() OVER (PARTITION BY id ORDER BY degterm NULLS LAST, row_no) AS k
  FROM transcript
)
SELECT id, row_no, degterm, degmajor, majcd, pascd FROM r WHERE k = 1
"""

DUPLICATE_ENROLLMENTS_SQL = """
WITH r AS (
  SELECT row_no,
    min(row_no) OVER g AS first_row_no,
    CAST(row_number() OVER (g ORDER BY row_no) AS INTEGER) AS occurrence
  FROM transcript
  WINDOW g AS (PARTITION BY id, majcd, majcd2, majcd3, firstregtermcd, sex, pascd, ethnic_intl,
    firstgeneration, lowincome, term, coursecode, deptname, coursenumber, units, grade, degterm,
    degmajor, degreepostedsw)
)
SELECT * FROM r WHERE occurrence > 1
"""

COURSE_REPEATS_SQL = f"""
SELECT id, {_COURSE} AS course, count(*) AS times, count(DISTINCT term) AS terms FROM transcript GROUP BY 1, 2
"""

GRADE_FREQUENCIES_SQL = f"""
WITH r AS (SELECT {_COURSE} AS course, nullif(trim(grade), '') AS grade FROM transcript)
SELECT course, grade, count(*) AS n FROM r GROUP BY 1, 2
UNION ALL
SELECT 'ALL', grade, count(*) FROM r GROUP BY 2
"""

DISTINCT_STUDENTS_PER_COURSE_SQL = f"""
SELECT {_COURSE} AS course, {_AY} AS c_ay, count(DISTINCT id) AS students, count(*) AS enrollments
FROM transcript GROUP BY 1, 2
"""

TRANSCRIPT_INGEST_SQL = """
SELECT row_no, id, nullif(trim(majcd), '') AS majcd, nullif(trim(majcd2), '') AS majcd2,
  nullif(trim(majcd3), '') AS majcd3, firstregtermcd, nullif(trim(sex), '') AS sex,
  nullif(trim(pascd), '') AS pascd, nullif(trim(ethnic_intl), '') AS ethnic_intl, firstgeneration,
  lowincome, term, coursecode, nullif(trim(deptname), '') AS deptname,
  nullif(trim(coursenumber), '') AS coursenumber, units, nullif(trim(grade), '') AS grade, degterm,
  nullif(trim(degmajor), '') AS degmajor, degreepostedsw, pulled_at
FROM transcript
WHERE row_no IS NOT NULL AND id IS NOT NULL AND term IS NOT NULL AND coursecode IS NOT NULL
  AND term % 100 IN (3, 14, 25, 39, 51, 76, 92)
"""
