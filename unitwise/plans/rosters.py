"""Roster reconciliation: project directories, rosters with projects, gradebook matching and exceptions.

Rosters, gradebook exports and the project sheet are joined on normalised keys (trimmed,
upper-cased logins; trimmed class codes). Every step is a join or an aggregate, so the
work spreads over the cluster however many course offerings are processed at once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitwise.functions import clean_string, flip_name, normalize_key, trim_ws
from unitwise.session import child_dir, new_run_dir
from unitwise.sources.csv import read_csv_export, read_csv_headerless
from unitwise.sources.tables import publish_table, read_table

# Roster sheets and the class each one lists.
ROSTER_CLASSES: dict[str, str] = {"W21Current189": "MAE189", "W21Current93": "MAE93"}
# Project-sheet code column of each class, and the directory's class label.
DIRECTORY_CODES: dict[str, str] = {"189": "upper_code", "93": "lower_code"}
# Roster class label to directory class label.
ROSTER_TO_DIRECTORY: dict[str, str] = {"MAE189": "189", "MAE93": "93"}
# Gradebook export holding the upper-division class; every other export is the lower-division one.
UPPER_EXPORT = "MAE189_and_MAE195"
# Roster classes whose incomplete rows are dropped before projects are attached.
COMPLETE_ROWS_ONLY: tuple[str, ...] = ("MAE93",)
ROSTER_KEY_COLUMNS: tuple[str, ...] = ("name", "email", "course_code", "login")

DISC_PATTERN = r"A[0-9]+"
PAREN_PATTERN = r"\(([^)]*)\)"
MISSING_WORK_LIST = "missing_work"
PROJECT_CODES_LIST = "project_codes"
DEFAULT_MAIL_DOMAIN = "@SCHOOL.EXAMPLE"
# A pasted project line once each white-space character is '_': name, five blanks, the label, the code.
PROJECT_LINE_PATTERN = r"^(.*?)_____Course_Code_([A-Za-z0-9]+)"


def _map_expr(mapping: Mapping[str, str], key: Column) -> Column:
    out = None
    for k, v in mapping.items():
        out = F.when(key == F.lit(k), F.lit(v)) if out is None else out.when(key == F.lit(k), F.lit(v))
    return out


def extract_or_null(c: Column, pattern: str, group: int = 0) -> Column:
    """First match of ``pattern`` (or one of its groups); null when the text does not match at all."""
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


# ---------------------------------------------------------------- directory and rosters

def class_codes(project_info: DataFrame, codes: Mapping[str, str] = DIRECTORY_CODES) -> DataFrame:
    """One row per project and class whose code and project are present; codes trimmed, advisors may be null."""
    per_class = F.array(*[
        F.struct(F.lit(cls).alias("class"), clean_string(col).alias("code")) for cls, col in codes.items()
    ])
    return (
        project_info.select(F.explode(per_class).alias("c"), "project", "advisors")
        .select("c.class", "c.code", "project", "advisors")
        .where(F.col("code").isNotNull() & F.col("project").isNotNull())
    )


def project_directory(project_info: DataFrame, codes: Mapping[str, str] = DIRECTORY_CODES) -> DataFrame:
    """One row per project and class whose code, project and advisors are all present; codes trimmed."""
    return class_codes(project_info, codes).where(F.col("advisors").isNotNull())


def tag_roster_class(roster: DataFrame, classes: Mapping[str, str] = ROSTER_CLASSES) -> DataFrame:
    """Add the class a roster sheet lists (null for an unknown sheet)."""
    return roster.withColumn("class", _map_expr(classes, F.col("sheet")))


def roster_with_projects(
    roster: DataFrame,
    project_info: DataFrame,
    classes: Mapping[str, str] = ROSTER_CLASSES,
    complete_only: tuple[str, ...] = COMPLETE_ROWS_ONLY,
) -> DataFrame:
    """Roster rows tagged with their class, each joined to every directory entry of its class and code.

    Lower-division rows missing any of name, email, course code or login are dropped first;
    repeated roster rows stay repeated and an unmatched row keeps a null project.
    """
    tagged = tag_roster_class(roster, classes)
    incomplete = F.lit(False)
    for c in ROSTER_KEY_COLUMNS:
        incomplete = incomplete | F.col(c).isNull()
    kept = tagged.where(~(F.col("class").isin(*complete_only) & incomplete))
    keyed = kept.withColumn("_dir_class", _map_expr(ROSTER_TO_DIRECTORY, F.col("class"))).withColumn(
        "_code", clean_string("course_code")
    )
    directory = project_directory(project_info).select(
        F.col("class").alias("_dir_class"), F.col("code").alias("_code"), "project", "advisors"
    )
    return keyed.join(directory, ["_dir_class", "_code"], "left").select(
        "class", "name", "email", "course_code", "login", "project", "advisors"
    )


def gradebook_rows(gradebook: DataFrame, upper_export: str = UPPER_EXPORT) -> DataFrame:
    """Gradebook rows with directory class, normalised student and login, discussion and section code."""
    section = F.col("section")
    return gradebook.select(
        F.when(F.col("export") == upper_export, F.lit("189")).otherwise(F.lit("93")).alias("class"),
        normalize_key("student").alias("student"),
        normalize_key("login").alias("login"),
        extract_or_null(section, DISC_PATTERN).alias("disc"),
        extract_or_null(section, PAREN_PATTERN, 1).alias("section_code"),
    )


def _match_gradebook(grades: DataFrame, roster_projects: DataFrame) -> DataFrame:
    right = roster_projects.select(
        _map_expr(ROSTER_TO_DIRECTORY, F.col("class")).alias("class"),
        normalize_key("login").alias("login"),
        "project",
        "advisors",
    )
    return grades.join(right, ["class", "login"], "left").select(
        "class", "student", "login", "disc", "section_code", "project", "advisors"
    )


def gradebook_roster(gradebook: DataFrame, roster: DataFrame, project_info: DataFrame) -> DataFrame:
    """Gradebook students matched by login to roster rows with projects, ordered by project descending."""
    matched = _match_gradebook(gradebook_rows(gradebook), roster_with_projects(roster, project_info))
    return matched.orderBy(F.col("project").desc_nulls_last(), "class", "student", "login")


def first_project_per_code(project_info: DataFrame) -> DataFrame:
    """One entry per class and code: the first project in name order, with or without advisors."""
    return (
        class_codes(project_info)
        .groupBy("class", "code")
        .agg(F.min(F.struct("project", "advisors")).alias("p"))
        .select("class", "code", "p.project", "p.advisors")
    )


def roster_reconciliation_rows(gradebook: DataFrame, roster: DataFrame, project_info: DataFrame) -> DataFrame:
    """Each gradebook row with the project of every roster row of its class and login (null when none)."""
    directory = first_project_per_code(project_info).select(
        F.col("class").alias("_dir_class"), F.col("code").alias("_code"), "project", "advisors"
    )
    rostered = (
        tag_roster_class(roster)
        .withColumn("_dir_class", _map_expr(ROSTER_TO_DIRECTORY, F.col("class")))
        .withColumn("_code", clean_string("course_code"))
        .join(directory, ["_dir_class", "_code"], "left")
    )
    return _match_gradebook(gradebook_rows(gradebook), rostered)


def roster_reconciliation(
    gradebook: DataFrame, roster: DataFrame, project_info: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Final roster per class and the gradebook rows left without a project.

    With ``out_dir`` the final rosters are written as CSV with a header, one folder per class,
    and the unmatched rows beside them; the written final roster is returned.
    """
    rows = roster_reconciliation_rows(gradebook, roster, project_info)
    final = publish_table(
        rows, child_dir(out_dir, "final_roster"), partition_by=["class"], fmt="csv", header="true", nullValue="NA"
    )
    publish_table(
        final.where(F.col("project").isNull()), child_dir(out_dir, "without_project"), fmt="csv",
        header="true", nullValue="NA",
    )
    return final.select("class", "student", "login", "disc", "section_code", "project", "advisors")


def roster_exceptions(gradebook: DataFrame, roster: DataFrame, project_info: DataFrame) -> DataFrame:
    """Names on more than one roster row of a class, and gradebook rows that found no project."""
    dupes = (
        tag_roster_class(roster)
        .withColumn("name", trim_ws("name"))
        .groupBy("class", "name")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
        .select(F.lit("duplicate_name").alias("kind"), "class", "name", "count")
    )
    unmatched = _match_gradebook(gradebook_rows(gradebook), roster_with_projects(roster, project_info)).where(F.col("project").isNull()).select(
        F.lit("no_project").alias("kind"), _map_expr({v: k for k, v in ROSTER_TO_DIRECTORY.items()}, F.col("class")).alias("class"), F.col("student").alias("name"), F.lit(1).cast("long").alias("count")
    )
    return dupes.unionByName(unmatched)


def project_enrollment_counts(roster: DataFrame, project_info: DataFrame) -> DataFrame:
    """Rows and distinct logins per class and project (no project is its own group), in report order."""
    return (
        roster_with_projects(roster, project_info)
        .groupBy("class", "project")
        .agg(F.count(F.lit(1)).alias("students"), F.count_distinct(F.upper("login")).alias("logins"))
        .orderBy("class", F.col("students").desc(), F.col("project").asc_nulls_first())
    )


def advisor_names(advisors: str = "advisors") -> Column:
    """Distinct names of a text such as 'Lee, Ann; Cho, Bo'; blank ones don't count."""
    return F.array_distinct(F.filter(F.transform(F.split(advisors, ";"), trim_ws), lambda name: name != ""))


def advisor_load(roster: DataFrame, project_info: DataFrame) -> DataFrame:
    """Projects and students of each advisor per class, shared projects divided among their advisors.

    A place is a distinct login, project and advisors text of a class. It counts once for each of its
    advisors in ``students``, and in equal parts in ``load``. An advisor without places has zeros.
    """
    directory = project_directory(project_info).select("class", "project", F.explode(advisor_names()).alias("advisor"))
    directory = directory.withColumn("class", _map_expr({v: k for k, v in ROSTER_TO_DIRECTORY.items()}, F.col("class")))
    projects = directory.groupBy("class", "advisor").agg(F.count_distinct("project").alias("projects"))
    places = roster_with_projects(roster, project_info).where("project IS NOT NULL").select("class", normalize_key("login").alias("login"), "project", "advisors").distinct()
    named = places.select("class", "login", (1 / F.size(advisor_names())).alias("part"), F.explode(advisor_names()).alias("advisor"))
    load = named.groupBy("class", "advisor").agg(F.count_distinct("login").alias("students"), F.sum("part").alias("load"))
    return projects.join(load, ["class", "advisor"], "left").fillna(0, ["students", "load"])


# ---------------------------------------------------------------- pasted lists and names

def missing_work_names(pasted_lines: DataFrame, list_name: str = MISSING_WORK_LIST) -> DataFrame:
    """Names of a pasted missing-work list: the text before white space followed by 'Remove', upper-cased."""
    line = F.col("line")
    name = F.regexp_replace(line, r"(?s)\sRemove.*$", "")
    return pasted_lines.where(F.col("list") == list_name).select(
        "line_no", F.upper(trim_ws(name)).alias("name")
    )


def missing_work_contacts(
    pasted_lines: DataFrame,
    gradebook: DataFrame,
    roster: DataFrame,
    project_info: DataFrame,
    mail_domain: str = DEFAULT_MAIL_DOMAIN,
) -> DataFrame:
    """Each listed student with login, project, advisors and a mail address (null without a login)."""
    names = missing_work_names(pasted_lines)
    matched = _match_gradebook(gradebook_rows(gradebook), roster_with_projects(roster, project_info)).select(
        F.col("student").alias("name"), "login", "project", "advisors"
    )
    return names.join(matched, "name", "left").select(
        "line_no", "name", "login", "project", "advisors",
        F.when(F.col("login").isNotNull(), F.concat("login", F.lit(mail_domain))).alias("address"),
    )


def reconcile_name_lists(roster: DataFrame, gradebook: DataFrame) -> DataFrame:
    """Every name of two lists with its count on each side; a singleton occurs once overall."""
    a = roster.select(F.upper(trim_ws("name")).alias("name"), F.lit(1).alias("a"), F.lit(0).alias("b"))
    b = gradebook.select(F.upper(trim_ws("student")).alias("name"), F.lit(0).alias("a"), F.lit(1).alias("b"))
    return (
        a.unionByName(b)
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.sum("a").cast("long").alias("n_a"), F.sum("b").cast("long").alias("n_b"))
        .withColumn("singleton", (F.col("n_a") + F.col("n_b")) == 1)
    )


def project_code_lines(pasted_lines: DataFrame, list_name: str = PROJECT_CODES_LIST) -> DataFrame:
    """Project name and course code of pasted project lines; lines that do not follow the layout are dropped."""
    underscored = F.regexp_replace("line", r"\p{IsWhite_Space}", "_")
    rows = pasted_lines.where(F.col("list") == list_name).select("line_no", underscored.alias("_u"))
    return rows.where(F.col("_u").rlike(PROJECT_LINE_PATTERN)).select(
        "line_no",
        F.translate(F.regexp_extract("_u", PROJECT_LINE_PATTERN, 1), "_", " ").alias("project"),
        F.regexp_extract("_u", PROJECT_LINE_PATTERN, 2).alias("code"),
    )


def flip_names(roster: DataFrame) -> DataFrame:
    """Every roster name beside its 'First Last' form."""
    return roster.select("name", flip_name("name").alias("flipped"))


def section_parts(gradebook: DataFrame) -> DataFrame:
    """Discussion section and parenthesised class code of every gradebook section text."""
    section = F.col("section")
    return gradebook.select(
        "section",
        extract_or_null(section, DISC_PATTERN).alias("disc"),
        extract_or_null(section, PAREN_PATTERN, 1).alias("code"),
    )


# ---------------------------------------------------------------- files from the course site

# Header names of a course site's grade export.
GRADE_EXPORT_COLUMNS = {"student": "Student", "login": "SIS Login ID", "section": "Section"}


def gradebook_exports(spark: SparkSession, path: str) -> DataFrame:
    """Gradebook rows from a folder of grade exports, one ``export=<name>`` folder for each."""
    return read_csv_export(spark, path, GRADE_EXPORT_COLUMNS, folders=["export"])


def pasted_lists(spark: SparkSession, path: str) -> DataFrame:
    """Numbered lines from a folder of pasted lists, one ``list=<name>`` folder for each."""
    rows = read_csv_headerless(spark, path, ["line_no", "line"], folders=["list"])
    return rows.withColumn("line_no", F.col("line_no").try_cast("int"))


# ---------------------------------------------------------------- runners

def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def run_project_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_directory(read_table(spark, tables_dir, "project_info"))


def run_roster_with_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_with_projects(*_read(spark, tables_dir, "roster", "project_info"))


def run_advisor_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return advisor_load(*_read(spark, tables_dir, "roster", "project_info"))


def run_gradebook_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gradebook_roster(*_read(spark, tables_dir, "gradebook", "roster", "project_info"))


def run_roster_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _read(spark, tables_dir, "gradebook", "roster", "project_info")
    return roster_reconciliation(*tables, out_dir=new_run_dir(spark, "roster_reconciliation"))


def run_roster_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_exceptions(*_read(spark, tables_dir, "gradebook", "roster", "project_info"))


def run_project_enrollment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_enrollment_counts(*_read(spark, tables_dir, "roster", "project_info"))


def run_missing_work_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_work_contacts(*_read(spark, tables_dir, "pasted_lines", "gradebook", "roster", "project_info"))


def run_reconcile_name_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_name_lists(*_read(spark, tables_dir, "roster", "gradebook"))


def run_project_code_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_code_lines(read_table(spark, tables_dir, "pasted_lines"))


def run_flip_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flip_names(read_table(spark, tables_dir, "roster"))


def run_section_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return section_parts(read_table(spark, tables_dir, "gradebook"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DIRECTORY = """dir AS (
  SELECT '189' AS class, nullif(trim(upper_code), '') AS code, project, advisors FROM project_info
  UNION ALL SELECT '93', nullif(trim(lower_code), ''), project, advisors FROM project_info),
directory AS (SELECT * FROM dir WHERE code IS NOT NULL AND project IS NOT NULL AND advisors IS NOT NULL)"""

_ROSTER_PROJECTS = _DIRECTORY + """,
r AS (SELECT CASE sheet WHEN 'W21Current189' THEN 'MAE189' WHEN 'W21Current93' THEN 'MAE93' END AS class, *
      FROM roster),
rwp AS (
  SELECT r.class, r.name, r.email, r.course_code, r.login, d.project, d.advisors
  FROM r LEFT JOIN directory d
    ON d.class = CASE r.class WHEN 'MAE189' THEN '189' WHEN 'MAE93' THEN '93' END
   AND d.code = nullif(trim(r.course_code), '')
  WHERE NOT (r.class = 'MAE93' AND (r.name IS NULL OR r.email IS NULL OR r.course_code IS NULL OR r.login IS NULL)))"""

_GRADES = """g AS (
  SELECT CASE WHEN export = 'MAE189_and_MAE195' THEN '189' ELSE '93' END AS class,
    upper(nullif(trim(student), '')) AS student, upper(nullif(trim(login), '')) AS login,
    regexp_extract(section, 'A[0-9]+') AS disc0, regexp_matches(section, 'A[0-9]+') AS has_disc,
    regexp_extract(section, '\\(([^)]*)\\)', 1) AS code0, regexp_matches(section, '\\(([^)]*)\\)') AS has_code
  FROM gradebook)"""

_GRADEBOOK_ROSTER = _ROSTER_PROJECTS + ",\n" + _GRADES + """,
gr AS (
  SELECT g.class, g.student, g.login, CASE WHEN has_disc THEN disc0 END AS disc,
    CASE WHEN has_code THEN code0 END AS section_code, x.project, x.advisors
  FROM g LEFT JOIN (SELECT CASE class WHEN 'MAE189' THEN '189' WHEN 'MAE93' THEN '93' END AS class,
                           upper(nullif(trim(login), '')) AS login, project, advisors FROM rwp) x
    ON x.class = g.class AND x.login = g.login)"""

PROJECT_DIRECTORY_SQL = "WITH " + _DIRECTORY + " SELECT class, code, project, advisors FROM directory"

ROSTER_WITH_PROJECTS_SQL = "WITH " + _ROSTER_PROJECTS + " SELECT * FROM rwp"

ADVISOR_LOAD_SQL = "WITH " + _ROSTER_PROJECTS + """,
named AS (SELECT advisors, list_distinct(list_filter(list_transform(string_split(advisors, ';'), lambda x: trim(x)), lambda x: x <> '')) AS names
          FROM (SELECT DISTINCT advisors FROM project_info WHERE advisors IS NOT NULL)),
d AS (SELECT 'MAE' || class AS class, project, unnest(names) AS advisor FROM directory JOIN named USING (advisors)),
p AS (SELECT DISTINCT class, upper(trim(login)) AS login, project, advisors FROM rwp WHERE project IS NOT NULL),
l AS (SELECT class, login, 1.0 / len(names) AS part, unnest(names) AS advisor FROM p JOIN named USING (advisors)),
s AS (SELECT class, advisor, count(DISTINCT login) AS students, sum(part) AS load FROM l GROUP BY 1, 2)
SELECT class, advisor, count(DISTINCT project) AS projects, coalesce(any_value(students), 0) AS students, coalesce(any_value(load), 0) AS load
FROM d LEFT JOIN s USING (class, advisor) GROUP BY 1, 2
"""

GRADEBOOK_ROSTER_SQL = "WITH " + _GRADEBOOK_ROSTER + " SELECT * FROM gr"

ROSTER_RECONCILIATION_SQL = "WITH " + _DIRECTORY + ",\n" + _GRADES + """,
first_dir AS (SELECT class, code, project, advisors FROM dir WHERE code IS NOT NULL AND project IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY class, code ORDER BY project, advisors NULLS FIRST) = 1),
r AS (SELECT CASE sheet WHEN 'W21Current189' THEN '189' WHEN 'W21Current93' THEN '93' END AS class,
             upper(nullif(trim(login), '')) AS login, nullif(trim(course_code), '') AS code FROM roster),
rp AS (SELECT r.class, r.login, d.project, d.advisors FROM r LEFT JOIN first_dir d ON d.class = r.class AND d.code = r.code)
SELECT g.class, g.student, g.login, CASE WHEN has_disc THEN disc0 END AS disc,
  CASE WHEN has_code THEN code0 END AS section_code, rp.project, rp.advisors
FROM g LEFT JOIN rp ON rp.class = g.class AND rp.login = g.login
"""

ROSTER_EXCEPTIONS_SQL = "WITH " + _GRADEBOOK_ROSTER + """
SELECT 'duplicate_name' AS kind,
  CASE sheet WHEN 'W21Current189' THEN 'MAE189' WHEN 'W21Current93' THEN 'MAE93' END AS class,
  trim(name, ' \t\n\r' || chr(11) || chr(12)) AS name, count(*) AS count
FROM roster GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'no_project', 'MAE' || class, student, 1 FROM gr WHERE project IS NULL
"""

PROJECT_ENROLLMENT_COUNTS_SQL = "WITH " + _ROSTER_PROJECTS + """
SELECT class, project, count(*) AS students, count(DISTINCT upper(login)) AS logins FROM rwp GROUP BY 1, 2
"""

MISSING_WORK_CONTACTS_SQL = "WITH " + _GRADEBOOK_ROSTER + """,
n AS (SELECT line_no, upper(trim(regexp_replace(line, '(?s)\\sRemove.*$', ''), ' \t\n\r' || chr(11) || chr(12))) AS name
      FROM pasted_lines WHERE list = 'missing_work')
SELECT n.line_no, n.name, gr.login, gr.project, gr.advisors,
  CASE WHEN gr.login IS NOT NULL THEN gr.login || '@SCHOOL.EXAMPLE' END AS address
FROM n LEFT JOIN gr ON gr.student = n.name
"""

RECONCILE_NAME_LISTS_SQL = """
WITH l AS (SELECT upper(trim(name, ' \t\n\r' || chr(11) || chr(12))) AS name, 1 AS a, 0 AS b FROM roster
           UNION ALL SELECT upper(trim(student, ' \t\n\r' || chr(11) || chr(12))), 0, 1 FROM gradebook)
SELECT name, CAST(sum(a) AS BIGINT) AS n_a, CAST(sum(b) AS BIGINT) AS n_b, sum(a) + sum(b) = 1 AS singleton
FROM l WHERE name IS NOT NULL GROUP BY name
"""

PROJECT_CODE_LINES_SQL = """
WITH u AS (SELECT line_no, regexp_replace(line, '[\\t-\\r\\x{85}\\pZ]', '_', 'g') AS u FROM pasted_lines WHERE list = 'project_codes')
SELECT line_no, replace(regexp_extract(u, '^(.*?)_____Course_Code_([A-Za-z0-9]+)', 1), '_', ' ') AS project,
  regexp_extract(u, '^(.*?)_____Course_Code_([A-Za-z0-9]+)', 2) AS code
FROM u WHERE regexp_matches(u, '^(.*?)_____Course_Code_([A-Za-z0-9]+)')
"""

FLIP_NAMES_SQL = """
SELECT name, CASE WHEN strpos(name, ', ') > 0
  THEN substr(name, strpos(name, ', ') + 2) || ' ' || substr(name, 1, strpos(name, ', ') - 1) ELSE name END AS flipped
FROM roster
"""

SECTION_PARTS_SQL = """
SELECT section,
  CASE WHEN regexp_matches(section, 'A[0-9]+') THEN regexp_extract(section, 'A[0-9]+') END AS disc,
  CASE WHEN regexp_matches(section, '\\(([^)]*)\\)') THEN regexp_extract(section, '\\(([^)]*)\\)', 1) END AS code
FROM gradebook
"""
