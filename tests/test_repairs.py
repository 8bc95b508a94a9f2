"""Hand-built rows with the expected values written out."""

from pyspark.sql import functions as F

from unitwise.plans.cohorts import student_drilldown
from unitwise.plans.exams import exam_quantiles_approx
from unitwise.plans.rosters import first_project_per_code
from unitwise.sources.csv import read_csv_export, read_report_csv, write_csv
from unitwise.sources.tables import publish_table
from unitwise.streaming.term_units import read_summary, upsert_summary


def test_deciles_are_nearest_ranks_at_every_size(spark):
    sizes = {"a": 19, "b": 1000, "c": 1001}
    rows = [(exam, float(k)) for exam, n in sizes.items() for k in range(1, n + 1)]
    got = {(r.exam, round(r.p, 1)): r.value for r in exam_quantiles_approx(spark.createDataFrame(rows, "exam string, total_points double")).collect()}
    assert [got["a", p / 10] for p in range(1, 10)] == [2, 4, 6, 8, 10, 11, 13, 15, 17]
    assert [got["b", p / 10] for p in range(1, 10)] == [100, 200, 300, 400, 500, 600, 700, 800, 900]
    assert [got["c", p / 10] for p in range(1, 10)] == [100, 200, 300, 400, 501, 601, 701, 801, 901]


def test_project_without_advisors_keeps_its_name(spark):
    info = spark.createDataFrame([("Rover", "A1", None, None), ("Arm", "A2", "B1", "Lee, Ann")], "project string, upper_code string, lower_code string, advisors string")
    got = {(r["class"], r.code, r.project, r.advisors) for r in first_project_per_code(info).collect()}
    assert got == {("189", "A1", "Rover", None), ("189", "A2", "Arm", "Lee, Ann"), ("93", "B1", "Arm", "Lee, Ann")}


def test_drilldown_returns_every_row_of_its_students(spark):
    rows = spark.createDataFrame([(1, 7, "MATH2A"), (2, 7, "ENGRMAE189"), (3, 8, "MATH2A")], "row_no long, id long, course string")
    chosen = spark.createDataFrame([(7,)], "id long")
    assert {r.row_no for r in student_drilldown(rows, chosen).collect()} == {r.row_no for r in student_drilldown(rows, [7]).collect()} == {1, 2}


def test_text_survives_csv(spark, scratch):
    texts = ['"Said ""hi"", then left', " padded ", "two\nlines", 'plain "quoted"', "a,b"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, note string")
    write_csv(df, f"{scratch}/report")
    assert {r.k: r.note for r in read_report_csv(spark, f"{scratch}/report", df.schema).collect()} == dict(enumerate(texts))
    assert {r.k: r.note for r in publish_table(df, f"{scratch}/table", fmt="csv", header="true").collect()} == dict(enumerate(texts))
    spark.createDataFrame([('Name\n"Said ""hi"", then left"',)], "value string").coalesce(1).write.text(f"{scratch}/export")
    assert read_csv_export(spark, f"{scratch}/export").first()["name"] == 'Said "hi", then left'


def test_upsert_replaces_a_null_department(spark, scratch):
    first = spark.createDataFrame([(202114, None, 1), (202114, "MATH", 2)], "term int, deptname string, n int")
    upsert_summary(first, 0, scratch)
    upsert_summary(first.where("deptname is null").withColumn("n", F.lit(9)), 1, scratch)
    assert {(r.deptname, r.n) for r in read_summary(spark, scratch).collect()} == {(None, 9), ("MATH", 2)}
