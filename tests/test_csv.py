"""CSV scans and report sinks: exact round trips, codes kept as text, missing values as NA."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitwise.sources.csv import (
    read_csv_export,
    read_csv_headerless,
    read_csv_multiheader,
    read_csv_typed,
    read_report_csv,
    snake_case,
    write_csv,
)

SCHEMA = T.StructType([
    T.StructField("team", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("score", T.DoubleType()), T.StructField("given", T.LongType()),
])
# Made-up report rows, with a comma, a quote, a missing score and non-ASCII text.
ROWS = [("T1", "Doran, Zoë", 3.92, 2), ("T1", 'Said "hi"', None, 0), ("T2", "Bo", 4.0, 5)]


def test_report_round_trip_per_team(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_csv(df.withColumn("part", F.col("team")), scratch, partition_by=["part"])
    back = read_report_csv(spark, scratch, SCHEMA.add("part", T.StringType())).drop("part")
    assert sorted(back.collect()) == sorted(df.collect())
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true").load(scratch)
    assert files.count() == 2


def test_typed_scan_keeps_codes_and_nulls(spark, tmp_path):
    p = tmp_path / "extract.csv"
    # Made-up extract lines: padded codes, a lone space, NA, a bad number.
    p.write_text('id,majcd,units,grade\n1, 032 ,4,A\n2,NA,x, \n3," 277",1.5,NA\n')
    schema = "id long, majcd string, units double, grade string"
    got = read_csv_typed(spark, str(p), T._parse_datatype_string(schema)).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, "032", 4.0, "A"), (2, None, None, None), (3, "277", 1.5, None)]


def test_export_headerless_and_multiheader(spark, tmp_path):
    e = tmp_path / "export.csv"
    e.write_text("Student Name,SIS Login ID,Section\nBo,bo1,ENGRMAE 93 (18015)\n")
    assert read_csv_export(spark, str(e)).columns == ["student_name", "sis_login_id", "section"]
    h = tmp_path / "list.csv"
    h.write_text("Rencor, Dmitra Remove\nAnost, Goran\n")
    assert read_csv_headerless(spark, str(h), ["name", "rest"]).count() == 2
    m = tmp_path / "survey.csv"
    m.write_text('ResponseId,Q2.2_1\n"Response ID","How much, research?"\n"{""ImportId"":""x""}",q\nR_1,40\n')
    df = read_csv_multiheader(spark, str(m), ~F.col("responseid").startswith("R_"))
    assert [tuple(r) for r in df.collect()] == [("R_1", "40")]
    assert snake_case(" Q2.2_1 ") == "q2_2_1"
