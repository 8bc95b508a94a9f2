"""Updates and faults of extracts, with expected values written by hand; all rows are made up for the test."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.transcripts import raw_transcript
from unitwise.plans.extracts import extract_quality_report, update_stored_extract
from unitwise.sources import tables
from unitwise.sources.tables import SCHEMAS, add_new_rows, read_batches, stored_batches


def _report(df):
    return {tuple(r) for r in df.collect()}


def test_newer_extract_adds_only_its_new_rows(spark, scratch):
    rows = [{"id": 1, "term": 201803}, {"id": 2, "term": 201803}, {"id": 3, "term": 201814}]
    assert _report(update_stored_extract(scratch, raw_transcript(spark, rows[:2]))) == {(201803, 0, 2, 2)}
    # A late row of an old term, and a row equal to another but for its number.
    newer = raw_transcript(spark, [*rows, {"id": 4, "term": 201803}, {"id": 3, "term": 201814}])
    assert _report(update_stored_extract(scratch, newer)) == {(201803, 2, 1, 3), (201814, 0, 2, 2)}
    again = update_stored_extract(scratch, newer)
    assert _report(again) == {(201803, 3, 0, 3), (201814, 2, 0, 2)}
    batches = stored_batches(spark, scratch)
    assert len(batches) == 2
    stored = read_batches(spark, batches, SCHEMAS["transcript"])
    assert sorted(stored.collect()) == sorted(newer.collect())


def test_unfinished_batch_does_not_count(spark, scratch):
    rows = raw_transcript(spark, [{"id": 1}, {"id": 2}])
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/batch-000000-{uuid.uuid4().hex}")
    assert stored_batches(spark, scratch) == []
    assert add_new_rows(scratch, rows, "row_no") and add_new_rows(scratch, rows, "row_no") is None


def test_rows_without_a_key_are_left_out_and_no_rows_store_nothing(spark, scratch):
    rows = raw_transcript(spark, [{"id": 1}, {"id": 2, "row_no": None}])
    assert _report(update_stored_extract(scratch, rows)) == {(201803, 0, 1, 1)}
    assert add_new_rows(scratch, rows.limit(0), "row_no") is None


@pytest.mark.parametrize("pages", [0, tables.MAX_KEY_PAGES])
def test_each_new_number_is_stored_once_however_far_apart(spark, scratch, monkeypatch, pages):
    monkeypatch.setattr(tables, "MAX_KEY_PAGES", pages)
    numbers = [*range(-70, 70), *range(32_700, 32_840), 65_536, 65_537, -32_768, -32_769, 1 << 40, -(1 << 40)]
    rows = spark.createDataFrame([(n, f"line {n}") for n in numbers], "n long, line string")
    add_new_rows(scratch, rows.where("n % 3 = 0"), "n")
    assert add_new_rows(scratch, rows, "n") and add_new_rows(scratch, rows, "n") is None
    assert sorted(read_batches(spark, stored_batches(spark, scratch), rows.schema).collect()) == sorted(rows.collect())


def test_stored_rows_are_found_without_shuffling_whole_rows(spark, scratch):
    rows = spark.range(1000).select(F.col("id").alias("n"), F.lit("text").alias("line"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a table too large to send around
    try:
        plan = tables._without_stored(rows, rows.where("n < 500").select("n"), "n")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_faults_are_counted_in_rows_and_students(spark):
    majors = spark.createDataFrame([("277", "Mechanical"), ("279", "Aerospace")], "code string, title string")
    rows = raw_transcript(spark, [
        {"id": 1, "grade": " "}, {"id": 1, "grade": "XX", "units": None}, {"id": 1, "grade": " B+"},
        {"id": 2, "majcd2": "ZZZ", "majcd3": " "}, {"id": 2, "majcd2": "ZZZ", "majcd3": " "}, {"id": 2, "majcd2": "ZZZ", "majcd3": " "},
        {"id": 3, "degterm": 201914}, {"id": 3, "degterm": 202014}, {"id": 3, "degterm": None},
        {"id": 4, "degterm": None, "term": 201855}, {"id": 4, "degterm": 201914, "majcd": " 279 "},
    ])
    assert _report(extract_quality_report(rows, majors)) == {
        ("unknown_grade", 2, 1), ("unlisted_major", 3, 1), ("unknown_term", 1, 1), ("missing_units", 1, 1),
        ("repeated_row", 2, 1), ("changing_degree_term", 3, 1),
    }
    assert {r[1:] for r in _report(extract_quality_report(rows.limit(0), majors))} == {(0, 0)}
