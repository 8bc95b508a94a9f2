"""Restartable writes: a finished run is reused, an unfinished attempt is never read."""

import os

from unitwise.plans.transcripts import ingest_transcript
from unitwise.sources.tables import checked_broadcast, completed_run, publish_table, read_table


def test_rerun_reuses_the_finished_table(spark, scratch):
    df = spark.range(100).withColumnRenamed("id", "row_no")
    first = publish_table(df, scratch)
    # A crashed attempt leaves a run folder without the commit marker.
    os.makedirs(scratch.replace("file:", "") + "/run-0-unfinished", exist_ok=True)
    second = publish_table(df.union(df), scratch)
    assert first.count() == second.count() == 100
    assert completed_run(spark, scratch).endswith(first.inputFiles()[0].split("/")[-2])


def test_ingest_twice_writes_each_row_once(spark, scratch, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "odd"), "transcript")
    clean1, quarantine1 = ingest_transcript(raw, scratch)
    clean2, quarantine2 = ingest_transcript(raw, scratch)
    assert clean1.count() == clean2.count() == clean1.select("row_no").distinct().count()
    assert clean2.count() + quarantine2.count() == raw.count()
    assert quarantine1.where("reject_reason IS NULL").count() == 0


def test_checked_broadcast_only_below_the_bound(spark):
    small = checked_broadcast(spark.range(10), max_rows=10)
    large = checked_broadcast(spark.range(11), max_rows=10)
    assert "ResolvedHint" in small._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in large._jdf.queryExecution().analyzed().toString()


def test_empty_results_read_back(spark, scratch):
    empty = spark.range(10).where("id < 0").selectExpr("id", "id % 2 AS part")
    assert publish_table(empty, f"{scratch}/plain").count() == 0
    back = publish_table(empty, f"{scratch}/by_part", partition_by=["part"])
    assert back.count() == 0 and sorted(back.columns) == ["id", "part"]
    assert publish_table(empty, f"{scratch}/csv", fmt="csv", header="true").count() == 0


def test_ingest_quarantines_with_the_first_failed_check(spark, scratch):
    from pyspark.sql import Row

    from unitwise.sources.tables import SCHEMAS

    cols = SCHEMAS["transcript"].fieldNames()

    def row(**kw):
        r = dict.fromkeys(cols)
        r.update(row_no=1, id=7, term=202114, coursecode=18000, deptname=" ENGRMAE ", coursenumber="189 ", grade=" ")
        r.update(kw)
        return Row(**r)

    # Made-up extract rows: one valid, then one failing each check (the first failure is kept).
    rows = [row(row_no=1), row(row_no=2, id=None), row(row_no=3, term=None), row(row_no=4, coursecode=None),
            row(row_no=5, term=202110), row(row_no=None, id=None), row(row_no=6, majcd="  ")]
    raw = spark.createDataFrame(rows, SCHEMAS["transcript"])
    clean, quarantine = ingest_transcript(raw, scratch)
    assert sorted(r["row_no"] for r in clean.collect()) == [1, 6]
    first = clean.where("row_no = 1").first()
    assert (first["deptname"], first["coursenumber"], first["grade"]) == ("ENGRMAE", "189", None)
    assert clean.where("row_no = 6").first()["majcd"] is None
    reasons = {r["row_no"]: r["reject_reason"] for r in quarantine.collect()}
    assert reasons == {2: "missing_id", 3: "missing_term", 4: "missing_coursecode", 5: "bad_term_session",
                       None: "missing_row_no"}
