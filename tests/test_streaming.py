"""The streaming term totals: restart from the checkpoint, re-delivered rows, late rows, replayed batches."""

import datetime as dt

from pyspark.sql import Row

from unitwise.sources.tables import SCHEMAS
from unitwise.streaming.term_units import read_summary, run_term_units, upsert_summary


def _rows(spark, specs):
    cols = SCHEMAS["transcript"].fieldNames()
    out = []
    for row_no, term, dept, units, pulled in specs:
        r = dict.fromkeys(cols)
        r.update(row_no=row_no, id=1, term=term, deptname=dept, units=units, coursecode=1, coursenumber="1",
                 grade="A", majcd="277", degmajor="277", ethnic_intl="x", firstregtermcd=201892,
                 pulled_at=dt.datetime(*pulled))
        out.append(Row(**r))
    return spark.createDataFrame(out, SCHEMAS["transcript"])


def _totals(df):
    return {(r["term"], r["deptname"]): (r["enrollments"], r["units"]) for r in df.collect()}


def test_restart_redelivery_and_late_rows(spark, scratch):
    land, summary, ckpt = f"{scratch}/landing", f"{scratch}/summary", f"{scratch}/ckpt"
    _rows(spark, [(1, 202114, "ENGRMAE", 4.0, (2021, 6, 20)), (2, 202114, " ENGRMAE", None, (2021, 6, 20)),
                  (3, 202092, "MATH", 4.0, (2020, 12, 20))]).coalesce(1).write.parquet(f"{land}/a")
    first = _totals(run_term_units(spark, f"{land}/a", summary, ckpt))
    assert first == {(202114, "ENGRMAE"): (2, 4.0), (202092, "MATH"): (1, 4.0)}

    # Rows 1 and 3 are delivered again; row 4 repeats row 1 under a new line number; row 5 is
    # pulled four years after its term.
    _rows(spark, [(1, 202114, "ENGRMAE", 4.0, (2021, 6, 20)), (3, 202092, "MATH", 4.0, (2020, 12, 20)),
                  (4, 202114, "ENGRMAE", 4.0, (2021, 6, 20)), (5, 201803, "MATH", 2.0, (2022, 3, 1))]
          ).coalesce(1).write.mode("append").parquet(f"{land}/a")
    second = _totals(run_term_units(spark, f"{land}/a", summary, ckpt))
    assert second == {(202114, "ENGRMAE"): (3, 8.0), (202092, "MATH"): (1, 4.0), (201803, "MATH"): (1, 2.0)}


def test_replayed_batch_writes_nothing(spark, scratch):
    updates = spark.createDataFrame([(202114, "MATH", 2, 8.0)], "term int, deptname string, enrollments long, units double")
    upsert_summary(updates, 0, scratch)
    later = spark.createDataFrame([(202114, "MATH", 5, 20.0)], "term int, deptname string, enrollments long, units double")
    upsert_summary(later, 0, scratch)
    assert _totals(read_summary(spark, scratch)) == {(202114, "MATH"): (2, 8.0)}
    upsert_summary(later, 1, scratch)
    assert _totals(read_summary(spark, scratch)) == {(202114, "MATH"): (5, 20.0)}



def test_superseded_versions_of_this_run_are_removed(spark, scratch):
    land, summary, ckpt = f"{scratch}/landing", f"{scratch}/summary", f"{scratch}/ckpt"
    for i in range(4):
        _rows(spark, [(10 + i, 202114, "MATH", 1.0, (2021, 6, 20))]).coalesce(1).write.mode("append").parquet(land)
    got = _totals(run_term_units(spark, land, summary, ckpt, files_per_trigger=1))
    assert got == {(202114, "MATH"): (4, 4.0)}
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(summary)
    names = [st.getPath().getName() for st in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)]
    assert len(names) == 2
