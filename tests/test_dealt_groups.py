"""Reports with nearly as many groups as rows: more rows make more tasks, not larger ones."""

from pyspark.sql import functions as F

from tests.transcripts import transcript
from unitwise.operators import ordering
from unitwise.plans.transcripts import course_repeats, distinct_students_per_course


def test_a_task_groups_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 100)
    taken = [{"id": k % 300 or None, "course": f"ENGRMAE {k % 2}", "term": 201803 + 11 * (k // 600 % 2)} for k in range(1800)]
    rows = transcript(spark, taken)
    found = course_repeats(rows)
    per_task = found.groupBy(F.spark_partition_id()).agg(F.sum("times").alias("n")).collect()
    assert len(per_task) >= 15 and max(r.n for r in per_task) <= 400
    expected = {(k or None, f"ENGRMAE{k % 2}", 6, 2) for k in range(300)}
    assert {tuple(r) for r in found.collect()} == expected
    per_course = distinct_students_per_course(rows).groupBy("course").agg(F.max("students").alias("s"), F.sum("enrollments").alias("n"))
    assert {tuple(r) for r in per_course.collect()} == {("ENGRMAE0", 149, 900), ("ENGRMAE1", 150, 900)}
