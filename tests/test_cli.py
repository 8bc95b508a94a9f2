"""The command line runs an analysis and writes its result."""

import os

from unitwise.cli import main


def test_run_and_write(spark, scratch, data_dir):
    out = f"{scratch}/grade_points"
    assert main(["grade_points", "--tables", os.path.join(data_dir, "sf0.001"), "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["row_no", "grade", "numgrade"]
    assert back.count() == spark.read.parquet(os.path.join(data_dir, "sf0.001", "transcript.parquet")).count()


def test_shuffle_partitions_follow_input_size(spark, data_dir):
    from unitwise.session import input_bytes, size_shuffle_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        tables = os.path.join(data_dir, "sf0.1")
        assert input_bytes(spark, tables) > 1_000_000
        assert size_shuffle_partitions(spark, tables, target_bytes=1 << 20, minimum=1) > 10
        assert size_shuffle_partitions(spark, tables) == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
