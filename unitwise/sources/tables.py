"""Typed reads of the input tables, size-checked broadcasts and restartable table writes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared input schemas: codes such as '032' stay strings, terms are ints, ids longs.
SCHEMAS: dict[str, T.StructType] = {
    "transcript": _schema(
        ("row_no", _L), ("id", _L), ("majcd", _S), ("majcd2", _S), ("majcd3", _S),
        ("firstregtermcd", _I), ("sex", _S), ("pascd", _S), ("ethnic_intl", _S),
        ("firstgeneration", _I), ("lowincome", _I), ("term", _I), ("coursecode", _I),
        ("deptname", _S), ("coursenumber", _S), ("units", _D), ("grade", _S),
        ("degterm", _I), ("degmajor", _S), ("degreepostedsw", _I),
        ("pulled_at", T.TimestampType()),
    ),
    "course_levels": _schema(("course", _S), ("level", _S)),
    "codebook_rows": _schema(("book", _S), ("sheet", _S), ("row_no", _I), ("cells", T.ArrayType(_S))),
    "project_info": _schema(("project", _S), ("upper_code", _S), ("lower_code", _S), ("advisors", _S)),
    "roster": _schema(
        ("sheet", _S), ("name", _S), ("email", _S), ("course_code", _S), ("login", _S), ("notes", _S)
    ),
    "gradebook": _schema(("export", _S), ("student", _S), ("login", _S), ("section", _S)),
    "pasted_lines": _schema(("list", _S), ("line_no", _I), ("line", _S)),
    "team_members": _schema(("team", _S), ("name", _S)),
    "peer_form_cells": _schema(("form_path", _S), ("row_no", _I), ("cells", T.ArrayType(_S))),
    "survey_responses": _schema(
        ("response_id", _S), ("rank", _S), ("hire_quarter", _S), ("hire_year", _I),
        *[(f"q2_{w}_{a}", _D) for w in range(2, 7) for a in range(1, 4)],
    ),
    "exam_scores": _schema(
        ("exam", _S), ("student", _S), ("midterm", _D), ("final_score", _D), ("total_points", _D)
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def checked_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast hint for a side whose row count is checked first; larger sides are left to the planner.

    Use only for dimension-sized inputs: the count is one cheap job over a small table.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def completed_run(spark: SparkSession, table_dir: str) -> str | None:
    """The committed run folder of a published table, if any (the one holding ``_SUCCESS``)."""
    fs, root = _fs_and_path(spark, table_dir)
    if not fs.exists(root):
        return None
    runs = sorted(
        st.getPath().toString()
        for st in fs.listStatus(root)
        if st.isDirectory() and st.getPath().getName().startswith("run-")
    )
    jvm = spark.sparkContext._jvm
    for run in runs:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(run + "/_SUCCESS")):
            return run
    return None


def publish_table(
    df: DataFrame,
    table_dir: str | None,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Write ``df`` once under ``table_dir`` and return the written table.

    Each attempt writes into its own new ``run-*`` folder; Spark's commit protocol marks a
    finished one with ``_SUCCESS``. A rerun after a stop reuses the finished run and never
    appends, so no row is written twice; an unfinished attempt is left unread. With no
    ``table_dir`` the result is returned unwritten.

    Text formats lose types, and CSV readers disagree about padding and line breaks. So with another
    ``fmt`` than Parquet the rows are first stored as Parquet under ``rows``, and those are returned.
    """
    if table_dir is None:
        return df
    if fmt != "parquet":
        df = publish_table(df, f"{table_dir.rstrip('/')}/rows")
        if fmt == "csv":
            options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"} | options
    spark = df.sparkSession
    done = completed_run(spark, table_dir)
    if done is None:
        done = f"{table_dir.rstrip('/')}/run-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").format(fmt).options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(done)
    if fmt != "parquet":
        return df
    # The schema is given, not inferred: an empty result leaves no data file to infer it from.
    return spark.read.format(fmt).options(**options).schema(df.schema).load(done)


def stored_batches(spark: SparkSession, table_dir: str) -> list[str]:
    """The committed batches of a table that :func:`add_new_rows` keeps, oldest first."""
    fs, root = _fs_and_path(spark, table_dir)
    found = fs.listStatus(root) if fs.exists(root) else []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    batches = sorted((st.getPath().getName(), st.getPath().toString()) for st in found if st.isDirectory())
    return [batch for name, batch in batches if name.startswith("batch-") and fs.exists(path(batch + "/_SUCCESS"))]


def read_batches(spark: SparkSession, batches: list[str], schema: T.StructType) -> DataFrame:
    """All rows of the given batches; none for an empty list."""
    return spark.read.schema(schema).parquet(*batches) if batches else spark.createDataFrame([], schema)


# Bitmaps of stored keys that are sent to all executors: 4 KB each, for 32,768 neighbouring numbers.
MAX_KEY_PAGES = 1 << 15


def _without_stored(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not among ``known`` keys; both have no null key.

    Stored line numbers fit in bitmaps of one bit a number, so the rows are looked up where they are read
    and never shuffled. Keys that are no integers, or lie too far apart for that, are joined.
    """
    whole = isinstance(rows.schema[key].dataType, T.IntegralType)
    page, place = F.bitmap_bucket_number(F.col(key)), F.bitmap_bit_position(F.col(key))
    if not whole or known.select(page.alias("_page")).distinct().count() > MAX_KEY_PAGES:
        new_keys = rows.select(key).join(known, key, "left_anti")
        return rows.join(new_keys, key, "left_semi").select(rows.columns)
    stored = known.groupBy(page.alias("_page")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = F.getbit(byte, (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(stored), page == F.col("_page"), "left").where(~F.coalesce(found, F.lit(False))).select(rows.columns)


def add_new_rows(table_dir: str, rows: DataFrame, key: str) -> str | None:
    """Store the rows whose ``key`` the table doesn't have yet, and return the folder of their batch.

    The table is a folder of batches of Parquet files. Each call writes at most one, which counts once
    Spark has committed it, so a call that stopped half-way can be repeated, and delivering the
    same rows again stores nothing (and returns None). Stored rows are never rewritten. A row without a
    key can't be told from others and is left out; rows that share a new key are all stored. Only one
    writer may add to a table at a time.
    """
    spark = rows.sparkSession
    before = stored_batches(spark, table_dir)
    batch = f"{table_dir.rstrip('/')}/batch-{len(before):06d}-{uuid.uuid4().hex}"
    counted = Observation()
    new = rows.where(F.col(key).isNotNull())
    if before:
        new = _without_stored(new, read_batches(spark, before, rows.schema).select(key), key)
    new.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(batch)
    if counted.get["rows"]:
        return batch
    fs, path = _fs_and_path(spark, batch)
    fs.delete(path, True)  # written just now, and empty
    return None
