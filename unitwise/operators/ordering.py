"""Order-dependent operators: first row per key, occurrence numbers, repeated and single values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one bucket: the order column is unique, so a bucket of this width holds at most
# this many rows, whatever the size of the group.
DEFAULT_BUCKET_WIDTH = 1 << 20
# Rows that one task groups, where nearly every row is a group of its own.
ROWS_PER_TASK = 500_000


def deal_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with the rows of each key in one task, and more tasks the more rows there are.

    For aggregates whose groups are nearly as many as the rows: combining rows before they are shuffled would
    only fill memory. ``df`` is counted first, which reads no column of a Parquet table. A table that one task
    can group stays as it is.
    """
    tasks = math.ceil(df.count() / ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > 1 else df


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column, values: Sequence[str]) -> DataFrame:
    """The values of the first row of each key by ``order`` (a partial aggregate, skew-safe)."""
    picked = df.groupBy(*keys).agg(F.min(F.struct(order.alias("_o"), *values)).alias("_f"))
    return picked.select(*keys, *[F.col(f"_f.{v}").alias(v) for v in values])


def ordinal_within_group(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``first_order`` (smallest ``order_col`` of the group) and ``occurrence`` (1, 2, ...).

    ``order_col`` must be a unique integer. Groups are split into buckets of ``order_col``
    ranges, numbered locally, and shifted by the sizes of the earlier buckets of the same
    group, so a group holding a large share of all rows is spread over many tasks. Keys
    match null to null.
    """
    gk = F.struct(*[F.col(k) for k in keys]).alias("_gk")
    b = F.floor(F.col(order_col) / F.lit(bucket_width)).alias("_b")
    # A 64-bit hash of the key leads the partition keys so that sorts compare one long before
    # the full key (which still decides equality, so hash collisions cannot merge groups).
    h = F.xxhash64(*[F.col(k) for k in keys]).alias("_h")
    local = Window.partitionBy("_h", "_gk", "_b")
    staged = (
        df.select("*", gk, b, h)
        .withColumn("_r", F.row_number().over(local.orderBy(order_col)))
        .withColumn("_n", F.count(F.lit(1)).over(local))
        .withColumn("_m", F.min(order_col).over(local))
    )
    per_bucket = staged.where("_r = 1").select("_h", "_gk", "_b", "_n", "_m")
    group = Window.partitionBy("_h", "_gk")
    offsets = per_bucket.select(
        "_h",
        "_gk",
        "_b",
        F.coalesce(
            F.sum("_n").over(group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
        F.min("_m").over(group).alias("first_order"),
    )
    joined = staged.join(offsets, ["_h", "_gk", "_b"])
    return joined.select(
        *df.columns, "first_order", (F.col("_off") + F.col("_r")).cast("int").alias("occurrence")
    )


def repeated_rows(
    df: DataFrame, keys: Sequence[str], order_col: str, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Second and later rows of each group of equal keys, with the first row's order value."""
    return ordinal_within_group(df, keys, order_col, bucket_width).where("occurrence > 1")


def occurrence_counts(lists: dict[str, DataFrame], value: str = "value") -> DataFrame:
    """Occurrences of each value in several lists: one count column ``n_<list>`` per list."""
    tagged = None
    for name, d in lists.items():
        t = d.select(F.col(value), F.lit(name).alias("_list"))
        tagged = t if tagged is None else tagged.unionByName(t)
    agg = tagged.groupBy(value).agg(
        *[F.count(F.when(F.col("_list") == name, 1)).alias(f"n_{name}") for name in lists]
    )
    return agg


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, spread: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which must be a total order), with ``rank``.

    Two passes keep a large group off a single task: each group is first cut to its top ``k``
    within ``spread`` hash slices of the rows, and only those candidates (at most
    ``k * spread`` per group) are ranked together.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread)))
    first = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
    candidates = sliced.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
    return ranked.drop("_slice", "_r")
