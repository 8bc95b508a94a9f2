"""Term series: a generated term spine, zero-filling and keyed manual corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitwise.rules import REGULAR_SESSIONS, SUMMER_SESSIONS


def term_spine(terms: DataFrame, term_col: str = "term", summers: bool = False) -> DataFrame:
    """Every term code with an allowed session from the smallest to the largest term in ``terms``.

    Built from one aggregate row with ``sequence`` and ``explode``; no term list is collected.
    """
    sessions = sorted(REGULAR_SESSIONS + (SUMMER_SESSIONS if summers else ()))
    bounds = terms.agg(F.min(term_col).alias("lo"), F.max(term_col).alias("hi"))
    years = bounds.select(
        "lo", "hi", F.explode(F.sequence(F.floor(F.col("lo") / 100), F.floor(F.col("hi") / 100))).alias("y")
    )
    spine = years.select("lo", "hi", "y", F.explode(F.array(*[F.lit(s) for s in sessions])).alias("s"))
    spine = spine.select("lo", "hi", (F.col("y") * 100 + F.col("s")).cast("int").alias("term"))
    return spine.where(F.col("term").between(F.col("lo"), F.col("hi"))).select("term")


def fill_gaps(counts: DataFrame, spine: DataFrame, keys: Sequence[str], value_cols: dict[str, object]) -> DataFrame:
    """Left-join ``counts`` onto ``spine`` (which carries ``keys``); missing values get their defaults.

    Adds ``filled`` = true for spine rows that had no counts.
    """
    joined = spine.join(counts.withColumn("_has", F.lit(True)), list(keys), "left")
    return joined.select(
        *keys,
        *[F.coalesce(F.col(c), F.lit(d)).alias(c) for c, d in value_cols.items()],
        F.col("_has").isNull().alias("filled"),
    )


CORRECTION_SCHEMA = T.StructType(
    [
        T.StructField("course_group", T.StringType()),
        T.StructField("term", T.IntegerType()),
        T.StructField("enrollments", T.LongType()),
    ]
)


def corrections_frame(spark: SparkSession, corrections: Sequence[tuple[str, int, int]]) -> DataFrame:
    """Manual (course_group, term, enrollments) rows as a small DataFrame."""
    return spark.createDataFrame([tuple(c) for c in corrections], CORRECTION_SCHEMA)


def apply_overrides(series: DataFrame, overrides: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Replace ``value`` of keys present in ``overrides`` and append keys not in ``series``.

    Adds ``_override`` = true on replaced or appended rows.
    """
    o = overrides.select(*keys, F.col(value).alias("_ov"))
    joined = series.join(o, list(keys), "full_outer")
    return joined.select(
        *keys,
        F.coalesce(F.col("_ov"), F.col(value)).alias(value),
        *[c for c in series.columns if c not in keys and c != value],
        F.col("_ov").isNotNull().alias("_override"),
    )
