"""Distribution tables: histograms, box statistics, column percentages and descriptive statistics.

Exact order statistics are taken from value counts (one row per group and distinct value),
never from the raw rows, and quartiles use Spark's ``percentile`` aggregate, which merges
partial value-count maps before the shuffle. Their cost per group therefore grows with the
number of distinct values, which is small for units and scores (whole or half units, two
decimals); for continuous values pass ``approx=True`` to :func:`box_quantiles`, which uses a
fixed-size quantile sketch per group instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitwise.operators.joins import join_nullsafe

# Values within this distance above a right-closed edge count as on the edge.
EDGE_TOLERANCE = 1e-8


def edge_bins(
    df: DataFrame, group_cols: Sequence[str], value: str, edges: Sequence[float]
) -> DataFrame:
    """Counts per group and bin for explicit edges, every bin listed (zero counts included).

    Bin i (1-based) is (e[i-1], e[i]], except the first, which includes its lower edge.
    Values outside the edges and nulls are dropped.
    """
    e = [float(x) for x in edges]
    arr = F.array(*[F.lit(x) for x in e])
    x = F.col(value)
    inside = df.where(x.between(e[0], e[-1]))
    bin_no = F.greatest(F.size(F.filter(arr, lambda edge: edge < x)), F.lit(1)).cast("int")
    counts = inside.groupBy(*group_cols, bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.select(*group_cols).distinct().select(
        *group_cols, F.explode(F.sequence(F.lit(1), F.lit(len(e) - 1))).alias("bin")
    )
    grid = grid.select(*group_cols, "bin", F.element_at(arr, F.col("bin")).alias("lower"),
                       F.element_at(arr, F.col("bin") + 1).alias("upper"))
    out = join_nullsafe(grid, counts, [*group_cols, "bin"], "left")
    return out.select(*group_cols, "bin", "lower", "upper", F.coalesce("n", F.lit(0)).alias("n"))


def equal_bins(df: DataFrame, group_cols: Sequence[str], value: str, k: int) -> DataFrame:
    """Counts in ``k`` equal bins between each group's minimum and maximum, every bin listed."""
    x = F.col(value)
    vals = df.where(x.isNotNull())
    rng = vals.groupBy(*group_cols).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / k
    b = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.greatest(F.ceil((x - F.col("_lo")) / width - EDGE_TOLERANCE), F.lit(1)), F.lit(k))
    )
    counts = join_nullsafe(vals, rng, group_cols).groupBy(*group_cols, b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = rng.select(*group_cols, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("bin"))
    grid = grid.select(
        *group_cols, "bin",
        (F.col("_lo") + (F.col("bin") - 1) * (F.col("_hi") - F.col("_lo")) / k).alias("lower"),
        (F.col("_lo") + F.col("bin") * (F.col("_hi") - F.col("_lo")) / k).alias("upper"),
    )
    out = join_nullsafe(grid, counts, [*group_cols, "bin"], "left")
    return out.select(*group_cols, "bin", "lower", "upper", F.coalesce("n", F.lit(0)).alias("n"))


def _fence_summary(values: DataFrame, group_cols: Sequence[str], value: str, stats: DataFrame,
                   lo: str, hi: str) -> DataFrame:
    """Whiskers (most extreme values inside the 1.5 IQR fences) and the count outside them."""
    iqr = F.col(hi) - F.col(lo)
    fences = stats.select(*group_cols, (F.col(lo) - 1.5 * iqr).alias("_lf"), (F.col(hi) + 1.5 * iqr).alias("_uf"))
    x = F.col(value)
    inside = (x >= F.col("_lf")) & (x <= F.col("_uf"))
    return join_nullsafe(values, fences, group_cols).groupBy(*group_cols).agg(
        F.min(F.when(inside, x)).alias("lower_whisker"),
        F.max(F.when(inside, x)).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("_w")).otherwise(0)).alias("outliers"),
    )


def value_counts(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """(group, value, _w): non-null values with their multiplicity."""
    return df.where(F.col(value).isNotNull()).groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_w"))


def box_quantiles(
    df: DataFrame, group_cols: Sequence[str], value: str, approx: bool = False, accuracy: int = 10_000
) -> DataFrame:
    """n, quartiles interpolated at (n-1)p, whiskers, outlier count and mean per group.

    With ``approx`` the quartiles come from ``percentile_approx`` (data values within
    ``n / accuracy`` ranks of the exact ones) and need no per-value state.
    """
    x = F.col(value)
    probs = [0.25, 0.5, 0.75]
    quartiles = (
        F.percentile_approx(x, probs, accuracy) if approx else F.percentile(x, F.array(*[F.lit(p) for p in probs]))
    )
    stats = df.where(x.isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        quartiles.alias("_q"),
        F.avg(x).alias("mean"),
    ).select(*group_cols, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"), "mean")
    fences = _fence_summary(value_counts(df, group_cols, value), group_cols, value, stats, "q1", "q3")
    out = join_nullsafe(stats, fences, group_cols)
    return out.select(*group_cols, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      F.col("outliers").cast("long").alias("outliers"), "mean")


def _value_at_rank(rank1: Column) -> Column:
    """Inside an aggregate over cumulative value counts: the value whose rank range holds ``rank1``."""
    return F.max(F.when((F.col("_cum") - F.col("_w") < rank1) & (rank1 <= F.col("_cum")), F.col("_v")))


def box_hinges(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Tukey box statistics per group: hinges at depth floor((n + 3) / 2) / 2 from each end.

    A hinge is the mean of the values at ranks floor(d) and ceil(d) from its end. Ranks are
    found in the running sum over value counts, so a group costs one row per distinct value.
    """
    vc = value_counts(df, group_cols, value).withColumnRenamed(value, "_v")
    g = Window.partitionBy(*group_cols)
    ranked = vc.withColumn("_cum", F.sum("_w").over(g.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)))
    ranked = ranked.withColumn("_n", F.sum("_w").over(g))
    n = F.col("_n")
    d = F.floor((n + 3) / 2) / 2
    lo_a, lo_b = F.floor(d), F.ceil(d)
    hi_a, hi_b = n + 1 - F.floor(d), n + 1 - F.ceil(d)
    med_a, med_b = F.floor((n + 1) / 2), F.ceil((n + 1) / 2)
    stats = ranked.groupBy(*group_cols).agg(
        F.max("_n").alias("n"),
        ((_value_at_rank(lo_a) + _value_at_rank(lo_b)) / 2).alias("lower_hinge"),
        ((_value_at_rank(med_a) + _value_at_rank(med_b)) / 2).alias("median"),
        ((_value_at_rank(hi_a) + _value_at_rank(hi_b)) / 2).alias("upper_hinge"),
    )
    fences = _fence_summary(
        vc.withColumnRenamed("_v", value), group_cols, value, stats, "lower_hinge", "upper_hinge"
    )
    out = join_nullsafe(stats, fences, group_cols)
    return out.select(*group_cols, F.col("n").cast("long").alias("n"), "lower_hinge", "median", "upper_hinge",
                      "lower_whisker", "upper_whisker", F.col("outliers").cast("long").alias("outliers"))


def describe(df: DataFrame, group_cols: Sequence[str], value: str, t_critical: float | None = None) -> DataFrame:
    """n, median, mean, standard error, optional interval half-width, variance, sd and cv per group.

    The interval is ``t_critical * se`` only when the caller supplies the critical value.
    """
    x = F.col(value)
    agg = df.where(x.isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.median(x).alias("median"),
        F.avg(x).alias("mean"),
        F.var_samp(x).alias("variance"),
        F.stddev_samp(x).alias("sd"),
    )
    n = F.col("n")
    var = F.when(n >= 2, F.col("variance"))
    sd = F.when(n >= 2, F.col("sd"))
    se = sd / F.sqrt(n)
    ci = (F.lit(t_critical) * se) if t_critical is not None else F.lit(None).cast("double")
    return agg.select(
        *group_cols, "n", "median", "mean", se.alias("se"), ci.alias("ci95"), var.alias("variance"),
        sd.alias("sd"), F.when(F.col("mean") != 0, sd / F.col("mean")).alias("cv"),
    )


def column_percent(counts: DataFrame, row: str, col: str, n: str = "n", digits: int = 2) -> DataFrame:
    """Add ``pct`` = 100 * n / total of the cell's column, rounded half to even."""
    total = F.sum(n).over(Window.partitionBy(col))
    return counts.withColumn("pct", F.bround(100 * F.col(n) / total, digits))
