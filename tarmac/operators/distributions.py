"""Distribution summaries computed on Spark: kernel densities, histograms and a smoother.

These return the small tables behind density plots, scatter plots and
smoothed curves, so no raw rows leave the cluster.

Kernel density. Per group, kept values within the limits are first counted
per distinct value, so the work below depends on distinct values, not rows.
Each distinct value then contributes only to grid points within ``40 h`` of
it: beyond that the Gaussian weight underflows to exactly 0.0 in double
precision, so the truncated sum equals the full sum. Grid points are
generated per group from its own range (512 rows per group), and every point
is emitted, with density 0 where nothing reaches it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRID_POINTS = 512
# Standardised distance beyond which exp(-z^2 / 2) is exactly 0.0 in double precision.
KERNEL_REACH = 40.0
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def _kept_values(df: DataFrame, value: Column, groups: list[Column], lo: float | None, hi: float | None) -> DataFrame:
    kept = df.select(*groups, value.cast("double").alias("x")).filter(F.col("x").isNotNull())
    if lo is not None:
        kept = kept.filter(F.col("x") >= F.lit(float(lo)))
    if hi is not None:
        kept = kept.filter(F.col("x") <= F.lit(float(hi)))
    return kept


def kernel_density(
    df: DataFrame,
    value: str | Column,
    group: str | Column | None = None,
    lo: float | None = None,
    hi: float | None = None,
    grid_points: int = GRID_POINTS,
) -> DataFrame:
    """Gaussian kernel density on an even grid from the least to the greatest kept value.

    Bandwidth ``h = 0.9 * min(sd, IQR / 1.34) * n^(-1/5)`` (sd alone when the
    IQR is 0), with interpolated quartiles. Groups with fewer than two kept
    values or no spread give no rows. Returns ``grp`` (when grouped),
    ``point`` (1-based), ``x`` and ``density``.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    # Without a group every value belongs to one constant group, so the
    # parameter lookups below stay equi-joins on ``grp``.
    grp = F.lit("*") if group is None else (F.col(group) if isinstance(group, str) else group).cast("string")
    kept = _kept_values(df, value_col, [grp.alias("grp")], lo, hi).filter(F.col("grp").isNotNull())
    found = counted_density(kept.groupBy("grp", "x").agg(F.count(F.lit(1)).alias("c")), ["grp"], grid_points)
    return found if group is not None else found.drop("grp")


def counted_density(counts: DataFrame, keys: list[str], grid_points: int = GRID_POINTS) -> DataFrame:
    """The densities of ``kernel_density`` for each group of ``keys``, from the count ``c`` of each distinct value ``x``."""
    n, total = F.sum("c"), F.sum(F.col("c") * F.col("x"))
    variance = (F.sum(F.col("c") * F.col("x") * F.col("x")) - total * total / n) / (n - 1)
    iqr = F.col("q")[1] - F.col("q")[0]
    spread = F.when(iqr > 0, F.least(F.col("sd"), iqr / 1.34)).otherwise(F.col("sd"))
    params = (
        counts.groupBy(*keys)
        .agg(
            n.alias("n"),
            F.when(n > 1, F.sqrt(F.greatest(variance, F.lit(0.0)))).alias("sd"),
            F.percentile("x", F.array(F.lit(0.25), F.lit(0.75)), F.col("c")).alias("q"),
            F.min("x").alias("x_min"),
            F.max("x").alias("x_max"),
        )
        .filter((F.col("n") >= 2) & (F.col("x_max") > F.col("x_min")))
        .withColumn("h", F.lit(0.9) * spread * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("step", (F.col("x_max") - F.col("x_min")) / F.lit(float(grid_points - 1)))
        .select(*keys, "n", "h", "x_min", "step")
    )

    last = grid_points - 1
    reach = F.lit(KERNEL_REACH) * F.col("h")
    first_idx = F.greatest(F.lit(0), F.ceil((F.col("x") - reach - F.col("x_min")) / F.col("step")).cast("int"))
    last_idx = F.least(F.lit(last), F.floor((F.col("x") + reach - F.col("x_min")) / F.col("step")).cast("int"))
    g = F.col("x_min") + F.col("i") * F.col("step")
    z = (g - F.col("x")) / F.col("h")
    weight = F.col("c") * F.exp(-0.5 * z * z) * F.lit(_INV_SQRT_2PI) / (F.col("n") * F.col("h"))
    contributions = (
        counts.join(params, on=keys, how="inner")
        .filter(last_idx >= first_idx)
        .select(*keys, "x", "c", "n", "h", "x_min", "step", F.explode(F.sequence(first_idx, last_idx)).alias("i"))
        .select(*keys, "i", weight.alias("w"))
    )
    zeros = params.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(last))).alias("i"), F.lit(0.0).alias("w"))
    grid = params.select(*keys, "x_min", "step")
    density = contributions.unionByName(zeros).groupBy(*keys, "i").agg(F.sum("w").alias("density"))
    return density.join(grid, on=keys, how="inner").select(
        *keys,
        (F.col("i") + 1).cast("int").alias("point"),
        (F.col("x_min") + F.col("i") * F.col("step")).alias("x"),
        "density",
    )


def bin_edge(value: Column, width: float) -> Column:
    """Lower edge of the bin of ``width`` holding the value: floor(v / width) * width."""
    return (F.floor(value.cast("double") / F.lit(float(width))) * F.lit(float(width))).cast("double")


def joint_histogram(
    df: DataFrame, x: str, x_width: float, y: str, y_width: float, group: str | None = None
) -> DataFrame:
    """Counts of rows in rectangular bins of two measures, both non-null, within each non-null ``group`` if given."""
    kept = df.dropna(subset=[x, y] + ([group] if group else []))
    groups = [F.col(group).cast("string").alias("grp")] if group else []
    return kept.groupBy(*groups, bin_edge(F.col(x), x_width).alias("x_lo"), bin_edge(F.col(y), y_width).alias("y_lo")).agg(
        F.count(F.lit(1)).alias("flights")
    )


def histogram_by_group(df: DataFrame, group: str, value: str, width: float) -> DataFrame:
    """Binned counts of a measure within each group, with each bin's share of its group."""
    kept = df.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
    binned = kept.groupBy(F.col(group).cast("string").alias("grp"), bin_edge(F.col(value), width).alias("bin_lo")).agg(
        F.count(F.lit(1)).alias("flights")
    )
    return binned.withColumn("share", F.col("flights") / F.sum("flights").over(Window.partitionBy("grp")))


def local_linear_smoother(
    df: DataFrame, group: str, x: Column, y: str, grid: list[int], half_width: float = 6.0
) -> DataFrame:
    """Tricube-weighted local linear regression of y on x at each grid point, per group.

    Rows are first reduced to (group, x) sums, so the grid pairing runs on at
    most groups x distinct-x rows. With d = x - g and w = (1 - |d/b|^3)^3 for
    |d| < b, sj = sum w d^j and tj = sum w d^j y; the fit is
    (s2 t0 - s1 t1) / (s0 s2 - s1^2), or t0 / s0 when only one distinct x is in
    reach (the denominator is then exactly zero).
    """
    b = float(half_width)
    sums = (
        df.select(F.col(group).alias("grp"), x.cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        .filter(F.col("grp").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("grp", "x")
        .agg(F.count(F.lit(1)).alias("c"), F.sum("y").alias("sy"))
    )
    g_lo, g_hi = min(grid), max(grid)
    first = F.greatest(F.lit(g_lo), (F.floor(F.col("x") - F.lit(b)) + 1).cast("int"))
    last = F.least(F.lit(g_hi), (F.ceil(F.col("x") + F.lit(b)) - 1).cast("int"))
    paired = sums.filter(last >= first).select("grp", "x", "c", "sy", F.explode(F.sequence(first, last)).alias("g"))
    paired = paired.filter(F.col("g").isin(grid))
    d = F.col("x") - F.col("g")
    w = F.pow(F.lit(1.0) - F.pow(F.abs(d) / F.lit(b), 3.0), 3.0)
    fitted = (
        paired.filter(F.abs(d) < F.lit(b))
        .groupBy("grp", "g")
        .agg(
            F.sum(w * F.col("c")).alias("s0"),
            F.sum(w * d * F.col("c")).alias("s1"),
            F.sum(w * d * d * F.col("c")).alias("s2"),
            F.sum(w * F.col("sy")).alias("t0"),
            F.sum(w * d * F.col("sy")).alias("t1"),
            F.count(F.lit(1)).alias("distinct_x"),
        )
        .filter(F.col("s0") > 0)
    )
    local_line = (F.col("s2") * F.col("t0") - F.col("s1") * F.col("t1")) / (
        F.col("s0") * F.col("s2") - F.col("s1") * F.col("s1")
    )
    smoothed = F.when(F.col("distinct_x") > 1, local_line).otherwise(F.col("t0") / F.col("s0"))
    return fitted.select(F.col("grp"), F.col("g").cast("int").alias("hour"), smoothed.alias("smoothed"))
