"""Sampling, key slices, and reproducible splits and folds.

Every random choice is a function of the flight key and a seed (see
``tarmac.functions.keys``), so results do not change with partitioning or
row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.keys import fold_number, key_hash, weighted_label
from tarmac.schema import FLIGHT_KEY

# Default seeds: the split and the folds use different ones, so fold and
# split assignments are independent.
SPLIT_SEED = 42
FOLD_SEED = 7
SAMPLE_SEED = 2024


# Hash buckets used to find the sample's cutoff: a bounded histogram (at most
# 2^20 rows) whatever the table size.
SAMPLE_BUCKET_BITS = 20


def exact_sample(df: DataFrame, n: int, seed: int, key: list[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows, uniform without replacement.

    Rows are ranked by a seeded hash of their key and the ``n`` smallest are
    kept, ties broken by the key. A histogram of the hash's top bits (at most
    2^20 buckets) finds the cutoff bucket: the first whose running count
    reaches n; only rows up to it are candidates, about n plus one bucket.
    Rows of buckets before the cutoff are kept outright, and rows are ranked
    only within their own bucket (window groups of about rows / 2^20 rows); the
    cutoff bucket's first ranks fill the remaining places, so a large sample
    never meets in one task.
    """
    key = key or FLIGHT_KEY
    rank = key_hash(seed, key)
    ranked = df.withColumn("_sample_rank", rank).withColumn(
        "_sample_bucket", F.shiftright(F.col("_sample_rank"), 32 - SAMPLE_BUCKET_BITS)
    )
    histogram = ranked.groupBy("_sample_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_sample_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    through = histogram.withColumn("_through", F.sum("_rows").over(running))
    reached = F.col("_through") >= F.lit(n)
    # Without a bucket reaching n, the last bucket is the cutoff and every row is taken.
    cutoff = F.coalesce(F.min(F.when(reached, F.col("_sample_bucket"))), F.max("_sample_bucket"))
    before = F.coalesce(
        F.min(F.when(reached, F.col("_through") - F.col("_rows"))),
        F.sum("_rows") - F.max_by("_rows", "_sample_bucket"),
    )
    edge = through.agg(F.struct(cutoff.alias("bucket"), before.alias("before"))).scalar()
    within = Window.partitionBy("_sample_bucket").orderBy("_sample_rank", *key)
    candidates = ranked.filter(F.col("_sample_bucket") <= edge.getField("bucket"))
    kept = candidates.withColumn("_sample_pos", F.row_number().over(within)).filter(
        (F.col("_sample_bucket") < edge.getField("bucket"))
        | (F.col("_sample_pos") <= F.lit(n) - edge.getField("before"))
    )
    return kept.drop("_sample_rank", "_sample_bucket", "_sample_pos")


def key_slice(df: DataFrame, column: str, first: int, last: int) -> DataFrame:
    """Rows whose ``column`` is among the ``first``-th to ``last``-th distinct non-null values.

    Values sort ascending: numbers by value, text by code point. The sorted
    distinct values from ``first`` to ``last`` are exactly the values between
    the ``first``-th and the ``last``-th, so the slice is a range filter on
    the column with those two bounds (one scalar subquery), evaluated in
    every task: no join and no broadcast, however wide the slice.
    """
    if first < 1 or last < first:
        return df.limit(0).withColumn("slice_value", F.lit(None).cast("string"))
    chosen = (
        df.select(F.col(column).alias("_slice_key"))
        .filter(F.col("_slice_key").isNotNull())
        .distinct()
        .orderBy("_slice_key")
        .offset(first - 1)
        .limit(last - first + 1)
    )
    bounds = chosen.agg(F.struct(F.min("_slice_key").alias("lo"), F.max("_slice_key").alias("hi"))).scalar()
    kept = df.filter((F.col(column) >= bounds.getField("lo")) & (F.col(column) <= bounds.getField("hi")))
    return kept.withColumn("slice_value", F.col(column).cast("string"))


def assign_split(df: DataFrame, seed: int = SPLIT_SEED, weights: dict[str, float] | None = None, name: str = "split") -> DataFrame:
    """Label each row with a weighted part, training 0.75 and validation 0.25 by default."""
    weights = weights or {"training": 0.75, "validation": 0.25}
    return df.withColumn(name, weighted_label(seed, weights))


def assign_folds(df: DataFrame, k: int = 5, seed: int = FOLD_SEED, name: str = "fold") -> DataFrame:
    """Label each row with a fold from 1 to k of equal weight."""
    return df.withColumn(name, fold_number(seed, k))


def in_period(df: DataFrame, year: int | None = None, day: str | None = None) -> DataFrame:
    """Rows of one year and/or one date; both filters reach the parquet scan."""
    if year is not None:
        df = df.filter(F.col("YEAR") == F.lit(int(year)))
    if day is not None:
        df = df.filter(F.col("FL_DATE") == F.lit(day).cast("date"))
    return df
