"""Counts and shares of flights.

All of these are hash aggregations with map-side partial aggregation, so a
hot key (a hub airport, a large carrier) is pre-aggregated in every task
before the shuffle. Windows without a partition run only on aggregated rows
whose number is bounded by a dimension's cardinality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.schema import COUNT_DIMENSIONS


def count_by_dimension(flights: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """Flights per value of several dimensions in one scan and one shuffle.

    Each row is expanded into one (dimension, value) pair per dimension and
    the pairs are counted together; a null value forms its own group.
    """
    dims = dimensions or COUNT_DIMENSIONS
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
    return flights.select(F.inline(pairs)).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))


def count_by(flights: DataFrame, *keys: str, name: str = "flights") -> DataFrame:
    return flights.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_share(
    flights: DataFrame,
    key: str,
    k: int,
    names: DataFrame | None = None,
    name_key: str | None = None,
    name_col: str | None = None,
) -> DataFrame:
    """The k most frequent values of ``key`` with share and cumulative share of all rows.

    Ties in count go to the smaller value. The top k is taken with a bounded
    ``orderBy().limit(k)`` (a per-task heap of k rows), and the optional name
    lookup joins only those k rows.
    """
    counts = count_by(flights, key)
    total = counts.agg(F.sum("flights")).scalar()
    top = counts.orderBy(F.col("flights").desc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col("flights").desc(), F.col(key).asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        top.withColumn("rank", F.row_number().over(order).cast("int"))
        .withColumn("share", F.try_divide(F.col("flights"), total))
        .withColumn("cumulative_share", F.sum("share").over(running))
    )
    if names is not None:
        lookup = names.select(F.col(name_key).alias(key), F.col(name_col))
        ranked = F.broadcast(ranked).join(lookup, on=key, how="left")
    return ranked


def group_size_summary(flights: DataFrame) -> DataFrame:
    """Mean and median number of flights per airport, as origin and as destination.

    Both sides come from one pass over the flights.
    """
    sides = {"origin": "ORIGIN", "dest": "DEST"}
    ends = F.array(*[F.struct(F.lit(side).alias("side"), F.col(key).alias("airport")) for side, key in sides.items()])
    counts = count_by(flights.select(F.inline(ends)), "side", "airport")

    def summary(side: str) -> Column:
        n = F.when(F.col("side") == side, F.col("flights"))
        return F.struct(
            F.lit(side).alias("side"),
            F.count(n).alias("airports"),
            F.avg(n).alias("mean_flights"),
            F.median(n).cast("double").alias("median_flights"),
        )

    return counts.agg(F.array(*map(summary, sides)).alias("sides")).select(F.inline("sides"))


def departure_status_shares(flights: DataFrame) -> DataFrame:
    """Flights and share by departure status: delayed, on_time, early or unknown.

    One conditional aggregate gives all four counts, so every status appears,
    zero counts included, and the shares sum to 1.
    """
    d = F.col("DEP_DELAY")
    totals = flights.agg(
        F.count(F.lit(1)).alias("all_flights"),
        F.count_if(d > 0).alias("delayed"),
        F.count_if(d == 0).alias("on_time"),
        F.count_if(d < 0).alias("early"),
        F.count_if(d.isNull()).alias("unknown"),
    )
    statuses = ["delayed", "on_time", "early", "unknown"]
    rows = F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).alias("flights")) for s in statuses])
    return totals.select(F.col("all_flights"), F.inline(rows)).select(
        "status", "flights", F.try_divide(F.col("flights"), F.col("all_flights")).alias("share")
    )


def delay_conditional_rates(flights: DataFrame) -> DataFrame:
    """Share late at both ends, and late arrival given late departure and the reverse.

    A null delay is not late; flights with a late departure and unknown
    arrival stay in the denominator.
    """
    dep_late = F.coalesce(F.col("DEP_DELAY") > 0, F.lit(False))
    arr_late = F.coalesce(F.col("ARR_DELAY") > 0, F.lit(False))
    counts = flights.agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(dep_late & arr_late).alias("both"),
        F.count_if(dep_late).alias("dep_late"),
        F.count_if(arr_late).alias("arr_late"),
    )
    return counts.select(
        "flights",
        F.try_divide(F.col("both"), F.col("flights")).alias("late_both_share"),
        F.try_divide(F.col("both"), F.col("dep_late")).alias("arr_late_given_dep_late"),
        F.try_divide(F.col("both"), F.col("arr_late")).alias("dep_late_given_arr_late"),
    )
