"""What is known before a flight leaves: earlier delays around it, and the queue on the ground."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.schema import FLIGHT_KEY

# Whose earlier flights count, by the prefix of the result's columns.
HISTORIES = {"route": ["ORIGIN", "DEST"], "carrier": ["UNIQUE_CARRIER"], "origin": ["ORIGIN"]}


def earlier_delays(flights: DataFrame, keys: list[str], prefix: str, days: int) -> DataFrame:
    """Per key and flight date, the flights of the ``days`` before with an arrival delay, and their mean.

    Days are summed first, so a window sees one row a day however many flights a hub has.
    """
    daily = flights.groupBy(*keys, "FL_DATE").agg(F.count("ARR_DELAY").alias("n"), F.sum("ARR_DELAY").alias("total"))
    before = Window.partitionBy(*keys).orderBy(F.unix_date("FL_DATE")).rangeBetween(-days, -1)
    n = F.coalesce(F.sum("n").over(before), F.lit(0))
    return daily.select(
        *keys,
        "FL_DATE",
        n.alias(f"{prefix}_flights"),
        F.when(n > 0, F.sum("total").over(before) / n).alias(f"{prefix}_mean_delay"),
    )


def with_delay_history(flights: DataFrame, days: int = 28) -> DataFrame:
    """Add how many flights of the same route, carrier and origin landed in the days before, and how late on average."""
    # All are summed from the given flights: from joined ones, each history would repeat the joins before it.
    # A route has few flights a day, so one shuffle of its flights serves both the sums of days and the window over them.
    rows = {"route": flights.repartition(*HISTORIES["route"])}
    earlier = {prefix: earlier_delays(rows.get(prefix, flights), keys, prefix, days) for prefix, keys in HISTORIES.items()}
    for prefix, keys in HISTORIES.items():
        flights = flights.join(earlier[prefix], [*keys, "FL_DATE"])
    return flights


def _minutes(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60e6)


def taxi_queues(flights: DataFrame) -> DataFrame:
    """Taxi times of each departure, and the flights taxiing out at its airport when it left the gate.

    Those are the ones that had left a gate before, less the ones that had taken
    off. Both are running counts of moments, kept per airport and day and
    carried from day to day, so a hub's rows never meet in one window.
    """
    kept = flights.filter(F.col("WHEELS_OFF") >= F.col("GATE_OUT"))
    left = F.struct(F.col("GATE_OUT").alias("at"), F.lit(1).alias("out"), F.lit(0).alias("off"))
    at_once = (F.col("WHEELS_OFF") == F.col("GATE_OUT")).cast("int")
    # Flights that take off at the moment they leave are in no queue.
    gone = F.struct(F.col("WHEELS_OFF").alias("at"), F.lit(0).alias("out"), F.lit(1).alias("off"))
    moves = kept.select("ORIGIN", at_once.alias("at_once"), F.inline(F.array(left, gone)))
    moments = moves.groupBy("ORIGIN", "at").agg(
        F.sum("out").alias("out"), F.sum("off").alias("off"), F.sum(F.col("off") * F.col("at_once")).alias("at_once")
    )
    moments = moments.withColumn("day", F.to_date("at"))
    days = moments.groupBy("ORIGIN", "day").agg(F.sum(F.col("out") - F.col("off")).alias("change"))
    earlier_days = Window.partitionBy("ORIGIN").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("ORIGIN", "day", F.coalesce(F.sum("change").over(earlier_days), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("ORIGIN", "day").orderBy("at")
    waiting = F.sum(F.col("out") - F.col("off")).over(so_far) - F.col("out") + F.col("at_once")
    moments = moments.filter("day is not null").withColumn("waiting", waiting).join(days, ["ORIGIN", "day"])
    queue = moments.select("ORIGIN", F.col("at").alias("GATE_OUT"), (F.col("waiting") + F.col("carried")).alias("queue"))
    return kept.join(queue, ["ORIGIN", "GATE_OUT"]).select(
        *FLIGHT_KEY,
        _minutes("GATE_OUT", "WHEELS_OFF").alias("taxi_out"),
        _minutes("WHEELS_ON", "GATE_IN").alias("taxi_in"),
        "queue",
    )
