"""Flight versioning: collapse deliveries into one current row per flight.

Deliveries repeat files (exact copies) and restate flights in later
corrections. The current version of a flight is its row with the latest load
time; rows of one flight loaded at the same time are identical.

The plan is one shuffle on the flight key. ``row_number() == 1`` lets Spark
insert a partial top-1 (``WindowGroupLimit``) before the exchange, so repeats
that sit next to each other are dropped map-side, and only the columns a
caller later uses are carried through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.schema import FLIGHT_KEY, LOADED_AT


def current_flights(rows: DataFrame, key: list[str] | None = None, loaded_at: str = LOADED_AT) -> DataFrame:
    """Keep one row per flight key: the one with the greatest load time."""
    key = key or FLIGHT_KEY
    latest_first = Window.partitionBy(*key).orderBy(F.col(loaded_at).desc())
    return (
        rows.withColumn("_version_rank", F.row_number().over(latest_first))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def merge_flight_versions(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery into a current table.

    The result keeps, per flight, the row with the later load time. Merging is
    commutative and idempotent: deliveries merged in any order, or twice, give
    the same table, and a row never replaces one loaded later.
    """
    return current_flights(current.unionByName(delivery))


def delivery_quality(rows: DataFrame, late_after_days: int = 45) -> DataFrame:
    """Per delivered file: rows, exact repeats, superseded rows and late rows.

    - ``repeat_rows``: rows minus distinct rows. Rows of one flight loaded at
      the same instant are identical, so each (flight, load time) group of
      ``c`` rows holds ``c - 1`` repeats.
    - ``superseded_rows``: rows whose flight has a later load anywhere.
    - ``late_rows``: rows loaded more than ``late_after_days`` days after
      midnight UTC of the first day of the month after the flight's month.

    Copies collapse first in a partially aggregated count per (flight, load
    time), so even a flight repeated a billion times reaches the window below
    as one row per task; the window then sees a few load times per flight.
    """
    loads = rows.groupBy(*FLIGHT_KEY, LOADED_AT, "SOURCE_FILE").agg(F.count(F.lit(1)).alias("_copies"))
    loaded = F.col(LOADED_AT)
    month_end = F.add_months(F.trunc("FL_DATE", "month"), 1)
    late_limit = (F.unix_date(month_end) + F.lit(late_after_days)).cast("long") * F.lit(86_400_000_000)
    copies = F.col("_copies")
    marked = loads.select(
        "SOURCE_FILE",
        loaded,
        copies,
        F.when(loaded < F.max(loaded).over(Window.partitionBy(*FLIGHT_KEY)), copies).otherwise(0).alias("_superseded"),
        F.when(F.unix_micros(loaded) > late_limit, copies).otherwise(0).alias("_late"),
    )
    return marked.groupBy("SOURCE_FILE").agg(
        F.sum(copies).alias("rows"),
        F.sum(copies - 1).alias("repeat_rows"),
        F.sum("_superseded").cast("long").alias("superseded_rows"),
        F.sum("_late").cast("long").alias("late_rows"),
        F.min(loaded).alias("first_loaded"),
        F.max(loaded).alias("last_loaded"),
    )
