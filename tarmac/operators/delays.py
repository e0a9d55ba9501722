"""Delay summaries by carrier, airport, route, part of day and time.

Means, minima and maxima aggregate partially in every task. Exact medians
use ``median``, whose buffer holds one count per distinct value; delays are
whole minutes, so that buffer stays small even for a hub with a third of all
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import clock_hour, clock_minute, clock_number, daypart
from tarmac.schema import FLIGHT_KEY


def mean_by(flights: DataFrame, keys: list[str], value: str = "DEP_DELAY_NEW", name: str = "mean_dep_delay_new") -> DataFrame:
    """Flights and mean of a measure (nulls ignored) per key."""
    return flights.groupBy(*keys).agg(F.count(F.lit(1)).alias("flights"), F.avg(value).alias(name))


def route_delay_summary(flights: DataFrame, value: str = "DEP_DELAY_NEW") -> DataFrame:
    """Min, mean and max of a delay per directional route, with a worst-first position.

    Routes are bounded by the square of the airport count, so ranking the
    aggregated rows in one window is cheap.
    """
    route = F.concat_ws("-", F.col("ORIGIN"), F.col("DEST"))
    per_route = flights.groupBy(route.alias("route")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.min(value).cast("double").alias("min_delay"),
        F.avg(value).alias("mean_delay"),
        F.max(value).cast("double").alias("max_delay"),
    )
    order = Window.orderBy(F.col("mean_delay").desc_nulls_last(), F.col("route").asc())
    return per_route.withColumn("position", F.row_number().over(order).cast("int"))


def busiest(flights: DataFrame, key: str, k: int) -> DataFrame:
    """The k values of ``key`` with the most flights, ties to the smaller value."""
    counts = flights.groupBy(key).agg(F.count(F.lit(1)).alias("flights"))
    return counts.orderBy(F.col("flights").desc(), F.col(key).asc()).limit(k)


def spread_stats(flights: DataFrame, key: str, value: str = "DEP_DELAY_NEW") -> DataFrame:
    """Flights per key, and count, mean, median, sample sd and standard error (sd / sqrt(n)) of a measure."""
    x = F.col(value)
    stats = flights.groupBy(key).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.median(x).cast("double").alias("median"),
        F.stddev_samp(x).alias("sd"),
    )
    return stats.withColumn("se", F.col("sd") / F.sqrt(F.col("n")))


def origin_delay_stats(flights: DataFrame, hubs: list[str] | None = None, top: int = 10) -> DataFrame:
    """Delay spread for hub origins: a given list, or the ``top`` busiest origins, equal ones by code.

    The busiest are picked from the finished figures, so the flights are read once.
    """
    if hubs is None:
        stats = spread_stats(flights, "ORIGIN").orderBy(F.col("flights").desc(), "ORIGIN").limit(top)
    else:
        stats = spread_stats(flights.filter(F.col("ORIGIN").isin(hubs)), "ORIGIN")
    return stats.select("ORIGIN", "n", "mean", "median", "sd", "se")


def worst_with_ties(flights: DataFrame, key: str = "ORIGIN", value: str = "DEP_DELAY_NEW", top: int = 10) -> DataFrame:
    """Values of ``key`` whose mean delay ranks in the top ``top``, keeping ties at the cut."""
    means = flights.groupBy(key).agg(F.avg(value).alias("mean_delay")).filter(F.col("mean_delay").isNotNull())
    ranked = means.withColumn("rank", F.rank().over(Window.orderBy(F.col("mean_delay").desc())).cast("int"))
    return ranked.filter(F.col("rank") <= top)


def with_daypart(flights: DataFrame, clock: str = "CRS_DEP_TIME", name: str = "daypart") -> DataFrame:
    return flights.withColumn(name, daypart(clock_number(clock)))


def delay_rate_by_daypart(flights: DataFrame) -> DataFrame:
    """Share of flights with a late departure in each part of the day, from the same part's flights."""
    return (
        with_daypart(flights)
        .groupBy("daypart")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("DEP_DELAY") > 0).alias("delayed"))
        .withColumn("rate", F.try_divide(F.col("delayed"), F.col("flights")))
    )


def long_delays_by_daypart(flights: DataFrame, threshold: float = 20.0) -> DataFrame:
    return (
        with_daypart(flights)
        .filter(F.col("DEP_DELAY") > threshold)
        .groupBy("daypart")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def late_aircraft_impact(flights: DataFrame) -> DataFrame:
    """Mean departure delay and late-aircraft delay among delayed flights with a late inbound aircraft."""
    kept = flights.filter((F.col("DEP_DELAY") >= 1) & (F.col("LATE_AIRCRAFT_DELAY") > 1))
    return kept.agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("DEP_DELAY_NEW").alias("mean_dep_delay_new"),
        F.avg("LATE_AIRCRAFT_DELAY").alias("mean_late_aircraft_delay"),
    )


def mean_trend(flights: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """Flights and means of several measures per key; output name -> source column."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("flights")]
    aggs += [F.avg(src).alias(name) for name, src in measures.items()]
    return flights.groupBy(*keys).agg(*aggs)


def with_arrival_hour(flights: DataFrame, clock: str = "CRS_ARR_TIME") -> DataFrame:
    return flights.withColumn("hour", clock_hour(clock))


def hourly_arrival_delay(flights: DataFrame, day: str) -> DataFrame:
    """For one date, flights and mean arrival delay per scheduled arrival hour."""
    on_day = flights.filter(F.col("FL_DATE") == F.lit(day).cast("date"))
    return (
        with_arrival_hour(on_day)
        .filter(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("ARR_DELAY").alias("mean_arr_delay"))
    )


def carrier_hourly_delay(flights: DataFrame) -> DataFrame:
    """For every date and carrier, flights and mean arrival delay per scheduled arrival hour."""
    timed = with_arrival_hour(flights).filter(F.col("hour").isNotNull())
    return timed.groupBy("FL_DATE", "UNIQUE_CARRIER", "hour").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("ARR_DELAY").alias("mean_arr_delay")
    )


def restatement_impact(deliveries: DataFrame) -> DataFrame:
    """Per carrier and month, how arrival delays differ between each flight's first and latest load."""
    first, latest = (by("ARR_DELAY", "INGESTED_AT") for by in (F.min_by, F.max_by))
    versions = deliveries.groupBy(*FLIGHT_KEY).agg(first.alias("first"), latest.alias("latest"))
    restated = ~F.col("first").eqNullSafe(F.col("latest"))
    return versions.groupBy("UNIQUE_CARRIER", F.year("FL_DATE").alias("YEAR"), F.month("FL_DATE").alias("MONTH")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(restated).alias("restated"),
        F.count_if(restated & F.col("first").isNull()).alias("filled"),
        F.avg("first").alias("first_mean_arr_delay"),
        F.avg("latest").alias("current_mean_arr_delay"),
    )


def propagated_delay_by_origin(legs: DataFrame, turns: DataFrame) -> DataFrame:
    """Per origin and date, flights that follow an inbound leg of their aircraft, and the delay passed on.

    The part of an inbound delay that the time on the ground beyond the
    airport's minimum turn can't absorb is passed on. ``legs`` holds current
    versions; a window group is one aircraft's day.
    """
    flown = legs.filter((F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0) & F.col("TAIL_NUM").isNotNull())
    day = Window.partitionBy("TAIL_NUM", "FL_DATE").orderBy("SCHED_DEP", "UNIQUE_CARRIER", "FL_NUM", "ORIGIN")
    inbound = F.lag(F.struct("DEST", "SCHED_ARR", "ARR_DELAY")).over(day)
    followed = flown.select("ORIGIN", "FL_DATE", "SCHED_DEP", inbound.alias("inbound")).filter("inbound.DEST = ORIGIN")
    followed = followed.join(turns.select(F.col("airport_code").alias("ORIGIN"), "min_turn"), "ORIGIN", "left")
    ground = (F.unix_micros("SCHED_DEP") - F.unix_micros("inbound.SCHED_ARR")) / 60_000_000
    slack = F.greatest(ground - F.coalesce("min_turn", F.lit(0.0)), F.lit(0.0))
    late = F.col("inbound.ARR_DELAY")
    passed_on = F.when(late.isNotNull(), F.greatest(late - slack, F.lit(0.0)))
    return followed.groupBy("ORIGIN", "FL_DATE").agg(
        F.count(F.lit(1)).alias("flights"), F.sum(passed_on).alias("total_delay"), F.avg(passed_on).alias("mean_delay")
    )


def next_hour_delay(flights: DataFrame) -> DataFrame:
    """Per date and arrival hour, the mean arrival delay and that of the next hour present that day."""
    hourly = (
        with_arrival_hour(flights)
        .filter(F.col("hour").isNotNull())
        .groupBy("FL_DATE", "hour")
        .agg(F.avg("ARR_DELAY").alias("mean_arr_delay"))
    )
    following = Window.partitionBy("FL_DATE").orderBy("hour")
    return hourly.withColumn("next_mean_arr_delay", F.lead("mean_arr_delay").over(following))


def monthly_ontime_rate(flights: DataFrame, on_time_below: float = 15.0, months: int = 12) -> DataFrame:
    """Per carrier and month: operated and on-time flights, the rate, and a trailing rate.

    The trailing rate covers this month and the ``months - 1`` calendar months
    before it; a range frame over a month index counts absent months as zero.
    """
    operated = (F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0) & F.col("ARR_DELAY").isNotNull()
    monthly = flights.groupBy("UNIQUE_CARRIER", "YEAR", "MONTH").agg(
        F.count_if(operated).alias("operated"),
        F.count_if(operated & (F.col("ARR_DELAY") < on_time_below)).alias("on_time"),
    )
    month_index = F.col("YEAR") * 12 + F.col("MONTH")
    trailing = Window.partitionBy("UNIQUE_CARRIER").orderBy(month_index).rangeBetween(-(months - 1), 0)
    return monthly.select(
        "UNIQUE_CARRIER",
        "YEAR",
        "MONTH",
        "operated",
        "on_time",
        F.try_divide(F.col("on_time"), F.col("operated")).alias("rate"),
        F.try_divide(F.sum("on_time").over(trailing), F.sum("operated").over(trailing)).alias("rolling_12m_rate"),
    )


CANCELLATION_CODES = ["A", "B", "C", "D"]
DELAY_CAUSES = {
    "carrier_share": "CARRIER_DELAY",
    "weather_share": "WEATHER_DELAY",
    "nas_share": "NAS_DELAY",
    "security_share": "SECURITY_DELAY",
    "late_aircraft_share": "LATE_AIRCRAFT_DELAY",
}


def cancellation_rates(flights: DataFrame) -> DataFrame:
    """Per carrier and month: flights, cancellations, their share, and cancellations by code."""
    cancelled = F.col("CANCELLED") == 1
    by_code = [F.count_if(cancelled & (F.col("CANCELLATION_CODE") == c)).alias(f"code_{c.lower()}") for c in CANCELLATION_CODES]
    monthly = flights.groupBy("UNIQUE_CARRIER", "YEAR", "MONTH").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(cancelled).alias("cancelled"), *by_code
    )
    return monthly.select(
        "UNIQUE_CARRIER",
        "YEAR",
        "MONTH",
        "flights",
        "cancelled",
        F.try_divide(F.col("cancelled"), F.col("flights")).alias("cancelled_share"),
        *[f"code_{c.lower()}" for c in CANCELLATION_CODES],
    )


def delay_cause_shares(flights: DataFrame, late_from: float = 15.0) -> DataFrame:
    """Per carrier and year: the share of late-arrival minutes attributed to each cause.

    Uses flights at least ``late_from`` minutes late with all five cause
    columns present; shares divide each cause's minutes by all cause minutes.
    """
    causes = list(DELAY_CAUSES.values())
    late = flights.filter(F.col("ARR_DELAY") >= late_from).dropna(subset=causes)
    total = sum((F.col(c) for c in causes[1:]), F.col(causes[0]))
    sums = late.groupBy("UNIQUE_CARRIER", "YEAR").agg(
        F.count(F.lit(1)).alias("delayed_flights"),
        F.sum(total).alias("cause_minutes"),
        *[F.sum(c).alias(f"_{c}") for c in causes],
    )
    return sums.select(
        "UNIQUE_CARRIER",
        "YEAR",
        "delayed_flights",
        "cause_minutes",
        *[F.try_divide(F.col(f"_{c}"), F.col("cause_minutes")).alias(name) for name, c in DELAY_CAUSES.items()],
    )


def aircraft_day_legs(flights: DataFrame) -> DataFrame:
    """Each aircraft's legs of a day in scheduled order, with the delay carried in from the leg before.

    Legs are the flights that were not cancelled and name an aircraft (a
    non-blank TAIL_NUM): an unknown tail identifies no aircraft to chain. They
    are ordered by scheduled departure minute (unreadable clocks last), then
    by flight number, origin and carrier, which makes the order total. Every
    leg after the first gets the previous leg's destination and arrival
    delay, the scheduled turn (minutes from that leg's scheduled arrival to
    this scheduled departure, clocks read as minutes of the same day) and the
    propagated delay: the part of the inbound delay the turn cannot absorb,
    greatest(inbound delay - turn, 0).

    The window is keyed by aircraft and date, so a window group holds one
    aircraft's day, a handful of legs however large the table grows.
    """
    tail = F.trim(F.col("TAIL_NUM"))
    legs = flights.filter((F.col("CANCELLED") == 0) & tail.isNotNull() & (tail != "")).withColumns(
        {"_dep_minute": clock_minute("CRS_DEP_TIME"), "_arr_minute": clock_minute("CRS_ARR_TIME")}
    )
    day = Window.partitionBy("TAIL_NUM", "FL_DATE")
    ordered = day.orderBy(
        F.col("_dep_minute").asc_nulls_last(), F.col("FL_NUM"), F.col("ORIGIN"), F.col("UNIQUE_CARRIER")
    )
    chained = legs.select(
        "TAIL_NUM",
        "FL_DATE",
        F.row_number().over(ordered).alias("leg"),
        F.count(F.lit(1)).over(day).alias("legs"),
        "UNIQUE_CARRIER",
        "FL_NUM",
        "ORIGIN",
        "DEST",
        "CRS_DEP_TIME",
        "CRS_ARR_TIME",
        "DEP_DELAY",
        "ARR_DELAY",
        F.lag("DEST").over(ordered).alias("prev_dest"),
        F.lag("ARR_DELAY").over(ordered).alias("inbound_arr_delay"),
        (F.col("_dep_minute") - F.lag("_arr_minute").over(ordered)).alias("scheduled_turn"),
    )
    propagated = F.greatest(F.col("inbound_arr_delay") - F.col("scheduled_turn"), F.lit(0.0))
    both = F.col("inbound_arr_delay").isNotNull() & F.col("scheduled_turn").isNotNull()
    return chained.withColumn("propagated_delay", F.when(both, propagated))
