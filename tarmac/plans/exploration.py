"""Exploratory jobs over the current flights: counts, shares, delay summaries and trends.

Each job takes a session and a data folder and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables;
the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import clock_number
from tarmac.operators import counts, delays
from tarmac.operators.quantiles import percentile_disc
from tarmac.operators.versions import current_flights, delivery_quality
from tarmac.plans.common import current_or_load, with_current
from tarmac.schema import COUNT_DIMENSIONS, MEASURE_COLUMNS
from tarmac.sources.tables import read_airports, read_carriers, read_ontime, read_table

# Shared SQL fragments: a clock read as a number, and the part of day.
_CRS_DEP_NUMBER_SQL = "TRY_CAST(trim(CRS_DEP_TIME) AS DOUBLE)"
_DAYPART_SQL = (
    f"CASE WHEN {_CRS_DEP_NUMBER_SQL} < 1200 THEN 'morning' WHEN {_CRS_DEP_NUMBER_SQL} < 1700 THEN 'afternoon' "
    f"WHEN {_CRS_DEP_NUMBER_SQL} IS NOT NULL THEN 'night' END"
)
_ARR_CLOCK_SQL = "TRY_CAST(trim(CRS_ARR_TIME) AS INTEGER)"
_ARR_HOUR_SQL = (
    f"CASE WHEN regexp_full_match(trim(CRS_ARR_TIME), '[0-9]{{1,4}}') AND {_ARR_CLOCK_SQL} <= 2400 "
    f"AND {_ARR_CLOCK_SQL} % 100 < 60 THEN CAST(({_ARR_CLOCK_SQL} // 100) % 24 AS INTEGER) END"
)


# --- SQL and counts -------------------------------------------------------

CARRIER_COUNT_SQL = "SELECT UNIQUE_CARRIER, COUNT(UNIQUE_CARRIER) AS n FROM AIR GROUP BY UNIQUE_CARRIER"

SQL_CARRIER_COUNT_SQL = with_current(CARRIER_COUNT_SQL.replace("FROM AIR", "FROM current"))


def sql_carrier_count(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Register the current flights as ``air`` and count flights per carrier in SQL text.

    ``COUNT(UNIQUE_CARRIER)`` skips nulls, so a null carrier would form a row with n = 0.
    Temp view names are case-insensitive, so the query can say ``AIR``.
    """
    current_or_load(spark, data_dir, flights).createOrReplaceTempView("air")
    return spark.sql(CARRIER_COUNT_SQL)


COUNT_BY_DIMENSION_SQL = with_current(
    "\nUNION ALL\n".join(
        f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, COUNT(*) AS n FROM current GROUP BY {d}"
        for d in COUNT_DIMENSIONS
    )
)


def count_by_dimension(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Flights per carrier, year, month, weekday, day of month, origin, destination and state, in one job."""
    return counts.count_by_dimension(current_or_load(spark, data_dir, flights))


TOP_CARRIERS_SHARE_SQL = with_current(
    """, counts AS (SELECT UNIQUE_CARRIER AS carrier, COUNT(*) AS flights FROM current GROUP BY 1),
ranked AS (
  SELECT carrier, flights,
         CAST(row_number() OVER (ORDER BY flights DESC, carrier) AS INTEGER) AS rank,
         CAST(flights AS DOUBLE) / SUM(flights) OVER () AS share
  FROM counts)
SELECT r.rank, r.carrier, c.carrier_name, r.flights, r.share,
       SUM(r.share) OVER (ORDER BY r.rank) AS cumulative_share
FROM ranked r LEFT JOIN carriers c ON c.carrier_code = r.carrier
WHERE r.rank <= 5"""
)


def top_carriers_share(spark: SparkSession, data_dir: str, k: int = 5, flights: DataFrame | None = None) -> DataFrame:
    """The five carriers with the most flights, named, with their share and cumulative share."""
    top = counts.top_share(
        current_or_load(spark, data_dir, flights),
        "UNIQUE_CARRIER",
        k,
        names=read_carriers(spark, data_dir),
        name_key="carrier_code",
        name_col="carrier_name",
    )
    return top.select(
        "rank", F.col("UNIQUE_CARRIER").alias("carrier"), "carrier_name", "flights", "share", "cumulative_share"
    )


GROUP_SIZE_SUMMARY_SQL = with_current(
    """, o AS (SELECT ORIGIN, COUNT(*) AS n FROM current GROUP BY 1),
d AS (SELECT DEST, COUNT(*) AS n FROM current GROUP BY 1)
SELECT 'origin' AS side, COUNT(*) AS airports, AVG(n) AS mean_flights, CAST(MEDIAN(n) AS DOUBLE) AS median_flights FROM o
UNION ALL
SELECT 'dest', COUNT(*), AVG(n), CAST(MEDIAN(n) AS DOUBLE) FROM d"""
)


def group_size_summary(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Mean and median flights per airport, as origin and as destination."""
    return counts.group_size_summary(current_or_load(spark, data_dir, flights))


DEPARTURE_STATUS_SHARES_SQL = with_current(
    """, t AS (
  SELECT COUNT(*) AS total,
         COUNT(*) FILTER (WHERE DEP_DELAY > 0) AS delayed,
         COUNT(*) FILTER (WHERE DEP_DELAY = 0) AS on_time,
         COUNT(*) FILTER (WHERE DEP_DELAY < 0) AS early,
         COUNT(*) FILTER (WHERE DEP_DELAY IS NULL) AS unknown
  FROM current)
SELECT 'delayed' AS status, delayed AS flights, CAST(delayed AS DOUBLE) / NULLIF(total, 0) AS share FROM t
UNION ALL SELECT 'on_time', on_time, CAST(on_time AS DOUBLE) / NULLIF(total, 0) FROM t
UNION ALL SELECT 'early', early, CAST(early AS DOUBLE) / NULLIF(total, 0) FROM t
UNION ALL SELECT 'unknown', unknown, CAST(unknown AS DOUBLE) / NULLIF(total, 0) FROM t"""
)


def departure_status_shares(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Flights and share that departed late, on time, early, or with unknown delay."""
    return counts.departure_status_shares(current_or_load(spark, data_dir, flights))


DELAY_CONDITIONAL_RATES_SQL = with_current(
    """, t AS (
  SELECT COUNT(*) AS flights,
         COUNT(*) FILTER (WHERE DEP_DELAY > 0 AND ARR_DELAY > 0) AS both_late,
         COUNT(*) FILTER (WHERE DEP_DELAY > 0) AS dep_late,
         COUNT(*) FILTER (WHERE ARR_DELAY > 0) AS arr_late
  FROM current)
SELECT flights,
       CAST(both_late AS DOUBLE) / NULLIF(flights, 0) AS late_both_share,
       CAST(both_late AS DOUBLE) / NULLIF(dep_late, 0) AS arr_late_given_dep_late,
       CAST(both_late AS DOUBLE) / NULLIF(arr_late, 0) AS dep_late_given_arr_late
FROM t"""
)


def delay_conditional_rates(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Share late at both ends; chance of a late arrival given a late departure and the reverse."""
    return counts.delay_conditional_rates(current_or_load(spark, data_dir, flights))


TOP_K_ORIGINS_SQL = with_current(
    """, ranked AS (
  SELECT ORIGIN, COUNT(*) AS flights,
         CAST(row_number() OVER (ORDER BY COUNT(*) DESC, ORIGIN) AS INTEGER) AS rank
  FROM current GROUP BY ORIGIN)
SELECT r.rank, r.ORIGIN, r.flights, a.city_name
FROM ranked r LEFT JOIN airports a ON a.airport_code = r.ORIGIN
WHERE r.rank <= 50"""
)


def top_k_origins(spark: SparkSession, data_dir: str, k: int = 50, flights: DataFrame | None = None) -> DataFrame:
    """The k busiest origins with their city; fewer rows when there are fewer origins."""
    top = delays.busiest(current_or_load(spark, data_dir, flights), "ORIGIN", k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("flights").desc(), F.col("ORIGIN").asc())).cast("int")
    )
    cities = read_airports(spark, data_dir).select(F.col("airport_code").alias("ORIGIN"), "city_name")
    return F.broadcast(ranked).join(cities, on="ORIGIN", how="left").select("rank", "ORIGIN", "flights", "city_name")


# --- delay summaries ---------------------------------------------------------

MEAN_DELAY_BY_CARRIER_SQL = with_current(
    "SELECT UNIQUE_CARRIER, COUNT(*) AS flights, AVG(DEP_DELAY_NEW) AS mean_dep_delay_new FROM current GROUP BY 1"
)


def mean_delay_by_carrier(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Mean departure delay, floored at zero, per carrier."""
    return delays.mean_by(current_or_load(spark, data_dir, flights), ["UNIQUE_CARRIER"])


MEAN_DELAY_BY_CARRIER_WEEKDAY_SQL = with_current(
    "SELECT UNIQUE_CARRIER, DAY_OF_WEEK, COUNT(*) AS flights, AVG(DEP_DELAY_NEW) AS mean_dep_delay_new "
    "FROM current GROUP BY 1, 2"
)


def mean_delay_by_carrier_weekday(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Mean departure delay, floored at zero, per carrier and day of week."""
    return delays.mean_by(current_or_load(spark, data_dir, flights), ["UNIQUE_CARRIER", "DAY_OF_WEEK"])


ROUTE_DELAY_SUMMARY_SQL = with_current(
    """, r AS (
  SELECT ORIGIN || '-' || DEST AS route, COUNT(*) AS flights,
         CAST(MIN(DEP_DELAY_NEW) AS DOUBLE) AS min_delay, AVG(DEP_DELAY_NEW) AS mean_delay,
         CAST(MAX(DEP_DELAY_NEW) AS DOUBLE) AS max_delay
  FROM current GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY mean_delay DESC NULLS LAST, route) AS INTEGER) AS position FROM r"""
)


def route_delay_summary(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Min, mean and max departure delay per directional route, worst mean first."""
    return delays.route_delay_summary(current_or_load(spark, data_dir, flights))


ORIGIN_DELAY_STATS_SQL = with_current(
    """, hubs AS (SELECT ORIGIN FROM current GROUP BY ORIGIN ORDER BY COUNT(*) DESC, ORIGIN LIMIT 10)
SELECT ORIGIN, COUNT(DEP_DELAY_NEW) AS n, AVG(DEP_DELAY_NEW) AS mean,
       CAST(MEDIAN(DEP_DELAY_NEW) AS DOUBLE) AS median, STDDEV_SAMP(DEP_DELAY_NEW) AS sd,
       STDDEV_SAMP(DEP_DELAY_NEW) / SQRT(COUNT(DEP_DELAY_NEW)) AS se
FROM current WHERE ORIGIN IN (SELECT ORIGIN FROM hubs) GROUP BY ORIGIN"""
)


def origin_delay_stats(spark: SparkSession, data_dir: str, hubs: list[str] | None = None, flights: DataFrame | None = None) -> DataFrame:
    """Count, mean, median, sd and standard error of departure delay at hub origins.

    Without a hub list, the ten busiest origins are the hubs.
    """
    return delays.origin_delay_stats(current_or_load(spark, data_dir, flights), hubs=hubs)


WORST_ORIGINS_WITH_TIES_SQL = with_current(
    """, m AS (SELECT ORIGIN, AVG(DEP_DELAY_NEW) AS mean_delay FROM current GROUP BY 1 HAVING AVG(DEP_DELAY_NEW) IS NOT NULL),
r AS (SELECT ORIGIN, mean_delay, CAST(rank() OVER (ORDER BY mean_delay DESC) AS INTEGER) AS rank FROM m)
SELECT * FROM r WHERE rank <= 10"""
)


def worst_origins_with_ties(spark: SparkSession, data_dir: str, top: int = 10, flights: DataFrame | None = None) -> DataFrame:
    """Origins with the ten highest mean departure delays, keeping ties at the cut."""
    return delays.worst_with_ties(current_or_load(spark, data_dir, flights), "ORIGIN", "DEP_DELAY_NEW", top)


COLUMN_CENTER_STATS_SQL = with_current(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, COUNT(x) AS n, AVG(x) AS mean, CAST(MEDIAN(x) AS DOUBLE) AS median, "
        f"MIN(x) AS min, MAX(x) AS max FROM (SELECT "
        + (_CRS_DEP_NUMBER_SQL if c == "CRS_DEP_TIME" else f"CAST({c} AS DOUBLE)")
        + " AS x FROM current)"
        for c in MEASURE_COLUMNS
    )
)


def measure_columns(flights: DataFrame) -> DataFrame:
    """The main measures as doubles; the scheduled departure clock read as a number."""
    return flights.select(
        *[(clock_number(c) if c == "CRS_DEP_TIME" else F.col(c).cast("double")).alias(c) for c in MEASURE_COLUMNS]
    )


def column_center_stats(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Count, mean, median, min and max of the main measures, nulls ignored, in one aggregate."""
    measures = measure_columns(current_or_load(spark, data_dir, flights))
    aggs = []
    for c in MEASURE_COLUMNS:
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.median(x).cast("double").alias(f"{c}__median"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = measures.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__median").alias("median"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in MEASURE_COLUMNS
        ]
    )
    return wide.select(F.inline(rows))


DELAY_RATE_BY_DAYPART_SQL = with_current(
    f"""SELECT {_DAYPART_SQL} AS daypart, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE DEP_DELAY > 0) AS delayed,
       CAST(COUNT(*) FILTER (WHERE DEP_DELAY > 0) AS DOUBLE) / COUNT(*) AS rate
FROM current GROUP BY 1"""
)


def delay_rate_by_daypart(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Share of flights with a late departure per part of the scheduled departure day."""
    return delays.delay_rate_by_daypart(current_or_load(spark, data_dir, flights))


LONG_DELAYS_BY_DAYPART_SQL = with_current(
    f"SELECT {_DAYPART_SQL} AS daypart, COUNT(*) AS flights FROM current WHERE DEP_DELAY > 20 GROUP BY 1"
)


def long_delays_by_daypart(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Flights departing more than twenty minutes late per part of the day."""
    return delays.long_delays_by_daypart(current_or_load(spark, data_dir, flights))


LATE_AIRCRAFT_IMPACT_SQL = with_current(
    """SELECT COUNT(*) AS flights, AVG(DEP_DELAY_NEW) AS mean_dep_delay_new,
       AVG(LATE_AIRCRAFT_DELAY) AS mean_late_aircraft_delay
FROM current WHERE DEP_DELAY >= 1 AND LATE_AIRCRAFT_DELAY > 1"""
)


def late_aircraft_impact(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Mean departure and late-aircraft delay among delayed flights with a late inbound aircraft."""
    return delays.late_aircraft_impact(current_or_load(spark, data_dir, flights))


# --- trends ----------------------------------------------------------------

YEARLY_DELAY_TREND_SQL = with_current(
    """SELECT YEAR, COUNT(*) AS flights, AVG(DEP_DELAY) AS mean_dep_delay, AVG(DEP_DELAY_NEW) AS mean_dep_delay_new,
       AVG(ARR_DELAY) AS mean_arr_delay, AVG(ARR_DELAY_NEW) AS mean_arr_delay_new
FROM current GROUP BY YEAR"""
)


def yearly_delay_trend(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Per year, mean signed and floored departure and arrival delays."""
    return delays.mean_trend(
        current_or_load(spark, data_dir, flights),
        ["YEAR"],
        {
            "mean_dep_delay": "DEP_DELAY",
            "mean_dep_delay_new": "DEP_DELAY_NEW",
            "mean_arr_delay": "ARR_DELAY",
            "mean_arr_delay_new": "ARR_DELAY_NEW",
        },
    )


MONTHLY_DELAY_TREND_SQL = with_current(
    "SELECT MONTH, COUNT(*) AS flights, AVG(DEP_DELAY) AS mean_dep_delay, AVG(ARR_DELAY) AS mean_arr_delay "
    "FROM current GROUP BY MONTH"
)


def monthly_delay_trend(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Per calendar month, all years pooled, mean departure and arrival delay."""
    return delays.mean_trend(
        current_or_load(spark, data_dir, flights), ["MONTH"], {"mean_dep_delay": "DEP_DELAY", "mean_arr_delay": "ARR_DELAY"}
    )


HOURLY_ARRIVAL_DELAY_SQL = with_current(
    f"""SELECT {_ARR_HOUR_SQL} AS hour, COUNT(*) AS flights, AVG(ARR_DELAY) AS mean_arr_delay
FROM current WHERE FL_DATE = DATE '2000-01-01' AND {_ARR_HOUR_SQL} IS NOT NULL GROUP BY 1"""
)


def hourly_arrival_delay(spark: SparkSession, data_dir: str, day: str = "2000-01-01", flights: DataFrame | None = None) -> DataFrame:
    """For one date, mean arrival delay per scheduled arrival hour."""
    return delays.hourly_arrival_delay(current_or_load(spark, data_dir, flights), day)


CARRIER_HOURLY_DELAY_SQL = with_current(
    f"""SELECT FL_DATE, UNIQUE_CARRIER, {_ARR_HOUR_SQL} AS hour, COUNT(*) AS flights, AVG(ARR_DELAY) AS mean_arr_delay
FROM current WHERE {_ARR_HOUR_SQL} IS NOT NULL GROUP BY 1, 2, 3"""
)


def carrier_hourly_delay(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """For every day and carrier, mean arrival delay per scheduled arrival hour."""
    return delays.carrier_hourly_delay(current_or_load(spark, data_dir, flights))


RESTATEMENT_IMPACT_SQL = """WITH v AS (
  SELECT FL_DATE, UNIQUE_CARRIER,
    first_value(ARR_DELAY) OVER w AS a, last_value(ARR_DELAY) OVER w AS b, row_number() OVER w AS n
  FROM ontime WINDOW w AS (PARTITION BY FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN ORDER BY INGESTED_AT
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT UNIQUE_CARRIER, CAST(year(FL_DATE) AS INTEGER) AS YEAR, CAST(month(FL_DATE) AS INTEGER) AS MONTH,
  COUNT(*) AS flights, COUNT(*) FILTER (a IS DISTINCT FROM b) AS restated,
  COUNT(*) FILTER (a IS NULL AND b IS NOT NULL) AS filled, AVG(a) AS first_mean_arr_delay, AVG(b) AS current_mean_arr_delay
FROM v WHERE n = 1 GROUP BY ALL"""


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and month, how far later deliveries changed the arrival delays first reported."""
    return delays.restatement_impact(read_ontime(spark, data_dir))


ORIGIN_DAILY_PROPAGATED_DELAY_SQL = """WITH legs AS (
  SELECT * FROM aircraft_legs QUALIFY row_number() OVER (
    PARTITION BY FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN ORDER BY INGESTED_AT DESC) = 1),
chained AS (
  SELECT ORIGIN, FL_DATE, SCHED_DEP, lag(DEST) OVER w AS came_to, lag(SCHED_ARR) OVER w AS arr, lag(ARR_DELAY) OVER w AS late
  FROM legs WHERE CANCELLED = 0 AND DIVERTED = 0 AND TAIL_NUM IS NOT NULL
  WINDOW w AS (PARTITION BY TAIL_NUM, FL_DATE ORDER BY SCHED_DEP, UNIQUE_CARRIER, FL_NUM, ORIGIN)),
delays AS (
  SELECT ORIGIN, FL_DATE, CASE WHEN late IS NOT NULL THEN
    greatest(late - greatest(epoch(SCHED_DEP - arr) / 60.0 - coalesce(min_turn, 0), 0), 0) END AS d
  FROM chained LEFT JOIN airport_turns ON airport_code = ORIGIN WHERE came_to = ORIGIN)
SELECT ORIGIN, FL_DATE, COUNT(*) AS flights, SUM(d) AS total_delay, AVG(d) AS mean_delay FROM delays GROUP BY ALL"""


def origin_daily_propagated_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin and date, flights after an inbound leg of the same aircraft, and the delay it passed on."""
    legs = current_flights(read_table(spark, data_dir, "aircraft_legs"))
    return delays.propagated_delay_by_origin(legs, read_table(spark, data_dir, "airport_turns"))


NEXT_HOUR_DELAY_SQL = with_current(
    f""", h AS (
  SELECT FL_DATE, {_ARR_HOUR_SQL} AS hour, AVG(ARR_DELAY) AS mean_arr_delay
  FROM current WHERE {_ARR_HOUR_SQL} IS NOT NULL GROUP BY 1, 2)
SELECT FL_DATE, hour, mean_arr_delay,
       lead(mean_arr_delay) OVER (PARTITION BY FL_DATE ORDER BY hour) AS next_mean_arr_delay
FROM h"""
)


def next_hour_delay(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Per date and arrival hour, the mean arrival delay beside the next present hour's mean."""
    return delays.next_hour_delay(current_or_load(spark, data_dir, flights))


CARRIER_MONTHLY_ONTIME_RATE_SQL = with_current(
    """, m AS (
  SELECT UNIQUE_CARRIER, YEAR, MONTH,
         COUNT(*) FILTER (WHERE CANCELLED = 0 AND DIVERTED = 0 AND ARR_DELAY IS NOT NULL) AS operated,
         COUNT(*) FILTER (WHERE CANCELLED = 0 AND DIVERTED = 0 AND ARR_DELAY IS NOT NULL AND ARR_DELAY < 15) AS on_time
  FROM current GROUP BY 1, 2, 3)
SELECT UNIQUE_CARRIER, YEAR, MONTH, operated, on_time,
       CAST(on_time AS DOUBLE) / NULLIF(operated, 0) AS rate,
       CAST(SUM(on_time) OVER w AS DOUBLE) / NULLIF(SUM(operated) OVER w, 0) AS rolling_12m_rate
FROM m
WINDOW w AS (PARTITION BY UNIQUE_CARRIER ORDER BY YEAR * 12 + MONTH RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)"""
)


def carrier_monthly_ontime_rate(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Per carrier and month, on-time share of operated flights and its trailing twelve-month share."""
    return delays.monthly_ontime_rate(current_or_load(spark, data_dir, flights))


# --- deliveries --------------------------------------------------------------

DELIVERY_QUALITY_REPORT_SQL = """WITH base AS (
  SELECT *, max(INGESTED_AT) OVER (PARTITION BY FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN) AS latest FROM ontime),
per_file AS (
  SELECT SOURCE_FILE, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE INGESTED_AT < latest) AS superseded_rows,
         COUNT(*) FILTER (WHERE epoch(INGESTED_AT) >
             epoch(CAST(date_trunc('month', FL_DATE) + INTERVAL 1 MONTH AS DATE) + 45)) AS late_rows,
         timezone('UTC', MIN(INGESTED_AT)) AS first_loaded, timezone('UTC', MAX(INGESTED_AT)) AS last_loaded
  FROM base GROUP BY SOURCE_FILE),
distinct_rows AS (SELECT SOURCE_FILE, COUNT(*) AS n FROM (SELECT DISTINCT * FROM ontime) GROUP BY SOURCE_FILE)
SELECT p.SOURCE_FILE, p.rows, p.rows - d.n AS repeat_rows, p.superseded_rows, p.late_rows,
       p.first_loaded, p.last_loaded
FROM per_file p JOIN distinct_rows d USING (SOURCE_FILE)"""


def delivery_quality_report(spark: SparkSession, data_dir: str, late_after_days: int = 45) -> DataFrame:
    """Per delivered file: rows, exact repeats, superseded rows, late rows, first and last load."""
    return delivery_quality(read_ontime(spark, data_dir), late_after_days).select(
        "SOURCE_FILE", "rows", "repeat_rows", "superseded_rows", "late_rows", "first_loaded", "last_loaded"
    )


# --- further summaries ---------------------------------------------------------

CANCELLATION_RATES_SQL = with_current(
    """SELECT UNIQUE_CARRIER, YEAR, MONTH, COUNT(*) AS flights, COUNT(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
  CAST(COUNT(*) FILTER (WHERE CANCELLED = 1) AS DOUBLE) / COUNT(*) AS cancelled_share,
  COUNT(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'A') AS code_a,
  COUNT(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'B') AS code_b,
  COUNT(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'C') AS code_c,
  COUNT(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'D') AS code_d
FROM current GROUP BY 1, 2, 3"""
)


def cancellation_rates(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Per carrier and month: cancelled share of current flights and cancellations by code."""
    return delays.cancellation_rates(current_or_load(spark, data_dir, flights))


_CAUSES = ["CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"]
DELAY_CAUSE_SHARES_SQL = with_current(
    f""", late AS (SELECT * FROM current WHERE ARR_DELAY >= 15 AND {" AND ".join(f"{c} IS NOT NULL" for c in _CAUSES)}),
s AS (
  SELECT UNIQUE_CARRIER, YEAR, COUNT(*) AS delayed_flights, SUM({" + ".join(_CAUSES)}) AS cause_minutes,
         {", ".join(f"SUM({c}) AS s_{c}" for c in _CAUSES)}
  FROM late GROUP BY 1, 2)
SELECT UNIQUE_CARRIER, YEAR, delayed_flights, cause_minutes,
  {", ".join(f"s_{c} / NULLIF(cause_minutes, 0) AS {n}" for c, n in zip(_CAUSES, ["carrier_share", "weather_share", "nas_share", "security_share", "late_aircraft_share"]))}
FROM s"""
)


def delay_cause_shares(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Per carrier and year: share of late-arrival minutes by cause (carrier, weather, NAS, security, late aircraft)."""
    return delays.delay_cause_shares(current_or_load(spark, data_dir, flights))


ROUTE_DELAY_QUANTILES_SQL = with_current(
    """, v AS (
  SELECT ORIGIN || '-' || DEST AS route, DEP_DELAY_NEW AS x,
         row_number() OVER (PARTITION BY ORIGIN, DEST ORDER BY DEP_DELAY_NEW) AS pos,
         COUNT(*) OVER (PARTITION BY ORIGIN, DEST) AS n
  FROM current WHERE DEP_DELAY_NEW IS NOT NULL)
SELECT route, n,
  MIN(x) FILTER (WHERE pos = greatest(1, CAST(ceil(0.25 * n) AS BIGINT))) AS q1,
  MIN(x) FILTER (WHERE pos = greatest(1, CAST(ceil(0.5 * n) AS BIGINT))) AS median,
  MIN(x) FILTER (WHERE pos = greatest(1, CAST(ceil(0.75 * n) AS BIGINT))) AS q3
FROM v GROUP BY route, n"""
)


def route_delay_quantiles(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Per directional route: exact quartiles of the floored departure delay (position max(1, ceil(p n)))."""
    flights = current_or_load(spark, data_dir, flights).filter(F.col("DEP_DELAY_NEW").isNotNull())
    route = F.concat_ws("-", F.col("ORIGIN"), F.col("DEST")).alias("route")
    return flights.select(route, F.col("DEP_DELAY_NEW").cast("double").alias("x")).groupBy("route").agg(
        F.count(F.lit(1)).alias("n"),
        percentile_disc("x", 0.25).alias("q1"),
        percentile_disc("x", 0.5).alias("median"),
        percentile_disc("x", 0.75).alias("q3"),
    )


def _minute_sql(column: str) -> str:
    clock = f"TRY_CAST(trim({column}) AS INTEGER)"
    return (
        f"CASE WHEN regexp_full_match(trim({column}), '[0-9]{{1,4}}') AND {clock} <= 2400 "
        f"AND {clock} % 100 < 60 THEN CAST(({clock} // 100) * 60 + {clock} % 100 AS INTEGER) END"
    )


TAIL_NUMBER_DAILY_LEGS_SQL = with_current(
    f""", legs AS (
  SELECT *, {_minute_sql("CRS_DEP_TIME")} AS dep_minute, {_minute_sql("CRS_ARR_TIME")} AS arr_minute
  FROM current WHERE CANCELLED = 0 AND TAIL_NUM IS NOT NULL AND trim(TAIL_NUM) <> ''),
chained AS (
  SELECT TAIL_NUM, FL_DATE,
    CAST(row_number() OVER w AS INTEGER) AS leg, COUNT(*) OVER (PARTITION BY TAIL_NUM, FL_DATE) AS legs,
    UNIQUE_CARRIER, FL_NUM, ORIGIN, DEST, CRS_DEP_TIME, CRS_ARR_TIME, DEP_DELAY, ARR_DELAY,
    lag(DEST) OVER w AS prev_dest, lag(ARR_DELAY) OVER w AS inbound_arr_delay,
    dep_minute - lag(arr_minute) OVER w AS scheduled_turn
  FROM legs
  WINDOW w AS (PARTITION BY TAIL_NUM, FL_DATE ORDER BY dep_minute NULLS LAST, FL_NUM, ORIGIN, UNIQUE_CARRIER))
SELECT *, CASE WHEN inbound_arr_delay IS NOT NULL AND scheduled_turn IS NOT NULL
  THEN greatest(inbound_arr_delay - scheduled_turn, 0.0) END AS propagated_delay
FROM chained"""
)


def tail_number_daily_legs(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Per aircraft and date: the ordered legs and the arrival delay each passes on to the next departure."""
    return delays.aircraft_day_legs(current_or_load(spark, data_dir, flights))
