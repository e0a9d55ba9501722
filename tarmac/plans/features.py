"""Feature, cast, split and sampling jobs over the flights.

Row-level jobs return one row per current flight with its key and the
derived columns; they are single projections fused into the scan's
whole-stage code. The ``*_SQL`` constants state each result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import clock, features
from tarmac.functions.keys import key_hash_sql
from tarmac.operators import profiling, quantiles, sampling
from tarmac.operators.sampling import FOLD_SEED, SAMPLE_SEED, SPLIT_SEED
from tarmac.operators.schedule import with_departure_time_features
from tarmac.plans.common import load_current_flights, with_current
from tarmac.schema import FLIGHT_KEY, ONTIME_FIELDS
from tarmac.session import cut_lineage
from tarmac.sources.tables import read_ontime

KEY_SQL = ", ".join(FLIGHT_KEY)


def _keyed(df: DataFrame, columns: dict) -> DataFrame:
    return df.select(*FLIGHT_KEY, *[col.alias(name) for name, col in columns.items()])


# --- raw-table profiles ----------------------------------------

CAST_DOUBLES_TO_INT_SQL = "SELECT " + ", ".join(
    f"TRY_CAST(trunc({n}) AS INTEGER) AS {n}" if t.simpleString() == "double"
    else (f"timezone('UTC', {n}) AS {n}" if n == "INGESTED_AT" else n)
    for n, t in ONTIME_FIELDS
) + " FROM ontime"


def cast_doubles_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the raw table with each double column truncated to int."""
    return profiling.truncate_doubles(read_ontime(spark, data_dir))


COLUMN_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, COUNT(*) FILTER (WHERE {n} IS NULL"
    + (f" OR isnan({n})" if t.simpleString() == "double" else "")
    + ") AS null_count, COUNT(*) AS row_count FROM ontime"
    for n, t in ONTIME_FIELDS
)


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column of the raw table (NaN counts in double columns)."""
    return profiling.null_counts(read_ontime(spark, data_dir))


# --- derived features --------------------------------------------------------

DELAY_FLAG_FEATURES_SQL = with_current(
    f"""SELECT {KEY_SQL},
  CAST(ARR_DELAY_NEW > 0 AS INTEGER) AS ARR_LATE_FLAG, CAST(ARR_DELAY <= 0 AS INTEGER) AS ARR_EARLY_FLAG,
  CAST(DEP_DELAY > 0 AS INTEGER) AS DEP_LATE_FLAG, CAST(DEP_DELAY <= 0 AS INTEGER) AS DEP_EARLY_FLAG,
  CASE WHEN DEP_DELAY < 0 THEN -DEP_DELAY END AS DEP_EARLY, CASE WHEN ARR_DELAY < 0 THEN -ARR_DELAY END AS ARR_EARLY
FROM current"""
)


def delay_flag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and early flags and minutes early for departures and arrivals."""
    return _keyed(load_current_flights(spark, data_dir), {**features.late_early_flags(), **features.early_minutes()})


def _ln1p_sql(x: str) -> str:
    return f"CASE WHEN ({x}) + 1 > 0 THEN ln(({x}) + 1) END"


LOG_FEATURES_SQL = with_current(
    f"""SELECT {KEY_SQL},
  {_ln1p_sql("CASE WHEN DEP_DELAY < 0 THEN -DEP_DELAY END")} AS LOG_DEP_EARLY,
  {_ln1p_sql("CASE WHEN ARR_DELAY < 0 THEN -ARR_DELAY END")} AS LOG_ARR_EARLY,
  {_ln1p_sql("DEP_DELAY_NEW")} AS DEP_DELAY_NEW_LOG, {_ln1p_sql("ARR_DELAY_NEW")} AS ARR_DELAY_NEW_LOG
FROM current"""
)


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural-log transforms of minutes early and of floored delays."""
    return _keyed(load_current_flights(spark, data_dir), features.log_features())


POWER_INTERACTION_FEATURES_SQL = with_current(
    f"""SELECT {KEY_SQL}, pow(DEP_DELAY, 2) AS DEP_DELAY_SQ, pow(DEP_DELAY, 3) AS DEP_DELAY_CUBE,
  pow(DEP_DELAY, 4) AS DEP_DELAY_QUAR, DEP_DELAY * DISTANCE AS DEP_DELAY_DISTANCE,
  DEP_DELAY * CRS_ELAPSED_TIME AS DEP_DELAY_ELAPSED_TIME, DEP_DELAY * AIR_TIME AS DEP_DELAY_AIR_TIME
FROM current"""
)


def power_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Powers of departure delay and its products with distance, scheduled time and air time."""
    derived = {**features.power_features(), **features.interaction_features()}
    return _keyed(load_current_flights(spark, data_dir), derived)


_DEP_NUMBER_SQL = "TRY_CAST(trim(CRS_DEP_TIME) AS DOUBLE)"

DEPARTURE_TIME_FEATURES_SQL = with_current(
    f""", v AS (SELECT *, {_DEP_NUMBER_SQL} AS v FROM current)
SELECT {KEY_SQL},
  CASE WHEN v IS NULL OR v < 0 OR v > 2400 THEN NULL WHEN v < 59 THEN 0 WHEN v >= 2359 THEN 24
       ELSE CAST(floor((v - 59) / 100) + 1 AS INTEGER) END AS CRS_DEP_BUCKET_HOUR,
  CASE WHEN v < 1200 THEN 'morning' WHEN v < 1700 THEN 'afternoon' WHEN v IS NOT NULL THEN 'night' END
    AS CRS_DEP_BUCKET_TOD,
  CASE WHEN v >= 0 AND v <= 2400 AND v % 100 < 60 THEN CAST(floor(v / 100) % 24 AS INTEGER) END AS DEP_HOUR
FROM v"""
)


def departure_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour bucket, part of day and true hour of each flight's scheduled departure."""
    out = with_departure_time_features(load_current_flights(spark, data_dir))
    return out.select(*FLIGHT_KEY, "CRS_DEP_BUCKET_HOUR", "CRS_DEP_BUCKET_TOD", "DEP_HOUR")


ONE_HOT_WEEKDAY_SQL = with_current(
    f"""SELECT {KEY_SQL}, CASE WHEN DAY_OF_WEEK IS NOT NULL THEN
  [{", ".join(f"CAST(DAY_OF_WEEK = {j} AS DOUBLE)" for j in range(features.WEEKDAY_SLOTS))}] END AS ONE_HOT_DOW
FROM current"""
)


def one_hot_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day of week as a 7-slot indicator list, slot j set when the day is j."""
    return _keyed(load_current_flights(spark, data_dir), {"ONE_HOT_DOW": features.weekday_one_hot()})


_ARR_INT_SQL = "TRY_CAST(trim(CRS_ARR_TIME) AS INTEGER)"
FORMAT_CLOCK_SQL = with_current(
    f"""SELECT {KEY_SQL},
  CASE WHEN regexp_full_match(trim(CRS_ARR_TIME), '[0-9]{{1,4}}') AND {_ARR_INT_SQL} <= 2400 AND {_ARR_INT_SQL} % 100 < 60
       THEN substr(lpad(trim(CRS_ARR_TIME), 4, '0'), 1, 2) || ':' || substr(lpad(trim(CRS_ARR_TIME), 4, '0'), 3, 2)
  END AS crs_arr_clock
FROM current"""
)


def format_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled arrival clock rewritten from HHMM to HH:MM."""
    return _keyed(load_current_flights(spark, data_dir), {"crs_arr_clock": clock.format_clock("CRS_ARR_TIME")})


CAST_SCHEDULE_NUMERIC_SQL = with_current(
    f"""SELECT {KEY_SQL}, TRY_CAST(trim(CRS_DEP_TIME) AS DOUBLE) AS CRS_DEP_TIME,
  TRY_CAST(trim(CRS_ARR_TIME) AS DOUBLE) AS CRS_ARR_TIME, CAST(CRS_ELAPSED_TIME AS DOUBLE) AS CRS_ELAPSED_TIME
FROM current"""
)


def cast_schedule_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled clocks and scheduled duration as numbers."""
    return _keyed(
        load_current_flights(spark, data_dir),
        {
            "CRS_DEP_TIME": clock.clock_number("CRS_DEP_TIME"),
            "CRS_ARR_TIME": clock.clock_number("CRS_ARR_TIME"),
            "CRS_ELAPSED_TIME": F.col("CRS_ELAPSED_TIME").cast("double"),
        },
    )


# --- imputation, trimming and quantiles -------------------------------------

IMPUTE_PREDICTORS_SQL = with_current(
    f""", kept AS (SELECT * FROM current WHERE CANCELLED = 0 AND DIVERTED = 0),
m AS (SELECT AVG(DEP_DELAY) AS md, AVG(CRS_ELAPSED_TIME) AS mc FROM kept)
SELECT {KEY_SQL}, COALESCE(DEP_DELAY, md) AS DEP_DELAY, COALESCE(CRS_ELAPSED_TIME, mc) AS CRS_ELAPSED_TIME,
  DEP_DELAY IS NULL AND md IS NOT NULL AS DEP_DELAY_IMPUTED,
  CRS_ELAPSED_TIME IS NULL AND mc IS NOT NULL AS CRS_ELAPSED_TIME_IMPUTED
FROM kept, m"""
)


def impute_means(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls in each column with its mean, marking filled values in ``<col>_IMPUTED``.

    The means are fitted in one aggregate, as an imputer's fit would be. A
    column with no value at all stays null and is not marked.
    """
    fitted = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
    out = {}
    for c in columns:
        mean = fitted[c]
        if mean is None:
            out[c] = F.col(c).cast("double")
            out[f"{c}_IMPUTED"] = F.lit(False)
        else:
            out[c] = F.coalesce(F.col(c).cast("double"), F.lit(float(mean)))
            out[f"{c}_IMPUTED"] = F.col(c).isNull()
    return df.withColumns(out)


def impute_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operated flights with missing departure delay and scheduled time filled by their means.

    The flights are kept between fitting the means and filling them in, so deliveries are merged once.
    """
    cols = ["DEP_DELAY", "CRS_ELAPSED_TIME"]
    operated = load_current_flights(spark, data_dir).filter((F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0))
    return impute_means(cut_lineage(operated.select(*FLIGHT_KEY, *cols)), cols)


TRIM_OUTLIERS_IQR_SQL = with_current(f"SELECT {KEY_SQL}, ARR_DELAY FROM current WHERE ARR_DELAY < 39")


def trim_outliers_iqr(spark: SparkSession, data_dir: str, mode: str = "fixed", cutoff: float = 39.0, multiple: float = 2.0) -> DataFrame:
    """Flights kept after the arrival-delay outlier cut (fixed cutoff, or a multiple of the IQR)."""
    kept = quantiles.trim_outliers(load_current_flights(spark, data_dir), "ARR_DELAY", mode, cutoff, multiple)
    return kept.select(*FLIGHT_KEY, "ARR_DELAY")


DELAY_QUANTILES_SQL = with_current(
    """, v AS (SELECT ARR_DELAY AS x FROM current WHERE ARR_DELAY IS NOT NULL),
ranked AS (SELECT x, row_number() OVER (ORDER BY x) AS pos, COUNT(*) OVER () AS n FROM v),
probs AS (SELECT CAST(unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS DOUBLE) AS p)
SELECT p, (SELECT x FROM ranked WHERE pos = greatest(1, CAST(ceil(p * n) AS BIGINT)) LIMIT 1) AS value
FROM probs, (SELECT COUNT(*) AS n FROM v)"""
)


def delay_quantiles(spark: SparkSession, data_dir: str, probabilities: list[float] | None = None) -> DataFrame:
    """Exact arrival-delay quantiles: minimum, quartiles and maximum by default."""
    return quantiles.discrete_quantiles(load_current_flights(spark, data_dir), "ARR_DELAY", probabilities)


def approx_delay_quantiles(spark: SparkSession, data_dir: str, relative_error: float = 1e-5) -> DataFrame:
    """Arrival-delay quartiles per carrier within a rank error of ``relative_error * n``."""
    return quantiles.approx_quantiles(
        load_current_flights(spark, data_dir), "UNIQUE_CARRIER", "ARR_DELAY", [0.25, 0.5, 0.75], relative_error
    )


# --- splits, folds, samples and slices -------------------------------------

TRAIN_VALIDATION_SPLIT_SQL = with_current(
    f"SELECT {KEY_SQL}, CASE WHEN {key_hash_sql(SPLIT_SEED)} / 4294967296.0 < 0.75 THEN 'training' "
    "ELSE 'validation' END AS split FROM current"
)


def train_validation_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Each flight's part, training (0.75) or validation (0.25), fixed by its key and the seed."""
    return sampling.assign_split(load_current_flights(spark, data_dir), seed).select(*FLIGHT_KEY, "split")


ASSIGN_FOLDS_SQL = with_current(
    f"SELECT {KEY_SQL}, CAST({key_hash_sql(FOLD_SEED)} % 5 + 1 AS INTEGER) AS fold FROM current"
)


def assign_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = FOLD_SEED) -> DataFrame:
    """Each flight's cross-validation fold, 1 to k, fixed by its key and the seed."""
    return sampling.assign_folds(load_current_flights(spark, data_dir), k, seed).select(*FLIGHT_KEY, "fold")


SAMPLE_FLIGHTS_SQL = with_current(
    f"SELECT {KEY_SQL}, DEP_DELAY_NEW FROM current ORDER BY {key_hash_sql(SAMPLE_SEED)}, {KEY_SQL} LIMIT 10000"
)


def sample_flights(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, flights) current flights, uniform without replacement, reproducible by seed."""
    flights = load_current_flights(spark, data_dir).select(*FLIGHT_KEY, "DEP_DELAY_NEW")
    return sampling.exact_sample(flights, n, seed)


KEY_SLICE_FILTER_SQL = with_current(
    f""", vals AS (SELECT DISTINCT ORIGIN_STATE_ABR AS v FROM current WHERE ORIGIN_STATE_ABR IS NOT NULL
  ORDER BY v LIMIT 10 OFFSET 0)
SELECT {KEY_SQL}, CAST(ORIGIN_STATE_ABR AS VARCHAR) AS slice_value FROM current
WHERE ORIGIN_STATE_ABR IN (SELECT v FROM vals)"""
)


def key_slice_filter(
    spark: SparkSession, data_dir: str, column: str = "ORIGIN_STATE_ABR", first: int = 1, last: int = 10
) -> DataFrame:
    """Flights whose ``column`` is among its ``first``-th to ``last``-th distinct values."""
    sliced = sampling.key_slice(load_current_flights(spark, data_dir), column, first, last)
    return sliced.select(*FLIGHT_KEY, "slice_value")
