"""Column names, types and constants of the on-time flight data."""

from __future__ import annotations

from pyspark.sql import types as T

# A flight: one flight number flies up to three legs a day, each from a
# different origin, so the origin is part of the key.
FLIGHT_KEY = ["FL_DATE", "UNIQUE_CARRIER", "FL_NUM", "ORIGIN"]

# Load time of a delivered row; the latest load of a flight is its current version.
LOADED_AT = "INGESTED_AT"

_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()

# The 39 flight columns in delivery order (the CSV header order).
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("YEAR", _I),
    ("QUARTER", _I),
    ("MONTH", _I),
    ("DAY_OF_MONTH", _I),
    ("DAY_OF_WEEK", _I),
    ("FL_DATE", T.DateType()),
    ("UNIQUE_CARRIER", _S),
    ("TAIL_NUM", _S),
    ("FL_NUM", _L),
    ("ORIGIN", _S),
    ("ORIGIN_CITY_NAME", _S),
    ("ORIGIN_STATE_ABR", _S),
    ("DEST", _S),
    ("DEST_CITY_NAME", _S),
    ("DEST_STATE_ABR", _S),
    ("CRS_DEP_TIME", _S),
    ("DEP_TIME", _S),
    ("DEP_DELAY", _D),
    ("DEP_DELAY_NEW", _D),
    ("DEP_DEL15", _D),
    ("DEP_DELAY_GROUP", _I),
    ("CRS_ARR_TIME", _S),
    ("ARR_TIME", _S),
    ("ARR_DELAY", _D),
    ("ARR_DELAY_NEW", _D),
    ("ARR_DEL15", _D),
    ("CANCELLED", _D),
    ("CANCELLATION_CODE", _S),
    ("DIVERTED", _D),
    ("CRS_ELAPSED_TIME", _D),
    ("ACTUAL_ELAPSED_TIME", _D),
    ("AIR_TIME", _D),
    ("DISTANCE", _D),
    ("DISTANCE_GROUP", _I),
    ("CARRIER_DELAY", _D),
    ("WEATHER_DELAY", _D),
    ("NAS_DELAY", _D),
    ("SECURITY_DELAY", _D),
    ("LATE_AIRCRAFT_DELAY", _D),
]

FLIGHT_COLUMNS = [name for name, _ in FLIGHT_FIELDS]

# The stored table adds the delivery it came from and when it was loaded.
ONTIME_FIELDS = FLIGHT_FIELDS + [("SOURCE_FILE", _S), (LOADED_AT, T.TimestampType())]
ONTIME_COLUMNS = [name for name, _ in ONTIME_FIELDS]

ONTIME_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ONTIME_FIELDS])
FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_FIELDS])

# Rows parsed from raw CSV carry their origin instead of a load time.
PARSED_FIELDS = FLIGHT_FIELDS + [("file_name", _S), ("line_no", _L)]
PARSED_COLUMNS = [name for name, _ in PARSED_FIELDS]

# The nine numeric columns profiled together for correlation.
CORRELATION_COLUMNS = [
    "YEAR",
    "MONTH",
    "DAY_OF_MONTH",
    "DAY_OF_WEEK",
    "DEP_DELAY",
    "ARR_DELAY",
    "CRS_ELAPSED_TIME",
    "ACTUAL_ELAPSED_TIME",
    "DISTANCE",
]

# The main measures summarised and profiled for shape; CRS_DEP_TIME is read as a number.
MEASURE_COLUMNS = ["DEP_DELAY", "ARR_DELAY", "AIR_TIME", "DISTANCE", "CRS_ELAPSED_TIME", "CRS_DEP_TIME"]

# Dimensions counted in one pass by count_by_dimension.
COUNT_DIMENSIONS = [
    "UNIQUE_CARRIER",
    "YEAR",
    "MONTH",
    "DAY_OF_WEEK",
    "DAY_OF_MONTH",
    "ORIGIN",
    "DEST",
    "ORIGIN_STATE_ABR",
]
