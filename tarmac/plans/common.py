"""Shared pieces of the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.versions import current_flights
from tarmac.schema import FLIGHT_KEY
from tarmac.session import dealt_out
from tarmac.sources.tables import read_ontime

# Expected-result SQL (DuckDB) prelude: the current flights of ``ontime``, one
# row per flight key, the latest load winning. Every such statement starts here.
CURRENT_FLIGHTS_SQL = """current AS (
  SELECT * FROM ontime
  QUALIFY row_number() OVER (
    PARTITION BY FL_DATE, UNIQUE_CARRIER, FL_NUM, ORIGIN ORDER BY INGESTED_AT DESC) = 1
)"""


def with_current(body: str) -> str:
    """An expected-result statement over the ``current`` CTE."""
    return f"WITH {CURRENT_FLIGHTS_SQL}\n{body}"


def load_current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every flight in the folder's ``ontime`` table."""
    # Shuffled first, rows are sorted in parts of a bounded size, not by whole files.
    return current_flights(dealt_out(read_ontime(spark, data_dir), *FLIGHT_KEY))


def current_or_load(spark: SparkSession, data_dir: str, flights: DataFrame | None) -> DataFrame:
    """The given current-flights table, or the folder's current flights when none is given.

    Jobs accept an already materialised table so a run of many summaries
    deduplicates the deliveries once.
    """
    return flights if flights is not None else load_current_flights(spark, data_dir)
