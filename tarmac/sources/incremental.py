"""Load raw CSV files incrementally, each exactly once, surviving stops and restarts.

Files land in a folder over time. Two Structured Streaming queries read it
with the file source, whose checkpoint records every file already taken, so
a restart skips loaded files and a run with no new files changes nothing.

- The flights query writes valid rows with the file sink, partitioned by YEAR
  and MONTH. The sink commits each micro-batch atomically in its metadata
  log, and a file is never split across batches, so a file's rows become
  visible together or not at all. Readers see only committed batches.
- The quarantine query writes malformed lines the same way to its own folder.

Line numbers are positions within a file, so each file is read as one value
(``wholetext``) and split into lines in the stream. Monthly files are about
the size of one input split; for files far larger, load them in batch with
``tarmac.sources.csv_files.read_csv_lines``, which keeps split-based reading.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.schema import PARSED_COLUMNS
from tarmac.session import MAX_FILE_AGE
from tarmac.sources.csv_lines import parse_csv_lines


@dataclass
class IncrementalLoad:
    flights: StreamingQuery
    quarantine: StreamingQuery

    def wait(self) -> None:
        self.flights.awaitTermination()
        self.quarantine.awaitTermination()


def stream_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``file_name``, ``line_no`` and ``line`` for every newly landed file."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(landing_dir, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"), F.col("value"))
    exploded = files.select("file_name", F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
    return exploded.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def start_incremental_load(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> IncrementalLoad:
    """Load the files not yet loaded; both queries stop when the landed files are done."""
    parsed = parse_csv_lines(stream_lines(spark, landing_dir, max_files_per_trigger))
    flights = (
        parsed.flights.select(*PARSED_COLUMNS)
        .writeStream.format("parquet")
        .partitionBy("YEAR", "MONTH")
        .option("path", table_path)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "flights"))
        .trigger(availableNow=True)
        .start()
    )
    quarantine = (
        parsed.quarantine.writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine"))
        .trigger(availableNow=True)
        .start()
    )
    return IncrementalLoad(flights, quarantine)


def read_loaded_flights(spark: SparkSession, table_path: str) -> DataFrame:
    """The flights table as loaded so far, committed batches only, in the parsed column order."""
    return spark.read.parquet(table_path).select(*PARSED_COLUMNS)
