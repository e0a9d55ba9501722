"""Read raw CSV files as numbered lines, and write the typed flights table.

``read_csv_lines`` keeps Spark's normal split-based reading: a large file is
read by many tasks. Line numbers are recovered without a shuffle of the
lines: within one file split (block), rows keep their read order and their
``monotonically_increasing_id`` values are consecutive, so a line's number is
its offset inside the block plus the number of lines in the file's earlier
blocks. Only the small per-block counts are aggregated and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.schema import FLIGHT_SCHEMA


def read_csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_name``, ``line_no`` (from 1) and ``line`` for every line of the files.

    Lines are split on ``\\n`` only, so a carriage return before it stays in
    the line text for the parser to remove.
    """
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row_id"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("_path", "_block").agg(
        F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = raw.join(offsets, on=["_path", "_block"], how="inner")
    line_no = F.col("_row_id") - F.col("_first_id") + F.col("_offset") + 1
    return numbered.select("file_name", line_no.cast("long").alias("line_no"), "line")


def read_flight_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Plain ``spark.read.csv`` of well-formed files with the declared flight schema.

    For trusted files only: it does not quarantine malformed lines. Clock
    fields stay text (no inference turning ``0059`` into 59), blanks are kept,
    and ``NA`` is null.
    """
    return (
        spark.read.option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .schema(FLIGHT_SCHEMA)
        .csv(paths)
    )


def write_flights_table(flights: DataFrame, path: str, reload: bool = False) -> None:
    """Add typed flight rows to a parquet table partitioned by YEAR and MONTH, or replace the whole table.

    Rows are rebalanced by partition first, so each month is written as few
    files, while adaptive execution still splits a month too large for one task.
    """
    (
        flights.hint("rebalance", "YEAR", "MONTH")
        .write.mode("overwrite" if reload else "append")
        .option("partitionOverwriteMode", "static")
        .partitionBy("YEAR", "MONTH")
        .parquet(path)
    )
