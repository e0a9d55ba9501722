"""Loads of raw CSV lines in which every file counts exactly once, whatever stops in between.

A table folder holds ``flights``, ``quarantine``, ``files`` (the files of each
load) and ``commits`` (one row per finished load). Rows carry the id of their
load, and readers see only loads that are committed. A load's commit is one
row in one file, written last, so its files appear together or not at all. A
stopped load leaves rows that no reader sees, and its files are loaded anew.

Run one load at a time for a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schema import PARSED_COLUMNS, PARSED_FIELDS
from tarmac.session import cut_lineage
from tarmac.sources.csv_lines import classify_lines, parse_data_lines

FILE, LOAD = T.StructField("file_name", T.StringType()), T.StructField("load_id", T.StringType())
LINE = [FILE, T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
TABLES = {
    "flights": T.StructType([*(T.StructField(name, kind) for name, kind in PARSED_FIELDS), LOAD]),
    "quarantine": T.StructType([*LINE, T.StructField("reason", T.StringType()), LOAD]),
    "files": T.StructType([FILE, LOAD]),
    "commits": T.StructType([LOAD]),
}


def _append(rows: DataFrame, folder: str, name: str, *partitions: str) -> None:
    rows.write.mode("append").partitionBy(*partitions).parquet(f"{folder}/{name}")


def _open_tables(spark: SparkSession, folder: str) -> None:
    """Make the folders of a new table, so that it can be read; those that exist stay as they are."""
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/{name}")


def committed(spark: SparkSession, folder: str, name: str = "flights") -> DataFrame:
    """The rows of one table (``flights``, ``quarantine`` or ``files``) that finished loads have written."""
    rows = spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}")
    commits = spark.read.schema(TABLES["commits"]).parquet(f"{folder}/commits")
    return rows.join(commits, "load_id", "left_semi").select(*(c for c in TABLES[name].names if c != "load_id"))


def write_load(lines: DataFrame, folder: str) -> str | None:
    """Write the files of ``lines`` that aren't loaded yet; returns the load's id, or None without new files.

    Nothing of it can be read before ``commit_load``.
    """
    spark = lines.sparkSession
    _open_tables(spark, folder)
    new = lines.join(committed(spark, folder, "files"), "file_name", "left_anti")
    files = cut_lineage(new.select("file_name").distinct())
    if files.isEmpty():
        return None
    load = uuid.uuid4().hex
    data = classify_lines(new.join(files, "file_name", "left_semi")).filter(F.col("kind") == "data")
    parsed = cut_lineage(parse_data_lines(data).withColumn("load_id", F.lit(load)))
    good = parsed.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS, "load_id")
    _append(good.hint("rebalance", "YEAR", "MONTH"), folder, "flights", "YEAR", "MONTH")
    _append(parsed.filter(F.col("reason").isNotNull()).select(*TABLES["quarantine"].names), folder, "quarantine")
    _append(files.withColumn("load_id", F.lit(load)), folder, "files")
    return load


def commit_load(spark: SparkSession, folder: str, load: str) -> None:
    """Make all files of a written load visible at once."""
    _append(spark.createDataFrame([(load,)], TABLES["commits"]).coalesce(1), folder, "commits")


def load_new_files(lines: DataFrame, folder: str) -> DataFrame:
    """Load the files of ``lines`` that aren't loaded yet, and return the whole flights table."""
    load = write_load(lines, folder)
    if load:
        commit_load(lines.sparkSession, folder, load)
    return committed(lines.sparkSession, folder)
