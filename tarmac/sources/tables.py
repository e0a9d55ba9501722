"""Readers for the parquet tables of a data folder.

Each table is one parquet dataset named ``<folder>/<table>.parquet``. Readers
stay lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered flight row, repeats and corrections included."""
    return read_table(spark, data_dir, "ontime")


def read_ontime_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of monthly CSV files: ``file_name``, ``line_no``, ``line``."""
    return read_table(spark, data_dir, "ontime_lines")


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport dimension: one row per code; a fixed-size lookup table."""
    return read_table(spark, data_dir, "airports")


def read_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier dimension: one row per code; a fixed-size lookup table."""
    return read_table(spark, data_dir, "carriers")
