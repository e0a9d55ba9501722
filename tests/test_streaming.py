"""Streaming upserts and incremental file loads: final tables, restarts and replays."""

from __future__ import annotations

import os

import pytest
from tarmac.plans.ingest import ontime_csv_ingest
from tarmac.sources.incremental import read_loaded_flights, start_incremental_load
from tests.compare import spark_rows


def _land_ontime(spark, data_dir, landing, files=6):
    rows = spark.read.parquet(os.path.join(data_dir, "ontime.parquet"))
    rows.repartitionByRange(files, "INGESTED_AT").write.parquet(landing)
    return rows


class Crash(RuntimeError):
    pass


def _land_csv(spark, data_dir, landing, names=None):
    lines = spark.read.parquet(os.path.join(data_dir, "ontime_lines.parquet"))
    files = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line)
    os.makedirs(landing, exist_ok=True)
    chosen = names if names is not None else sorted(files)
    for name in chosen:
        with open(os.path.join(landing, name), "w", newline="") as fh:
            fh.write("\n".join(files[name]) + "\n")
    return sorted(files)


def test_incremental_load_each_file_once(spark, sf_tiny, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    table, quarantine = os.path.join(scratch_dir, "flights"), os.path.join(scratch_dir, "quarantine")
    ck = os.path.join(scratch_dir, "ck")
    names = _land_csv(spark, sf_tiny, landing, names=[])
    half = names[: len(names) // 2]
    _land_csv(spark, sf_tiny, landing, names=half)
    start_incremental_load(spark, landing, table, quarantine, ck, max_files_per_trigger=3).wait()
    first = read_loaded_flights(spark, table).count()
    assert first > 0

    start_incremental_load(spark, landing, table, quarantine, ck).wait()
    assert read_loaded_flights(spark, table).count() == first, "a run without new files changes nothing"

    _land_csv(spark, sf_tiny, landing, names=names[len(names) // 2 :])
    start_incremental_load(spark, landing, table, quarantine, ck, max_files_per_trigger=2).wait()
    got = read_loaded_flights(spark, table)
    expected = ontime_csv_ingest(spark, sf_tiny)
    assert spark_rows(got) == spark_rows(expected)
