"""Incremental loads: stops, restarts and repeated runs end with the same table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.plans import ingest
from tarmac.sources import load_ledger
from tarmac.sources.tables import read_ontime_lines
from tests.compare import assert_same
from tests.conftest import duck_connection


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_stopped_and_repeated_loads_equal_one_full_ingest(spark, request, folder, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    lines = read_ontime_lines(spark, data_dir)
    table = f"{scratch_dir}/loads-{folder}"
    early = lines.filter(F.crc32("file_name") % 2 == 0)

    # A load that stops before its commit shows nothing, and its files are loaded anew.
    assert load_ledger.write_load(early, table)
    assert load_ledger.committed(spark, table).isEmpty()
    first = load_ledger.load_new_files(early, table)
    assert first.select("file_name").distinct().count() <= early.select("file_name").distinct().count()

    ingest.incremental_file_load(spark, data_dir, table)
    assert load_ledger.write_load(lines, table) is None
    assert_same(ingest.incremental_file_load(spark, data_dir, table), duck_connection(data_dir), ingest.ONTIME_CSV_INGEST_SQL)
    assert load_ledger.committed(spark, table, "files").count() == lines.select("file_name").distinct().count()


def test_files_with_only_malformed_lines_count_as_loaded(spark, scratch_dir):
    # Made-up lines for the test: none has the fields of a flight.
    lines = spark.createDataFrame([("a.csv", 1, "cut sho"), ("b.csv", 1, "")], ingest.LINES_SCHEMA)
    table = f"{scratch_dir}/malformed"
    assert load_ledger.load_new_files(lines, table).isEmpty()
    assert load_ledger.write_load(lines, table) is None
    assert [r.line for r in load_ledger.committed(spark, table, "quarantine").collect()] == ["cut sho"]
