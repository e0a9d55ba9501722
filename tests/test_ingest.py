"""Raw CSV ingest: expected-result SQL, a brute-force parser, and a file round trip."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tarmac.plans import ingest
from tarmac.sources.csv_files import read_csv_lines
from tests.compare import assert_same, spark_rows
from tests.conftest import duck_connection


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_ingest_matches_expected_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(ingest.ontime_csv_ingest(spark, data_dir), duck_connection(data_dir), ingest.ONTIME_CSV_INGEST_SQL)


def test_month_load_matches_expected_sql(spark, sf_small):
    got = ingest.month_file_load(spark, sf_small)
    assert_same(got, duck_connection(sf_small), ingest.MONTH_FILE_LOAD_SQL)
    assert got.filter(F.col("YEAR") * 100 + F.col("MONTH") != 200001).count() == 0


def test_month_with_no_files_is_empty(spark, sf_small):
    assert ingest.month_file_load(spark, sf_small, "199001").count() == 0


def _split_fields(text: str):
    """Brute-force split on commas outside quotes; None when quoting is malformed."""
    fields, cur, quoted, i = [], [], False, 0
    in_quotes = False
    while i < len(text):
        ch = text[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < len(text) and text[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    in_quotes = False
            else:
                cur.append(ch)
        elif ch == '"':
            if cur or quoted:
                return None
            in_quotes, quoted = True, True
        elif ch == ",":
            fields.append(("".join(cur), quoted))
            cur, quoted = [], False
        else:
            if quoted:
                return None
            cur.append(ch)
        i += 1
    if in_quotes:
        return None
    fields.append(("".join(cur), quoted))
    return fields


def test_file_round_trip_keeps_line_numbers(spark, sf_small, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf_small, "ontime_lines.parquet"))
    files = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line)
    for name, content in list(files.items())[:12]:
        with open(os.path.join(scratch_dir, name), "w", newline="") as fh:
            fh.write("\n".join(content) + "\n")
    chosen = list(files)[:12]
    back = read_csv_lines(spark, scratch_dir)
    expected = sorted((n, i + 1, line) for n in chosen for i, line in enumerate(files[n] + [""]) if i < len(files[n]))
    got = sorted(tuple(r) for r in back.collect())
    assert got == expected


def test_run_ingest_writes_partitioned_table(spark, sf_tiny, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf_tiny, "ontime_lines.parquet"))
    run = ingest.run_ingest(lines, os.path.join(scratch_dir, "flights"), os.path.join(scratch_dir, "quarantine"))
    table = spark.read.parquet(run.table_path)
    assert {"YEAR", "MONTH"} <= set(table.columns)
    assert os.path.isdir(os.path.join(run.table_path, "YEAR=2000"))
    expected = ingest.ontime_csv_ingest(spark, sf_tiny)
    assert table.count() == expected.count()
    totals = run.report.agg(F.sum("lines_read"), F.sum("lines_loaded"), F.sum("lines_quarantined")).first()
    assert totals[0] == lines.count() and totals[1] == table.count()
    assert totals[2] == spark.read.parquet(run.quarantine_path).count()


def test_csv_round_trip_keeps_zeros_and_nulls(spark, sf_tiny, scratch_dir):
    from tarmac.plans.common import load_current_flights
    from tarmac.schema import FLIGHT_COLUMNS
    from tarmac.sources.csv_files import read_flight_csv

    flights = load_current_flights(spark, sf_tiny).select(*FLIGHT_COLUMNS)
    path = os.path.join(scratch_dir, "csv")
    (
        flights.write.option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    back = read_flight_csv(spark, path)
    assert back.columns == FLIGHT_COLUMNS
    assert spark_rows(back) == spark_rows(flights)
    assert back.filter(F.col("CRS_DEP_TIME").startswith("0")).count() > 0


def test_load_month_files_reads_only_that_month(spark, sf_small, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf_small, "ontime_lines.parquet"))
    files = {}
    for r in lines.filter(F.col("file_name").rlike("^ontime_2000(01|02)_")).orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line)
    for name, content in files.items():
        with open(os.path.join(scratch_dir, name), "w", newline="") as fh:
            fh.write("\n".join(content) + "\n")
    got = ingest.load_month_files(spark, scratch_dir, "200001")
    assert spark_rows(got.flights) == spark_rows(ingest.month_file_load(spark, sf_small, "200001"))
    assert ingest.load_month_files(spark, scratch_dir, "199912").flights.count() == 0
