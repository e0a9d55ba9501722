"""Late files, repeated loads and odd text, on small rows made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tarmac.functions.clock import clock_hour, clock_number
from tarmac.operators.versions import delivery_quality
from tarmac.plans import ingest, profiles
from tarmac.schema import FLIGHT_COLUMNS
from tarmac.sources.csv_files import read_csv_lines
from tarmac.sources.incremental import read_loaded_flights, start_incremental_load

DAY = 86_400


def csv_line(number: int, date: str = "2001-03-04") -> str:
    values = {"YEAR": "2001", "MONTH": "3", "FL_DATE": date, "UNIQUE_CARRIER": '"AA"', "FL_NUM": str(number), "ORIGIN": '"ABC"'}
    return ",".join(values.get(name, "") for name in FLIGHT_COLUMNS) + ","


def lines_of(spark, name: str, lines: list[str]):
    rows = [(name, i, line) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_clock_text_must_be_a_number(spark):
    texts = ["945", " 0059 ", "945f", "NaN", "945\n", "", None, "1e3", "12.5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(clock_number("t"), clock_hour("t")).collect()
    assert [r[0] for r in rows] == [945.0, 59.0, None, None, None, None, None, 1000.0, 12.5]
    assert [r[1] for r in rows][:5] == [9, 0, None, None, None]


def test_file_older_than_those_loaded_is_still_loaded(spark, scratch_dir):
    landing, *targets = (os.path.join(scratch_dir, name) for name in ("landing", "flights", "quarantine", "progress"))
    os.makedirs(landing)
    for number, age in ((1, 0), (2, 30 * DAY)):
        path = os.path.join(landing, f"ontime_200103_f0{number}.csv")
        with open(path, "w", encoding="utf-8") as file:
            file.write(csv_line(number) + "\n")
        os.utime(path, (1_700_000_000 - age,) * 2)
        start_incremental_load(spark, landing, *targets).wait()
    assert sorted(r.FL_NUM for r in read_loaded_flights(spark, targets[0]).collect()) == [1, 2]


def test_second_load_of_a_month_adds_and_a_reload_replaces(spark, scratch_dir):
    tables = [os.path.join(scratch_dir, name) for name in ("flights", "quarantine")]
    ingest.run_ingest(lines_of(spark, "a.csv", [csv_line(1), csv_line(2) + "\r\r"]), *tables)
    ingest.run_ingest(lines_of(spark, "b.csv", [csv_line(3)]), *tables)
    assert sorted(r.FL_NUM for r in spark.read.parquet(tables[0]).collect()) == [1, 3]
    assert [r.line_no for r in spark.read.parquet(tables[1]).collect()] == [2]
    ingest.run_ingest(lines_of(spark, "c.csv", [csv_line(4)]), *tables, reload=True)
    assert [r.FL_NUM for r in spark.read.parquet(tables[0]).collect()] == [4]


def test_equal_file_names_in_two_folders_keep_their_line_numbers(spark, scratch_dir):
    for folder in ("x", "y"):
        os.makedirs(os.path.join(scratch_dir, folder))
        with open(os.path.join(scratch_dir, folder, "same.csv"), "w", encoding="utf-8") as file:
            file.write("one\ntwo\n")
    rows = read_csv_lines(spark, [os.path.join(scratch_dir, folder) for folder in ("x", "y")]).collect()
    assert sorted((r.line_no, r.line) for r in rows) == [(1, "one"), (1, "one"), (2, "two"), (2, "two")]


def test_load_half_a_second_past_the_limit_is_late(spark):
    loads = [("on time", "2001-05-16 00:00:00"), ("late", "2001-05-16 00:00:00.5")]
    rows = spark.createDataFrame([(i, *load) for i, load in enumerate(loads)], "FL_NUM int, SOURCE_FILE string, at string")
    rows = rows.select("*", F.lit("2001-03-04").cast("date").alias("FL_DATE"), F.lit("AA").alias("UNIQUE_CARRIER"))
    rows = rows.withColumn("ORIGIN", F.lit("ABC")).withColumn("INGESTED_AT", F.col("at").cast("timestamp"))
    assert {r.SOURCE_FILE: r.late_rows for r in delivery_quality(rows).collect()} == {"on time": 0, "late": 1}


def test_density_of_a_clock_and_by_any_group(spark):
    rows = [("945", 1, 5.0), ("", 1, 6.0), ("1030", 2, 7.0), ("0800", 2, 9.0), ("1200", 3, 1.0)]
    flights = spark.createDataFrame(rows, "CRS_DEP_TIME string, MONTH int, DEP_DELAY double")
    clock = profiles.density(spark, "", "CRS_DEP_TIME", None, None, flights=flights).collect()
    assert (min(r.x for r in clock), max(r.x for r in clock)) == (800.0, 1200.0)
    groups = profiles.density_by_group(spark, "", flights=flights, group="MONTH").select("grp").distinct().collect()
    assert sorted(r.grp for r in groups) == ["1", "2"]
