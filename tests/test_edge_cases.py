"""Boundary rows and small cases built by the tests themselves."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from tarmac.operators import counts, delays, distributions, profiling, sampling
from tarmac.operators.versions import current_flights, delivery_quality
from tarmac.schema import ONTIME_COLUMNS, ONTIME_SCHEMA

# Scheduled departure text, departure delay, arrival delay, then the expected
# hour bucket, part of day, departure late and early flags, minutes early,
# arrival late flag, arrival minutes early, and whether the outlier cut keeps it.
BOUNDARY_ROWS = [
    ("0000", -5.0, -10.0, 0, "morning", 0, 1, 5.0, 0, 10.0, True),
    ("0059", 0.0, 0.0, 1, "morning", 0, 1, None, 0, None, True),
    ("1159", 1.0, -1.0, 12, "morning", 1, 0, None, 0, 1.0, True),
    ("1200", 15.0, 38.0, 12, "afternoon", 1, 0, None, 1, None, True),
    ("1659", 20.0, 39.0, 17, "afternoon", 1, 0, None, 1, None, False),
    ("1700", 300.0, 290.0, 17, "night", 1, 0, None, 1, None, False),
    ("2359", None, None, 24, "night", None, None, None, None, None, False),
    ("2400", 10.0, None, 24, "night", 1, 0, None, None, None, False),
    ("", -1.0, -100.0, None, None, 0, 1, 1.0, 0, 100.0, True),
    (" 945", 2.0, 3.0, 9, "morning", 1, 0, None, 1, None, True),
]


def _flights(spark, rows):
    data = []
    for i, (clock_text, dep, arr, *_rest) in enumerate(rows):
        row = {c: None for c in ONTIME_COLUMNS}
        row.update(
            YEAR=2000, MONTH=1, DAY_OF_MONTH=1, DAY_OF_WEEK=6, FL_DATE=dt.date(2000, 1, 1), UNIQUE_CARRIER="ZZ",
            FL_NUM=i + 1, ORIGIN="AAA", DEST="BBB", CRS_DEP_TIME=clock_text, DEP_DELAY=dep,
            DEP_DELAY_NEW=None if dep is None else max(dep, 0.0), ARR_DELAY=arr,
            ARR_DELAY_NEW=None if arr is None else max(arr, 0.0), CANCELLED=0.0, DIVERTED=0.0, DISTANCE=500.0,
            DISTANCE_GROUP=2, SOURCE_FILE="made_up.csv", INGESTED_AT=dt.datetime(2000, 2, 1),
        )
        data.append(tuple(row[c] for c in ONTIME_COLUMNS))
    return spark.createDataFrame(data, ONTIME_SCHEMA)


def test_ties_at_the_cut_are_kept(spark):
    # Made-up flights for the test: origin means 9, 7, 7 and 3.
    rows = spark.createDataFrame(
        [("A", 9.0), ("B", 7.0), ("C", 7.0), ("D", 3.0), ("E", None)], "ORIGIN string, DEP_DELAY_NEW double"
    )
    got = {r.ORIGIN: r.rank for r in delays.worst_with_ties(rows, top=2).collect()}
    assert got == {"A": 1, "B": 2, "C": 2}


def test_next_hour_skips_gaps(spark):
    rows = spark.createDataFrame(
        [(dt.date(2000, 1, 1), "0510", 1.0), (dt.date(2000, 1, 1), "0620", 2.0), (dt.date(2000, 1, 1), "0930", 3.0)],
        "FL_DATE date, CRS_ARR_TIME string, ARR_DELAY double",
    )
    got = [(r.hour, r.next_mean_arr_delay) for r in delays.next_hour_delay(rows).orderBy("hour").collect()]
    assert got == [(5, 2.0), (6, 3.0), (9, None)]


def test_spread_statistics(spark):
    rows = spark.createDataFrame(
        [("H", 1.0), ("H", 2.0), ("H", 3.0), ("H", 4.0), ("H", None), ("S", 5.0)], "ORIGIN string, DEP_DELAY_NEW double"
    )
    got = {r.ORIGIN: r for r in delays.origin_delay_stats(rows, hubs=["H", "S"]).collect()}
    h = got["H"]
    assert (h.n, h.mean, h.median) == (4, 2.5, 2.5)
    assert math.isclose(h.sd, 1.290994, rel_tol=1e-6) and math.isclose(h.se, 0.645497, rel_tol=1e-6)
    assert got["S"].n == 1 and got["S"].sd is None and got["S"].se is None


def test_constant_column_correlation_is_null(spark):
    rows = spark.createDataFrame([(1.0, 0.0), (1.0, 1.0), (1.0, 2.0)], "x double, y double")
    got = {(r.col_a, r.col_b): r.r for r in profiling.correlation_matrix(rows, ["x", "y"]).collect()}
    assert got[("x", "y")] is None and got[("y", "x")] is None and got[("x", "x")] is None
    assert got[("y", "y")] == 1.0


def test_status_shares_with_no_flights(spark):
    empty = spark.createDataFrame([], "DEP_DELAY double")
    got = {r.status: (r.flights, r.share) for r in counts.departure_status_shares(empty).collect()}
    assert got == {"delayed": (0, None), "on_time": (0, None), "early": (0, None), "unknown": (0, None)}


def test_key_slice_positions(spark):
    rows = spark.createDataFrame([("b",), ("a",), ("c",), ("a",), (None,), ("B",)], "K string")
    got = sorted(r.slice_value for r in sampling.key_slice(rows, "K", 2, 3).collect())
    assert got == ["a", "a", "b"]
    assert sampling.key_slice(rows, "K", 9, 10).count() == 0


def test_sample_smaller_than_n_returns_everything(spark):
    rows = spark.createDataFrame([(i, dt.date(2000, 1, 1), "ZZ", "AAA") for i in range(7)], "FL_NUM long, FL_DATE date, UNIQUE_CARRIER string, ORIGIN string")
    assert sampling.exact_sample(rows, 100, 1).count() == 7
    assert sampling.exact_sample(rows, 3, 1).count() == 3


def test_density_grid_edges(spark):
    rows = spark.createDataFrame([(float(x),) for x in [0, 0, 1, 2, 10]], "v double")
    dens = distributions.kernel_density(rows, "v").orderBy("point").collect()
    assert len(dens) == 512 and dens[0].x == 0.0 and dens[-1].x == 10.0
    assert distributions.kernel_density(rows.filter("v = 0"), "v").count() == 0


def test_current_version_prefers_latest_load(spark):
    # Made-up deliveries for the test: an original, its exact repeat and a later correction.
    base = _flights(spark, [("0800", 5.0, 7.0)])
    repeat = base
    correction = base.withColumn("ARR_DELAY", F.lit(9.0)).withColumn(
        "INGESTED_AT", F.lit(dt.datetime(2000, 5, 1))
    ).withColumn("SOURCE_FILE", F.lit("made_up_rev1.csv"))
    rows = base.unionByName(repeat).unionByName(correction)
    current = current_flights(rows).collect()
    assert len(current) == 1 and current[0].ARR_DELAY == 9.0
    quality = {r.SOURCE_FILE: r for r in delivery_quality(rows).collect()}
    assert quality["made_up.csv"].rows == 2 and quality["made_up.csv"].repeat_rows == 1
    assert quality["made_up.csv"].superseded_rows == 2 and quality["made_up_rev1.csv"].superseded_rows == 0
    assert quality["made_up_rev1.csv"].late_rows == 1 and quality["made_up.csv"].late_rows == 0


def test_period_filter(spark):
    rows = spark.createDataFrame(
        [(2000, dt.date(2000, 1, 1)), (2000, dt.date(2000, 1, 2)), (2001, dt.date(2001, 1, 1))], "YEAR int, FL_DATE date"
    )
    assert sampling.in_period(rows, year=2000).count() == 2
    assert sampling.in_period(rows, day="2000-01-02").count() == 1
    assert sampling.in_period(rows, year=2001, day="2000-01-02").count() == 0


def test_aircraft_legs_chain_within_a_day(spark):
    # Made-up legs for the test: one aircraft flies A-B-C, a cancelled leg and
    # a blank tail are left out, and an unreadable clock sorts last.
    day = dt.date(2000, 1, 1)
    rows = spark.createDataFrame(
        [
            ("N1", day, "XX", 2, "B", "C", "1100", "1230", 0.0, 5.0, 0.0),
            ("N1", day, "XX", 1, "A", "B", "0800", "1030", 40.0, 45.0, 0.0),
            ("N1", day, "XX", 3, "C", "D", "1400", "1500", 0.0, 0.0, 1.0),
            ("N1", day, "XX", 4, "C", "E", "bad", "1800", 0.0, 1.0, 0.0),
            (" ", day, "XX", 5, "A", "B", "0900", "1000", 0.0, 0.0, 0.0),
            ("N2", day, "XX", 6, "A", "B", "0900", "1000", 0.0, None, 0.0),
        ],
        "TAIL_NUM string, FL_DATE date, UNIQUE_CARRIER string, FL_NUM bigint, ORIGIN string, DEST string, "
        "CRS_DEP_TIME string, CRS_ARR_TIME string, DEP_DELAY double, ARR_DELAY double, CANCELLED double",
    )
    got = [
        (r.TAIL_NUM, r.leg, r.legs, r.FL_NUM, r.prev_dest, r.inbound_arr_delay, r.scheduled_turn, r.propagated_delay)
        for r in delays.aircraft_day_legs(rows).orderBy("TAIL_NUM", "leg").collect()
    ]
    assert got == [
        ("N1", 1, 3, 1, None, None, None, None),
        ("N1", 2, 3, 2, "B", 45.0, 30, 15.0),
        ("N1", 3, 3, 4, "C", 5.0, None, None),
        ("N2", 1, 1, 6, None, None, None, None),
    ]


def test_key_slice_matches_semi_join(spark):
    # Made-up values for the test: NaN, both zeros, nulls and repeats.
    values = [1.5, float("nan"), -0.0, 0.0, None, 3.0, 3.0, -2.0, None, float("nan"), 7.25]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, K double").repartition(3)
    distinct = rows.select("K").filter(F.col("K").isNotNull()).distinct().orderBy("K")
    for first in range(1, 8):
        for last in range(first, 9):
            chosen = distinct.offset(first - 1).limit(last - first + 1)
            want = sorted(r.id for r in rows.join(chosen, "K", "left_semi").collect())
            got = sorted(r.id for r in sampling.key_slice(rows, "K", first, last).collect())
            assert got == want, (first, last)
