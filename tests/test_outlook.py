"""Jobs about flights to come: history, queues and drift against SQL, and the laws of the delay forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.operators.history import HISTORIES, taxi_queues, with_delay_history
from tarmac.plans import outlook as ol
from tests.compare import assert_same
from tests.conftest import duck_connection

CASES = [
    (ol.delay_history_features, ol.DELAY_HISTORY_FEATURES_SQL),
    (ol.taxi_queue_features, ol.TAXI_QUEUE_FEATURES_SQL),
    (ol.input_drift_report, ol.INPUT_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck_connection(data_dir), sql)


def test_queues_over_midnight_and_at_the_same_moment(spark):
    # Made-up departures for the test: minutes from 23:50 at which each leaves its gate and takes off.
    times = [(0, 30), (5, 5), (5, 12), (12, 20), (12, 14), (25, 26), (30, 40), (3000, 3001)]
    start, date = dt.datetime(2007, 3, 1, 23, 50), dt.date(2007, 3, 1)
    rows = [(date, "AA", i, "HUB", *(start + dt.timedelta(minutes=m) for m in pair), None, None) for i, pair in enumerate(times)]
    schema = "FL_DATE date, UNIQUE_CARRIER string, FL_NUM long, ORIGIN string, GATE_OUT timestamp, WHEELS_OFF timestamp"
    flights = spark.createDataFrame(rows, f"{schema}, WHEELS_ON timestamp, GATE_IN timestamp")
    found = {row["FL_NUM"]: row["queue"] for row in taxi_queues(flights).collect()}
    assert found == {i: sum(a < out < b for a, b in times) for i, (out, _) in enumerate(times)}


def test_late_arrival_risk(spark, sf_small):
    rows = ol.late_arrival_risk(spark, sf_small)
    known = rows.filter("late is not null").agg(F.avg((F.col("probability") - F.col("late")) ** 2), F.count("*")).first()
    flights = ol.load_current_flights(spark, sf_small)
    share = flights.filter("YEAR < 2007").agg(F.avg((F.col("ARR_DELAY") >= 15).cast("int"))).first()[0]
    base = rows.filter("late is not null").agg(F.avg((F.lit(share) - F.col("late")) ** 2)).first()[0]
    assert known[0] < base * 1.02
    assert rows.count() == flights.filter("YEAR = 2007").count()
    assert rows.filter("probability is null or not probability between 0 and 1").isEmpty()


def test_delay_history_joins_each_history_once(spark):
    flights = spark.createDataFrame([], "FL_DATE date, UNIQUE_CARRIER string, ORIGIN string, DEST string, ARR_DELAY double")
    plan = with_delay_history(flights)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == len(HISTORIES)
