"""Feature, sampling, profiling and distribution jobs against their expected-result SQL."""

from __future__ import annotations

import math

import pytest

from tarmac.plans import features as fe
from tarmac.plans import profiles as pr
from tests.compare import assert_same
from tests.conftest import duck_connection

CASES = [
    (fe.cast_doubles_to_int, fe.CAST_DOUBLES_TO_INT_SQL),
    (fe.column_null_counts, fe.COLUMN_NULL_COUNTS_SQL),
    (fe.delay_flag_features, fe.DELAY_FLAG_FEATURES_SQL),
    (fe.log_features, fe.LOG_FEATURES_SQL),
    (fe.power_interaction_features, fe.POWER_INTERACTION_FEATURES_SQL),
    (fe.departure_time_features, fe.DEPARTURE_TIME_FEATURES_SQL),
    (fe.one_hot_weekday, fe.ONE_HOT_WEEKDAY_SQL),
    (fe.format_clock, fe.FORMAT_CLOCK_SQL),
    (fe.cast_schedule_numeric, fe.CAST_SCHEDULE_NUMERIC_SQL),
    (fe.impute_predictors, fe.IMPUTE_PREDICTORS_SQL),
    (fe.trim_outliers_iqr, fe.TRIM_OUTLIERS_IQR_SQL),
    (fe.delay_quantiles, fe.DELAY_QUANTILES_SQL),
    (fe.train_validation_split, fe.TRAIN_VALIDATION_SPLIT_SQL),
    (fe.assign_folds, fe.ASSIGN_FOLDS_SQL),
    (fe.sample_flights, fe.SAMPLE_FLIGHTS_SQL),
    (fe.key_slice_filter, fe.KEY_SLICE_FILTER_SQL),
    (pr.correlation_matrix, pr.CORRELATION_MATRIX_SQL),
    (pr.correlation_ranking, pr.CORRELATION_RANKING_SQL),
    (pr.skewness_profile, pr.SKEWNESS_PROFILE_SQL),
    (pr.density, pr.DENSITY_SQL),
    (pr.density_by_group, pr.DENSITY_BY_GROUP_SQL),
    (pr.density_report, pr.DENSITY_REPORT_SQL),
    (pr.joint_histogram, pr.JOINT_HISTOGRAM_SQL),
    (pr.joint_histogram_by_group, pr.JOINT_HISTOGRAM_BY_GROUP_SQL),
    (pr.histogram_by_group, pr.HISTOGRAM_BY_GROUP_SQL),
    (pr.smoothed_delay_by_hour, pr.SMOOTHED_DELAY_BY_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck_connection(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_approx_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = fe.approx_delay_quantiles(spark, data_dir).collect()
    con = duck_connection(data_dir)
    values = {}
    for carrier, x in con.execute(
        "WITH " + fe.with_current("SELECT UNIQUE_CARRIER, ARR_DELAY FROM current WHERE ARR_DELAY IS NOT NULL")[5:]
    ).fetchall():
        values.setdefault(carrier, []).append(x)
    assert len(got) == 3 * len(values)
    for row in got:
        xs = sorted(values[row.UNIQUE_CARRIER])
        n = len(xs)
        assert row.n == n
        positions = [i + 1 for i, v in enumerate(xs) if v == row.value]
        assert positions, "value must occur"
        assert any(abs(r - row.p * n) <= 1e-5 * n + 1 for r in positions)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_approx_distinct_routes_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.UNIQUE_CARRIER, r.YEAR): (r.routes, r.flights) for r in pr.approx_distinct_routes(spark, data_dir).collect()}
    exact = duck_connection(data_dir).execute(
        fe.with_current(
            "SELECT UNIQUE_CARRIER, YEAR, COUNT(DISTINCT (ORIGIN, DEST)), COUNT(*) FROM current GROUP BY 1, 2"
        )
    ).fetchall()
    assert len(got) == len(exact)
    for carrier, year, routes, flights in exact:
        approx, n = got[(carrier, year)]
        assert n == flights
        assert abs(approx - routes) <= math.ceil(0.05 * routes)


def test_sample_is_stable_across_partitionings(spark, sf_small):
    from tarmac.operators.sampling import exact_sample
    from tarmac.plans.common import load_current_flights

    flights = load_current_flights(spark, sf_small).select(*fe.FLIGHT_KEY)
    a = {tuple(r) for r in exact_sample(flights.repartition(3), 500, 11).collect()}
    b = {tuple(r) for r in exact_sample(flights.repartition(17), 500, 11).collect()}
    c = {tuple(r) for r in exact_sample(flights, 500, 12).collect()}
    assert a == b and len(a) == 500
    assert a != c


def test_density_integrates_to_one_on_wide_limits(spark, sf_small):
    rows = pr.density(spark, sf_small, column="DISTANCE", lo=None, hi=None).orderBy("point").collect()
    assert len(rows) == 512
    step = rows[1].x - rows[0].x
    area = sum(r.density for r in rows) * step
    assert 0.9 < area < 1.05
