"""Exploratory jobs against their expected-result SQL, on a regular and an irregular data folder."""

from __future__ import annotations

import pytest

from tarmac.plans import exploration as ex
from tests.compare import assert_same
from tests.conftest import duck_connection

CASES = [
    (ex.sql_carrier_count, ex.SQL_CARRIER_COUNT_SQL),
    (ex.count_by_dimension, ex.COUNT_BY_DIMENSION_SQL),
    (ex.top_carriers_share, ex.TOP_CARRIERS_SHARE_SQL),
    (ex.group_size_summary, ex.GROUP_SIZE_SUMMARY_SQL),
    (ex.departure_status_shares, ex.DEPARTURE_STATUS_SHARES_SQL),
    (ex.delay_conditional_rates, ex.DELAY_CONDITIONAL_RATES_SQL),
    (ex.top_k_origins, ex.TOP_K_ORIGINS_SQL),
    (ex.mean_delay_by_carrier, ex.MEAN_DELAY_BY_CARRIER_SQL),
    (ex.mean_delay_by_carrier_weekday, ex.MEAN_DELAY_BY_CARRIER_WEEKDAY_SQL),
    (ex.route_delay_summary, ex.ROUTE_DELAY_SUMMARY_SQL),
    (ex.origin_delay_stats, ex.ORIGIN_DELAY_STATS_SQL),
    (ex.worst_origins_with_ties, ex.WORST_ORIGINS_WITH_TIES_SQL),
    (ex.column_center_stats, ex.COLUMN_CENTER_STATS_SQL),
    (ex.delay_rate_by_daypart, ex.DELAY_RATE_BY_DAYPART_SQL),
    (ex.long_delays_by_daypart, ex.LONG_DELAYS_BY_DAYPART_SQL),
    (ex.late_aircraft_impact, ex.LATE_AIRCRAFT_IMPACT_SQL),
    (ex.yearly_delay_trend, ex.YEARLY_DELAY_TREND_SQL),
    (ex.monthly_delay_trend, ex.MONTHLY_DELAY_TREND_SQL),
    (ex.hourly_arrival_delay, ex.HOURLY_ARRIVAL_DELAY_SQL),
    (ex.carrier_hourly_delay, ex.CARRIER_HOURLY_DELAY_SQL),
    (ex.restatement_impact, ex.RESTATEMENT_IMPACT_SQL),
    (ex.origin_daily_propagated_delay, ex.ORIGIN_DAILY_PROPAGATED_DELAY_SQL),
    (ex.next_hour_delay, ex.NEXT_HOUR_DELAY_SQL),
    (ex.carrier_monthly_ontime_rate, ex.CARRIER_MONTHLY_ONTIME_RATE_SQL),
    (ex.delivery_quality_report, ex.DELIVERY_QUALITY_REPORT_SQL),
    (ex.cancellation_rates, ex.CANCELLATION_RATES_SQL),
    (ex.delay_cause_shares, ex.DELAY_CAUSE_SHARES_SQL),
    (ex.route_delay_quantiles, ex.ROUTE_DELAY_QUANTILES_SQL),
    (ex.tail_number_daily_legs, ex.TAIL_NUMBER_DAILY_LEGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck_connection(data_dir), sql)
