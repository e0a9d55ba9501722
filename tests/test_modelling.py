"""Model jobs: expected-result SQL where the result is exact, laws where it is not."""

from __future__ import annotations

import math

import pytest
from tarmac.plans.common import load_current_flights


def test_flights_are_shuffled_before_they_are_sorted(spark, sf_tiny):
    plan = load_current_flights(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    # Plans are printed from the last step to the first.
    assert plan.rindex("Sort ") < plan.index("Exchange")
