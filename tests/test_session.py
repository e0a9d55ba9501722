"""Shuffles of whole rows, which go straight to files while their partitions are few."""

from __future__ import annotations

import pytest

from tarmac.session import DIRECT_PARTITIONS, dealt_out, gathered


@pytest.mark.parametrize("partitions,expected", [(8, 8), (5000, DIRECT_PARTITIONS)])
def test_whole_rows_are_never_sorted_for_their_shuffle(spark, partitions, expected):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = spark.range(1000).selectExpr("id", "id % 7 AS part")
        for shuffled in (dealt_out(rows, "id"), gathered(rows, "part")):
            plan = shuffled._jdf.queryExecution().executedPlan().toString()
            assert f", {expected})" in plan
            assert shuffled.count() == 1000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
