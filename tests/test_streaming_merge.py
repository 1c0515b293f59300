"""Micro-batch merges into the streamed daily totals: late rows update their day, replays change nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shelfwise.sources import SCHEMAS
from shelfwise.streaming import sales_stream


def batch(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), s, 1, D(r), D(1), 1, dt.datetime(2025, 1, 1)) for d, s, r in rows],
        SCHEMAS["fact_daily_sales"])


def totals(spark, output):
    return {(r.store_id, r.sale_date.isoformat()): r.revenue
            for r in sales_stream.read_store_day_totals(spark, output).collect()}


def test_replayed_batch_is_not_counted_twice(spark, scratch_dir):
    path = scratch_dir + "/totals"
    sales_stream.merge_into_totals(batch(spark, [("2024-03-01", 1, "10"), ("2024-04-01", 1, "5")]), 0, path)
    late = batch(spark, [("2024-03-01", 1, "7"), ("2024-05-02", 2, "3")])
    sales_stream.merge_into_totals(late, 1, path)
    sales_stream.merge_into_totals(late, 1, path)
    got = totals(spark, scratch_dir)
    assert got == {(1, "2024-03-01"): D("17.00"), (1, "2024-04-01"): D("5.00"), (2, "2024-05-02"): D("3.00")}
