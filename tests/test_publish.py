"""Publishing: month partitions are replaced only where a load has rows; reruns give the same table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shelfwise.plans import publish
from shelfwise.sources import SCHEMAS


def sales(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), 1, 1, D(r), D(1), 1, dt.datetime(2025, 1, 1)) for d, r in rows],
        SCHEMAS["fact_daily_sales"])


def snapshot(df):
    return sorted((r.sale_date.isoformat(), str(r.gross_revenue), r.sale_month.isoformat()) for r in df.collect())


def test_month_partitions_replace_only_loaded_months(spark, scratch_dir):
    path = scratch_dir + "/by_month"
    publish.publish_month_partitions(sales(spark, [("2024-01-05", "1"), ("2024-02-05", "2"), ("2024-02-05", "2")]), path)
    after = snapshot(publish.publish_month_partitions(sales(spark, [("2024-02-20", "9")]), path))
    assert after == [("2024-01-05", "1.00", "2024-01-01"), ("2024-02-20", "9.00", "2024-02-01")]
    again = snapshot(publish.publish_month_partitions(sales(spark, [("2024-02-20", "9")]), path))
    assert again == after


def test_publish_table_replaces_whole_table(spark, scratch_dir):
    path = scratch_dir + "/t"
    publish.publish_table(sales(spark, [("2024-01-05", "1"), ("2024-01-06", "2")]), path)
    out = publish.publish_table(sales(spark, [("2024-03-01", "3")]), path)
    assert [str(r.gross_revenue) for r in out.collect()] == ["3.00"]
    assert out.schema == SCHEMAS["fact_daily_sales"]
