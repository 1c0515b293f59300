"""Reports per store and category, revenue audits and the month-wise merge, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal as D

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from conftest import data_root
from shelfwise.operators import restatements, segments, variance
from shelfwise.plans import jobs, month_merge, publish, views
from shelfwise.sources import SCHEMAS, star_load


def sales(spark, rows):
    """Rows of sale date, store, product, revenue and arrival."""
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), s, p, None if r is None else D(r), D(1), 1, dt.datetime.fromisoformat(at)) for d, s, p, r, at in rows],
        SCHEMAS["fact_daily_sales"])


def test_a_closed_month_splits_into_booked_late_and_restated(spark):
    fact = sales(spark, [
        ("2024-01-10", 1, 1, "100", "2024-01-11T01:00"), ("2024-01-10", 1, 1, "90", "2024-02-06T00:00"),  # restated after the close
        ("2024-01-11", 1, 1, "7", "2024-02-05T23:59"),  # just in time
        ("2024-01-12", 1, 2, "40", "2024-02-06T00:00"),  # late
        ("2024-01-12", 1, None, "999", "2024-01-13T00:00"), ("2024-02-01", 1, 1, "5", "2024-02-02T00:00"),  # no key; a month still open
    ])
    rows = restatements.month_close_restatements(fact).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2024, 1, 1), 1, D("107"), D("40"), D("-10"), D("137"))]


def test_stores_and_categories_are_the_sums_of_their_pairs(spark):
    impact = jobs.event_impact_by_store_category(spark, data_root("sf0.001"))
    for member in ("store_id", "business_category"):
        level = "store" if member == "store_id" else "category"
        whole = {(r.event_name, r.event_window, r[member]): r.revenue_impact for r in impact.filter(F.col("level") == level).collect()}
        pairs = impact.filter("level = 'store and category'").groupBy("event_name", "event_window", member).agg(F.sum("revenue_impact").alias("total")).collect()
        assert whole.keys() == {(r.event_name, r.event_window, r[member]) for r in pairs}
        assert all(r.total == pytest.approx(whole[r.event_name, r.event_window, r[member]], abs=0.01) for r in pairs)


def test_events_read_only_their_dates(spark):
    t = star_load(spark, data_root("sf0.001"))
    plan = segments.event_impact_by_store_category(t.fact_daily_sales, t.dim_product, t.event_calendar)._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "gross_revenue" in line and "FileScan" in line]
    assert len(pushed) == 1 and "sale_date" in pushed[0].split("DataFilters")[1] and "subquery" in pushed[0].lower()


def test_effects_add_up_to_the_change(spark):
    rows = [("NSW", 1, "2025-02-01", 300, 3), ("NSW", 1, "2024-02-01", 160, 2), ("NSW", 2, "2025-01-05", 50, 5), ("NSW", 3, "2024-03-01", 70, 0), ("NSW", 1, "2024-04-01", 999, 9)]
    prod = spark.createDataFrame([(s, p, dt.date.fromisoformat(d), D(r), u) for s, p, d, r, u in rows],
                                 "state_abbr string, product_id long, sale_date date, daily_revenue decimal(20,2), daily_quantity_sold long")
    row = variance.revenue_variance_bridge(prod, "2025-03-31").first()
    # Product 1: one more unit at 80, and 20 more for each of three; product 2 is new and 3 had no units.
    assert tuple(row) == ("NSW", D("230"), D("350"), 1, 80.0, 60.0, D("-20"))


def test_the_mart_keeps_every_current_sale(spark):
    root = data_root("odd")
    mart = jobs.conformed_sales_mart(spark, root)
    current, _ = publish.latest_restatements(star_load(spark, root).fact_daily_sales)
    both = [df.agg(F.count("*"), F.sum("gross_revenue")).first() for df in (mart, current)]
    assert both[0] == both[1]
    assert mart.filter("store_match <> 'matched' and (state_abbr is not null or store_name is not null)").count() == 0


def test_merging_loads_one_by_one_or_together_is_the_same(spark, scratch_dir):
    fact = star_load(spark, data_root("sf0.001")).fact_daily_sales.filter("loaded_at < '2024-03-10'")
    together = month_merge.merge_loads(spark, f"{scratch_dir}/a", fact)
    for until in ("2024-01-20", "2024-02-15", "2024-03-10", "2024-03-10"):
        stepwise = month_merge.merge_loads(spark, f"{scratch_dir}/b", fact.filter(F.col("loaded_at") < until))
    assert sorted(together.collect()) == sorted(stepwise.collect())
    current, _ = publish.latest_restatements(fact)
    tables = [month_merge.current_sales(spark, f"{scratch_dir}/{name}") for name in "ab"]
    assert all(t.exceptAll(current).count() == 0 and current.exceptAll(t).count() == 0 for t in tables)


def test_a_load_rewrites_only_its_months(spark, scratch_dir):
    month_merge.merge_loads(spark, scratch_dir, sales(spark, [("2024-01-05", 1, 1, "1", "2024-01-06T00:00"), ("2024-02-05", 1, 1, "2", "2024-01-06T00:00")]))
    before = {(holds, month): folder for holds, month, folder in month_merge._manifest(spark, scratch_dir)}
    report = month_merge.merge_loads(spark, scratch_dir, sales(spark, [("2024-02-05", 1, 1, "5", "2024-03-01T00:00"), ("2024-02-06", 1, 1, None, "2024-03-01T00:00")]))
    after = {(holds, month): folder for holds, month, folder in month_merge._manifest(spark, scratch_dir)}
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert before["sales", january] == after["sales", january] and before["sales", february] != after["sales", february]
    assert [tuple(r) for r in report.filter("load_date = '2024-03-01'").collect()] == [(dt.date(2024, 3, 1), february, 1, 1, D("3"))]


def test_a_merge_deals_out_sales_once(spark, scratch_dir, monkeypatch):
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: (plans.append(self._df._jdf.queryExecution().executedPlan().toString()), write(self, *a, **b))[1])
    for rows in ([("2024-01-05", 1, 1, "1", "2024-01-06T00:00")], [("2024-01-05", 1, 1, "2", "2024-01-07T00:00")]):
        plans.clear()
        month_merge.merge_loads(spark, scratch_dir, sales(spark, rows))
        assert len(re.findall(r"Exchange hashpartitioning\([^)]*product_id", "".join(plans))) == 1


def test_an_earlier_load_that_arrives_later_changes_nothing(spark, scratch_dir):
    month_merge.merge_loads(spark, scratch_dir, sales(spark, [("2024-01-05", 1, 1, "3", "2024-01-08T00:00")]))
    report = month_merge.merge_loads(spark, scratch_dir, sales(spark, [("2024-01-05", 1, 1, "9", "2024-01-07T00:00"), ("2024-01-05", 1, 2, "4", "2024-01-07T00:00")]))
    assert [tuple(r)[2:] for r in report.orderBy("load_date").collect()] == [(1, 1, D("4")), (1, 0, D("3"))]
    assert sorted((r.product_id, r.gross_revenue) for r in month_merge.current_sales(spark, scratch_dir).collect()) == [(1, D("3")), (2, D("4"))]


def test_views_are_reported_by_name_and_replaced(spark):
    views.analytic_views_setup(spark, data_root("odd"))
    rows = {r.view_name: r for r in views.analytic_views_setup(spark, data_root("sf0.001")).collect()}
    assert rows.keys() == views.VIEWS.keys()
    perf, impact, ranked = (rows[n] for n in ("store_performance", "event_impact", "pareto_analysis"))
    assert perf.total_revenue == impact.total_revenue == ranked.total_revenue and perf.row_count == impact.row_count
    assert rows["weather_curated"].total_revenue is None and ranked.min_date is None
    assert spark.table("store_performance").count() == perf.row_count == jobs.store_performance(spark, data_root("sf0.001")).count()
