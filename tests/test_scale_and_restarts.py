"""Wide factors, sketches, streamed totals after a stop, published versions, time zones and pruned scans."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from shelfwise.operators import events, quality, scenario
from shelfwise.plans import jobs, publish
from shelfwise.sources import SCHEMAS, star_load
from shelfwise.streaming import sales_stream


@pytest.mark.parametrize("stores", [99, 5000])
def test_sketched_store_counts(spark, stores):
    rows = spark.range(stores).select(
        F.lit("Normal Period").alias("event_name"), F.lit("Normal Period").alias("event_period"), F.lit("VIC").alias("state_abbr"),
        F.col("id").alias("store_id"), F.when(F.col("id") > 0, F.col("id").cast("string")).otherwise("").alias("store_name"),
        F.lit("2024-05-01").cast("date").alias("sale_date"), F.lit(1).cast("decimal(20,2)").alias("daily_revenue"))
    row = events.event_vs_normal_approx(rows).first()
    assert row["distinct_stores"] == row["distinct_store_ids"] == stores


def test_trend_factor_and_amounts_of_any_size(spark):
    perf = jobs.store_performance(spark, data_root("sf0.001")).limit(1)
    perf = perf.withColumn("state_abbr", F.lit("VIC")).withColumn("sale_date", F.lit("2024-01-11").cast("date"))
    perf = perf.withColumn("daily_revenue", F.lit("300000000000000.05").cast("decimal(20,2)")).withColumn("daily_profit", F.lit("-2.01").cast("decimal(20,2)"))
    trends = spark.createDataFrame([("VIC", D("99.5"), D("99.0500001"), dt.date(2024, 1, 1))], SCHEMAS["state_trends"])
    row = scenario.trend_adjust(perf, trends).first()
    assert row["trend_factor"] == D("1090.0000010")
    assert row["adjusted_revenue"] == D("327000000300000054.50") and row["adjusted_profit"] == D("-2388081.00")


def batch(spark, rows):
    return spark.createDataFrame([(dt.date.fromisoformat(d), s, 1, D(r), D(1), 1, dt.datetime(2025, 1, 1)) for d, s, r in rows], SCHEMAS["fact_daily_sales"])


def test_totals_start_with_a_batch_without_usable_rows(spark, scratch_dir):
    path = scratch_dir + "/totals"
    sales_stream.merge_into_totals(batch(spark, [("2024-03-01", None, "10")]), 0, path)
    assert sales_stream.read_store_day_totals(spark, scratch_dir).count() == 0
    sales_stream.merge_into_totals(batch(spark, [("2024-03-01", 1, "7")]), 1, path)
    assert [r["revenue"] for r in sales_stream.read_store_day_totals(spark, scratch_dir).collect()] == [D("7.00")]


def test_published_results_stay_readable(spark, scratch_dir):
    first = publish.publish_table(spark.range(3), scratch_dir + "/t")
    second = publish.publish_table(spark.range(5), scratch_dir + "/t")
    assert (first.count(), second.count()) == (3, 5)
    assert publish.current_version(spark, scratch_dir + "/t").endswith("v2")


def test_timestamps_of_the_repeated_hour_print_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        moments = spark.range(1).select(F.explode(F.array(F.timestamp_seconds(F.lit(1730611800)), F.timestamp_seconds(F.lit(1730615400)))).alias("t"))
        assert [r[0] for r in moments.select(quality._render(F.col("t"), moments.schema["t"].dataType)).collect()] == ["2024-11-03 05:30:00", "2024-11-03 06:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("report", [jobs.event_period_summary, jobs.pre_vs_during, jobs.store_uplift])
def test_event_dates_reach_the_scan(spark, report):
    plan = report(spark, data_root("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" in plan
    scan = plan[: plan.rindex("gross_revenue")]
    assert any("scalar-subquery" in line and "Filter" in line and "store_id" in line for line in scan.split("\n"))


def test_upsert_keeps_one_current_table(spark):
    root = data_root("sf0.001")
    once = jobs.sales_restatement_upsert(spark, root)
    again = jobs.sales_restatement_upsert(spark, root)
    assert once.exceptAll(again).count() == again.exceptAll(once).count() == 0
    keys = star_load(spark, root).fact_daily_sales.dropna(subset=publish.FACT_KEY).select(*publish.FACT_KEY).distinct()
    assert again.count() == keys.count()


def test_filled_days_are_made_after_the_only_shuffle(spark):
    day = dt.date.fromisoformat
    rows = [("2024-03-02", 1, 1, "5"), ("2024-03-02", 1, 1, "2"), ("2024-03-04", 1, 1, "1"), ("2024-03-01", None, 1, None), ("2024-02-29", 2, 1, "8"), ("2024-03-05", 2, 1, "8")]
    fact = spark.createDataFrame([(day(d), s, p, r and D(r), D(1), 1, dt.datetime(2025, 1, 1)) for d, s, p, r in rows], SCHEMAS["fact_daily_sales"])
    dense = scenario.calendar_densify(fact, "2024-03-01", "2024-03-04")
    assert dense._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = {(r.store_id, r.sale_date.day): (r.gross_revenue, r.quantity_sold, r.filled) for r in dense.collect()}
    real = {(1, 2): (D("7.00"), 2, False), (1, 4): (D("1.00"), 1, False), (None, 1): (None, 1, False)}
    assert dense.count() == 12 and found == {(s, d): (D("0.00"), 0, True) for s in (1, 2, None) for d in range(1, 5)} | real
