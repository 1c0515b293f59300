"""Reports as SQL views, and reports by store or category instead of by state, on small tables with known answers."""

from __future__ import annotations

from decimal import Decimal as D

from shelfwise.operators import context, forecast, performance
from shelfwise.plans import jobs
from shelfwise.plans.views import register_views

from conftest import data_root
from test_edge_cases import d, frame, sale, store_row


def two_stores(spark):
    fact = frame(spark, "fact_daily_sales", [
        sale("2024-05-01", 1, 1, 100, 10), sale("2024-05-31", 1, 1, 210, 10),
        sale("2024-05-02", 2, 1, 31, 10), sale("2024-06-01", 2, 1, 5, 1)])
    return performance.store_performance(fact, frame(spark, "dim_store", [store_row(1), store_row(2, name="Beta")]))


def test_views_answer_sql(spark):
    root = data_root("sf0.001")
    register_views(spark, root)
    got = spark.sql("""SELECT state_abbr, SUM(daily_revenue) AS revenue FROM store_performance
                       WHERE year = 2024 GROUP BY state_abbr""").collect()
    want = {}
    for r in jobs.store_performance(spark, root).collect():
        if r.year == 2024 and r.daily_revenue is not None:
            want[r.state_abbr] = want.get(r.state_abbr, D(0)) + r.daily_revenue
    assert want and {r.state_abbr: r.revenue for r in got} == want
    assert spark.sql("SELECT * FROM pareto_analysis WHERE cumulative_percentage <= 80").count() > 0


def test_period_series_by_store(spark):
    got = performance.complete_period_series(two_stores(spark), by="store_id").collect()
    assert {(r.store_id, r.bucket_start, r.total_revenue, r.daily_rate) for r in got} == {
        (1, d("2024-05-01"), D("310.00"), 10.0), (2, d("2024-05-01"), D("31.00"), 1.0)}


def test_forecast_series_by_store(spark):
    got = forecast.series_by(two_stores(spark), "store_id").collect()
    assert {(r.series, r.ts.date(), r.total_revenue) for r in got} == {
        ("1", d("2024-05-01"), D("100.00")), ("1", d("2024-05-31"), D("210.00")),
        ("2", d("2024-05-02"), D("31.00")), ("2", d("2024-06-01"), D("5.00"))}


def test_weather_correlation_by_store(spark):
    columns = ["date", "postcode", "temperature", "wind_speed", "precipitation"]
    weather = spark.createDataFrame(
        [(d("2024-05-01"), "4000", 10.0, 5.0, 0.0), (d("2024-05-31"), "4000", 20.0, 1.0, 0.0)], columns)
    got = context.weather_sales_correlation(two_stores(spark), weather, by="store_id").collect()
    assert [(r.store_id, r.n_rain_pairs, round(r.corr_temperature, 9), round(r.corr_wind, 9), r.corr_rain) for r in got] == [
        (1, 2, 1.0, -1.0, None)]


def test_growth_ranks_share_ties_and_put_unfitted_last(spark):
    days = ("2024-05-01", "2024-05-02")
    revenue = {1: (10, 12), 2: (50, 52), 3: (10, 9), 4: (10, 10.5), 5: (7, 7)}
    fact = frame(spark, "fact_daily_sales", [sale(day, s, 1, r, 1) for s, both in revenue.items() for day, r in zip(days, both)])
    stores = frame(spark, "dim_store", [store_row(s, name=f"S{s}") for s in revenue])
    got = performance.store_growth_trend(performance.store_performance(fact, stores)).collect()
    assert {r.store_id: (r.slope_per_day, r.rank_in_state) for r in got} == {
        1: (2.0, 1), 2: (2.0, 1), 4: (0.5, 3), 5: (0.0, 4), 3: (-1.0, 5)}


def test_year_over_year_by_latest_date(spark):
    fact = frame(spark, "fact_daily_sales", [
        sale("2025-03-10", 1, 1, 30, 1), sale("2024-03-10", 1, 1, 20, 1), sale("2024-03-11", 1, 1, 500, 1)])
    row, = performance.ytd_year_over_year(performance.store_performance(fact, frame(spark, "dim_store", [store_row(1)]))).collect()
    assert (row.ytd_revenue, row.prior_ytd_revenue, row.growth_pct) == (D("30.00"), D("20.00"), 50.0)
