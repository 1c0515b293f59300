"""Hand-sized inputs with known answers, including null, repeated and conflicting rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.ranking import ranked_prefix
from shelfwise.operators import conform, context, events, forecast, pareto, performance, quality, scenario
from shelfwise.plans import publish
from shelfwise.sources import SCHEMAS

d = dt.date.fromisoformat


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def sale(day, store, product, revenue, profit, qty=1, loaded="2024-06-01T00:00:00"):
    return (d(day), store, product, None if revenue is None else D(str(revenue)),
            None if profit is None else D(str(profit)), qty, dt.datetime.fromisoformat(loaded))


def store_row(store_id, state="QLD", postcode="4000", name="Alpha", division="Hardware"):
    return (store_id, division, state, postcode, None, None, name)


CALENDAR = [
    (1, "current", "event_name", "Cyclone Marlo", "Natural Disaster", d("2024-01-15"), d("2024-03-15"), 1),
    (2, "current", "event_name", "Premiership Finals", "Major Sporting Event", d("2025-09-19"), d("2025-10-01"), 2),
    (3, "current", "event_period", "Pre-Event", None, d("2024-01-15"), d("2024-01-31"), 1),
    (4, "current", "event_period", "During Event", None, d("2024-02-01"), d("2024-02-15"), 2),
    (5, "current", "event_period", "Post-Event", None, d("2024-02-16"), d("2024-03-15"), 3),
    (6, "current", "event_period", "Pre-Event", None, d("2025-09-19"), d("2025-09-25"), 4),
    (7, "current", "event_period", "During Event", None, d("2025-09-26"), d("2025-09-27"), 5),
    (8, "current", "event_period", "Post-Event", None, d("2025-09-28"), d("2025-10-01"), 6),
    (9, "archived", "event_name", "Cyclone Marlo", "Natural Disaster", d("2024-02-01"), d("2024-02-28"), 1),
    (11, "archived", "event_period", "Pre-Event", None, None, d("2024-01-31"), 1),
    (12, "archived", "event_period", "During Event", None, d("2024-02-01"), d("2024-02-15"), 2),
]


def pareto_of(spark, profits, state="QLD"):
    stores = frame(spark, "dim_store", [store_row(i + 1, state=state, name=f"S{i}") for i in range(len(profits))])
    fact = frame(spark, "fact_daily_sales", [sale("2024-05-01", i + 1, 1, 1000, p) for i, p in enumerate(profits)])
    return pareto.pareto_analysis(fact, stores)


def cumulative(df):
    return [(r.store_id, None if r.cumulative_percentage is None else float(r.cumulative_percentage), r.performance_tier)
            for r in df.orderBy("store_id").collect()]


TOP, BOTTOM = "Top Performers (80%)", "Underperformers (20%)"


@pytest.mark.parametrize("profits,expected", [
    ([50, 30, 15, 5], [(50.0, TOP), (80.0, TOP), (95.0, BOTTOM), (100.0, BOTTOM)]),
    ([40, 25, 25, 10], [(40.0, TOP), (90.0, BOTTOM), (90.0, BOTTOM), (100.0, BOTTOM)]),
    ([90, 10], [(90.0, BOTTOM), (100.0, BOTTOM)]),
    ([80004, 19996], [(80.0, TOP), (100.0, BOTTOM)]),
    ([10, -10], [(None, BOTTOM), (None, BOTTOM)]),
    ([80, 40, -20], [(80.0, TOP), (120.0, BOTTOM), (100.0, BOTTOM)]),
])
def test_pareto_running_share(spark, profits, expected):
    got = cumulative(pareto_of(spark, profits))
    assert [(c, t) for _, c, t in got] == expected


def test_pareto_null_profit_gets_whole_sum(spark):
    stores = frame(spark, "dim_store", [store_row(1, name="A"), store_row(2, name="B")])
    fact = frame(spark, "fact_daily_sales", [sale("2024-05-01", 1, 1, 100, 60), sale("2024-05-01", 2, 1, 100, None)])
    rows = {r.store_id: r for r in pareto.pareto_analysis(fact, stores).collect()}
    assert rows[2].running_total_profit == D("60.00") and rows[2].cumulative_percentage == D("100.00")


@pytest.mark.parametrize("profits,gini,shape", [
    ([50, 30, 15, 5], 0.375, "flat"), ([25, 25, 25, 25], 0.0, "flat"), ([90, 10], 0.4, "steep")])
def test_pareto_steepness(spark, profits, gini, shape):
    row = pareto.pareto_steepness(pareto_of(spark, profits)).collect()[0]
    assert row.gini == pytest.approx(gini, abs=1e-12) and row.pareto_shape == shape


def test_pareto_steepness_null_with_loss(spark):
    row = pareto.pareto_steepness(pareto_of(spark, [80, 40, -20])).collect()[0]
    assert row.gini is None and row.pareto_shape is None


def test_curve_points_end_at_one(spark):
    pts = pareto.pareto_curve_points(pareto_of(spark, [40, 25, 25, 10])).orderBy("store_rank").collect()
    assert [p.store_rank for p in pts] == [1, 2, 3, 4]
    assert [p.store_id for p in pts] == [1, 2, 3, 4]
    assert pts[1].profit_share == pytest.approx(0.65) and pts[-1].profit_share == pytest.approx(1.0)
    assert pts[-1].store_share == 1.0


def test_ranked_prefix_matches_brute_force(spark):
    # Values spread across many magnitude buckets, with ties, negatives and nulls.
    import random

    rnd = random.Random(7)
    values = [rnd.choice([None, 0, 5, 5, -3, 1234, 1299, 1200, 98765, 98700, 42]) for _ in range(300)]
    rows = [(g, i, None if v is None else D(v)) for i, v in enumerate(values) for g in ("a",) if True]
    rows += [("b", i, D(rnd.randint(-10**6, 10**6))) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, id long, v decimal(20,2)")
    got = {(r.g, r.id): (r.peer_running, r.position, r.row_running)
           for r in ranked_prefix(df, ["g"], "v", ["id"]).collect()}
    for g in ("a", "b"):
        grp = [(i, v) for gg, i, v in rows if gg == g]
        order = sorted(grp, key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
        nonnull = [v for _, v in grp if v is not None]
        running = D(0)
        for pos, (i, v) in enumerate(order, start=1):
            running += v or 0
            peers = sum(x for x in nonnull if v is None or x >= v)
            assert got[(g, i)][0] == peers
            assert got[(g, i)][1] == pos
            assert got[(g, i)][2] == running


def test_store_performance_rules(spark):
    stores = frame(spark, "dim_store", [
        store_row(1), store_row(2, name="Idle"),
        store_row(7, state="QLD", name="Twin"), store_row(7, state="VIC", postcode="3000", name="Twin"),
    ])
    fact = frame(spark, "fact_daily_sales", [
        sale("2024-03-01", 1, 1, 0, 0),
        sale("2024-03-01", 7, 1, 100, 10), sale("2024-03-01", 7, 2, 200, 20),
        sale("2024-03-01", 99, 1, 50, 5), sale("2024-03-01", None, 1, 50, 5),
        sale("2023-12-31", 1, 1, 70, 7),
    ])
    perf = performance.store_performance(fact, stores)
    rows = perf.collect()
    by = {(r.store_id, r.state_abbr): r for r in rows}
    assert by[(1, "QLD")].profit_margin_pct is None and by[(1, "QLD")].daily_revenue == D("0.00")
    assert by[(7, "QLD")].daily_revenue == D("300.00") and by[(7, "VIC")].daily_revenue == D("300.00")
    assert (2, "QLD") not in by and len(rows) == 3
    orphans = quality.orphan_rows(fact, stores, frame(spark, "dim_product", [(1, "Food", "x", "b"), (2, "Food", "y", "b")]))
    assert [r.missing_parent for r in orphans.collect()] == ["dim_store"]
    products = frame(spark, "dim_product", [(1, "Food", "x", "b")])
    prod = performance.product_performance(fact, products, stores).filter(F.col("state_abbr").isNull()).collect()
    assert len(prod) == 1 and prod[0].daily_revenue == D("100.00")


def test_identical_store_rows_double_the_total(spark):
    stores = frame(spark, "dim_store", [store_row(5), store_row(5)])
    fact = frame(spark, "fact_daily_sales", [sale("2024-03-01", 5, 1, 100, 10)])
    rows = performance.store_performance(fact, stores).collect()
    assert len(rows) == 1 and rows[0].daily_revenue == D("200.00")


def test_event_labels_on_boundaries(spark):
    days = ["2024-01-14", "2024-01-15", "2024-02-01", "2024-02-15", "2024-02-16", "2024-03-15", "2024-03-16"]
    stores = frame(spark, "dim_store", [store_row(1)])
    fact = frame(spark, "fact_daily_sales", [sale(x, 1, 1, 10, 1) for x in days])
    cal = frame(spark, "event_calendar", CALENDAR)
    perf = performance.store_performance(fact, stores)
    got = [r.event_period for r in events.event_impact(perf, cal).orderBy("sale_date").collect()]
    assert got == ["Normal Period", "Pre-Event", "During Event", "During Event", "Post-Event", "Post-Event",
                   "Normal Period"]
    arch = {r.sale_date.isoformat(): (r.event_name, r.event_period)
            for r in events.event_impact_open_ended(perf, cal).collect()}
    assert arch["2024-01-14"] == ("Normal Period", "Pre-Event")


def test_sales_breakdown_date_parts(spark):
    stores = frame(spark, "dim_store", [store_row(1, postcode="4870")])
    products = frame(spark, "dim_product", [(1, "food ", "x", "b")])
    fact = frame(spark, "fact_daily_sales", [sale("2024-12-30", 1, 1, 10, 1), sale("2024-01-07", 1, 1, 3, 1)])
    rows = {r.sale_date.isoformat(): r for r in performance.sales_breakdown(fact, stores, products).collect()}
    assert (rows["2024-12-30"].year, rows["2024-12-30"].week_number) == (2024, 1)
    assert rows["2024-01-07"].day_of_week == 0
    assert rows["2024-01-07"].business_category == "Other" and rows["2024-01-07"].impact_status == "Impacted Postcode"
    assert rows["2024-01-07"].cyclone_period == "Pre-Cyclone" and rows["2024-12-30"].quarter_period == "Q4 2024"
    assert rows["2024-01-07"].profit_margin == D("33.33")


def test_weather_and_events_curated(spark):
    weather = frame(spark, "weather_data", [
        (d("2024-02-01"), "4000", "rain ", D("1.25"), D("-1.25"), None, "Low"),
        (d("2024-02-01"), "4000", "Cyclone", D("1.24"), D("0"), D("3"), "Extreme")])
    rows = context.weather_curated(weather).orderBy("temperature_celsius").collect()
    assert [float(r.temperature_celsius) for r in rows] == [1.2, 1.3]
    assert float(rows[1].wind_speed_kmh) == -1.3 and rows[1].weather_category == "Moderate Weather"
    evs = frame(spark, "events_data", [
        (d("2024-02-01"), "4000", t, "x", D("1.25"), 3) for t in ("Normal Day", None, "Market", "Cyclone Marlo")])
    cats = {r.event_type: r.event_category for r in context.events_curated(evs, frame(spark, "event_calendar", CALENDAR)).collect()}
    assert cats == {"Market": "Other Event", "Cyclone Marlo": "Natural Disaster"}


def test_store_uplift_example(spark):
    stores = frame(spark, "dim_store", [store_row(1, state="VIC", name="A"), store_row(2, state="VIC", name="B"),
                                        store_row(3, state="VIC", name="C")])
    fact = frame(spark, "fact_daily_sales", [
        sale("2025-09-20", 1, 1, 100, 1), sale("2025-09-21", 1, 1, 200, 1), sale("2025-09-26", 1, 1, 300, 1),
        sale("2025-09-20", 2, 1, 0, 0), sale("2025-09-26", 2, 1, 50, 1),
        sale("2025-09-20", 3, 1, 10, 1)])
    impact = events.event_impact(performance.store_performance(fact, stores), frame(spark, "event_calendar", CALENDAR))
    rows = {r.store_id: r for r in events.store_uplift(impact).collect()}
    assert set(rows) == {1, 2}
    r = rows[1]
    assert (r.pre_avg_revenue, r.during_avg_revenue, r.revenue_change, r.pct_change) == (
        D("150.00"), D("300.00"), D("150.00"), D("100.00"))
    assert rows[2].revenue_change == D("50.00") and rows[2].pct_change is None


def test_context_join_keeps_unmatched_rows(spark):
    stores = frame(spark, "dim_store", [store_row(1)])
    fact = frame(spark, "fact_daily_sales", [sale("2024-03-01", 1, 1, 10, 1), sale("2024-03-02", 1, 1, 10, 1)])
    weather = frame(spark, "weather_data", [
        (d("2024-03-01"), "4000", "Sunny", D(20), D(5), D(0), "Low"),
        (d("2024-03-01"), "4000", "Rain", D(18), D(5), D(4), "Low")])
    perf = performance.store_performance(fact, stores)
    out = context.store_with_weather(perf, context.weather_curated(weather)).collect()
    assert len(out) == 3 and sum(r.weather_condition is None for r in out) == 1
    cats = {(r.weather_category, r.store_days) for r in context.weather_category_sales(perf, weather).collect()}
    assert cats == {("Wet Weather", 1), ("No Reading", 1)}


def test_correlation_of_constant_is_null(spark):
    stores = frame(spark, "dim_store", [store_row(1)])
    fact = frame(spark, "fact_daily_sales", [sale(f"2024-03-0{i}", 1, 1, 10 * i, 1) for i in range(1, 5)])
    weather = frame(spark, "weather_data", [
        (d(f"2024-03-0{i}"), "4000", "Sunny", D(20), D(i), D(0), "Low") for i in range(1, 5)])
    row = context.weather_sales_correlation(performance.store_performance(fact, stores), weather).collect()[0]
    assert row.corr_temperature is None and row.n_temperature_pairs == 4
    assert row.corr_wind == pytest.approx(1.0) and row.corr_rain is None


def test_forecast_recovers_a_line_and_skips_short_series(spark):
    base = dt.date(2024, 1, 1)
    rows = [("line", dt.datetime.combine(base + dt.timedelta(days=t), dt.time()), D(100 + 10 * t)) for t in range(14)]
    rows += [("short", dt.datetime(2024, 1, 1 + t), D(5)) for t in range(3)]
    series = spark.createDataFrame(rows, "series string, ts timestamp_ntz, total_revenue decimal(20,2)")
    model = forecast.forecast_fit(series)
    fitted = model.collect()
    assert [m.series for m in fitted] == ["line"]
    assert fitted[0].intercept == pytest.approx(100) and fitted[0].slope == pytest.approx(10)
    assert all(abs(x) < 1e-9 for x in fitted[0].dow_offsets)
    pred = forecast.forecast_predict(model, 2).orderBy("ts").collect()
    assert [round(p.forecast, 6) for p in pred] == [240, 250]
    doc = json.loads(forecast.forecast_json(forecast.forecast_predict(model, 2)).collect()[0].forecast_json)
    assert doc == [{"series": "line", "TS": "2024-01-15T00:00:00", "FORECAST": 240},
                   {"series": "line", "TS": "2024-01-16T00:00:00", "FORECAST": 250}]
    with pytest.raises(forecast.ForecastError):
        forecast.forecast_predict(model, 0)


def test_event_baseline_impact_example(spark):
    cal = frame(spark, "event_calendar", [
        (1, "current", "event_name", "Storm", "Natural Disaster", d("2024-02-01"), d("2024-02-02"), 1),
        (2, "current", "event_period", "During Event", None, d("2024-02-01"), d("2024-02-02"), 1)])
    stores = frame(spark, "dim_store", [store_row(1)])
    days = [dt.date(2024, 2, 1) - dt.timedelta(days=k) for k in range(1, 31)]
    fact = frame(spark, "fact_daily_sales",
                 [sale(x.isoformat(), 1, 1, 100, 10) for x in days]
                 + [sale("2024-02-01", 1, 1, 150, 10), sale("2024-02-02", 1, 1, 150, 10)])
    row = events.event_baseline_impact(fact, stores, cal).collect()[0]
    assert row.window_days == 2 and row.revenue_impact == pytest.approx(100.0)


def test_complete_period_series_drops_partial_month(spark):
    stores = frame(spark, "dim_store", [store_row(1)])
    fact = frame(spark, "fact_daily_sales", [sale("2025-09-30", 1, 1, 30, 1), sale("2025-10-11", 1, 1, 10, 1)])
    out = performance.complete_period_series(performance.store_performance(fact, stores)).collect()
    assert [(r.bucket_start.isoformat(), r.days_in_bucket) for r in out] == [("2025-09-01", 30)]
    assert out[0].daily_rate == pytest.approx(1.0)


def test_trend_adjust_example(spark):
    stores = frame(spark, "dim_store", [store_row(1, state="NSW")])
    fact = frame(spark, "fact_daily_sales", [sale("2024-04-10", 1, 1, 1000, 100)])
    trends = frame(spark, "state_trends", [("NSW", D("1.3"), D("-0.0002"), d("2024-01-01"))])
    row = scenario.trend_adjust(performance.store_performance(fact, stores), trends).collect()[0]
    assert row.trend_factor == D("1.2800000") and row.adjusted_revenue == D("1280.00")
    assert row.adjusted_profit == D("163.84")


def test_scenario_first_rule_wins(spark):
    rules = frame(spark, "scenario_rules", [
        (1, 2, d("2024-02-01"), d("2024-02-28"), None, "4", None, D("0.5"), D("0.6")),
        (2, 1, d("2024-02-01"), d("2024-02-28"), ["4000"], None, "Food", D("3"), D("4"))])
    stores = frame(spark, "dim_store", [store_row(1), store_row(2, postcode=None)])
    products = frame(spark, "dim_product", [(1, "Food", "x", "b")])
    fact = frame(spark, "fact_daily_sales", [sale("2024-02-10", 1, 1, 100, 1), sale("2024-02-10", 2, 1, 100, 1),
                                              sale("2024-03-10", 1, 1, 100, 1)])
    rows = {(r.store_id, r.sale_date.month): r for r in scenario.scenario_adjust(fact, stores, products, rules).collect()}
    assert rows[(1, 2)].rule_id == 2 and rows[(1, 2)].scenario_revenue == D("300.00")
    assert rows[(2, 2)].rule_id is None and rows[(1, 3)].multiplier == D("1.000")
    rng = scenario.scenario_revenue_range(fact, stores, products, rules).collect()
    assert [(r.matched_rows, r.low_revenue, r.high_revenue) for r in rng] == [(1, D("300.00"), D("400.00"))]


def test_derive_measures_units(spark):
    products = frame(spark, "dim_product", [(1, "Hardware", "x", "b")])
    margins = frame(spark, "category_margins", [("Hardware", D("0.25"), D("2500"))])
    fact = frame(spark, "fact_daily_sales", [sale("2024-02-10", 1, 1, r, 1) for r in (0, 100, 5000, 4999.99)])
    got = sorted((float(r.gross_revenue), r.derived_units) for r in scenario.derive_measures(fact, products, margins).collect())
    assert got == [(100.0, 1), (4999.99, 1), (5000.0, 2)]


def test_hash_sample_is_nested_and_key_based(spark, ):
    fact = frame(spark, "fact_daily_sales", [sale(f"2024-02-{1 + i % 28:02d}", i % 7, i % 11, i, 1) for i in range(400)])
    small = {tuple(r[:3]) for r in scenario.hash_sample(fact, 10).collect()}
    large = {tuple(r[:3]) for r in scenario.hash_sample(fact.repartition(5), 70).collect()}
    assert small <= large and 0 < len(small) < len(large) < 400


def test_restatement_merge_is_order_independent(spark):
    rows = [sale("2024-02-10", 1, 1, 100, 1, loaded="2024-02-11T00:00:00"),
            sale("2024-02-10", 1, 1, 120, 1, loaded="2024-03-01T00:00:00"),
            sale("2024-02-10", 1, 1, 90, 1, loaded="2024-03-01T00:00:00"),
            sale("2024-02-10", 1, 1, 120, 1, loaded="2024-03-01T00:00:00"),
            sale("2024-02-11", None, 1, 5, 1)]
    fact = frame(spark, "fact_daily_sales", rows)
    current, rejected = publish.latest_restatements(fact)
    assert [r.gross_revenue for r in current.collect()] == [D("120.00")] and rejected.count() == 1
    once, _ = publish.latest_restatements(frame(spark, "fact_daily_sales", rows[2:3]))
    both, _ = publish.latest_restatements(once.unionByName(frame(spark, "fact_daily_sales", rows[:2])))
    assert both.collect() == current.collect()


def test_upsert_versions_survive_reruns(spark, scratch_dir):
    rows = [sale("2024-02-10", 1, 1, 100, 1, loaded="2024-02-11T00:00:00"),
            sale("2024-02-10", 1, 1, 120, 1, loaded="2024-03-01T00:00:00")]
    path = scratch_dir + "/current"
    publish.upsert_sales(spark, path, frame(spark, "fact_daily_sales", rows[1:]))
    again, _ = publish.upsert_sales(spark, path, frame(spark, "fact_daily_sales", rows[:1]))
    assert [r.gross_revenue for r in again.collect()] == [D("120.00")]
    assert publish.committed_versions(spark, path) == ["v1", "v2"]


def test_weather_conform_quarantines_conflicts(spark):
    weather = frame(spark, "weather_data", [
        (d("2024-02-01"), "4000", " rain ", D(1), D(1), D(1), "Low"),
        (d("2024-02-01"), "4000", "RAIN", D(1), D(1), D(1), "Low "),
        (d("2024-02-02"), "4000", "Sunny", D(1), D(1), D(1), "Low"),
        (d("2024-02-02"), "4000", "Sunny", D(2), D(1), D(1), "Low")])
    conformed, quarantine = conform.weather_conform(weather)
    assert [(r.date.day, r.weather_condition, r.severity_level) for r in conformed.collect()] == [(1, "Rain", "Low")]
    assert quarantine.count() == 2


def test_key_violations_and_report(spark):
    tables = {
        "dim_store": frame(spark, "dim_store", [store_row(1), store_row(1, state="VIC")]),
        "dim_product": frame(spark, "dim_product", [(1, "Food", "x", "b")]),
        "fact_daily_sales": frame(spark, "fact_daily_sales", [sale("2024-02-10", 1, 1, 1, 1)] * 2
                                  + [sale("2024-02-10", None, 1, -1, 1), sale("2024-02-10", 9, 1, 1, 1)]),
        "weather_data": frame(spark, "weather_data", []),
        "events_data": frame(spark, "events_data", []),
    }
    kv = {(r.table_name, r.key_value): (r.violation, r.row_count) for r in quality.key_violations(tables).collect()}
    assert kv == {("dim_store", "1"): ("duplicate", 2), ("fact_daily_sales", "2024-02-10|1|1"): ("duplicate", 2),
                  ("fact_daily_sales", "2024-02-10|NULL|1"): ("null", 1)}
    report = {(r.table_name, r.check_name): r.row_count for r in quality.data_quality_report(tables).collect()}
    assert report[("fact_daily_sales", "exact_repeats")] == 1
    assert report[("fact_daily_sales", "orphan_store")] == 1
    assert report[("fact_daily_sales", "negative_revenue")] == 1
    assert report[("weather_data", "rows")] == 0
    counts = {r.table_name: r.record_count for r in quality.table_row_counts(tables).collect()}
    assert counts["weather_data"] == 0 and counts["fact_daily_sales"] == 4


def test_column_profile_top_values(spark):
    tables = {
        "dim_store": frame(spark, "dim_store", [store_row(1, name="b"), store_row(2, name="a"), store_row(3, name="b"),
                                                store_row(4, name=None)]),
        "dim_product": frame(spark, "dim_product", []),
        "fact_daily_sales": frame(spark, "fact_daily_sales", [sale("2024-02-10", 1, 1, 1.5, 1, loaded="2024-02-11T01:02:03")]),
        "weather_data": frame(spark, "weather_data", []),
        "events_data": frame(spark, "events_data", []),
    }
    prof = {(r.table_name, r.column_name): r for r in quality.column_profile(tables, k=2).collect()}
    name = prof[("dim_store", "store_name")]
    assert (name.null_count, name.distinct_count, name.top_values) == (1, 2, ["b", "a"])
    assert prof[("fact_daily_sales", "gross_revenue")].top_values == ["1.50"]
    assert prof[("fact_daily_sales", "loaded_at")].top_values == ["2024-02-11 01:02:03"]
    assert prof[("dim_product", "category")].row_count == 0


@pytest.mark.parametrize("buckets", [1, 4, 256])
def test_column_profile_matches_brute_force(spark, buckets):
    from collections import Counter

    from shelfwise.operators.quality import _render
    from shelfwise.sources import star_load

    from conftest import data_root

    tables = star_load(spark, data_root("odd")).base()
    got = {(r.table_name, r.column_name): r for r in quality.column_profile(tables, k=3, buckets=buckets).collect()}
    assert len(got) == sum(len(df.columns) for df in tables.values())
    for name, df in tables.items():
        for f in df.schema.fields:
            values = [r[0] for r in df.select(_render(F.col(f.name), f.dataType)).collect()]
            seen = Counter(v for v in values if v is not None)
            top = [v for v, _ in sorted(seen.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:3]]
            row = got[(name, f.name)]
            assert (row.data_type, row.row_count, row.null_count, row.distinct_count, row.top_values) == (
                f.dataType.simpleString(), len(values), values.count(None), len(seen), top), (name, f.name)
