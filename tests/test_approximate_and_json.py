"""Reports without an exact statement: approximate counts and quantiles, JSON forecasts, backtests."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from shelfwise.operators import events, forecast
from shelfwise.plans import jobs

from conftest import data_root

ROOT = "sf0.01"


def test_approx_distinct_counts_within_tolerance(spark):
    impact = jobs.event_impact(spark, data_root(ROOT))
    exact = {(r.event_period, r.state_abbr): r for r in events.event_vs_normal(impact).collect()}
    approx = {(r.event_period, r.state_abbr): r for r in events.event_vs_normal_approx(impact).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert (a.total_revenue, a.total_records, a.min_daily_revenue, a.max_daily_revenue) == (
            e.total_revenue, e.total_records, e.min_daily_revenue, e.max_daily_revenue)
        assert math.isclose(a.avg_daily_revenue, e.avg_daily_revenue, rel_tol=1e-9)
        for col in ("distinct_stores", "distinct_store_ids", "distinct_states"):
            want, got = getattr(e, col), getattr(a, col)
            assert got == want if want < 100 else abs(got - want) <= 0.05 * want


def test_quantiles_are_actual_values_at_the_right_rank(spark):
    perf = jobs.store_performance(spark, data_root(ROOT)).filter(F.col("daily_revenue").isNotNull())
    values = {}
    for r in perf.select("state_abbr", "daily_revenue").collect():
        values.setdefault(r.state_abbr, []).append(r.daily_revenue)
    for row in jobs.store_revenue_quantiles_approx(spark, data_root(ROOT)).collect():
        vals = sorted(values[row.state_abbr])
        n = len(vals)
        assert row.store_days == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions, "quantile must be an actual value"
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_forecast_json_matches_predictions(spark):
    root = data_root(ROOT)
    series = jobs.daily_revenue_series(spark, root)
    pred = forecast.forecast_predict(forecast.forecast_fit(series), 30)
    points = {(r.series, r.ts.isoformat()): r.forecast for r in pred.collect()}
    docs = jobs.state_revenue_forecast(spark, root).collect()
    assert len(docs) == len({s for s, _ in points})
    for doc in docs:
        items = json.loads(doc.forecast_json)
        assert [i["TS"] for i in items] == sorted(i["TS"] for i in items) and len(items) == 30
        for item in items:
            assert item["series"] == doc.series
            value = points[(doc.series, item["TS"])]
            assert abs(item["FORECAST"] - value) <= 0.5 + 1e-6
    single = forecast.forecast_json(pred, per_series=False).collect()
    assert len(single) == 1 and single[0].series is None
    assert len(json.loads(single[0].forecast_json)) == len(points)


def test_backtest_scores_folds_against_refits(spark):
    root = data_root(ROOT)
    series = jobs.daily_revenue_series(spark, root)
    bt = forecast.forecast_backtest(series).collect()
    assert bt and all(1 <= r.fold <= 8 and 1 <= r.n_compared <= 7 and r.mae >= 0 for r in bt)
    # Fold 8 of one series equals a direct fit on dates up to its cutoff.
    row = sorted(bt, key=lambda r: (r.series, -r.fold))[0]
    train = series.filter((F.col("series") == row.series) & (F.col("ts").cast("date") <= F.lit(row.cutoff)))
    direct = forecast.forecast_predict(forecast.forecast_fit(train), 7)
    actual = series.filter(F.col("series") == row.series).select("ts", F.col("total_revenue").cast("double").alias("y"))
    errors = [p.forecast - p.y for p in direct.join(actual, "ts").collect()]
    assert len(errors) == row.n_compared
    assert math.isclose(sum(abs(e) for e in errors) / len(errors), row.mae, rel_tol=1e-9)


def test_store_category_forecast_shape(spark):
    out = jobs.store_category_forecast(spark, data_root(ROOT))
    per_series = out.groupBy("series").count().collect()
    assert per_series and all(r["count"] == 30 for r in per_series)
    assert out.filter(~F.col("series").startswith(F.concat(F.col("store_id").cast("string"), F.lit("|")))).count() == 0
