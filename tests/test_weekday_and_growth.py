"""Weekday profile and store growth trend against brute-force computations over collected rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from shelfwise.operators import performance
from shelfwise.plans import jobs

from conftest import data_root


def perf_rows(spark, scale="sf0.001"):
    return [r.asDict() for r in jobs.store_performance(spark, data_root(scale)).collect()]


def test_weekday_profile_brute_force(spark):
    rows = [r for r in perf_rows(spark) if r["daily_revenue"] is not None]
    expected = {}
    for r in rows:
        key = (r["state_abbr"], (r["sale_date"].isoweekday() % 7))
        expected.setdefault(key, []).append(float(r["daily_revenue"]))
    by_state = {}
    for (state, _), vals in expected.items():
        by_state.setdefault(state, []).extend(vals)
    got = jobs.store_weekday_profile(spark, data_root("sf0.001")).collect()
    assert len(got) == len(expected)
    for g in got:
        vals = expected[(g.state_abbr, g.day_of_week)]
        overall = sum(by_state[g.state_abbr]) / len(by_state[g.state_abbr])
        assert g.store_days == len(vals)
        assert math.isclose(g.avg_daily_revenue, sum(vals) / len(vals), rel_tol=1e-9)
        assert math.isclose(g.weekday_index, (sum(vals) / len(vals)) / overall, rel_tol=1e-9)


def test_growth_trend_brute_force(spark):
    days = 60
    rows = [r for r in perf_rows(spark) if r["daily_revenue"] is not None]
    as_of = max(r["sale_date"] for r in rows)
    start = as_of - dt.timedelta(days=days - 1)
    groups = {}
    for r in rows:
        if start <= r["sale_date"] <= as_of:
            key = (r["store_id"], r["store_name"], r["division"], r["state_abbr"], r["postcode"])
            groups.setdefault(key, []).append(((r["sale_date"] - start).days, float(r["daily_revenue"])))
    got = {(g.store_id, g.store_name, g.division, g.state_abbr, g.postcode): g
           for g in performance.store_growth_trend(jobs.store_performance(spark, data_root("sf0.001")), days).collect()}
    assert set(got) == {k for k, v in groups.items() if len(v) >= 2}
    for key, g in got.items():
        x, y = np.array([p[0] for p in groups[key]], float), np.array([p[1] for p in groups[key]], float)
        if np.ptp(x) == 0:
            assert g.slope_per_day is None
            continue
        slope, intercept = np.polyfit(x, y, 1)
        assert math.isclose(g.slope_per_day, slope, rel_tol=1e-6, abs_tol=1e-6)
        if intercept != 0:
            assert math.isclose(g.growth_pct, slope * (days - 1) / abs(intercept) * 100, rel_tol=1e-6, abs_tol=1e-6)
