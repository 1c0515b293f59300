"""Revenue reconciliation, the review of states and local events, on rows worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from shelfwise.operators import local_events, performance, restatements, review, segments
from shelfwise.plans import jobs
from shelfwise.sources import SCHEMAS, star_load


def sales(spark, rows):
    """Rows of sale date, store, product, revenue and arrival."""
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), s, p, None if r is None else D(r), D(1), 1, dt.datetime.fromisoformat(at)) for d, s, p, r, at in rows],
        SCHEMAS["fact_daily_sales"])


def stores(spark, rows):
    """Rows of store, postcode, latitude and longitude."""
    return spark.createDataFrame([(s, "Hardware", "NSW", p, None if a is None else D(a), None if b is None else D(b), "x") for s, p, a, b in rows], SCHEMAS["dim_store"])


def test_reported_and_true_revenue_reconcile(spark):
    fact = sales(spark, [
        ("2024-01-10", 1, 1, "100", "2024-01-11T01:00"), ("2024-01-10", 1, 1, "100", "2024-01-11T01:00"),  # delivered twice
        ("2024-01-10", 1, 1, "90", "2024-01-12T01:00"),  # then restated
        ("2024-01-11", 2, 1, "7", "2024-01-12T01:00"), ("2024-01-11", 9, 1, "5", "2024-01-12T01:00"),  # a shared and an unknown store
        ("2024-01-12", None, 1, "3", "2024-01-13T01:00"), ("2024-01-12", 1, None, "2", "2024-01-13T01:00"), ("2024-01-12", 1, 3, None, "2024-01-13T01:00"),
    ])
    store = stores(spark, [(1, "2000", None, None), (2, "2000", None, None), (2, "2001", None, None)])
    row = restatements.revenue_reconciliation(fact, store).collect()
    assert [tuple(r)[1:] for r in row] == [tuple(map(D, (102, 5, 100, 100, 307, 8, 7, 306)))]
    reported = performance.store_performance(fact, store).agg(F.sum("daily_revenue")).first()[0]
    assert reported == row[0].reported_revenue


def test_review_of_a_whole_year_equals_the_yearly_reports(spark):
    root = data_root("sf0.001")
    perf = jobs.store_performance(spark, root)
    got = {r.state_abbr: r for r in review.state_performance_review(perf, "2024-12-31").collect()}
    for other in (performance.state_variance(perf, 2024), jobs.pareto_steepness(spark, root).filter("year = 2024").drop("store_count")):
        rows = other.collect()
        shared = set(other.columns) & set(next(iter(got.values())).asDict())
        assert len(shared) > 3 and {r.state_abbr for r in rows if r.state_abbr} == set(got)
        assert all(r[c] == got[r.state_abbr][c] for r in rows if r.state_abbr for c in shared)


def test_an_event_takes_in_its_days_and_neighbours(spark):
    store = stores(spark, [(1, "2000", "-33.0", "151.0"), (1, "2000", "-33.0", "151.0"), (2, "2001", "-33.5", "151.0"), (3, "2002", "-34.0", "151.0"), (4, "2000", None, None)])
    day = dt.date(2024, 6, 1)
    # 2001 is 56 km away, 2002 is 111 km away. The last fair is more than three days later and has no radius.
    events = spark.createDataFrame([(day, "2000", "Fair", None, D(10), 1), (day + dt.timedelta(3), "2000", "Fair", None, D(60), 1), (day + dt.timedelta(7), "2000", "Fair", None, None, 1),
                                    (day, "2000", "Normal Day", None, D(60), 1)], SCHEMAS["events_data"])
    fact = sales(spark, [("2024-06-02", 2, 1, "400", "2024-06-03T00:00"), ("2024-05-31", 1, 1, "300", "2024-06-03T00:00"), ("2024-06-02", 3, 1, "999", "2024-06-03T00:00")])
    rows = local_events.local_event_impact(fact, store, events).orderBy("start_date").collect()
    assert [tuple(r)[2:] for r in rows] == [(day, day + dt.timedelta(3), 3, 100.0, 10.0, 360.0), (day + dt.timedelta(7), day + dt.timedelta(7), 2, 0.0, 10.0, -10.0)]


def test_cells_miss_no_store_within_the_radius(spark):
    rng = random.Random(1)
    places = [(i, str(i), f"{rng.choice([rng.uniform(-90, 90), rng.uniform(88, 90), rng.uniform(-1, 1)]):.6f}", f"{rng.choice([rng.uniform(-180, 180), rng.uniform(179, 180), rng.uniform(-180, -179)]):.6f}") for i in range(150)]
    circles = [(str(i), rng.choice([5.0, 120.0, 999.0])) for i in range(150)]
    found = {(r.postcode, r.store_id) for r in local_events.reached_stores(spark.createDataFrame(circles, "postcode string, radius double"), stores(spark, places)).collect()}

    def km(a, b):
        (lat1, lon1), (lat2, lon2) = ([math.radians(float(x)) for x in p[2:]] for p in (a, b))
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2)))

    assert found == {(p, b[0]) for p, radius in circles for b in places if km(places[int(p)], b) <= radius}


def test_plan_for_an_event_scales_its_past_impact_by_the_forecast(spark):
    root = data_root("sf0.001")
    t = star_load(spark, root)
    past = {(r.store_id, r.business_category): r for r in jobs.event_impact_by_store_category(spark, root).filter(
        "event_name = 'Cyclone Marlo' and level = 'store and category' and event_window = 'During Event' and baseline_revenue_rate > 0").collect()}
    plan = {(r.store_id, r.business_category): r for r in jobs.next_event_plan(spark, root).collect()}
    assert plan.keys() == past.keys() and plan
    first, last = dt.date(2024, 1, 1), t.fact_daily_sales.agg(F.max("sale_date")).first()[0]
    n = (last - first).days + 1
    series = {key: np.zeros(n) for key in past}
    for r in segments.category_days(t.fact_daily_sales, t.dim_product, "2024-01-01").collect():
        if (r.store_id, r.business_category) in series:
            series[r.store_id, r.business_category][(r.sale_date - first).days] = r.revenue or 0
    days, weekday = np.arange(n), (np.arange(n) + first.weekday()) % 7
    for key, y in series.items():
        slope, start = np.polyfit(days, y, 1)
        usual = [np.mean((y - start - slope * days)[weekday == w]) for w in range(7)]
        length = past[key].window_days
        normal = sum(max(0, start + slope * d + usual[(d + first.weekday()) % 7]) for d in range(n, n + length))
        assert plan[key].normal_revenue == pytest.approx(normal, rel=1e-6, abs=1e-6)
        assert plan[key].units_impact == pytest.approx(past[key].units_impact * normal / past[key].baseline_revenue_rate / length, rel=1e-6, abs=1e-6)
    assert segments.next_event_plan(t.fact_daily_sales, t.dim_product, t.event_calendar, "No such event").count() == 0
