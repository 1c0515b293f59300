"""Ready-to-run jobs: each reads the retail tables under a root folder and runs one report.

Every job takes ``(spark, root)`` and returns a lazy DataFrame with the
report's default parameters; call the operator functions directly for other
parameters. Jobs that publish tables write under :func:`shelfwise.plans.publish.workspace`.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import (
    anomalies, conform, context, events, forecast, local_events, mart, pareto, performance, quality, restatements, review, scenario, segments, variance,
)
from shelfwise.plans import month_merge, publish
from shelfwise.sources import star_load


def _ws(spark: SparkSession, name: str, root: str) -> str:
    """Publish folder of job ``name`` for the tables under ``root``: one per job and source, so jobs never
    replace each other's tables and a DataFrame returned by one job stays readable."""
    return posixpath.join(publish.workspace(spark, name), hashlib.sha1(root.encode()).hexdigest()[:12])


def _perf(spark: SparkSession, root: str):
    t = star_load(spark, root)
    return t, performance.store_performance(t.fact_daily_sales, t.dim_store)


def _impact(spark: SparkSession, root: str, calendar_name: str = "current"):
    t, perf = _perf(spark, root)
    return t, events.event_impact(perf, t.event_calendar, calendar_name)


def _impact_of(spark: SparkSession, root: str, event: str | None = None) -> DataFrame:
    """Event impact rows on the dates of one event, or of any; other dates of the sales aren't read."""
    t, impact = _impact(spark, root)
    return events.within_event(impact, t.event_calendar, event)


def _prod(spark: SparkSession, root: str):
    t = star_load(spark, root)
    return t, performance.product_performance(t.fact_daily_sales, t.dim_product, t.dim_store)


def _pareto(spark: SparkSession, root: str):
    t = star_load(spark, root)
    return pareto.pareto_analysis(t.fact_daily_sales, t.dim_store)


# Store and product performance

def store_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue, profit, margin and units per store since 2024, with date parts."""
    return _perf(spark, root)[1]


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily measures per product, state and division since 2024, with a business category."""
    return _prod(spark, root)[1]


def ytd_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and profit by state and division for calendar year 2025."""
    return performance.ytd_by_state(_perf(spark, root)[1])


def category_sales_in_window(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by business category in QLD from 2024-02-01 to 2024-02-15, largest first."""
    return performance.category_sales_in_window(_prod(spark, root)[1])


def monthly_state_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per state in 2024-01-01..2025-09-30 with the spread of all state-months."""
    return performance.monthly_state_revenue(_perf(spark, root)[1])


def state_variance(spark: SparkSession, root: str) -> DataFrame:
    """States in 2025 compared by revenue per store against the all-state figure."""
    return performance.state_variance(_perf(spark, root)[1])


def ytd_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date revenue by state and division against the same span a year earlier."""
    return performance.ytd_year_over_year(_perf(spark, root)[1])


def complete_period_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per state with a daily rate, without an incomplete last month."""
    return performance.complete_period_series(_perf(spark, root)[1])


def store_revenue_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of store daily revenue per state."""
    return performance.store_revenue_quantiles_approx(_perf(spark, root)[1])


def store_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean store-day revenue per state and weekday against the state's overall mean."""
    return performance.store_weekday_profile(_perf(spark, root)[1])


def store_growth_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per store, the daily revenue trend over the last 180 days, ranked within its state."""
    return performance.store_growth_trend(_perf(spark, root)[1])


# Pareto

def pareto_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Stores ranked by profit within state and year, with running profit share and 80/20 tier."""
    return _pareto(spark, root)


def pareto_top_stores(spark: SparkSession, root: str) -> DataFrame:
    """QLD stores that together earn the first 80% of the state's 2024 profit."""
    return pareto.pareto_top_stores(_pareto(spark, root))


def _store_years(spark: SparkSession, root: str) -> DataFrame:
    """The Pareto rows' keys and profits without the ranking columns (curve points and shape need only these)."""
    t = star_load(spark, root)
    return pareto.store_year_totals(t.fact_daily_sales, t.dim_store)


def pareto_curve_points(spark: SparkSession, root: str) -> DataFrame:
    """Pareto curve points per state and year: share of stores against share of profit."""
    return pareto.pareto_curve_points(_store_years(spark, root))


def pareto_steepness(spark: SparkSession, root: str) -> DataFrame:
    """Top-fifth profit share, Gini coefficient and steep or flat label per state and year."""
    return pareto.pareto_steepness(_store_years(spark, root))


def pareto_tier_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose Pareto tier changed (or not) between consecutive years."""
    return pareto.pareto_tier_changes(_pareto(spark, root))


def store_pareto_stability(spark: SparkSession, root: str) -> DataFrame:
    """Per state and consecutive years: top-tier stores kept and the share of profit they hold."""
    return pareto.pareto_stability(_pareto(spark, root))


def product_pareto_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by profit within business category and year, with 80/20 tier."""
    t = star_load(spark, root)
    return pareto.product_pareto_analysis(t.fact_daily_sales, t.dim_product, t.dim_store)


# Event impact

def event_impact(spark: SparkSession, root: str) -> DataFrame:
    """Store daily measures labelled by the current event calendar."""
    return _impact(spark, root)[1]


def event_impact_open_ended(spark: SparkSession, root: str) -> DataFrame:
    """Store daily measures labelled by the archived event calendar."""
    return _impact(spark, root, "archived")[1]


def event_period_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean store-day revenue and total profit by period for the storm in QLD."""
    return events.event_period_summary(_impact_of(spark, root, "Cyclone Marlo"), "Cyclone Marlo")


def pre_vs_during(spark: SparkSession, root: str) -> DataFrame:
    """Pre-event against during-event figures for the finals in VIC."""
    return events.pre_vs_during(_impact_of(spark, root, "Premiership Finals"), "Premiership Finals")


def store_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Per store, mean daily revenue before and during the finals in VIC, with the change."""
    return events.store_uplift(_impact_of(spark, root, "Premiership Finals"), "Premiership Finals")


def period_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Mean store-day revenue and total profit by event period over all events and states."""
    return events.period_comparison(_impact(spark, root)[1])


def event_vs_normal(spark: SparkSession, root: str) -> DataFrame:
    """Storm periods against normal days by state: totals, counts and revenue spread."""
    return events.event_vs_normal(_impact(spark, root)[1])


def event_vs_normal_approx(spark: SparkSession, root: str) -> DataFrame:
    """The storm against normal days with approximate distinct store counts."""
    return events.event_vs_normal_approx(_impact(spark, root)[1])


def event_store_daily_avg(spark: SparkSession, root: str) -> DataFrame:
    """Spread of store mean daily revenue by state and period for the finals and normal days."""
    return events.event_store_daily_avg(_impact(spark, root)[1])


def event_uplift_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Store uplift from pre-event to during-event for every event and state."""
    return events.event_uplift_matrix(_impact_of(spark, root))


def event_baseline_impact(spark: SparkSession, root: str) -> DataFrame:
    """Dollar and unit impact of each event's during and post windows against the 30 days before."""
    t = star_load(spark, root)
    return events.event_baseline_impact(t.fact_daily_sales, t.dim_store, t.event_calendar)


def event_category_response(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue of each business category before, during and after each event, by state."""
    t, prod = _prod(spark, root)
    return events.event_category_response(events.within_event(prod, t.event_calendar), t.event_calendar)


def event_local_vs_remote(spark: SparkSession, root: str) -> DataFrame:
    """Event uplift of stores where the event was recorded locally against the rest of their state."""
    t = star_load(spark, root)
    return events.event_local_vs_remote(_impact_of(spark, root), t.events_data, t.event_calendar)


# Weather and event context

def weather_curated(spark: SparkSession, root: str) -> DataFrame:
    """Weather readings since 2024 rounded for reporting, with date parts and category."""
    return context.weather_curated(star_load(spark, root).weather_data)


def events_curated(spark: SparkSession, root: str) -> DataFrame:
    """Local events since 2024 without normal days or untyped rows, with a category."""
    t = star_load(spark, root)
    return context.events_curated(t.events_data, t.event_calendar)


def weather_by_condition(spark: SparkSession, root: str) -> DataFrame:
    """Curated cyclone readings by date."""
    return context.weather_by_condition(weather_curated(spark, root))


def major_events(spark: SparkSession, root: str) -> DataFrame:
    """Natural disasters and major sporting events recorded locally, by date."""
    return context.major_events(events_curated(spark, root))


def impact_with_events(spark: SparkSession, root: str) -> DataFrame:
    """Event impact rows with the day's local events attached."""
    t, impact = _impact(spark, root)
    return context.impact_with_events(impact, context.events_curated(t.events_data, t.event_calendar))


def impact_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """Event impact rows with the day's local weather attached."""
    t, impact = _impact(spark, root)
    return context.impact_with_weather(impact, context.weather_curated(t.weather_data))


def store_with_events(spark: SparkSession, root: str) -> DataFrame:
    """Store daily performance rows with the day's local events attached."""
    t, perf = _perf(spark, root)
    return context.store_with_events(perf, context.events_curated(t.events_data, t.event_calendar))


def store_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """Store daily performance rows with the day's local weather attached."""
    t, perf = _perf(spark, root)
    return context.store_with_weather(perf, context.weather_curated(t.weather_data))


def weather_sales_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per state, correlation of store daily revenue with temperature, wind and rain."""
    t, perf = _perf(spark, root)
    return context.weather_sales_correlation(perf, t.weather_data)


def weather_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Store-day revenue by state and the day's most severe local weather."""
    t, perf = _perf(spark, root)
    return context.weather_category_sales(perf, t.weather_data)


def weather_event_context(spark: SparkSession, root: str) -> DataFrame:
    """Event periods limited to store-days where the event was recorded locally, with wind and rain."""
    t = star_load(spark, root)
    return context.weather_event_context(_impact_of(spark, root), t.events_data, t.weather_data)


# Data quality

def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each base table."""
    return quality.table_row_counts(star_load(spark, root).base())


def table_date_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest date of each dated base table."""
    return quality.table_date_ranges(star_load(spark, root).base())


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Declared key values that repeat or hold nulls in the base tables."""
    return quality.key_violations(star_load(spark, root).base())


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows whose store or product id has no dimension row."""
    t = star_load(spark, root)
    return quality.orphan_rows(t.fact_daily_sales, t.dim_store, t.dim_product)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, nulls, distinct values and three most frequent values of every base-table column."""
    return quality.column_profile(star_load(spark, root).base())


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the validation report as a table and returns it."""
    report = quality.data_quality_report(star_load(spark, root).base())
    return publish.publish_table(report, _ws(spark, "data_quality_report", root))


# Forecasting

def _series(spark: SparkSession, root: str) -> DataFrame:
    t = star_load(spark, root)
    return forecast.daily_revenue_series(t.fact_daily_sales, t.dim_store)


def _stored_model(spark: SparkSession, root: str, job: str) -> DataFrame:
    model = forecast.forecast_fit(_series(spark, root))
    return publish.publish_table(model, _ws(spark, f"{job}_model", root))


def daily_revenue_series(spark: SparkSession, root: str) -> DataFrame:
    """Total daily revenue per state as a timestamped series for forecasting."""
    return _series(spark, root)


def forecast_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fits one model per state series and stores the coefficients as a table."""
    return _stored_model(spark, root, "forecast_fit")


def forecast_predict(spark: SparkSession, root: str) -> DataFrame:
    """Thirty days of revenue forecasts after each state series' own last date, from the stored model."""
    return forecast.forecast_predict(_stored_model(spark, root, "forecast_predict"))


def forecast_json(spark: SparkSession, root: str) -> DataFrame:
    """The thirty-day state forecasts rendered as one JSON document per state."""
    return forecast.forecast_json(forecast.forecast_predict(_stored_model(spark, root, "forecast_json")))


def state_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Trains and stores one model per state, then renders 30 days of forecasts as JSON per state."""
    return forecast.forecast_json(forecast.forecast_predict(_stored_model(spark, root, "state_revenue_forecast"), 30))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Rolling-origin backtest of the state revenue forecast over eight weekly cutoffs."""
    return forecast.forecast_backtest(_series(spark, root))


def store_category_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day revenue forecasts for every store and business category."""
    t = star_load(spark, root)
    return forecast.store_category_forecast(t.fact_daily_sales, t.dim_product)


# Scenarios and sampling

def calendar_densify(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per store and product over 2024-01-01..2025-10-11, missing days zero-filled."""
    return scenario.calendar_densify(star_load(spark, root).fact_daily_sales)


def hash_sample(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable 70% sample of sales rows chosen by a hash of their key."""
    return scenario.hash_sample(star_load(spark, root).fact_daily_sales)


def hash_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable weighted cohort label for each store from a hash of its id."""
    return scenario.hash_cohorts(star_load(spark, root).dim_store)


def trend_adjust(spark: SparkSession, root: str) -> DataFrame:
    """Store daily revenue and profit scaled by per-state trend factors."""
    t, perf = _perf(spark, root)
    return scenario.trend_adjust(perf, t.state_trends)


def scenario_adjust(spark: SparkSession, root: str) -> DataFrame:
    """Low-case what-if revenue of each sale under the first matching scenario rule."""
    t = star_load(spark, root)
    return scenario.scenario_adjust(t.fact_daily_sales, t.dim_store, t.dim_product, t.scenario_rules)


def scenario_revenue_range(spark: SparkSession, root: str) -> DataFrame:
    """Low and high what-if revenue against actual revenue by state and category."""
    t = star_load(spark, root)
    return scenario.scenario_revenue_range(t.fact_daily_sales, t.dim_store, t.dim_product, t.scenario_rules)


def derive_measures(spark: SparkSession, root: str) -> DataFrame:
    """Profit and units rebuilt from revenue with category margins and unit prices."""
    t = star_load(spark, root)
    return scenario.derive_measures(t.fact_daily_sales, t.dim_product, t.category_margins)


def sales_sample_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per state and year estimated from a 10% hash sample."""
    t = star_load(spark, root)
    return scenario.sales_sample_estimate(t.fact_daily_sales, t.dim_store)


# Conforming and publishing

def weather_conform(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the conformed weather table and its quarantine; returns the conformed table."""
    ws = _ws(spark, "weather_conform", root)
    conformed, quarantine = conform.weather_conform(star_load(spark, root).weather_data)
    publish.publish_table(quarantine, posixpath.join(ws, "quarantine"))
    return publish.publish_table(conformed, posixpath.join(ws, "weather"))


def events_conform(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the conformed events table and its quarantine; returns the conformed table."""
    ws = _ws(spark, "events_conform", root)
    conformed, quarantine = conform.events_conform(star_load(spark, root).events_data)
    publish.publish_table(quarantine, posixpath.join(ws, "quarantine"))
    return publish.publish_table(conformed, posixpath.join(ws, "events"))


def sales_breakdown_table(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the wide sales table, replacing the old one, and returns it."""
    t = star_load(spark, root)
    wide = performance.sales_breakdown(t.fact_daily_sales, t.dim_store, t.dim_product)
    return publish.publish_table(wide, _ws(spark, "product_sales_breakdown", root))


def sales_month_partition_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publishes all sales into a sale-month partitioned table and returns it."""
    return publish.publish_month_partitions(star_load(spark, root).fact_daily_sales,
                                            _ws(spark, "sales_by_month", root))


def sales_restatement_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merges the sales loads into the source's current-sales table (latest restatement wins) and returns it.

    Rows with a null key part are published beside it, in ``rejected``.
    """
    ws = _ws(spark, "sales_current", root)
    current, rejected = publish.upsert_sales(spark, posixpath.join(ws, "sales"), star_load(spark, root).fact_daily_sales)
    publish.publish_table(rejected, posixpath.join(ws, "rejected"))
    return current


def retail_setup_load(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the five conformed base tables and the wide sales table; reports counts and date ranges."""
    return publish.retail_setup_load(spark, root, _ws(spark, "retail", root))


def conformed_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Publishes every current sale once, with its store and product resolved or flagged, and returns the table."""
    t = star_load(spark, root)
    current, _ = publish.latest_restatements(t.fact_daily_sales)
    return publish.publish_table(mart.conformed_sales(current, t.dim_store, t.dim_product), _ws(spark, "sales_mart", root))


def sales_load_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merges the nightly loads into the source's current-sales table by month and reports what each load changed."""
    return month_merge.merge_loads(spark, _ws(spark, "sales_by_load", root), star_load(spark, root).fact_daily_sales)


# Stores and categories

def event_impact_by_store_category(spark: SparkSession, root: str) -> DataFrame:
    """Lost sales and surges from each event per store, business category and both, against the 30 days before."""
    t = star_load(spark, root)
    return segments.event_impact_by_store_category(t.fact_daily_sales, t.dim_product, t.event_calendar)


def period_series_by_store_category(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and profit per store, business category and both, without an incomplete last month."""
    t = star_load(spark, root)
    return segments.period_series_by_store_category(t.fact_daily_sales, t.dim_product)


def weather_response_by_store_category(spark: SparkSession, root: str) -> DataFrame:
    """How daily revenue correlates with temperature, wind and rain, per store and per business category."""
    t = star_load(spark, root)
    return segments.weather_response_by_store_category(t.fact_daily_sales, t.dim_product, t.dim_store, t.weather_data)


# Audits and explanations

def month_close_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per month and store as booked at month close, and what late sales and restatements added since."""
    return restatements.month_close_restatements(star_load(spark, root).fact_daily_sales)


def revenue_variance_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each state's change in year-to-date revenue, split into volume, price and product range."""
    return variance.revenue_variance_bridge(_prod(spark, root)[1])


def unusual_store_days(spark: SparkSession, root: str) -> DataFrame:
    """Days far from a store's trend and weekday pattern, with the events and weather that may explain them."""
    t = star_load(spark, root)
    return anomalies.unusual_store_days(t.fact_daily_sales, t.dim_store, t.event_calendar,
                                        context.events_curated(t.events_data, t.event_calendar), context.weather_curated(t.weather_data))


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per month, what repeated deliveries, restatements and faulty ids add to or take from true revenue."""
    t = star_load(spark, root)
    return restatements.revenue_reconciliation(t.fact_daily_sales, t.dim_store)


def state_performance_review(spark: SparkSession, root: str) -> DataFrame:
    """The finance review of all states as of the latest sale date."""
    return review.state_performance_review(_perf(spark, root)[1])


def local_event_impact(spark: SparkSession, root: str) -> DataFrame:
    """Dollar impact of every local event on the stores within its radius, against the month before."""
    t = star_load(spark, root)
    return local_events.local_event_impact(t.fact_daily_sales, t.dim_store, t.events_data)


def next_event_plan(spark: SparkSession, root: str) -> DataFrame:
    """What each store and category would gain or lose if the cyclone came back the day after the latest sale."""
    t = star_load(spark, root)
    return segments.next_event_plan(t.fact_daily_sales, t.dim_product, t.event_calendar)
