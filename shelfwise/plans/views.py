"""Reports under names that ``spark.sql`` can query."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import jobs

VIEWS = {
    "store_performance": jobs.store_performance,
    "product_performance": jobs.product_performance,
    "event_impact": jobs.event_impact,
    "pareto_analysis": jobs.pareto_analysis,
    "weather_curated": jobs.weather_curated,
    "events_curated": jobs.events_curated,
}


# The date and revenue columns of each view, where it has them.
MEASURED = {
    "store_performance": ("sale_date", "daily_revenue"),
    "product_performance": ("sale_date", "daily_revenue"),
    "event_impact": ("sale_date", "daily_revenue"),
    "pareto_analysis": ("null", "total_revenue"),
    "weather_curated": ("weather_date", "null"),
    "events_curated": ("event_date", "null"),
}


def register_views(spark: SparkSession, root: str) -> None:
    """Make the six base reports over the tables under ``root`` temporary views of the session.

    Nothing is computed until a view is queried, and a query's filters and
    columns reach the tables' files as if it had been written on the report.
    """
    for name, report in VIEWS.items():
        report(spark, root).createOrReplaceTempView(name)


def analytic_views_setup(spark: SparkSession, root: str) -> DataFrame:
    """Register the views, replacing earlier ones, and report the rows, dates and revenue that each holds, read by its name."""
    register_views(spark, root)

    def held(view: str) -> DataFrame:
        date, revenue = MEASURED[view]
        return spark.sql(f"""
            SELECT '{view}' AS view_name, count(*) AS row_count, cast(min({date}) AS date) AS min_date,
                   cast(max({date}) AS date) AS max_date, cast(sum({revenue}) AS decimal(20, 2)) AS total_revenue
            FROM {view}""")

    return reduce(DataFrame.union, map(held, VIEWS))
