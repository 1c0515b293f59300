"""The finance review of all states: growth, revenue per store and how much hangs on few stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import DateLike, date_lit
from shelfwise.functions.measures import MONEY, money
from shelfwise.operators.pareto import pareto_steepness
from shelfwise.operators.performance import compare_states


def state_performance_review(perf: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Each state's year to date against last year's, against the other states, and the shape of its Pareto curve.

    ``as_of`` defaults to the latest sale date in ``perf``; the prior span ends on
    the same month and day a year earlier. Sales are summed to one row per store
    first, and everything else works on those rows.
    """
    latest = perf.agg(F.max("sale_date")).scalar() if as_of is None else date_lit(as_of)
    d, start = F.col("sale_date"), F.trunc(latest, "year")
    now, before = d.between(start, latest), d.between(F.add_months(start, -12), F.add_months(latest, -12))
    stores = perf.filter(F.col("state_abbr").isNotNull() & (now | before)).groupBy("state_abbr", "store_id", "store_name", "division").agg(
        money(F.sum(F.when(now, F.col("daily_revenue")))).alias("revenue"), money(F.sum(F.when(now, F.col("daily_profit")))).alias("total_profit"),
        money(F.sum(F.when(before, F.col("daily_revenue")))).alias("prior"), F.max(now).alias("open"))

    states = stores.groupBy("state_abbr").agg(
        money(F.sum("revenue")).alias("revenue"), money(F.sum("total_profit")).alias("profit"),
        F.coalesce(money(F.sum("prior")), F.lit(0).cast(MONEY)).alias("prior"),
        F.count_distinct(F.when(F.col("open"), F.col("store_id"))).alias("store_count")).filter("store_count > 0")
    growth = (F.col("revenue") - F.col("prior")).cast("double") / F.nullif(F.col("prior").cast("double"), F.lit(0.0)) * 100
    prior = states.select("state_abbr", F.col("prior").alias("prior_ytd_revenue"), growth.alias("growth_pct"))
    shape = pareto_steepness(stores.filter("open").withColumn("year", F.year(latest))).select("state_abbr", "top20_profit_share", "gini", "pareto_shape")
    return compare_states(states.drop("prior")).join(prior, "state_abbr").join(shape, "state_abbr").select(
        "state_abbr", F.col("revenue").alias("ytd_revenue"), F.col("profit").alias("ytd_profit"), "prior_ytd_revenue", "growth_pct", "profit_margin_pct",
        "store_count", "revenue_per_store", "gap_pct", "rank_by_revenue_per_store", "underperforming", "top20_profit_share", "gini", "pareto_shape")
