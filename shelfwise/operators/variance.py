"""Why revenue differs from last year's: more units, other prices or another product range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import DateLike, date_lit
from shelfwise.functions.measures import money


def revenue_variance_bridge(prod: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Per state, the change of year-to-date revenue against the same span a year earlier, split into three effects.

    ``prod`` is the product performance; ``as_of`` defaults to its latest date.
    Products with units in both spans are comparable: more units at last year's
    price are the volume effect, the new price on today's units the price effect.
    All other products make the range effect. The effects add up to the change.
    """
    daily = prod.filter(F.col("state_abbr").isNotNull())
    latest = prod.agg(F.max("sale_date")).scalar() if as_of is None else date_lit(as_of)
    year, d = F.trunc(latest, "year"), F.col("sale_date")
    now = d.between(year, latest)
    before = d.between(F.add_months(year, -12), F.add_months(latest, -12))

    def total(span, measure):
        return F.coalesce(F.sum(F.when(span, F.col(measure))), F.lit(0))

    products = daily.filter(now | before).groupBy("state_abbr", "product_id").agg(
        total(now, "daily_revenue").alias("revenue"), total(now, "daily_quantity_sold").alias("units"),
        total(before, "daily_revenue").alias("prior_revenue"), total(before, "daily_quantity_sold").alias("prior_units"))
    comparable = (F.col("units") > 0) & (F.col("prior_units") > 0)
    price = F.col("revenue").cast("double") / F.nullif("units", F.lit(0))
    prior_price = F.col("prior_revenue").cast("double") / F.nullif("prior_units", F.lit(0))
    volume = F.when(comparable, (F.col("units") - F.col("prior_units")) * prior_price).otherwise(0.0)
    repriced = F.when(comparable, (price - prior_price) * F.col("units")).otherwise(0.0)
    other = F.when(~comparable, F.col("revenue") - F.col("prior_revenue")).otherwise(0)
    return products.groupBy("state_abbr").agg(
        money(F.sum("prior_revenue")).alias("prior_revenue"), money(F.sum("revenue")).alias("current_revenue"),
        F.count(F.when(comparable, 1)).alias("comparable_products"),
        F.sum(volume).alias("volume_effect"), F.sum(repriced).alias("price_effect"), money(F.sum(other)).alias("range_effect"))
