"""Reports per store, per business category and for both together.

Sales are summed once per store, category and day. Every level comes from that
result: grouping sets add the pairs up to stores and to categories in the same
aggregation, so a store or category always equals the sum of its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import DateLike, date_lit
from shelfwise.functions.labels import business_category
from shelfwise.functions.measures import money, weighted
from shelfwise.operators.context import weather_correlations
from shelfwise.operators.events import BASELINE, impact_windows, within_spans
from shelfwise.operators.forecast import expected_on, fit_trend_weekday
from shelfwise.operators.performance import SINCE, bucket

STORE, CATEGORY, PAIR = "store", "category", "store and category"


def category_days(fact: DataFrame, product: DataFrame, since: DateLike = None) -> DataFrame:
    """``revenue, profit, units`` per store_id, business_category and sale_date, nulls skipped.

    A sale counts for every product row of its product_id; sales without one, or without a store, drop out.
    """
    sales = fact.filter(F.col("store_id").isNotNull())
    if since is not None:
        sales = sales.filter(F.col("sale_date") >= date_lit(since))
    products = product.groupBy("product_id", business_category(F.col("category")).alias("business_category")).agg(F.count(F.lit(1)).alias("copies"))
    return sales.join(products, "product_id").groupBy("store_id", "business_category", "sale_date").agg(
        F.sum(weighted(F.col("gross_revenue"), F.col("copies"))).alias("revenue"),
        F.sum(weighted(F.col("gross_profit"), F.col("copies"))).alias("profit"),
        F.sum(F.col("quantity_sold") * F.col("copies")).alias("units"))


def by_level(rows: DataFrame, keys: list[str], sums: list[str], levels: tuple[str, ...] = (STORE, CATEGORY, PAIR)) -> DataFrame:
    """Sum the pairs in ``rows`` per ``keys`` for each level; a level's unused member column is null."""
    members = {STORE: ["store_id"], CATEGORY: ["business_category"], PAIR: ["store_id", "business_category"]}
    level = (F.when(F.grouping("business_category") == 1, STORE)
             .when(F.grouping("store_id") == 1, CATEGORY).otherwise(PAIR))
    grouped = rows.groupingSets([[*keys, *members[name]] for name in levels], *keys, *members[PAIR])
    return grouped.agg(level.alias("level"), *(F.sum(c).alias(c) for c in sums))


def event_impact_by_store_category(fact: DataFrame, product: DataFrame, calendar: DataFrame, baseline_days: int = 30,
                                   calendar_name: str = "current") -> DataFrame:
    """Dollar and unit impact of each calendar event per store, category and pair against the days just before it.

    Windows, baseline and rates are those of
    :func:`shelfwise.operators.events.event_baseline_impact`. A member has a row
    for a window if it sold in it or in the baseline.
    """
    windows, spans = impact_windows(calendar, baseline_days, calendar_name)
    days = category_days(within_spans(fact, spans), product)
    measures = ["revenue", "profit", "units"]
    inside = days.join(F.broadcast(spans), F.col("sale_date").between(F.col("w_start"), F.col("w_end")))
    sums = by_level(inside, ["event_name", "event_window"], measures)
    per_window = F.map_from_entries(F.collect_list(F.struct("event_window", F.struct(*measures))))  # a few windows
    members = sums.groupBy("event_name", "level", "store_id", "business_category").agg(per_window.alias("sold"))
    rows = members.join(F.broadcast(windows), "event_name")
    own, before = F.col("sold")[F.col("event_window")], F.col("sold")[BASELINE]
    length = F.datediff("w_end", "w_start") + 1

    def rate(sums: Column, measure: str, n: Column) -> Column:
        return F.coalesce(sums[measure], F.lit(0)).cast("double") / n

    def impact(measure: str) -> Column:
        return ((rate(own, measure, length) - rate(before, measure, F.lit(baseline_days))) * length).alias(f"{measure}_impact")

    return rows.filter(own.isNotNull() | before.isNotNull()).select(
        "event_name", "event_window", "level", "store_id", "business_category", length.cast("int").alias("window_days"),
        rate(own, "revenue", length).alias("revenue_rate"),
        rate(before, "revenue", F.lit(baseline_days)).alias("baseline_revenue_rate"), *map(impact, measures))


def next_event_plan(fact: DataFrame, product: DataFrame, calendar: DataFrame, event_name: str = "Cyclone Marlo", start_date: DateLike = None) -> DataFrame:
    """What each store and category would gain or lose if a past event came back on ``start_date``.

    The past impact grows or shrinks with the pair's forecast for the same number
    of days. ``start_date`` defaults to the day after the latest sale. Pairs that
    sold nothing before the past event have no row.
    """
    pair = ["store_id", "business_category"]
    past = event_impact_by_store_category(fact, product, calendar).filter(
        (F.col("event_name") == event_name) & (F.col("level") == PAIR) & (F.col("event_window") == "During Event") & (F.col("baseline_revenue_rate") > 0))
    latest = fact.agg(F.max("sale_date")).scalar()
    first_day = F.date_add(latest, 1) if start_date is None else date_lit(start_date)

    # Days without sales count as zero, so every pair has the same calendar.
    days = category_days(fact, product, SINCE).select(*pair, "sale_date", F.coalesce("revenue", F.lit(0)).alias("revenue"))
    zeros = past.select(*pair, F.explode(F.sequence(date_lit(SINCE), latest)).alias("sale_date"), F.lit(0).alias("revenue"))
    every = days.union(zeros).groupBy(*pair, "sale_date").agg(F.sum("revenue").alias("revenue"))
    model = fit_trend_weekday(every, pair, "sale_date", "revenue")

    past = past.withColumn("first_day", first_day)
    expected = F.transform(F.sequence(F.lit(0), F.col("window_days") - 1), lambda k: F.greatest(F.lit(0.0), expected_on(F.date_add("first_day", k))))
    normal = F.aggregate(expected, F.lit(0.0), lambda total, x: total + x)
    plan = past.join(model, pair, "left").withColumn("normal_revenue", normal).withColumn("growth", F.col("normal_revenue") / (F.col("baseline_revenue_rate") * F.col("window_days")))
    return plan.select(*pair, "normal_revenue", "growth", *((F.col(f"{m}_impact") * F.col("growth")).alias(f"{m}_impact") for m in ("revenue", "profit", "units")))


def period_series_by_store_category(fact: DataFrame, product: DataFrame, grain: str = "month", as_of: DateLike = None,
                                    since: DateLike = SINCE) -> DataFrame:
    """Revenue and profit by day, ISO week or month per store, category and pair, without an incomplete last bucket.

    ``as_of`` defaults to the latest sale date; buckets that end after it are left out.
    """
    days = category_days(fact, product, since)
    latest = days.agg(F.max("sale_date")).scalar() if as_of is None else date_lit(as_of)
    start, end = bucket(F.col("sale_date"), grain)
    rows = days.withColumns({"bucket_start": start, "bucket_end": end}).filter(F.col("bucket_end") <= latest)
    length = F.datediff("bucket_end", "bucket_start") + 1
    return by_level(rows, ["bucket_start", "bucket_end"], ["revenue", "profit"]).select(
        "level", "store_id", "business_category", "bucket_start", "bucket_end",
        money(F.col("revenue")).alias("total_revenue"), money(F.col("profit")).alias("total_profit"),
        length.cast("int").alias("days_in_bucket"), (money(F.col("revenue")).cast("double") / length).alias("daily_rate"))


def weather_response_by_store_category(fact: DataFrame, product: DataFrame, store: DataFrame, weather: DataFrame,
                                       since: DateLike = SINCE) -> DataFrame:
    """How daily revenue moves with temperature, wind and rain, per store and per category over all stores.

    A day's revenue pairs with every reading of that day in a postcode of its store.
    """
    days = by_level(category_days(fact, product, since), ["sale_date"], ["revenue"], (STORE, PAIR))
    postcodes = store.filter(F.col("postcode").isNotNull()).select(F.col("store_id").alias("at_store"), "postcode").distinct()
    readings = weather.select(F.col("date").alias("read_on"), "postcode", "temperature", "wind_speed", "precipitation")
    local = postcodes.join(readings, "postcode")
    pairs = days.join(local, (F.col("store_id") == F.col("at_store")) & (F.col("sale_date") == F.col("read_on")))
    level = F.when(F.col("level") == PAIR, CATEGORY).otherwise(STORE).alias("level")
    member = F.when(F.col("level") == STORE, F.col("store_id")).alias("store_id")
    return pairs.groupBy(level, member, "business_category").agg(*weather_correlations(F.col("revenue")))
