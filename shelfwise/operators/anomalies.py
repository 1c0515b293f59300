"""Days on which a store sold far more or less than its own pattern, with what may explain them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import EVENT_PERIOD, label_by_date
from shelfwise.functions.measures import money
from shelfwise.operators.forecast import fit_trend_weekday
from shelfwise.operators.performance import store_day_totals

SEVERE = "Severe Weather"


def unusual_store_days(fact: DataFrame, store: DataFrame, calendar: DataFrame, events_cur: DataFrame, weather_cur: DataFrame,
                       threshold: float = 3) -> DataFrame:
    """Store-days further than ``threshold`` spreads from the store's trend and weekday model.

    The spread is the root mean square of what the model misses on all days of
    the store; stores with too few days for a model are left out. Adds the
    calendar's event, the types of local events and whether the weather was
    severe, in any postcode that the store's rows give. ``events_cur`` and
    ``weather_cur`` are the curated reports.
    """
    days = store_day_totals(fact).filter(F.col("revenue").isNotNull()).select("store_id", "sale_date", money(F.col("revenue")).alias("revenue"))
    model = fit_trend_weekday(days, ["store_id"], "sale_date", "revenue")
    t = F.datediff("sale_date", "first_date")
    expected = F.col("intercept") + F.col("slope") * t + F.element_at("dow_offsets", F.dayofweek("sale_date"))
    missed = F.col("revenue").cast("double") - F.col("expected_revenue")
    # A store has one row a day, so a window over it grows with the dates only.
    spread = F.sqrt(F.avg(F.col("missed") * F.col("missed")).over(Window.partitionBy("store_id")))
    fitted = days.join(model, "store_id").withColumn("expected_revenue", expected).withColumn("missed", missed).withColumn("spread", spread)
    unusual = fitted.filter((F.abs("missed") > threshold * F.col("spread")) & (F.abs("missed") > 0.01))
    unusual = unusual.select("store_id", "sale_date", "revenue", "expected_revenue", (F.col("missed") / F.col("spread")).alias("deviation"))

    places = store.filter(F.col("postcode").isNotNull()).select("store_id", "postcode").distinct()
    local_events = events_cur.select(F.col("event_date").alias("sale_date"), "postcode", "event_type", F.lit(False).alias("severe"))
    weather = weather_cur.filter(F.col("weather_category") == SEVERE).select(
        F.col("weather_date").alias("sale_date"), "postcode", F.lit(None).cast("string").alias("event_type"), F.lit(True).alias("severe"))
    around = unusual.select("store_id", "sale_date").join(places, "store_id").join(local_events.union(weather), ["sale_date", "postcode"])
    causes = around.groupBy("store_id", "sale_date").agg(F.sort_array(F.collect_set("event_type")).alias("local_events"), F.max("severe").alias("severe_weather"))
    explained = label_by_date(unusual, calendar, "current").drop(EVENT_PERIOD).join(causes, ["store_id", "sale_date"], "left")
    return explained.select(
        "store_id", "sale_date", "revenue", "expected_revenue", "deviation", "event_name",
        F.coalesce("local_events", F.array().cast("array<string>")).alias("local_events"),
        F.coalesce("severe_weather", F.lit(False)).alias("severe_weather"))
