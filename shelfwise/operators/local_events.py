"""What local events did to the revenue of the stores that they reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import date_lit
from shelfwise.operators.context import typed_events
from shelfwise.operators.performance import SINCE, store_day_totals

EARTH_KM = 6371.0


def merged_events(events: DataFrame, max_gap: int = 3) -> DataFrame:
    """Local events from their first to their last day, with their largest radius.

    Rows of one postcode and type belong together while no more than ``max_gap`` days lie between two of them.
    """
    days = typed_events(events).groupBy("postcode", "event_type", "date").agg(F.max("impact_radius_km").alias("radius"))
    order = Window.partitionBy("postcode", "event_type").orderBy("date")
    starts = F.coalesce(F.datediff("date", F.lag("date").over(order)) > max_gap, F.lit(True))
    numbered = days.withColumn("starts", starts.cast("int")).withColumn("event", F.sum("starts").over(order))
    return numbered.groupBy("postcode", "event_type", "event").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.max("radius").cast("double").alias("radius")).drop("event")


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    half = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), F.lit(2)) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), F.lit(2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cells_within(lat: Column, lon: Column, radius: Column) -> Column:
    """Every cell of one by one degree that a circle may touch, as an array of (lat, lon) from 0 to 359 in longitude."""
    reach = F.degrees(radius / EARTH_KM) + 1e-6
    pole = F.abs(lat) + reach >= 90
    wide = F.when(pole, 180.0).otherwise(F.degrees(F.asin(F.sin(F.radians(F.least(reach, F.lit(90.0)))) / F.cos(F.radians(lat))))) + 1e-6
    lats = F.sequence(F.floor(lat - reach), F.floor(lat + reach))
    lons = F.array_distinct(F.transform(F.sequence(F.floor(lon - wide), F.floor(lon + wide)), lambda x: F.pmod(x, F.lit(360))))
    return F.flatten(F.transform(lats, lambda y: F.transform(lons, lambda x: F.struct(y.alias("lat"), x.alias("lon")))))


def reached_stores(events: DataFrame, store: DataFrame) -> DataFrame:
    """Pairs of ``postcode, radius`` of the events and every ``store_id`` there or within the radius of the postcode's middle.

    Positions meet by one-degree cells, so no event is compared with all stores.
    """
    circles = events.select("postcode", "radius").distinct()
    located = store.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    middle = located.select("postcode", "latitude", "longitude").distinct().groupBy("postcode").agg(
        (F.sum("latitude").cast("double") / F.count("*")).alias("lat"), (F.sum("longitude").cast("double") / F.count("*")).alias("lon"))
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    places = located.select("store_id", lat.alias("at_lat"), lon.alias("at_lon")).distinct().withColumn(
        "cell", F.struct(F.floor("at_lat").alias("lat"), F.pmod(F.floor("at_lon"), F.lit(360)).alias("lon")))
    around = circles.filter("radius is not null").join(middle, "postcode").withColumn("cell", F.explode(_cells_within(F.col("lat"), F.col("lon"), F.col("radius"))))
    near = around.join(places, "cell").filter(distance_km(F.col("lat"), F.col("lon"), F.col("at_lat"), F.col("at_lon")) <= F.col("radius"))
    same = circles.join(store.select("postcode", "store_id"), "postcode")
    return near.select("postcode", "radius", "store_id").union(same.select("postcode", "radius", "store_id")).distinct()


def local_event_impact(fact: DataFrame, store: DataFrame, events: DataFrame, max_gap: int = 3, baseline_days: int = 30) -> DataFrame:
    """Dollar impact of every local event on the stores that it reaches, against the ``baseline_days`` before it.

    Repeated event or store rows change nothing. Events that start too early for a whole baseline have no row.
    """
    merged = merged_events(events, max_gap).filter(F.col("start_date") >= F.date_add(date_lit(SINCE), baseline_days))
    reached = reached_stores(merged, store)
    key = ["postcode", "event_type", "start_date", "end_date"]
    pairs = merged.join(reached.withColumnRenamed("postcode", "p").withColumnRenamed("radius", "r"), (F.col("postcode") == F.col("p")) & F.col("radius").eqNullSafe(F.col("r")))
    days = store_day_totals(fact).select(F.col("store_id").alias("sold_by"), "sale_date", "revenue")
    during = F.col("sale_date") >= F.col("start_date")
    sold = pairs.join(days, (F.col("store_id") == F.col("sold_by")) & F.col("sale_date").between(F.date_sub("start_date", baseline_days), F.col("end_date")), "left")
    sums = sold.groupBy(*key, "store_id").agg(F.sum(F.when(during, F.col("revenue"))).alias("own"), F.sum(F.when(~during, F.col("revenue"))).alias("before")).groupBy(*key).agg(
        F.count("*").alias("stores_reached"), F.coalesce(F.sum("own"), F.lit(0)).cast("double").alias("own"), F.coalesce(F.sum("before"), F.lit(0)).cast("double").alias("before"))
    length = F.datediff("end_date", "start_date") + 1
    rate, usual = F.col("own") / length, F.col("before") / baseline_days
    return sums.select(*key, "stores_reached", rate.alias("revenue_rate"), usual.alias("baseline_revenue_rate"), ((rate - usual) * length).alias("revenue_impact"))
