"""Declared schemas of the retail tables.

The five base tables form a daily sales star (fact plus store and product
dimensions) with weather and local-event context keyed by date and postcode.
The four configuration tables hold event calendars, what-if rules, state trend
factors and category margins; they are small and never grow with the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

DIM_STORE = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("division", T.StringType()),
    T.StructField("state_abbr", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("latitude", T.DecimalType(9, 6)),
    T.StructField("longitude", T.DecimalType(9, 6)),
    T.StructField("store_name", T.StringType()),
])

DIM_PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("brand", T.StringType()),
])

FACT_DAILY_SALES = T.StructType([
    T.StructField("sale_date", T.DateType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("gross_revenue", T.DecimalType(10, 2)),
    T.StructField("gross_profit", T.DecimalType(10, 2)),
    T.StructField("quantity_sold", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

WEATHER_DATA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("weather_condition", T.StringType()),
    T.StructField("temperature", T.DecimalType(5, 2)),
    T.StructField("wind_speed", T.DecimalType(5, 2)),
    T.StructField("precipitation", T.DecimalType(5, 2)),
    T.StructField("severity_level", T.StringType()),
])

EVENTS_DATA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_description", T.StringType()),
    T.StructField("impact_radius_km", T.DecimalType(5, 2)),
    T.StructField("severity_score", T.LongType()),
])

EVENT_CALENDAR = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("calendar_name", T.StringType()),
    T.StructField("rule_kind", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("event_category", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("priority", T.IntegerType()),
])

SCENARIO_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("postcodes", T.ArrayType(T.StringType())),
    T.StructField("postcode_prefix", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("multiplier_low", T.DecimalType(6, 3)),
    T.StructField("multiplier_high", T.DecimalType(6, 3)),
])

STATE_TRENDS = T.StructType([
    T.StructField("state_abbr", T.StringType()),
    T.StructField("level", T.DecimalType(6, 4)),
    T.StructField("slope", T.DecimalType(9, 7)),
    T.StructField("origin_date", T.DateType()),
])

CATEGORY_MARGINS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("margin", T.DecimalType(4, 3)),
    T.StructField("unit_price", T.DecimalType(10, 2)),
])

SCHEMAS: dict[str, T.StructType] = {
    "dim_store": DIM_STORE,
    "dim_product": DIM_PRODUCT,
    "fact_daily_sales": FACT_DAILY_SALES,
    "weather_data": WEATHER_DATA,
    "events_data": EVENTS_DATA,
    "event_calendar": EVENT_CALENDAR,
    "scenario_rules": SCENARIO_RULES,
    "state_trends": STATE_TRENDS,
    "category_margins": CATEGORY_MARGINS,
}

BASE_TABLES = ("dim_store", "dim_product", "fact_daily_sales", "weather_data", "events_data")

# Declared keys of the base tables, in key order.
DECLARED_KEYS: dict[str, tuple[str, ...]] = {
    "dim_store": ("store_id",),
    "dim_product": ("product_id",),
    "fact_daily_sales": ("sale_date", "store_id", "product_id"),
    "weather_data": ("date", "postcode"),
    "events_data": ("date", "postcode"),
}

# The date column of each dated base table.
DATE_COLUMNS: dict[str, str] = {
    "fact_daily_sales": "sale_date",
    "weather_data": "date",
    "events_data": "date",
}
