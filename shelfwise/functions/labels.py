"""Business label rules as column expressions.

Each rule is a first-match ``CASE`` chain. Text matches exactly (case and
surrounding spaces matter), and a null input takes the rule's default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.dates import date_lit

# Product category -> reporting business category; anything else is 'Other'.
BUSINESS_CATEGORIES = {
    "Hardware": "Hardware & Tools",
    "Apparel": "Clothing & Fashion",
    "Home": "Home & Living",
    "Electronics": "Technology",
    "Food": "Food & Beverages",
}
BUSINESS_CATEGORY_DEFAULT = "Other"

# Weather condition -> weather category; anything else is 'Moderate Weather'.
WEATHER_CATEGORIES = {
    "Cyclone": "Severe Weather",
    "Rain": "Wet Weather",
    "Sunny": "Clear Weather",
    "Partly Cloudy": "Clear Weather",
}
WEATHER_CATEGORY_DEFAULT = "Moderate Weather"
# Severity order of weather categories, most severe first.
WEATHER_SEVERITY_ORDER = ("Severe Weather", "Wet Weather", "Moderate Weather", "Clear Weather")

# Event types categorised without the calendar; anything else is 'Other Event'.
EVENT_CATEGORIES = {
    "Festival": "Cultural Event",
    "Sporting Event": "Sporting Event",
    "Public Holiday": "Public Holiday",
}
EVENT_CATEGORY_DEFAULT = "Other Event"

# Postcodes hit by the storm, for the wide sales table's impact status.
IMPACTED_POSTCODES = ("4000", "4001", "4217", "4218", "4870", "4871")

# The storm's during window for the wide sales table's cyclone period.
CYCLONE_DURING = ("2024-02-01", "2024-02-15")

# Calendar quarters named in the wide sales table; others are 'Other Period'.
QUARTER_PERIOD_YEARS = (2024, 2025)

NORMAL_PERIOD = "Normal Period"
PRE_EVENT = "Pre-Event"
DURING_EVENT = "During Event"
POST_EVENT = "Post-Event"
TOP_TIER = "Top Performers (80%)"
BOTTOM_TIER = "Underperformers (20%)"


def lookup(c: Column, mapping: dict[str, str], default: str) -> Column:
    """Map exact values through ``mapping``; anything else (null included) gets ``default``."""
    expr = None
    for key, value in mapping.items():
        expr = F.when(c == key, value) if expr is None else expr.when(c == key, value)
    return expr.otherwise(default)


def business_category(category: Column) -> Column:
    return lookup(category, BUSINESS_CATEGORIES, BUSINESS_CATEGORY_DEFAULT)


def weather_category(condition: Column) -> Column:
    return lookup(condition, WEATHER_CATEGORIES, WEATHER_CATEGORY_DEFAULT)


def weather_severity_rank(category: Column) -> Column:
    """0 for the most severe weather category, 3 for the mildest."""
    return lookup(category, {c: str(i) for i, c in enumerate(WEATHER_SEVERITY_ORDER)}, "9").cast("int")


def cyclone_period(d: Column) -> Column:
    start, end = CYCLONE_DURING
    return (F.when(d < date_lit(start), "Pre-Cyclone")
            .when(d <= date_lit(end), "During Cyclone")
            .when(d > date_lit(end), "Post-Cyclone")
            .otherwise(NORMAL_PERIOD))


def quarter_period(d: Column) -> Column:
    label = F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string"))
    return F.when(F.year(d).isin(*QUARTER_PERIOD_YEARS), label).otherwise("Other Period")


def impact_status(postcode: Column) -> Column:
    return F.when(postcode.isin(*IMPACTED_POSTCODES), "Impacted Postcode").otherwise("Non-Impacted Postcode")


def performance_tier(cumulative_percentage: Column, threshold: int = 80) -> Column:
    return F.when(cumulative_percentage <= threshold, TOP_TIER).otherwise(BOTTOM_TIER)


def period_order(period: Column, order: tuple[str, ...]) -> Column:
    """Sort key placing event periods in a business order; others sort last."""
    return lookup(period, {p: str(i) for i, p in enumerate(order)}, str(len(order))).cast("int")
