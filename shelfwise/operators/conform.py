"""Conforming the context feeds to one row per date and postcode.

Text is normalised first (surrounding white space trimmed, inner runs made
one space, known weather conditions given their canonical spelling). Rows
that are then identical collapse to one. A date and postcode left with one
row is kept; one left with several different rows is a conflict, and all of
its raw rows go to quarantine with a reason. Distinct rows per cell are
counted with one aggregation keyed by date and postcode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.labels import lookup

# Canonical spellings of the known weather conditions.
WEATHER_CONDITIONS = ("Sunny", "Partly Cloudy", "Cloudy", "Rain", "Storm", "Fog", "Cyclone")
CONFLICT = "conflicting rows for date and postcode"


def trim_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def squeeze_space(c: Column) -> Column:
    """Trim and make inner runs of white space one space."""
    return F.regexp_replace(trim_space(c), r"\s+", " ")


def canonical_condition(c: Column) -> Column:
    text = squeeze_space(c)
    canonical = lookup(F.lower(text), {w.lower(): w for w in WEATHER_CONDITIONS}, "")
    return F.when(canonical != "", canonical).otherwise(text)


def _one_per_cell(normalised: DataFrame, raw: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    keys = ["date", "postcode"]
    values = [c for c in columns if c not in keys]
    cells = normalised.groupBy(*keys).agg(
        F.count_distinct(F.struct(*values)).alias("_versions"),
        F.first(F.struct(*values)).alias("_row"))
    conformed = cells.filter(F.col("_versions") == 1).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
    conflicts = cells.filter(F.col("_versions") > 1).select(*keys)
    quarantine = raw.join(conflicts, keys, "left_semi").withColumn("reason", F.lit(CONFLICT))
    return conformed.select(*columns), quarantine


def weather_conform(weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(conformed, quarantine)``: one weather reading per date and postcode, conflicts quarantined."""
    normalised = (weather.withColumn("weather_condition", canonical_condition(F.col("weather_condition")))
                  .withColumn("severity_level", squeeze_space(F.col("severity_level"))))
    return _one_per_cell(normalised, weather, weather.columns)


def events_conform(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(conformed, quarantine)``: one event per date and postcode, conflicts quarantined."""
    normalised = (events.withColumn("event_type", squeeze_space(F.col("event_type")))
                  .withColumn("event_description", trim_space(F.col("event_description"))))
    return _one_per_cell(normalised, events, events.columns)
