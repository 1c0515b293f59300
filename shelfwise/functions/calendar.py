"""Event calendars as data.

An event calendar is a table of entries ``(calendar_name, rule_kind, label,
event_category, start_date, end_date, priority)``. Rule kind ``event_name``
names the event on a date; ``event_period`` gives its Pre, During or Post
period. Bounds are inclusive and a null bound is open. On any date the
matching entry with the lowest priority wins, so overlapping ranges never
count a day twice.

Labels depend on the date only. A calendar is configuration (a handful of
entries that never grows with the data), so its entries are gathered into one
array, broadcast with a one-row frame, and matched per row with higher-order
functions: labelling is a narrow step with no shuffle and no second pass
over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.labels import NORMAL_PERIOD

EVENT_NAME = "event_name"
EVENT_PERIOD = "event_period"


def calendar_entries(calendar: DataFrame, calendar_name: str) -> DataFrame:
    """Entries of one named calendar.

    The calendar is configuration, a handful of rows that does not grow with
    the data, so it is always safe to broadcast.
    """
    return F.broadcast(
        calendar.filter(F.col("calendar_name") == calendar_name)
        .select("entry_id", "rule_kind", "label", "event_category", "start_date", "end_date", "priority")
    )


def covers(d: Column, start: Column, end: Column) -> Column:
    """``d`` lies in ``[start, end]`` with null bounds open."""
    return (start.isNull() | (d >= start)) & (end.isNull() | (d <= end))


def _calendar_array(calendar: DataFrame, calendar_name: str) -> DataFrame:
    """One row holding the named calendar's entries as an array of structs ordered by priority."""
    entry = F.struct("priority", "entry_id", "label", "rule_kind", "start_date", "end_date")
    return calendar_entries(calendar, calendar_name).agg(F.collect_list(entry).alias("_calendar"))


def _winning_label(d: Column, kind: str) -> Column:
    matching = F.filter("_calendar", lambda e: (e["rule_kind"] == kind)
                        & F.coalesce(covers(d, e["start_date"], e["end_date"]), F.lit(False)))
    return F.coalesce(F.array_min(matching)["label"], F.lit(NORMAL_PERIOD))


def label_by_date(df: DataFrame, calendar: DataFrame, calendar_name: str, date_col: str = "sale_date") -> DataFrame:
    """Add ``event_name`` and ``event_period`` to ``df`` from its date column.

    The lowest-priority covering entry of each kind wins (ties by entry id);
    dates no entry covers are ``Normal Period``.
    """
    d = F.col(date_col)
    return (df.crossJoin(F.broadcast(_calendar_array(calendar, calendar_name)))
            .withColumn(EVENT_NAME, _winning_label(d, EVENT_NAME))
            .withColumn(EVENT_PERIOD, _winning_label(d, EVENT_PERIOD))
            .drop("_calendar"))


def event_name_categories(calendar: DataFrame, calendar_name: str = "current") -> DataFrame:
    """``(label, calendar_category)`` for each event name of a calendar, one row per name."""
    entries = calendar_entries(calendar, calendar_name).filter(F.col("rule_kind") == EVENT_NAME)
    winner = F.min(F.struct("priority", "entry_id", "event_category"))
    return entries.groupBy("label").agg(winner["event_category"].alias("calendar_category"))


def event_windows(calendar: DataFrame, calendar_name: str = "current") -> DataFrame:
    """Each event name with every period entry lying inside its date range.

    Columns: ``event_name, name_start, name_end, event_period, period_start,
    period_end``. Used where an event's periods are needed as explicit
    windows rather than per-date labels.
    """
    entries = calendar_entries(calendar, calendar_name)
    names = entries.filter(F.col("rule_kind") == EVENT_NAME).select(
        F.col("label").alias("event_name"), F.col("start_date").alias("name_start"),
        F.col("end_date").alias("name_end"))
    periods = entries.filter(F.col("rule_kind") == EVENT_PERIOD).select(
        F.col("label").alias("event_period"), F.col("start_date").alias("period_start"),
        F.col("end_date").alias("period_end"))
    inside = (
        (F.col("name_start").isNull() | (F.col("period_start").isNotNull() & (F.col("period_start") >= F.col("name_start"))))
        & (F.col("name_end").isNull() | (F.col("period_end").isNotNull() & (F.col("period_end") <= F.col("name_end"))))
    )
    return names.join(F.broadcast(periods), inside, "inner")
