"""Event impact: store-day performance labelled by an event calendar, and its reports.

Labels come from calendar data (see :mod:`shelfwise.functions.calendar`) and
depend on the date only. Reports aggregate the store-day rows; where a report
needs per-store figures first (uplift, store means) it aggregates in two
stages so that distinct counts run over one row per store rather than over
every store-day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import calendar_entries, covers, event_windows, label_by_date
from shelfwise.functions.dates import DateLike, in_range
from shelfwise.functions.labels import DURING_EVENT, NORMAL_PERIOD, POST_EVENT, PRE_EVENT, period_order
from shelfwise.functions.measures import MONEY, PCT, avg_double, cents, money, round_rational, whole
from shelfwise.operators.performance import STORE_COLUMNS

BASELINE = "Baseline"
IMPACT_COLUMNS = (
    "analysis_type", *STORE_COLUMNS, "sale_date", "daily_revenue", "daily_profit", "profit_margin_pct",
    "daily_quantity_sold", "event_name", "event_period", "year", "month", "week_number",
)


def event_impact(perf: DataFrame, calendar: DataFrame, calendar_name: str = "current") -> DataFrame:
    """Store daily performance labelled with ``event_name`` and ``event_period``.

    ``calendar_name`` selects the calendar: ``current``, or ``archived`` whose
    first pre-event range has no start and whose names and periods are
    independent.
    """
    labelled = label_by_date(perf, calendar, calendar_name)
    return labelled.select(F.lit("Event Impact").alias("analysis_type"), *IMPACT_COLUMNS[1:])


def event_impact_open_ended(perf: DataFrame, calendar: DataFrame) -> DataFrame:
    """:func:`event_impact` under the archived calendar."""
    return event_impact(perf, calendar, "archived")


def event_period_summary(impact: DataFrame, event: str = "Cyclone Marlo", state: str = "QLD") -> DataFrame:
    """Mean store-day revenue and total profit by period for one event in one state."""
    rows = impact.filter((F.col("event_name") == event) & (F.col("state_abbr") == state))
    return rows.groupBy("event_name", "event_period").agg(
        avg_double(F.col("daily_revenue")).alias("avg_revenue"),
        money(F.sum("daily_profit")).alias("total_profit"),
    )


def pre_vs_during(impact: DataFrame, event: str = "Premiership Finals", state: str = "VIC") -> DataFrame:
    """Pre-event against during-event: stores, mean daily revenue, profit and mean margin."""
    rows = impact.filter((F.col("event_name") == event) & (F.col("state_abbr") == state)
                         & F.col("event_period").isin(PRE_EVENT, DURING_EVENT))
    return (
        rows.groupBy("event_period").agg(
            F.count_distinct("store_id").alias("store_count"),
            avg_double(F.col("daily_revenue")).alias("avg_daily_revenue"),
            money(F.sum("daily_profit")).alias("total_profit"),
            avg_double(F.col("profit_margin_pct")).alias("avg_profit_margin"),
        )
        .orderBy(period_order(F.col("event_period"), (PRE_EVENT, DURING_EVENT)))
    )


def _uplift(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: pre and during mean revenue, change and percentage change, from exact means."""
    pre = F.col("event_period") == PRE_EVENT
    during = F.col("event_period") == DURING_EVENT
    agg = rows.groupBy(*keys).agg(
        F.sum(F.when(pre, F.col("daily_revenue"))).alias("p"),
        F.count(F.when(pre, F.col("daily_revenue"))).alias("pn"),
        F.sum(F.when(during, F.col("daily_revenue"))).alias("d"),
        F.count(F.when(during, F.col("daily_revenue"))).alias("dn"),
        F.count(F.when(pre, 1)).alias("pre_rows"),
        F.count(F.when(during, 1)).alias("during_rows"),
    ).filter((F.col("pre_rows") > 0) & (F.col("during_rows") > 0))
    p, d, pn, dn = cents(F.col("p")), cents(F.col("d")), whole(F.col("pn")), whole(F.col("dn"))
    diff = d * pn - p * dn
    return agg.select(
        *keys,
        round_rational(p, pn * 100, 2, MONEY).alias("pre_avg_revenue"),
        round_rational(d, dn * 100, 2, MONEY).alias("during_avg_revenue"),
        round_rational(diff, pn * dn * 100, 2, MONEY).alias("revenue_change"),
        round_rational(diff * 100, p * dn, 2, PCT).alias("pct_change"),
    )


def store_uplift(impact: DataFrame, event: str = "Premiership Finals", state: str = "VIC") -> DataFrame:
    """Per store: mean daily revenue before and during one event in one state, and the change.

    A store needs rows in both periods; ``pct_change`` is null on a zero
    pre-event mean. Largest percentage first.
    """
    rows = impact.filter((F.col("event_name") == event) & (F.col("state_abbr") == state))
    return _uplift(rows, ["store_id", "store_name"]).orderBy(F.col("pct_change").desc_nulls_last())


def event_uplift_matrix(impact: DataFrame) -> DataFrame:
    """:func:`store_uplift` for every calendar event and every (non-null) state in one pass."""
    rows = impact.filter((F.col("event_name") != NORMAL_PERIOD) & F.col("state_abbr").isNotNull())
    return _uplift(rows, ["event_name", "state_abbr", "store_id", "store_name"])


def period_comparison(impact: DataFrame) -> DataFrame:
    """Mean store-day revenue and total profit by event period, pooling all events and states."""
    return (
        impact.groupBy("event_period").agg(
            avg_double(F.col("daily_revenue")).alias("avg_revenue"),
            money(F.sum("daily_profit")).alias("total_profit"),
        )
        .orderBy("event_period")
    )


_VS_NORMAL_ORDER = (NORMAL_PERIOD, PRE_EVENT, DURING_EVENT, POST_EVENT)


def _event_and_normal_rows(impact: DataFrame, event: str, start: DateLike, end: DateLike) -> DataFrame:
    is_event = F.col("event_name") == event
    is_normal = (F.col("event_name") == NORMAL_PERIOD) & in_range(F.col("sale_date"), start, end)
    return (impact.filter(is_event | is_normal)
            .withColumn("event_period", F.when(is_event, F.col("event_period")).otherwise(F.lit(NORMAL_PERIOD))))


def _per_store(rows: DataFrame) -> DataFrame:
    """Stage one: per period, state and store, the partial measures."""
    return rows.groupBy("event_period", "state_abbr", "store_id", "store_name").agg(
        F.sum("daily_revenue").alias("revenue"),
        F.count(F.lit(1)).alias("records"),
        F.count("daily_revenue").alias("revenue_rows"),
        F.min("daily_revenue").alias("min_rev"),
        F.max("daily_revenue").alias("max_rev"),
    )


def _vs_normal_finish(per_store: DataFrame, counts: list[Column]) -> DataFrame:
    return (
        per_store.groupBy("event_period", "state_abbr").agg(
            money(F.sum("revenue")).alias("total_revenue"),
            F.sum("records").cast("bigint").alias("total_records"),
            *counts,
            F.min("min_rev").alias("min_daily_revenue"),
            F.max("max_rev").alias("max_daily_revenue"),
            (F.sum("revenue").cast("double") / F.nullif(F.sum("revenue_rows"), F.lit(0))).alias("avg_daily_revenue"),
        )
        .withColumn("distinct_states", F.when(F.col("state_abbr").isNotNull(), 1).otherwise(0).cast("bigint"))
        .select("event_period", "state_abbr", "total_revenue", "total_records", "distinct_stores",
                "distinct_store_ids", "distinct_states", "min_daily_revenue", "max_daily_revenue", "avg_daily_revenue")
        .orderBy(F.col("state_abbr").asc_nulls_last(), period_order(F.col("event_period"), _VS_NORMAL_ORDER))
    )


def event_vs_normal(impact: DataFrame, event: str = "Cyclone Marlo", start: DateLike = "2024-01-01",
                    end: DateLike = "2025-09-30") -> DataFrame:
    """Store-day revenue statistics by state for one event's periods against normal days.

    ``distinct_stores`` counts store names (two stores sharing a name count
    once); ``distinct_store_ids`` counts ids. Distinct counts run over the
    per-store stage, one row per store.
    """
    per_store = _per_store(_event_and_normal_rows(impact, event, start, end))
    return _vs_normal_finish(per_store, [
        F.count_distinct("store_name").alias("distinct_stores"),
        F.count_distinct("store_id").alias("distinct_store_ids"),
    ])


def event_vs_normal_approx(impact: DataFrame, event: str = "Cyclone Marlo", start: DateLike = "2024-01-01",
                           end: DateLike = "2025-09-30", size: int = 14) -> DataFrame:
    """:func:`event_vs_normal` with distinct store counts from sketches, for very large store counts.

    A theta sketch keeps up to ``2 ** size`` hashes: it is exact while it holds
    every value and within about two percent beyond. One pass gives all columns.
    """
    def distinct(value: Column) -> Column:
        # Hashed first, so that an empty name counts as a value.
        sketch = F.theta_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), size)
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    rows = _event_and_normal_rows(impact, event, start, end)
    return rows.groupBy("event_period", "state_abbr").agg(
        money(F.sum("daily_revenue")).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_records"),
        distinct(F.col("store_name")).alias("distinct_stores"),
        distinct(F.col("store_id")).alias("distinct_store_ids"),
        F.max(F.when(F.col("state_abbr").isNotNull(), 1).otherwise(0)).cast("bigint").alias("distinct_states"),
        F.min("daily_revenue").alias("min_daily_revenue"),
        F.max("daily_revenue").alias("max_daily_revenue"),
        avg_double(F.col("daily_revenue")).alias("avg_daily_revenue"),
    ).orderBy(F.col("state_abbr").asc_nulls_last(), period_order(F.col("event_period"), _VS_NORMAL_ORDER))


def within_event(rows: DataFrame, calendar: DataFrame, event: str | None = None, calendar_name: str = "current") -> DataFrame:
    """Rows on dates that the calendar gives to ``event`` (null: to any event), by one range around them.

    The range comes from a subquery, so it reaches the scan of the sales and
    other dates aren't read.
    """
    named = calendar.filter((F.col("calendar_name") == calendar_name) & (F.col("rule_kind") == "event_name"))
    named = named if event is None else named.filter(F.col("label") == event)
    # An open end of a range is open for all.
    first = named.agg(F.min(F.coalesce("start_date", F.lit("0001-01-01").cast("date")))).scalar()
    last = named.agg(F.max(F.coalesce("end_date", F.lit("9999-12-31").cast("date")))).scalar()
    return rows.filter((F.col("sale_date") >= first) & (F.col("sale_date") <= last))


def event_store_daily_avg(impact: DataFrame, event: str = "Premiership Finals", start: DateLike = "2024-01-01",
                          end: DateLike = "2025-10-28") -> DataFrame:
    """Spread of each store's mean daily revenue by state, event and period (event and normal days)."""
    rows = impact.filter(in_range(F.col("sale_date"), start, end)
                         & F.col("event_name").isin(event, NORMAL_PERIOD))
    group = ["state_abbr", "event_name", "event_period"]
    stores = rows.groupBy(*group, "store_id", "store_name").agg(
        avg_double(F.col("daily_revenue")).alias("store_avg"))
    days = rows.groupBy(*group).agg(F.count_distinct("sale_date").alias("observed_days"))
    spread = stores.groupBy(*group).agg(
        F.count_distinct("store_id").alias("distinct_stores"),
        F.avg("store_avg").alias("avg_daily_revenue_per_store"),
        F.min("store_avg").alias("min_avg_daily_revenue"),
        F.max("store_avg").alias("max_avg_daily_revenue"),
    )
    s, d = spread.alias("s"), days.alias("d")
    joined = s.join(d, [F.col(f"s.{k}").eqNullSafe(F.col(f"d.{k}")) for k in group], "left")
    return (
        joined.select(
            *[F.col(f"s.{k}").alias(k) for k in group],
            "distinct_stores", F.col("distinct_stores").alias("total_event_days"), "observed_days",
            "avg_daily_revenue_per_store", "min_avg_daily_revenue", "max_avg_daily_revenue",
        )
        .orderBy(F.col("state_abbr").asc_nulls_last(), F.col("event_name").asc_nulls_last(),
                 period_order(F.col("event_period"), (PRE_EVENT, DURING_EVENT, POST_EVENT, NORMAL_PERIOD)))
    )


def state_daily_sales(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Revenue, profit and units per state and sale date, all dates, every store row credited."""
    totals = (fact.filter(F.col("store_id").isNotNull())
              .groupBy("store_id", "sale_date")
              .agg(F.sum("gross_revenue").alias("revenue"), F.sum("gross_profit").alias("profit"),
                   F.sum("quantity_sold").alias("quantity")))
    return state_daily_from_totals(totals, store)


def state_daily_from_totals(totals: DataFrame, store: DataFrame) -> DataFrame:
    """:func:`state_daily_sales` from per store_id and day totals (``revenue, profit, quantity``)."""
    stores = store.groupBy("store_id", "state_abbr").agg(F.count(F.lit(1)).alias("copies"))
    return (totals.join(stores, "store_id")
            .groupBy("state_abbr", "sale_date")
            .agg(F.sum(F.col("revenue") * F.col("copies")).alias("revenue"),
                 F.sum(F.col("profit") * F.col("copies")).alias("profit"),
                 F.sum(F.col("quantity") * F.col("copies")).alias("units")))


def impact_windows(calendar: DataFrame, baseline_days: int, calendar_name: str = "current") -> tuple[DataFrame, DataFrame]:
    """The During and Post windows of each event, and these together with the baselines before them.

    Both have ``event_name, event_window, w_start, w_end``; they are as small as the calendar.
    """
    windows = (event_windows(calendar, calendar_name)
               .filter(F.col("event_period").isin(DURING_EVENT, POST_EVENT))
               .select("event_name", F.col("event_period").alias("event_window"),
                       F.col("period_start").alias("w_start"), F.col("period_end").alias("w_end")))
    baselines = (windows.filter(F.col("event_window") == DURING_EVENT)
                 .groupBy("event_name").agg(F.min("w_start").alias("during_start"))
                 .select("event_name", F.lit(BASELINE).alias("event_window"),
                         F.date_sub("during_start", baseline_days).alias("w_start"),
                         F.date_sub("during_start", 1).alias("w_end")))
    return windows, windows.unionByName(baselines)


def within_spans(fact: DataFrame, spans: DataFrame) -> DataFrame:
    """Sales from the first to the last date of all spans; the range comes from a subquery and reaches the scan."""
    return fact.filter((F.col("sale_date") >= spans.agg(F.min("w_start")).scalar())
                       & (F.col("sale_date") <= spans.agg(F.max("w_end")).scalar()))


def event_baseline_impact(fact: DataFrame, store: DataFrame, calendar: DataFrame, baseline_days: int = 30,
                          calendar_name: str = "current") -> DataFrame:
    """Dollar and unit impact of each calendar event by state against the rate just before it.

    Each event's During and Post windows are compared with the
    ``baseline_days`` days ending the day before its During window. Rates are
    totals over calendar days (days without sales count as zero); impact is
    ``(rate - baseline_rate) * window_days``. Windows are configuration-sized,
    so the date-range match is a broadcast join against state-day totals.
    """
    windows, spans = impact_windows(calendar, baseline_days, calendar_name)
    daily = state_daily_sales(within_spans(fact, spans), store)
    hits = (daily.join(F.broadcast(spans), (F.col("sale_date") >= F.col("w_start")) & (F.col("sale_date") <= F.col("w_end")))
            .groupBy("event_name", "state_abbr", "event_window")
            .agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"), F.sum("units").alias("units")))
    base = hits.filter(F.col("event_window") == BASELINE).select(
        "event_name", "state_abbr", F.col("revenue").alias("b_revenue"), F.col("profit").alias("b_profit"),
        F.col("units").alias("b_units"))
    win = hits.filter(F.col("event_window") != BASELINE)
    # A state is reported for a window when it sold in that window or in the baseline.
    with_baseline = base.select("event_name", "state_abbr").join(
        F.broadcast(windows.select("event_name", "event_window")), "event_name")
    keys = (win.select("event_name", "state_abbr", "event_window").unionByName(with_baseline).distinct()
            .join(F.broadcast(windows), ["event_name", "event_window"]))
    k, w, b = keys.alias("k"), win.alias("w"), base.alias("b")
    out = (k.join(w, [F.col("k.event_name") == F.col("w.event_name"),
                      F.col("k.state_abbr").eqNullSafe(F.col("w.state_abbr")),
                      F.col("k.event_window") == F.col("w.event_window")], "left")
            .join(b, [F.col("k.event_name") == F.col("b.event_name"),
                      F.col("k.state_abbr").eqNullSafe(F.col("b.state_abbr"))], "left"))
    days = (F.datediff(F.col("k.w_end"), F.col("k.w_start")) + 1).cast("int")

    def rate(c: str, n: Column) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("double") / n

    cols = []
    for m, bm in (("revenue", "b_revenue"), ("profit", "b_profit"), ("units", "b_units")):
        cols.append(((rate(f"w.{m}", days) - rate(f"b.{bm}", F.lit(baseline_days))) * days).alias(f"{m}_impact"))
    return out.select(
        F.col("k.event_name").alias("event_name"), F.col("k.state_abbr").alias("state_abbr"),
        F.col("k.event_window").alias("event_window"), days.alias("window_days"),
        rate("w.revenue", days).alias("revenue_rate"),
        rate("b.b_revenue", F.lit(baseline_days)).alias("baseline_revenue_rate"),
        *cols,
    )


def event_category_response(prod: DataFrame, calendar: DataFrame, calendar_name: str = "current") -> DataFrame:
    """Daily revenue of each business category before, during and after each event, by state.

    Rates divide a period's total revenue by the period's calendar days from
    the calendar; a period without sales gives 0.
    """
    labelled = label_by_date(prod, calendar, calendar_name)
    rows = labelled.filter((F.col("event_name") != NORMAL_PERIOD)
                           & F.col("event_period").isin(PRE_EVENT, DURING_EVENT, POST_EVENT))
    periods = (event_windows(calendar, calendar_name)
               .groupBy("event_name")
               .agg(*[F.sum(F.when(F.col("event_period") == p, F.datediff("period_end", "period_start") + 1))
                      .alias(f"{n}_days")
                      for p, n in ((PRE_EVENT, "pre"), (DURING_EVENT, "during"), (POST_EVENT, "post"))]))
    sums = rows.groupBy("event_name", "state_abbr", "business_category").agg(
        *[F.coalesce(F.sum(F.when(F.col("event_period") == p, F.col("daily_revenue"))), F.lit(0)).alias(n)
          for p, n in ((PRE_EVENT, "pre"), (DURING_EVENT, "during"), (POST_EVENT, "post"))])
    out = sums.join(F.broadcast(periods), "event_name", "left")
    pre = F.col("pre").cast("double") / F.col("pre_days")
    during = F.col("during").cast("double") / F.col("during_days")
    post = F.col("post").cast("double") / F.col("post_days")
    return out.select(
        "event_name", "state_abbr", "business_category",
        pre.alias("pre_daily_revenue"), during.alias("during_daily_revenue"), post.alias("post_daily_revenue"),
        ((during - pre) / F.nullif(pre, F.lit(0.0)) * 100).alias("during_vs_pre_pct"),
    )



def event_local_vs_remote(impact: DataFrame, events_data: DataFrame, calendar: DataFrame,
                          calendar_name: str = "current") -> DataFrame:
    """Pre-event against during-event revenue of stores where the event was recorded locally, and of the rest.

    A postcode is local to an event when the events feed records that event
    (event type equal to the calendar's event name) there on any date inside
    the event's calendar range. Per event, non-null state and locality:
    distinct stores, mean store-day revenue before and during the event, and
    the percentage change (null on a zero pre-event mean). Means are over
    store-day rows, unrounded.
    """
    names = calendar_entries(calendar, calendar_name).filter(F.col("rule_kind") == "event_name").select(
        F.col("label").alias("_event"), F.col("start_date").alias("_start"), F.col("end_date").alias("_end"))
    recorded = events_data.select(F.col("date").alias("_date"), F.col("postcode").alias("_postcode"),
                                  F.col("event_type").alias("_type"))
    local = (recorded.join(F.broadcast(names), (F.col("_type") == F.col("_event"))
                           & covers(F.col("_date"), F.col("_start"), F.col("_end")))
             .select(F.col("_event").alias("event_name"), F.col("_postcode").alias("postcode"))
             .distinct().withColumn("local", F.lit(True)))
    rows = impact.filter((F.col("event_name") != NORMAL_PERIOD) & F.col("state_abbr").isNotNull()
                         & F.col("event_period").isin(PRE_EVENT, DURING_EVENT))
    flagged = rows.join(local, ["event_name", "postcode"], "left").withColumn("local", F.coalesce("local", F.lit(False)))
    pre = F.col("event_period") == PRE_EVENT
    during = F.col("event_period") == DURING_EVENT
    agg = flagged.groupBy("event_name", "state_abbr", "local").agg(
        F.count_distinct("store_id").alias("stores"),
        avg_double(F.when(pre, F.col("daily_revenue"))).alias("pre_avg_revenue"),
        avg_double(F.when(during, F.col("daily_revenue"))).alias("during_avg_revenue"),
    )
    change = ((F.col("during_avg_revenue") - F.col("pre_avg_revenue"))
              / F.nullif(F.col("pre_avg_revenue"), F.lit(0.0)) * 100)
    return agg.withColumn("pct_change", change)

__all__ = [
    "IMPACT_COLUMNS", "event_impact", "event_impact_open_ended", "event_period_summary", "pre_vs_during",
    "store_uplift", "event_uplift_matrix", "period_comparison", "event_vs_normal", "event_vs_normal_approx",
    "event_store_daily_avg", "state_daily_sales", "state_daily_from_totals", "impact_windows", "within_spans", "event_baseline_impact", "event_category_response",
    "event_local_vs_remote",
]
