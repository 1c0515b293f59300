"""Weather and local-event context: curated views, context joins and weather-sales analyses.

Context tables are keyed by date and postcode and grow with the number of
postcodes, so joins to them carry no broadcast hint; adaptive execution
broadcasts them when they are small. Where only one value per date and
postcode is needed (the most severe weather category), the context is
aggregated to that grain before the join so the left side never fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import event_name_categories
from shelfwise.functions.dates import DateLike, date_lit, date_parts
from shelfwise.functions.labels import (
    EVENT_CATEGORIES, EVENT_CATEGORY_DEFAULT, WEATHER_SEVERITY_ORDER, lookup, weather_category,
    weather_severity_rank,
)
from shelfwise.functions.measures import avg_double, money
from shelfwise.operators.performance import SINCE

NORMAL_DAY = "Normal Day"
WEATHER_CONTEXT = ("weather_condition", "temperature_celsius", "wind_speed_kmh", "precipitation_mm",
                   "severity_level", "weather_category")
EVENT_CONTEXT = ("event_type", "event_description", "impact_radius_km", "severity_score", "event_category")


def _one_place(c: Column) -> Column:
    return F.round(c, 1).cast("decimal(6,1)")


def weather_curated(weather: DataFrame, since: DateLike = SINCE) -> DataFrame:
    """Weather readings from ``since`` rounded to one place, with date parts and a weather category.

    Repeated readings are kept; condition text matches exactly.
    """
    rows = weather if since is None else weather.filter(F.col("date") >= date_lit(since))
    return rows.select(
        F.lit("Weather Data").alias("analysis_type"),
        F.col("date").alias("weather_date"),
        "postcode", "weather_condition",
        _one_place(F.col("temperature")).alias("temperature_celsius"),
        _one_place(F.col("wind_speed")).alias("wind_speed_kmh"),
        _one_place(F.col("precipitation")).alias("precipitation_mm"),
        "severity_level",
        *date_parts(F.col("date"), ("year", "month", "week_number")),
        weather_category(F.col("weather_condition")).alias("weather_category"),
    )


def typed_events(events: DataFrame, since: DateLike = SINCE) -> DataFrame:
    """Local events from ``since`` without normal days or untyped rows."""
    rows = events if since is None else events.filter(F.col("date") >= date_lit(since))
    return rows.filter(F.col("event_type").isNotNull() & (F.col("event_type") != NORMAL_DAY))


def events_curated(events: DataFrame, calendar: DataFrame, since: DateLike = SINCE) -> DataFrame:
    """Local events from ``since`` without normal days or untyped rows, with date parts and a category.

    An event named in the current calendar takes that entry's category;
    other types use the fixed mapping, defaulting to ``Other Event``.
    """
    rows = typed_events(events, since)
    categories = F.broadcast(event_name_categories(calendar))
    joined = rows.join(categories, rows["event_type"] == categories["label"], "left")
    category = F.coalesce(F.col("calendar_category"),
                          lookup(F.col("event_type"), EVENT_CATEGORIES, EVENT_CATEGORY_DEFAULT))
    return joined.select(
        F.lit("Events Data").alias("analysis_type"),
        F.col("date").alias("event_date"),
        "postcode", "event_type", "event_description",
        _one_place(F.col("impact_radius_km")).alias("impact_radius_km"),
        "severity_score",
        *date_parts(F.col("date"), ("year", "month", "week_number")),
        category.alias("event_category"),
    )


def weather_by_condition(weather_cur: DataFrame, condition: str = "Cyclone") -> DataFrame:
    """Curated weather rows of one exact condition, by date."""
    return (weather_cur.filter(F.col("weather_condition") == condition)
            .select("weather_date", "postcode", "weather_condition", "temperature_celsius", "wind_speed_kmh")
            .orderBy("weather_date"))


MAJOR_EVENT_CATEGORIES = ("Natural Disaster", "Major Sporting Event")


def major_events(events_cur: DataFrame, categories: tuple[str, ...] = MAJOR_EVENT_CATEGORIES) -> DataFrame:
    """Natural disasters and major sporting events recorded locally, by date."""
    return (events_cur.filter(F.col("event_category").isin(*categories))
            .select("event_date", "postcode", "event_type", "event_category", "event_description")
            .orderBy("event_date"))


def attach_context(rows: DataFrame, context: DataFrame, date_col: str, columns: tuple[str, ...],
                   keep: list[str]) -> DataFrame:
    """Left-join the day's local context (same date and postcode) onto ``rows``.

    A row without context appears once with null context columns; a row
    with several context rows appears once per match.
    """
    ctx = context.select(F.col(date_col).alias("_ctx_date"), F.col("postcode").alias("_ctx_postcode"), *columns)
    cond = [rows["sale_date"] == ctx["_ctx_date"], rows["postcode"] == ctx["_ctx_postcode"]]
    return rows.join(ctx, cond, "left").select(*keep, *columns)


def impact_with_events(impact: DataFrame, events_cur: DataFrame) -> DataFrame:
    keep = [c for c in impact.columns if c not in ("analysis_type", "year", "month", "week_number")]
    return attach_context(impact, events_cur, "event_date", EVENT_CONTEXT, keep)


def impact_with_weather(impact: DataFrame, weather_cur: DataFrame) -> DataFrame:
    keep = [c for c in impact.columns if c not in ("analysis_type", "year", "month", "week_number")]
    return attach_context(impact, weather_cur, "weather_date", WEATHER_CONTEXT, keep)


def store_with_events(perf: DataFrame, events_cur: DataFrame) -> DataFrame:
    return attach_context(perf, events_cur, "event_date", EVENT_CONTEXT, perf.columns)


def store_with_weather(perf: DataFrame, weather_cur: DataFrame) -> DataFrame:
    return attach_context(perf, weather_cur, "weather_date", WEATHER_CONTEXT, perf.columns)


def _pearson(x: Column, y: Column, both: Column) -> Column:
    """Pearson correlation over complete pairs; null with fewer than two pairs or a constant side."""
    xs, ys = F.when(both, x), F.when(both, y)
    sx, sy = F.stddev_pop(xs), F.stddev_pop(ys)
    return F.when((F.count(xs) >= 2) & (sx > 0) & (sy > 0), F.covar_pop(xs, ys) / (sx * sy))


def weather_correlations(revenue: Column) -> list[Column]:
    """Aggregates: number of pairs and correlation of ``revenue`` with each reading. Partial sums merge across tasks."""
    revenue = revenue.cast("double")
    cols = []
    for name, c in (("temperature", "temperature"), ("wind", "wind_speed"), ("rain", "precipitation")):
        x = F.col(c).cast("double")
        both = revenue.isNotNull() & x.isNotNull()
        cols.append(F.count(F.when(both, 1)).alias(f"n_{name}_pairs"))
        cols.append(_pearson(revenue, x, both).alias(f"corr_{name}"))
    return cols


def weather_sales_correlation(perf: DataFrame, weather: DataFrame, by: str = "state_abbr") -> DataFrame:
    """Per state, or another column of ``perf`` such as the store, the Pearson correlation of store daily revenue with temperature, wind and rain.

    Every reading of a store's postcode and day pairs with its revenue
    (repeated readings all pair); readings are used unrounded.
    """
    w = weather.select(F.col("date").alias("_w_date"), F.col("postcode").alias("_w_postcode"),
                       "temperature", "wind_speed", "precipitation")
    pairs = perf.join(w, (perf["sale_date"] == w["_w_date"]) & (perf["postcode"] == w["_w_postcode"]))
    return pairs.groupBy(perf[by]).agg(*weather_correlations(F.col("daily_revenue")))


def weather_category_sales(perf: DataFrame, weather: DataFrame) -> DataFrame:
    """Store-day revenue by state and the day's most severe local weather category.

    Weather is first reduced to one category per date and postcode, so each
    store-day counts once; days without a reading are ``No Reading``.
    """
    severity = (weather.groupBy(F.col("date").alias("_w_date"), F.col("postcode").alias("_w_postcode"))
                .agg(F.min(weather_severity_rank(weather_category(F.col("weather_condition")))).alias("_rank")))
    joined = perf.join(severity, (perf["sale_date"] == severity["_w_date"])
                       & (perf["postcode"] == severity["_w_postcode"]), "left")
    by_rank = {str(i): c for i, c in enumerate(WEATHER_SEVERITY_ORDER)}
    category = lookup(F.col("_rank").cast("string"), by_rank, "No Reading")
    return joined.groupBy("state_abbr", category.alias("weather_category")).agg(
        F.count(F.lit(1)).alias("store_days"),
        money(F.sum("daily_revenue")).alias("total_revenue"),
        avg_double(F.col("daily_revenue")).alias("avg_daily_revenue"),
    )


def weather_event_context(impact: DataFrame, events: DataFrame, weather: DataFrame) -> DataFrame:
    """Event-period performance limited to store-days where the named event was recorded locally.

    Keeps labelled store-days whose postcode and date have an event row of
    the same name, then adds the peak wind and mean rain of the readings of
    those postcodes and days (each reading once per group).
    """
    ev = events.select(F.col("date").alias("_e_date"), F.col("postcode").alias("_e_postcode"),
                       F.col("event_type").alias("_e_type"))
    kept = impact.join(ev, (impact["sale_date"] == ev["_e_date"]) & (impact["postcode"] == ev["_e_postcode"])
                       & (impact["event_name"] == ev["_e_type"]), "left_semi")
    group = ["event_name", "event_period", "state_abbr"]
    stats = kept.groupBy(*group).agg(
        F.count(F.lit(1)).alias("store_days"),
        avg_double(F.col("daily_revenue")).alias("avg_revenue"),
    )
    cells = kept.select(*group, "postcode", "sale_date").distinct()
    w = weather.select(F.col("date").alias("_w_date"), F.col("postcode").alias("_w_postcode"),
                       "wind_speed", "precipitation")
    readings = (cells.join(w, (cells["sale_date"] == w["_w_date"]) & (cells["postcode"] == w["_w_postcode"]))
                .groupBy(*group).agg(F.max("wind_speed").alias("peak_wind_kmh"),
                                     avg_double(F.col("precipitation")).alias("avg_rain_mm")))
    s, r = stats.alias("s"), readings.alias("r")
    return s.join(r, [F.col(f"s.{k}").eqNullSafe(F.col(f"r.{k}")) for k in group], "left").select(
        *[F.col(f"s.{k}").alias(k) for k in group], "store_days", "avg_revenue", "peak_wind_kmh", "avg_rain_mm")
