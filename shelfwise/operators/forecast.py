"""Daily revenue forecasting: one trend-plus-weekday model per series.

Model: with ``t`` the days since a series' first date, fit the least-squares
line ``intercept + slope * t`` to the target, then add, for the weekday of the
predicted date, the mean residual of the series' dates on that weekday (0 when
the weekday was never seen). A series with fewer than ``min_dates`` dates, or
with a repeated timestamp, cannot be fitted and is skipped.

The fit is two grouped aggregations keyed by series: regression moments
(``regr_slope`` and averages, computed with partial aggregation), then the
weekday means of the residuals. No series is ever collected into one task;
only the seven weekday means per series are gathered into an array.
Predictions are a bounded ``explode(sequence(1, periods))`` per series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.labels import business_category
from shelfwise.functions.measures import money
from shelfwise.operators.events import state_daily_sales

MIN_DATES = 14
MODEL_COLUMNS = ("first_date", "last_date", "n_dates", "intercept", "slope", "dow_offsets")


class ForecastError(ValueError):
    """Raised for invalid forecast parameters or, on request, unfittable series."""


def daily_revenue_series(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Training frame: total daily revenue per (non-null) state as a timestamped series.

    Columns ``series, ts (timestamp_ntz), total_revenue``; every store row
    holding a sale's store id is credited, all dates included.
    """
    return series_from_state_daily(state_daily_sales(fact, store))


def series_by(perf: DataFrame, by: str) -> DataFrame:
    """Forecast training frame with one series per value of ``by`` in store or product performance, such as ``store_id`` or ``business_category``."""
    daily = perf.filter(F.col(by).isNotNull()).groupBy(F.col(by).cast("string").alias("series"), "sale_date")
    return daily.agg(money(F.sum("daily_revenue")).alias("total_revenue")).select(
        "series", F.col("sale_date").cast("timestamp_ntz").alias("ts"), "total_revenue")


def series_from_state_daily(daily: DataFrame) -> DataFrame:
    """Forecast training frame from per-state daily sums (``state_abbr, sale_date, revenue``)."""
    return daily.filter(F.col("state_abbr").isNotNull()).select(
        F.col("state_abbr").alias("series"),
        F.col("sale_date").cast("timestamp_ntz").alias("ts"),
        money(F.col("revenue")).alias("total_revenue"),
    )


def fit_trend_weekday(df: DataFrame, keys: list[str], date_col: str, target: str,
                      min_dates: int = MIN_DATES) -> DataFrame:
    """Fit the trend-plus-weekday model per ``keys`` over ``date_col`` (a date) and ``target``.

    Rows with a null target are dropped first. Returns ``keys`` plus
    ``first_date, last_date, n_dates, intercept, slope, dow_offsets``
    (seven doubles, Sunday first).
    """
    rows = df.filter(F.col(target).isNotNull()).select(
        *keys, F.col(date_col).cast("date").alias("_d"), F.col(target).cast("double").alias("_y"))
    per_date = rows.groupBy(*keys, "_d").agg(F.count(F.lit(1)).alias("_c"), F.sum("_y").alias("_y"))
    x = F.unix_date(F.col("_d")).cast("double")
    moments = per_date.groupBy(*keys).agg(
        F.min("_d").alias("first_date"),
        F.max("_d").alias("last_date"),
        F.count(F.lit(1)).alias("n_dates"),
        F.max("_c").alias("_max_c"),
        F.avg(x).alias("_mx"),
        F.avg("_y").alias("_my"),
        F.regr_slope(F.col("_y"), x).alias("slope"),
    ).filter((F.col("n_dates") >= min_dates) & (F.col("_max_c") == 1))
    line = moments.select(
        *keys, "first_date", "last_date", "n_dates", "slope",
        (F.col("_my") - F.col("slope") * (F.col("_mx") - F.unix_date("first_date"))).alias("intercept"),
    )
    t = F.datediff(F.col("_d"), F.col("first_date"))
    residuals = per_date.join(line, keys).select(
        *keys, (F.dayofweek("_d") - 1).alias("_dow"),
        (F.col("_y") - (F.col("intercept") + F.col("slope") * t)).alias("_res"))
    offsets = residuals.groupBy(*keys).agg(F.array(*[
        F.coalesce(F.avg(F.when(F.col("_dow") == i, F.col("_res"))), F.lit(0.0)) for i in range(7)
    ]).alias("dow_offsets"))
    return line.join(offsets, keys).select(
        *keys, "first_date", "last_date", F.col("n_dates").cast("bigint").alias("n_dates"),
        "intercept", "slope", "dow_offsets")


def forecast_fit(series_df: DataFrame, series: str = "series", ts: str = "ts", target: str = "total_revenue",
                 min_dates: int = MIN_DATES, on_error: str = "skip") -> DataFrame:
    """One model row per fittable series: ``series, first_date, last_date, n_dates, intercept, slope, dow_offsets``.

    ``on_error='raise'`` raises :class:`ForecastError` when any series is
    skipped (this runs a job to count them).
    """
    model = fit_trend_weekday(series_df, [series], ts, target, min_dates)
    if series != "series":
        model = model.withColumnRenamed(series, "series")
    if on_error == "raise":
        total = series_df.select(series).distinct().count()
        fitted = model.count()
        if fitted != total:
            raise ForecastError(f"{total - fitted} of {total} series could not be fitted")
    elif on_error != "skip":
        raise ForecastError("on_error must be 'skip' or 'raise'")
    return model


def expected_on(day: Column) -> Column:
    """What a row's fitted model expects on a date."""
    t = F.datediff(day, F.col("first_date"))
    return F.col("intercept") + F.col("slope") * t + F.element_at(F.col("dow_offsets"), F.dayofweek(day))


def predict_trend_weekday(model: DataFrame, keys: list[str], periods: int = 30) -> DataFrame:
    """``keys, ts, forecast`` for days 1..``periods`` after each model's last date."""
    if periods < 1:
        raise ForecastError("periods must be at least 1")
    days = model.select(*keys, *MODEL_COLUMNS, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_k"))
    d = F.date_add(F.col("last_date"), F.col("_k"))
    return days.select(*keys, d.cast("timestamp_ntz").alias("ts"), expected_on(d).alias("forecast"))


def forecast_predict(model: DataFrame, periods: int = 30) -> DataFrame:
    """``series, ts, forecast`` for the next ``periods`` days after each series' own last date."""
    return predict_trend_weekday(model, ["series"], periods)


def forecast_json(predictions: DataFrame, per_series: bool = True) -> DataFrame:
    """Render forecasts as JSON arrays of ``{series, TS, FORECAST}`` ordered by time.

    ``FORECAST`` is rounded half away from zero to a whole number and ``TS``
    is an ISO date-time without zone. With ``per_series`` (the default) one
    document per series, each gathering only its own ``periods`` points;
    otherwise a single row with a null series and one array of every series,
    meant for a small number of series.
    """
    point = F.struct(
        F.col("series").alias("series"),
        F.date_format(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss").alias("TS"),
        F.round(F.col("forecast"), 0).cast("bigint").alias("FORECAST"),
    )
    rows = predictions.select("series", point.alias("p"))
    if per_series:
        return rows.groupBy("series").agg(F.to_json(F.array_sort(F.collect_list("p"))).alias("forecast_json"))
    return rows.agg(F.to_json(F.array_sort(F.collect_list("p"))).alias("forecast_json")).select(
        F.lit(None).cast("string").alias("series"), "forecast_json")


def forecast_backtest(series_df: DataFrame, folds: int = 8, horizon: int = 7, min_dates: int = MIN_DATES) -> DataFrame:
    """Rolling-origin backtest per series: refit at successive cutoffs and score the next ``horizon`` days.

    Fold ``f`` cuts at ``last_date - horizon * (folds + 1 - f)`` days. All
    folds are fitted in one pass by keying the model on (series, fold).
    """
    rows = series_df.filter(F.col("total_revenue").isNotNull()).select(
        "series", F.col("ts").cast("date").alias("d"), F.col("total_revenue").cast("double").alias("y"))
    last = rows.groupBy("series").agg(F.max("d").alias("_last"))
    fold_cut = last.select(
        "series", F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("fold"), "_last"
    ).withColumn("cutoff", F.date_sub(F.col("_last"), (F.lit(folds + 1) - F.col("fold")) * horizon)).drop("_last")
    train = rows.join(fold_cut, "series").filter(F.col("d") <= F.col("cutoff"))
    model = fit_trend_weekday(train, ["series", "fold", "cutoff"], "d", "y", min_dates)
    # Predictions start the day after the cutoff, even when the cutoff day itself had no total.
    model = model.withColumn("last_date", F.col("cutoff"))
    pred = predict_trend_weekday(model, ["series", "fold", "cutoff"], horizon).withColumn("d", F.col("ts").cast("date"))
    scored = pred.join(rows, ["series", "d"])
    err = F.col("forecast") - F.col("y")
    ape = F.when(F.col("y") != 0, F.abs(err) / F.abs(F.col("y")) * 100)
    return scored.groupBy("series", "fold", "cutoff").agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.avg(ape).alias("mape"),
    ).select("series", F.col("fold").cast("int").alias("fold"), "cutoff", "n_compared", "mae", "bias", "mape")


def store_category_series(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Daily revenue per (non-null) store and business category; dates with a null sum dropped."""
    products = product.groupBy("product_id", business_category(F.col("category")).alias("business_category")).agg(
        F.count(F.lit(1)).alias("copies"))
    daily = (fact.filter(F.col("store_id").isNotNull())
             .groupBy("store_id", "product_id", "sale_date").agg(F.sum("gross_revenue").alias("revenue"))
             .join(products, "product_id")
             .groupBy("store_id", "business_category", "sale_date")
             .agg(F.sum(F.col("revenue") * F.col("copies")).alias("revenue")))
    return daily.filter(F.col("revenue").isNotNull())


def store_category_forecast(fact: DataFrame, product: DataFrame, periods: int = 30,
                            min_dates: int = MIN_DATES) -> DataFrame:
    """Forecast every store and business category for ``periods`` days: the many-series form.

    Series are keyed ``"<store_id>|<business_category>"``.
    """
    keys = ["store_id", "business_category"]
    model = fit_trend_weekday(store_category_series(fact, product), keys, "sale_date", "revenue", min_dates)
    pred = predict_trend_weekday(model, keys, periods)
    return pred.select(
        F.concat_ws("|", F.col("store_id").cast("string"), F.col("business_category")).alias("series"),
        "store_id", "business_category", "ts", "forecast")
