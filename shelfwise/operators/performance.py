"""Store and product daily performance and the reports built on it.

Join strategy. The fact is aggregated to its reporting grain *before* it
meets a dimension: sales are first summed per store and day (or per product,
state, division and day), which removes the product fan-out and any hot key
(a fulfilment store holding a large share of rows becomes one row per day)
before the join. Partial aggregation happens map-side, so only per-partition
partial sums cross the shuffle.

Dimensions are joined with plain equi-joins and no broadcast hint: they grow
with the data, so adaptive execution measures them at run time and
broadcasts them when small, and falls back to a sort-merge join otherwise.

Duplicate dimension rows: a declared key is not enforced, so two dimension
rows may share an id. SQL semantics credit each such row with all of the
id's sales, and identical rows would double a group's total. Dimensions are
therefore collapsed to distinct rows with a ``copies`` count, and sums are
scaled by it, which reproduces the join-then-aggregate result exactly while
keeping each output key unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import DateLike, as_date, date_lit, date_parts, in_range
from shelfwise.functions.labels import business_category, cyclone_period, impact_status, quarter_period
from shelfwise.functions.measures import MONEY, avg_double, margin_pct, money, row_margin_pct, weighted
from shelfwise.functions.ranking import ranked_prefix

SINCE = "2024-01-01"
STORE_COLUMNS = ("store_id", "store_name", "division", "state_abbr", "postcode")
MEASURES = ("daily_revenue", "daily_profit", "profit_margin_pct", "daily_quantity_sold")


def distinct_with_copies(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Distinct rows of ``columns`` with ``copies``, how many input rows each stands for."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def _since(fact: DataFrame, since: DateLike) -> DataFrame:
    return fact if since is None else fact.filter(F.col("sale_date") >= date_lit(since))


def store_day_totals(fact: DataFrame, since: DateLike = SINCE) -> DataFrame:
    """Sales summed per store_id and sale_date (nulls skipped), with the row count.

    Rows with a null store_id are dropped: they can match no store.
    """
    return (
        _since(fact, since)
        .filter(F.col("store_id").isNotNull())
        .groupBy("store_id", "sale_date")
        .agg(
            F.sum("gross_revenue").alias("revenue"),
            F.sum("gross_profit").alias("profit"),
            F.sum("quantity_sold").alias("quantity"),
            F.count(F.lit(1)).alias("sales_rows"),
        )
    )


def store_performance(fact: DataFrame, store: DataFrame, since: DateLike = SINCE) -> DataFrame:
    """Daily revenue, profit, margin and units per store row and sale date.

    Every store row holding a sale's store_id is credited with the sale;
    sales of unknown or null stores drop out. Columns: store columns,
    ``sale_date``, the four daily measures, ``year, quarter, month,
    week_number``.
    """
    return store_performance_from_totals(store_day_totals(fact, since), store)


def store_performance_from_totals(totals: DataFrame, store: DataFrame) -> DataFrame:
    """:func:`store_performance` from per store_id and day totals (``revenue, profit, quantity``)."""
    stores = distinct_with_copies(store.select(*STORE_COLUMNS), STORE_COLUMNS)
    joined = totals.join(stores, "store_id")
    revenue = money(F.col("revenue") * F.col("copies"))
    profit = money(F.col("profit") * F.col("copies"))
    return joined.select(
        *STORE_COLUMNS,
        "sale_date",
        revenue.alias("daily_revenue"),
        profit.alias("daily_profit"),
        margin_pct(profit, revenue).alias("profit_margin_pct"),
        (F.col("quantity") * F.col("copies")).cast("bigint").alias("daily_quantity_sold"),
        *date_parts(F.col("sale_date")),
    )


def product_performance(fact: DataFrame, product: DataFrame, store: DataFrame, since: DateLike = SINCE) -> DataFrame:
    """Daily measures per product row, state, division and sale date, with a business category.

    Sales need a product row; a sale whose store is unknown stays with a null
    state and division. Sales are first summed per product, state, division
    and day, so the product join sees one row per product and day per region
    instead of one per sale.
    """
    regions = distinct_with_copies(store.select("store_id", "state_abbr", "division"),
                                   ("store_id", "state_abbr", "division"))
    sales = _since(fact, since).filter(F.col("product_id").isNotNull())
    weight = F.coalesce(F.col("copies"), F.lit(1))
    by_region = (
        sales.join(regions, "store_id", "left")
        .groupBy("product_id", "state_abbr", "division", "sale_date")
        .agg(
            F.sum(weighted(F.col("gross_revenue"), weight)).alias("revenue"),
            F.sum(weighted(F.col("gross_profit"), weight)).alias("profit"),
            F.sum(F.col("quantity_sold") * weight).alias("quantity"),
        )
    )
    products = distinct_with_copies(product.select("product_id", "product_name", "category", "brand"),
                                    ("product_id", "product_name", "category", "brand"))
    joined = by_region.join(products, "product_id")
    revenue = money(F.col("revenue") * F.col("copies"))
    profit = money(F.col("profit") * F.col("copies"))
    return joined.select(
        F.lit("Product Performance").alias("analysis_type"),
        "product_id", "product_name", "category", "brand", "state_abbr", "division", "sale_date",
        revenue.alias("daily_revenue"),
        profit.alias("daily_profit"),
        margin_pct(profit, revenue).alias("profit_margin_pct"),
        (F.col("quantity") * F.col("copies")).cast("bigint").alias("daily_quantity_sold"),
        *date_parts(F.col("sale_date"), ("year", "quarter", "month")),
        business_category(F.col("category")).alias("business_category"),
    )


def ytd_by_state(perf: DataFrame, year: int = 2025, as_of: DateLike = None) -> DataFrame:
    """Revenue and profit by state and division for one calendar year, optionally up to ``as_of``.

    The year is applied as a date range so it reaches the Parquet scan.
    """
    end = f"{year}-12-31"
    if as_of is not None and as_date(as_of) < as_date(end):
        end = as_of
    rows = perf.filter(in_range(F.col("sale_date"), f"{year}-01-01", end))
    return rows.groupBy("state_abbr", "division").agg(
        money(F.sum("daily_revenue")).alias("ytd_revenue"),
        money(F.sum("daily_profit")).alias("ytd_profit"),
    )


def monthly_state_revenue(perf: DataFrame, start: DateLike = "2024-01-01", end: DateLike = "2025-09-30") -> DataFrame:
    """Monthly revenue per state, each row carrying the counts and spread of all state-months.

    The spread is one global aggregate over the (small) state-month table,
    attached to every row through a one-row broadcast.
    """
    monthly = (
        perf.filter(in_range(F.col("sale_date"), start, end))
        .groupBy("state_abbr", F.trunc("sale_date", "month").alias("month"))
        .agg(money(F.sum("daily_revenue")).alias("monthly_revenue"))
    )
    stats = monthly.agg(
        F.count_distinct("month").alias("distinct_months"),
        F.count_distinct("state_abbr").alias("distinct_states"),
        F.min("monthly_revenue").alias("min_monthly_revenue"),
        F.max("monthly_revenue").alias("max_monthly_revenue"),
        avg_double(F.col("monthly_revenue")).alias("avg_monthly_revenue"),
    )
    return (
        monthly.crossJoin(F.broadcast(stats))
        .select("state_abbr", "month", "monthly_revenue", "distinct_months", "distinct_states",
                "min_monthly_revenue", "max_monthly_revenue", "avg_monthly_revenue")
        .orderBy(F.col("state_abbr").asc_nulls_last(), F.col("month").desc_nulls_last())
    )


def category_sales_in_window(prod: DataFrame, state: str = "QLD", start: DateLike = "2024-02-01",
                             end: DateLike = "2024-02-15") -> DataFrame:
    """Revenue by business category for one state over an inclusive date window, largest first."""
    rows = prod.filter((F.col("state_abbr") == state) & in_range(F.col("sale_date"), start, end))
    return (rows.groupBy("business_category")
            .agg(money(F.sum("daily_revenue")).alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last()))


def state_variance(perf: DataFrame, year: int = 2025) -> DataFrame:
    """Compare states in one year by revenue, margin and revenue per store.

    ``all_state_revenue_per_store`` pools every state's revenue over every
    state's store count; states below it are flagged as underperforming.
    """
    rows = perf.filter(in_range(F.col("sale_date"), f"{year}-01-01", f"{year}-12-31")
                       & F.col("state_abbr").isNotNull())
    return compare_states(rows.groupBy("state_abbr").agg(
        money(F.sum("daily_revenue")).alias("revenue"),
        money(F.sum("daily_profit")).alias("profit"),
        F.count_distinct("store_id").alias("store_count"),
    ))


def compare_states(states: DataFrame) -> DataFrame:
    """Margin, revenue per store, its gap to all states together and its rank, for one row per state (``revenue, profit, store_count``)."""
    # The windows see a handful of rows, and sales are summed only once.
    every = Window.partitionBy()
    pooled = F.sum("revenue").over(every).cast("double") / F.nullif(F.sum("store_count").over(every), F.lit(0))
    out = (
        states.withColumn("all_state_revenue_per_store", pooled)
        .withColumn("revenue_per_store", F.col("revenue").cast("double") / F.nullif(F.col("store_count"), F.lit(0)))
        .withColumn("gap_pct", (F.col("revenue_per_store") - F.col("all_state_revenue_per_store"))
                    / F.nullif(F.col("all_state_revenue_per_store"), F.lit(0.0)) * 100)
    )
    rank = F.rank().over(Window.orderBy(F.col("revenue_per_store").desc_nulls_last()))
    return out.select(
        "state_abbr", "revenue", "profit",
        margin_pct(F.col("profit"), F.col("revenue")).alias("profit_margin_pct"),
        "store_count", "revenue_per_store", "all_state_revenue_per_store", "gap_pct",
        rank.cast("int").alias("rank_by_revenue_per_store"),
        F.coalesce(F.col("gap_pct") < 0, F.lit(False)).alias("underperforming"),
    )


def ytd_year_over_year(perf: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Year-to-date revenue by state and division against the same span a year earlier.

    ``as_of`` defaults to the latest sale date in ``perf``. The prior span
    ends on the same month and day of the previous year (29 February
    becomes 28 February).
    """
    daily = perf.groupBy("state_abbr", "division", "sale_date").agg(F.sum("daily_revenue").alias("daily_revenue"))
    # One row per state, division and day: the window that finds the latest date grows with the days only.
    latest = F.max("sale_date").over(Window.partitionBy()) if as_of is None else date_lit(as_of)
    rows = daily.withColumn("as_of", latest)
    d, year_start = F.col("sale_date"), F.trunc("as_of", "year")
    in_ytd = (d >= year_start) & (d <= F.col("as_of"))
    in_prior = (d >= F.add_months(year_start, -12)) & (d <= F.add_months("as_of", -12))
    rows = rows.filter(in_ytd | in_prior)
    zero = F.lit(0).cast(MONEY)
    agg = rows.groupBy("state_abbr", "division").agg(
        F.coalesce(money(F.sum(F.when(in_ytd, F.col("daily_revenue")))), zero).alias("ytd_revenue"),
        F.coalesce(money(F.sum(F.when(in_prior, F.col("daily_revenue")))), zero).alias("prior_ytd_revenue"),
    )
    growth = ((F.col("ytd_revenue") - F.col("prior_ytd_revenue")).cast("double")
              / F.nullif(F.col("prior_ytd_revenue").cast("double"), F.lit(0.0)) * 100)
    return agg.select("state_abbr", "division", "ytd_revenue", "prior_ytd_revenue", growth.alias("growth_pct"))


def bucket(d: Column, grain: str) -> tuple[Column, Column]:
    """First and last date of the day, ISO week or month that ``d`` lies in."""
    if grain == "day":
        return d, d
    if grain == "week":
        return F.trunc(d, "week"), F.date_add(F.trunc(d, "week"), 6)
    if grain == "month":
        return F.trunc(d, "month"), F.last_day(d)
    raise ValueError(f"grain must be 'day', 'week' or 'month', not {grain!r}")


def complete_period_series(perf: DataFrame, grain: str = "month", as_of: DateLike = None,
                           by: str = "state_abbr") -> DataFrame:
    """Revenue by day, ISO week or month with a daily rate, without an incomplete last bucket.

    ``by`` names the column that tells the series apart: a state, a store, or
    a category where ``perf`` is the product performance.
    ``as_of`` defaults to the latest sale date in ``perf``; buckets ending
    after it are left out.
    """
    d = F.col("sale_date")
    start, end = bucket(d, grain)
    if as_of is None:
        bound = perf.agg(F.max("sale_date").alias("as_of"))
    else:
        bound = perf.sparkSession.range(1).select(date_lit(as_of).alias("as_of"))
    rows = perf.crossJoin(F.broadcast(bound)).filter(d <= F.col("as_of"))
    buckets = rows.groupBy(by, start.alias("bucket_start"), end.alias("bucket_end"), "as_of").agg(
        money(F.sum("daily_revenue")).alias("total_revenue"))
    days = (F.datediff("bucket_end", "bucket_start") + 1).cast("int")
    return (
        buckets.filter(F.col("bucket_end") <= F.col("as_of"))
        .select(by, "bucket_start", "bucket_end", "total_revenue",
                days.alias("days_in_bucket"),
                (F.col("total_revenue").cast("double") / days).alias("daily_rate"))
    )


def store_revenue_quantiles_approx(perf: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of store daily revenue per state.

    Uses Spark's mergeable quantile sketch: the returned values are actual
    daily revenues whose rank is within ``1/accuracy`` of the requested one,
    and only fixed-size sketches cross the shuffle.
    """
    rows = perf.filter(F.col("daily_revenue").isNotNull())
    q = F.percentile_approx("daily_revenue", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("state_abbr").agg(F.count(F.lit(1)).alias("store_days"), q.alias("_q")).select(
        "state_abbr", "store_days",
        *[money(F.col("_q")[i]).alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )



def sales_breakdown(fact: DataFrame, store: DataFrame, product: DataFrame) -> DataFrame:
    """The wide sales table: every sale with its store and product rows, row margin, period labels and date parts.

    One row per sale and matching store row and product row (both needed);
    no date filter.
    """
    rows = (fact.join(store.select(*STORE_COLUMNS), "store_id")
            .join(product.select("product_id", "product_name", "category", "brand"), "product_id"))
    return rows.select(
        "sale_date", *STORE_COLUMNS, "product_id", "product_name", "category", "brand",
        "gross_revenue", "gross_profit", "quantity_sold",
        row_margin_pct(F.col("gross_profit"), F.col("gross_revenue")).alias("profit_margin"),
        cyclone_period(F.col("sale_date")).alias("cyclone_period"),
        quarter_period(F.col("sale_date")).alias("quarter_period"),
        impact_status(F.col("postcode")).alias("impact_status"),
        business_category(F.col("category")).alias("business_category"),
        *date_parts(F.col("sale_date"), ("year", "quarter", "month", "day_of_week", "week_number")),
    )


def store_weekday_profile(perf: DataFrame) -> DataFrame:
    """Mean store-day revenue per state and weekday against the state's overall mean store-day revenue.

    ``weekday_index`` is the weekday mean over the overall mean (1 = an
    average day); this is the weekday effect the forecast model captures,
    reported on its own. Weekdays run Sunday = 0 to Saturday = 6.
    """
    rows = perf.filter(F.col("daily_revenue").isNotNull()).select(
        "state_abbr", (F.dayofweek("sale_date") - 1).cast("int").alias("day_of_week"), "daily_revenue")
    by_day = rows.groupBy("state_abbr", "day_of_week").agg(
        F.count(F.lit(1)).alias("store_days"), F.sum("daily_revenue").alias("_sum"))
    by_state = Window.partitionBy("state_abbr")
    overall = F.sum("_sum").over(by_state).cast("double") / F.sum("store_days").over(by_state)
    mean = F.col("_sum").cast("double") / F.col("store_days")
    # One row per state and weekday: the window sees at most seven rows.
    return by_day.select(
        "state_abbr", "day_of_week", "store_days",
        mean.alias("avg_daily_revenue"), overall.alias("state_avg_daily_revenue"),
        (mean / F.nullif(overall, F.lit(0.0))).alias("weekday_index"),
    )


def store_growth_trend(perf: DataFrame, days: int = 180, as_of: DateLike = None) -> DataFrame:
    """Per store row: least-squares daily revenue trend over the ``days`` days up to ``as_of``, ranked within state.

    ``as_of`` defaults to the latest sale date. ``slope_per_day`` is the
    fitted change in daily revenue per calendar day; ``growth_pct`` is the
    fitted change over the window relative to the fitted value at its start.
    Stores need at least two days with revenue in the window.
    """
    if as_of is None:
        bound = perf.agg(F.max("sale_date").alias("as_of"))
    else:
        bound = perf.sparkSession.range(1).select(date_lit(as_of).alias("as_of"))
    rows = (perf.crossJoin(F.broadcast(bound))
            .filter((F.col("sale_date") <= F.col("as_of"))
                    & (F.col("sale_date") > F.date_sub(F.col("as_of"), days))
                    & F.col("daily_revenue").isNotNull()))
    x, y = F.datediff(F.col("sale_date"), F.date_sub(F.col("as_of"), days - 1)), F.col("daily_revenue")
    # Exact sums: a recomputed partition gives the very same slope, which the ranking joins on.
    sums = rows.groupBy(*STORE_COLUMNS).agg(
        F.count(F.lit(1)).alias("store_days"),
        F.sum(x).alias("_x"), F.sum(x * x).alias("_xx"), F.sum(y).alias("_y"), F.sum(x * y).alias("_xy"),
    ).filter(F.col("store_days") >= 2)
    n, sx, sxx, sy, sxy = (F.col(c).cast("double") for c in ("store_days", "_x", "_xx", "_y", "_xy"))
    fit = sums.withColumn("slope_per_day", (n * sxy - sx * sy) / F.nullif(n * sxx - sx * sx, F.lit(0.0)))
    fit = fit.withColumn("_start", (sy - F.col("slope_per_day") * sx) / n)
    growth = F.col("slope_per_day") * (days - 1) / F.nullif(F.abs(F.col("_start")), F.lit(0.0)) * 100
    # A power of two keeps order and ties, and spreads slopes below one dollar over many buckets.
    ranked = ranked_prefix(fit.withColumn("_order", F.col("slope_per_day") * 2.0**20), ["state_abbr"], "_order", ["store_id"])
    return ranked.select(
        *STORE_COLUMNS, "store_days", "slope_per_day", growth.alias("growth_pct"),
        F.col("peer_rank").cast("int").alias("rank_in_state"),
    )


__all__ = [
    "SINCE", "STORE_COLUMNS", "distinct_with_copies", "store_day_totals", "store_performance",
    "store_performance_from_totals",
    "product_performance", "ytd_by_state", "monthly_state_revenue", "category_sales_in_window",
    "state_variance", "ytd_year_over_year", "complete_period_series", "store_revenue_quantiles_approx", "sales_breakdown",
    "store_weekday_profile", "store_growth_trend",
]
