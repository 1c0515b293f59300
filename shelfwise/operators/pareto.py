"""Pareto (80/20) analysis of stores and products.

Sales are summed per store (or product) and year before the dimension join,
then ranked by profit within each state (or business category) and year.
Running totals use :func:`shelfwise.functions.ranking.ranked_prefix`, which
never sorts a whole state or category in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import DateLike, year
from shelfwise.functions.labels import BOTTOM_TIER, TOP_TIER, business_category, performance_tier
from shelfwise.functions.measures import PCT, cents, margin_pct, money, round_rational, weighted, whole
from shelfwise.functions.ranking import ranked_prefix
from shelfwise.operators.performance import SINCE, _since, distinct_with_copies

PARETO_KEY = ["state_abbr", "store_id", "store_name", "division", "year"]


def store_year_totals(fact: DataFrame, store: DataFrame, since: DateLike = SINCE) -> DataFrame:
    """Revenue and profit per store row (state, id, name, division) and year."""
    totals = (
        _since(fact, since).filter(F.col("store_id").isNotNull())
        .groupBy("store_id", year(F.col("sale_date")).alias("year"))
        .agg(F.sum("gross_revenue").alias("revenue"), F.sum("gross_profit").alias("profit"))
    )
    stores = distinct_with_copies(store.select("state_abbr", "store_id", "store_name", "division"),
                                  ("state_abbr", "store_id", "store_name", "division"))
    return totals.join(stores, "store_id").select(
        "state_abbr", "store_id", "store_name", "division", "year",
        money(F.col("revenue") * F.col("copies")).alias("total_revenue"),
        money(F.col("profit") * F.col("copies")).alias("total_profit"),
    )


def _cumulative_share(running: str, total: str) -> F.Column:
    return round_rational(cents(F.col(running)) * 100, cents(F.col(total)), 2, PCT)


def pareto_analysis(fact: DataFrame, store: DataFrame, since: DateLike = SINCE, threshold: int = 80) -> DataFrame:
    """Stores ranked by profit within state and year, with running profit share and tier.

    Ties in profit share one running total (SQL RANGE frame); the tier tests
    the rounded cumulative percentage, the current store included.
    """
    ranked = ranked_prefix(store_year_totals(fact, store, since), ["state_abbr", "year"], "total_profit",
                           ["store_id", "store_name", "division"])
    running = money(F.col("peer_running"))
    total = money(F.col("group_total"))
    cumulative = _cumulative_share("peer_running", "group_total")
    return ranked.select(
        F.lit("Pareto Analysis").alias("analysis_type"),
        *PARETO_KEY,
        "total_revenue", "total_profit",
        margin_pct(F.col("total_profit"), F.col("total_revenue")).alias("profit_margin_pct"),
        running.alias("running_total_profit"),
        total.alias("state_total_profit"),
        cumulative.alias("cumulative_percentage"),
        performance_tier(cumulative, threshold).alias("performance_tier"),
    )


def pareto_top_stores(pareto: DataFrame, state: str = "QLD", year: int = 2024, threshold: int = 80) -> DataFrame:
    """Stores that together earn the first 80% of a state's profit in a year, largest first.

    Filters apply after the ranking, which was computed over all stores.
    """
    return (
        pareto.filter((F.col("state_abbr") == state) & (F.col("year") == year)
                      & (F.col("cumulative_percentage") <= threshold))
        .select("store_id", "store_name", "division", "total_profit", "cumulative_percentage")
        .orderBy(F.col("total_profit").desc_nulls_last())
    )


def _positions(pareto: DataFrame) -> DataFrame:
    """Pareto rows (or store-year totals, the same rows) with distinct positions (null profit as 0, ties by store columns)."""
    rows = pareto.select(*PARETO_KEY, F.coalesce(F.col("total_profit"), F.lit(0).cast("decimal(20,2)")).alias("x"))
    return ranked_prefix(rows, ["state_abbr", "year"], "x", ["store_id", "store_name", "division"])


def pareto_curve_points(pareto: DataFrame) -> DataFrame:
    """Each store's cumulative share of stores against cumulative share of profit.

    Unlike the tiering, tied stores get distinct points: the running profit
    counts positions 1..i.
    """
    ranked = _positions(pareto)
    running = F.col("row_running")
    share = running.cast("double") / F.nullif(F.col("group_total").cast("double"), F.lit(0.0))
    return ranked.select(
        "state_abbr", "year", "store_id", "store_name", "division",
        F.col("position").cast("int").alias("store_rank"),
        (F.col("position") / F.col("group_rows")).cast("double").alias("store_share"),
        share.alias("profit_share"),
    )


def pareto_steepness(pareto: DataFrame, steep_at: float = 0.4) -> DataFrame:
    """Per state and year: top-fifth profit share, Gini coefficient and a steep or flat label.

    ``gini = (n + 1 - 2 * sum(i * x) / sum(x)) / n`` with ``i`` the descending
    position; null (and no label) when any profit is negative or the total is 0.
    """
    ranked = _positions(pareto)
    top = F.ceil(F.col("group_rows") / 5)
    per = ranked.groupBy("state_abbr", "year").agg(
        F.first("group_rows").alias("n"),
        F.sum("x").alias("total"),
        F.sum(F.when(F.col("position") <= top, F.col("x"))).alias("top_total"),
        F.sum(F.col("position").cast("decimal(20,0)") * F.col("x")).alias("weighted"),
        F.min("x").alias("min_x"),
    )
    total = F.col("total").cast("double")
    valid = (F.col("min_x") >= 0) & (F.col("total") != 0)
    gini = F.when(valid, (F.col("n") + 1 - 2 * F.col("weighted").cast("double") / total) / F.col("n"))
    return per.select(
        "state_abbr", "year",
        F.col("n").cast("bigint").alias("store_count"),
        (F.coalesce(F.col("top_total"), F.lit(0)).cast("double") / F.nullif(total, F.lit(0.0))).alias("top20_profit_share"),
        gini.alias("gini"),
        F.when(gini.isNull(), None).when(F.round(gini, 4) >= steep_at, "steep").otherwise("flat").alias("pareto_shape"),
    )


def _consecutive_years(pareto: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """One row per key and pair of consecutive years (``year_before``, ``year_before + 1``) in which the
    key has a row in either year, with each value column ``_before`` and ``_after`` and row counts
    ``_n_before`` and ``_n_after``.

    Every input row stands as the earlier year of its own year's pair and as
    the later year of the previous year's pair, and one aggregation by key and
    pair gathers both: the ranking is read once and never joined to itself.
    Null key parts match each other, as grouping keys do.
    """
    later = F.col("_later") == 1
    rows = pareto.select(*key, "year", *values, F.explode(F.array(F.lit(0), F.lit(1))).alias("_later"))
    aggs = [F.count(F.when(~later, 1)).alias("_n_before"), F.count(F.when(later, 1)).alias("_n_after")]
    for v in values:
        aggs += [F.max(F.when(~later, F.col(v))).alias(f"{v}_before"), F.max(F.when(later, F.col(v))).alias(f"{v}_after")]
    return rows.groupBy(*key, (F.col("year") - F.col("_later")).alias("year_before")).agg(*aggs)


def pareto_tier_changes(pareto: DataFrame) -> DataFrame:
    """Stores whose tier changed (or not) from one year to the next within their state."""
    key = ["state_abbr", "store_id", "store_name", "division"]
    pairs = _consecutive_years(pareto, key, ["performance_tier", "cumulative_percentage"])
    tier_before, tier_after = F.col("performance_tier_before"), F.col("performance_tier_after")
    change = (F.when((tier_before == BOTTOM_TIER) & (tier_after == TOP_TIER), "promoted")
              .when((tier_before == TOP_TIER) & (tier_after == BOTTOM_TIER), "demoted")
              .otherwise("unchanged"))
    return pairs.filter((F.col("_n_before") > 0) & (F.col("_n_after") > 0)).select(
        *key, "year_before", (F.col("year_before") + 1).alias("year_after"),
        tier_before.alias("tier_before"), tier_after.alias("tier_after"),
        "cumulative_percentage_before", "cumulative_percentage_after", change.alias("change"),
    )


def pareto_stability(pareto: DataFrame) -> DataFrame:
    """Per state and pair of consecutive years: how many of the earlier year's top-tier stores stay
    top-tier, and the share of state profit they hold before and after.

    A store is the same store when state, id, name and division all match. A
    top-tier store with no sales in the later year counts as not retained.
    Every state with rows in both years has a row, with zero counts when it
    had no top-tier store. Percentages are of the state's total profit in
    that year, rounded half away from zero; null when the total is zero.
    Store pairs are summed per state with map-side partial aggregation, so a
    state holding most stores is no hotter than any other.
    """
    key = ["state_abbr", "store_id", "store_name", "division"]
    pairs = _consecutive_years(pareto, key, ["performance_tier", "total_profit", "state_total_profit"])
    top_before = F.col("performance_tier_before") == TOP_TIER
    kept = top_before & (F.col("performance_tier_after") == TOP_TIER)
    rows = pairs.groupBy("state_abbr", "year_before").agg(
        F.sum("_n_before").alias("_n_before"), F.sum("_n_after").alias("_n_after"),
        F.count(F.when(top_before, 1)).alias("top_stores_before"),
        F.count(F.when(kept, 1)).alias("retained_stores"),
        F.sum(F.when(top_before, F.col("total_profit_before"))).alias("top_profit_before"),
        F.sum(F.when(kept, F.col("total_profit_after"))).alias("retained_profit_after"),
        F.max("state_total_profit_before").alias("total_before"),
        F.max("state_total_profit_after").alias("total_after"))
    retained_profit = money(F.coalesce(F.col("retained_profit_after"), F.lit(0)))
    return rows.filter((F.col("_n_before") > 0) & (F.col("_n_after") > 0)).select(
        "state_abbr", "year_before", (F.col("year_before") + 1).alias("year_after"),
        "top_stores_before", "retained_stores",
        round_rational(whole(F.col("retained_stores")) * 100, whole(F.col("top_stores_before")), 2, PCT)
        .alias("retention_pct"),
        margin_pct(F.coalesce(F.col("top_profit_before"), F.lit(0)), F.col("total_before"))
        .alias("top_profit_share_before_pct"),
        retained_profit.alias("retained_profit_after"),
        margin_pct(retained_profit, F.col("total_after")).alias("retained_profit_share_after_pct"),
    )


def product_pareto_analysis(fact: DataFrame, product: DataFrame, store: DataFrame, since: DateLike = SINCE,
                            threshold: int = 80) -> DataFrame:
    """Products ranked by profit within business category and year, with running share and tier.

    Sales need a product row; the store match is optional, and a sale counts
    once for each store row holding its store id (once when there is none).
    """
    store_rows = store.groupBy("store_id").agg(F.count(F.lit(1)).alias("store_rows"))
    weight = F.coalesce(F.col("store_rows"), F.lit(1))
    totals = (
        _since(fact, since).filter(F.col("product_id").isNotNull())
        .join(store_rows, "store_id", "left")
        .groupBy("product_id", year(F.col("sale_date")).alias("year"))
        .agg(F.sum(weighted(F.col("gross_revenue"), weight)).alias("revenue"),
             F.sum(weighted(F.col("gross_profit"), weight)).alias("profit"))
    )
    products = distinct_with_copies(product.select("product_id", "product_name", "category"),
                                    ("product_id", "product_name", "category"))
    rows = (
        totals.join(products, "product_id")
        .withColumn("business_category", business_category(F.col("category")))
        .groupBy("business_category", "product_id", "product_name", "year")
        .agg(money(F.sum(F.col("revenue") * F.col("copies"))).alias("total_revenue"),
             money(F.sum(F.col("profit") * F.col("copies"))).alias("total_profit"))
    )
    ranked = ranked_prefix(rows, ["business_category", "year"], "total_profit", ["product_id", "product_name"])
    cumulative = _cumulative_share("peer_running", "group_total")
    return ranked.select(
        "business_category", "product_id", "product_name", "year", "total_revenue", "total_profit",
        money(F.col("peer_running")).alias("running_total_profit"),
        money(F.col("group_total")).alias("category_total_profit"),
        cumulative.alias("cumulative_percentage"),
        performance_tier(cumulative, threshold).alias("performance_tier"),
    )
