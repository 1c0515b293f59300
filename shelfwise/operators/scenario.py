"""Scenario and sampling operators: densified calendars, repeatable hash samples and cohorts,
trend factors, what-if multipliers and measures derived from category margins.

Configuration tables (trends, rules, margins) are a handful of rows that do
not grow with the data, so they are broadcast. What-if rules are gathered
into one sorted array and matched per row with higher-order functions, so
first-match semantics need neither a per-row shuffle nor a driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import DateLike, date_lit, year
from shelfwise.functions.hashing import frame_key_text, key_hash
from shelfwise.functions.measures import money
from shelfwise.operators.performance import SINCE, STORE_COLUMNS

FACT_KEY = ["sale_date", "store_id", "product_id"]


def calendar_densify(fact: DataFrame, start: DateLike = "2024-01-01", end: DateLike = "2025-10-11") -> DataFrame:
    """One row per date in ``[start, end]`` and every (store_id, product_id) pair seen in the fact.

    Measures are the day's sums, or 0 with ``filled`` true when the pair had
    no row that day. Null ids are values. Sales are dealt out by pair once;
    each pair's gaps are then filled in place, so made-up days are never shuffled.
    """
    first, last, pair = date_lit(start), date_lit(end), ["store_id", "product_id"]
    measures = ["gross_revenue", "gross_profit", "quantity_sold"]
    inside = (F.col("sale_date") >= first) & (F.col("sale_date") <= last)
    # Sales outside the range only show that the pair exists: they become one row on the day before it.
    rows = fact.select(*pair, F.when(inside, F.col("sale_date")).otherwise(F.date_sub(first, 1)).alias("sold_on"),
                       *(F.when(inside, F.col(m)).alias(m) for m in measures)).repartition(*pair)
    days = rows.groupBy(*pair, "sold_on").agg(*(F.sum(m).alias(m) for m in measures))
    by_day = Window.partitionBy(*pair).orderBy("sold_on")
    since = F.when(F.lag("sold_on").over(by_day).isNull(), first).otherwise(F.col("sold_on"))
    until = F.coalesce(F.date_sub(F.lead("sold_on").over(by_day), 1), last)
    runs = days.withColumns({"since": since, "until": until}).filter("since <= until")
    filled = F.col("sale_date") != F.col("sold_on")
    zero = F.lit(0)
    return runs.select("*", F.explode(F.sequence("since", "until")).alias("sale_date")).select(
        *FACT_KEY,
        money(F.when(filled, zero).otherwise(F.col("gross_revenue"))).alias("gross_revenue"),
        money(F.when(filled, zero).otherwise(F.col("gross_profit"))).alias("gross_profit"),
        F.when(filled, zero).otherwise(F.col("quantity_sold")).cast("bigint").alias("quantity_sold"),
        filled.alias("filled"))


def sale_key_hash(fact: DataFrame) -> Column:
    """Hash of a sale's key (date, store id, product id)."""
    return key_hash(frame_key_text(fact, FACT_KEY))


def hash_sample(fact: DataFrame, percent: int = 70) -> DataFrame:
    """Rows whose key hash modulo 100 is below ``percent``; repeatable and nested across percents."""
    return fact.filter(F.pmod(sale_key_hash(fact), F.lit(100)) < percent)


DEFAULT_COHORTS = ((40, "A"), (80, "B"), (121, "C"))


def hash_cohorts(store: DataFrame, modulus: int = 121, cutoffs: tuple[tuple[int, str], ...] = DEFAULT_COHORTS) -> DataFrame:
    """Each distinct store id with ``bucket`` (id hash modulo ``modulus``) and the first label whose cutoff exceeds it."""
    ids = store.select("store_id").distinct()
    bucket = F.pmod(key_hash(F.col("store_id").cast("string")), F.lit(modulus))
    label = None
    for cutoff, name in cutoffs:
        label = F.when(F.col("bucket") < cutoff, name) if label is None else label.when(F.col("bucket") < cutoff, name)
    return ids.withColumn("bucket", bucket.cast("bigint")).withColumn("cohort", label)


def _scaled(amount: Column, factor: Column) -> Column:
    """``amount * factor`` rounded to cents, exact for all amounts of the money type.

    The factor's whole part and fraction are applied one after the other, so
    that neither product has more digits than a decimal holds.
    """
    whole = F.when(factor < 0, F.ceil(factor)).otherwise(F.floor(factor)).cast("decimal(15,0)")
    part = (factor - whole).cast("decimal(15,14)")
    return money(money(amount) * whole + F.round(money(amount) * part, 2))


def trend_adjust(perf: DataFrame, trends: DataFrame) -> DataFrame:
    """Scale store daily revenue by ``level + slope * days since origin`` of the row's state (1 if unlisted).

    Profit takes the factor twice, since margin is scaled as well. Arithmetic
    is exact decimal, rounded half away from zero to cents.
    """
    joined = perf.join(F.broadcast(trends.withColumnRenamed("state_abbr", "_t_state")),
                       perf["state_abbr"] == F.col("_t_state"), "left")
    factor = F.coalesce(F.col("level") + F.col("slope") * F.datediff(F.col("sale_date"), F.col("origin_date")),
                        F.lit(1)).cast("decimal(20,7)")
    small = factor.cast("decimal(14,7)")
    return joined.select(
        *STORE_COLUMNS, "sale_date", "daily_revenue", "daily_profit",
        factor.alias("trend_factor"),
        _scaled(F.col("daily_revenue"), factor).alias("adjusted_revenue"),
        _scaled(F.col("daily_profit"), small * small).alias("adjusted_profit"),
    )


def _rule_array(rules: DataFrame) -> DataFrame:
    """All rules as one priority-sorted array (a one-row frame; rules are configuration)."""
    rule = F.struct("priority", "rule_id", "start_date", "end_date", "postcodes", "postcode_prefix", "category",
                    "multiplier_low", "multiplier_high")
    return rules.agg(F.array_sort(F.collect_list(rule)).alias("_rules"))


def _first_rule(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach ``_rule``, the lowest-priority rule matching the row (null when none)."""
    def matches(r: Column) -> Column:
        return ((F.col("sale_date") >= r["start_date"]) & (F.col("sale_date") <= r["end_date"])
                & (r["postcodes"].isNull() | F.array_contains(r["postcodes"], F.col("postcode")))
                & (r["postcode_prefix"].isNull() | F.col("postcode").startswith(r["postcode_prefix"]))
                & (r["category"].isNull() | (F.col("category") == r["category"])))

    return (rows.crossJoin(F.broadcast(_rule_array(rules)))
            .withColumn("_rule", F.try_element_at(F.filter("_rules", lambda r: F.coalesce(matches(r), F.lit(False))), F.lit(1)))
            .drop("_rules"))


def scenario_sales(fact: DataFrame, store: DataFrame, product: DataFrame) -> DataFrame:
    """Each sale with every store row and product row sharing its ids (both required)."""
    return (fact.join(store.select("store_id", "state_abbr", "postcode"), "store_id")
            .join(product.select("product_id", "category"), "product_id"))


def scenario_adjust(fact: DataFrame, store: DataFrame, product: DataFrame, rules: DataFrame,
                    case: str = "low") -> DataFrame:
    """What-if revenue: the first matching rule's ``case`` multiplier (1 when none) applied to each sale."""
    if case not in ("low", "high"):
        raise ValueError("case must be 'low' or 'high'")
    rows = _first_rule(scenario_sales(fact, store, product), rules)
    multiplier = F.coalesce(F.col("_rule")[f"multiplier_{case}"], F.lit(1).cast("decimal(6,3)"))
    return rows.select(
        "sale_date", "store_id", "product_id", "state_abbr", "postcode", "category", "gross_revenue",
        F.col("_rule")["rule_id"].alias("rule_id"),
        multiplier.alias("multiplier"),
        money(F.round(F.col("gross_revenue") * multiplier, 2)).alias("scenario_revenue"),
    )


def scenario_revenue_range(fact: DataFrame, store: DataFrame, product: DataFrame, rules: DataFrame) -> DataFrame:
    """Low and high what-if revenue against actual revenue by state and category, for rule-matched sales."""
    rows = _first_rule(scenario_sales(fact, store, product), rules).filter(F.col("_rule").isNotNull())
    low = F.round(F.col("gross_revenue") * F.col("_rule")["multiplier_low"], 2)
    high = F.round(F.col("gross_revenue") * F.col("_rule")["multiplier_high"], 2)
    return rows.groupBy("state_abbr", "category").agg(
        F.count(F.lit(1)).alias("matched_rows"),
        money(F.sum("gross_revenue")).alias("actual_revenue"),
        money(F.sum(low)).alias("low_revenue"),
        money(F.sum(high)).alias("high_revenue"),
    )


def derive_measures(fact: DataFrame, product: DataFrame, margins: DataFrame) -> DataFrame:
    """Profit and units rebuilt from positive revenue with the category's margin and unit price.

    ``derived_units = max(1, floor(revenue / unit_price))`` by exact integer
    division of whole cents (both are positive, so truncation is the floor;
    it also keeps the arithmetic in 64-bit integers rather than wide
    decimals). Both measures are null when the category has no margins row.
    """
    rows = (fact.filter(F.col("gross_revenue") > 0)
            .join(product.select("product_id", "category"), "product_id")
            .join(F.broadcast(margins.withColumnRenamed("category", "_m_category")),
                  F.col("category") == F.col("_m_category"), "left"))
    rev, price = F.col("gross_revenue"), F.col("unit_price")
    units = F.when(price > 0, F.expr("CAST(gross_revenue * 100 AS BIGINT) div CAST(unit_price * 100 AS BIGINT)"))
    return rows.select(
        "sale_date", "store_id", "product_id", "category", "gross_revenue",
        money(F.round(rev * F.col("margin"), 2)).alias("derived_profit"),
        F.when(units.isNotNull(), F.greatest(F.lit(1).cast("bigint"), units)).alias("derived_units"),
    )


def sales_sample_estimate(fact: DataFrame, store: DataFrame, percent: int = 10, since: DateLike = SINCE) -> DataFrame:
    """Revenue per state and year estimated from a ``percent`` hash sample, scaled up by ``100 / percent``."""
    sample = hash_sample(fact, percent).filter(F.col("sale_date") >= date_lit(since))
    joined = sample.join(store.select("store_id", "state_abbr"), "store_id").filter(F.col("state_abbr").isNotNull())
    return joined.groupBy("state_abbr", year(F.col("sale_date")).alias("year")).agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.sum("gross_revenue").cast("double") * (100.0 / percent)).alias("estimated_revenue"),
    )
