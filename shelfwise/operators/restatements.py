"""What late deliveries and restatements did to revenue that was already booked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import DateLike, date_lit
from shelfwise.functions.measures import money
from shelfwise.operators.performance import SINCE

SALE_KEY = ("sale_date", "store_id", "product_id")
VERSION = ("loaded_at", "gross_revenue", "gross_profit", "quantity_sold")  # the largest is current


def _total(amount: Column, name: str) -> Column:
    return money(F.coalesce(F.sum(amount), F.lit(0))).alias(name)


def month_close_restatements(fact: DataFrame, close_days: int = 5) -> DataFrame:
    """Revenue per sale month and store as booked at month close, and what late sales and restatements added since.

    A month closes when day ``close_days`` of the next month ends, in UTC. One
    aggregation per sale finds both its version of that moment and today's.
    Closed, late and restated revenue add up to current revenue. Months still
    open at the latest load have no row.
    """
    month = F.trunc("sale_date", "month")
    closes = F.unix_date(F.date_add(F.add_months(month, 1), close_days)).cast("long") * 86_400_000_000
    latest = F.unix_micros(fact.agg(F.max("loaded_at")).scalar())
    sales = fact.filter(F.col("store_id").isNotNull() & F.col("product_id").isNotNull() & (closes <= latest))
    version = F.struct(*VERSION)
    versions = sales.groupBy(*SALE_KEY).agg(
        F.max(version).alias("current"), F.max(F.when(F.unix_micros("loaded_at") < closes, version)).alias("closed"))
    current, closed = (F.coalesce(F.col(f"{v}.gross_revenue"), F.lit(0)) for v in ("current", "closed"))
    known = F.col("closed").isNotNull()
    return versions.groupBy(month.alias("sale_month"), "store_id").agg(
        _total(F.when(known, closed), "closed_revenue"), _total(F.when(~known, current), "late_revenue"),
        _total(F.when(known, current - closed), "restated_revenue"), _total(current, "current_revenue"))


def revenue_reconciliation(fact: DataFrame, store: DataFrame, since: DateLike = SINCE) -> DataFrame:
    """Per sale month, what lies between the revenue that reports show and the revenue of every sale counted once.

    To the cent, feed = current + incomplete_key + redelivered + superseded, and
    reported = feed - unknown_store + shared_id. Sales are dealt out by their key
    once; repeated rows and versions of a sale are then found in place.
    """
    whole = F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    amount = F.coalesce("gross_revenue", F.lit(0))
    rows = fact.filter(F.col("sale_date") >= date_lit(since)).select(*SALE_KEY, *VERSION).repartition(*SALE_KEY)
    different = rows.groupBy(*SALE_KEY, *VERSION).agg(F.count("*").alias("n"))
    sales = different.groupBy(*SALE_KEY).agg(
        F.sum(amount * F.col("n")).alias("feed"), F.sum(amount).alias("once"), F.coalesce(F.max(F.struct(*VERSION))["gross_revenue"], F.lit(0)).alias("current"))
    parts = {
        "current_revenue": F.when(whole, F.col("current")), "incomplete_key_revenue": F.when(~whole, F.col("feed")),
        "redelivered_revenue": F.when(whole, F.col("feed") - F.col("once")), "superseded_revenue": F.when(whole, F.col("once") - F.col("current")),
        "feed_revenue": F.col("feed")}
    per_store = sales.groupBy(F.trunc("sale_date", "month").alias("sale_month"), "store_id").agg(*(_total(part, name) for name, part in parts.items()))
    copies = store.groupBy("store_id").agg(F.count("*").alias("copies"))
    feed, n = F.col("feed_revenue"), F.col("copies")
    return per_store.join(copies, "store_id", "left").groupBy("sale_month").agg(
        *(_total(F.col(name), name) for name in parts), _total(F.when(n.isNull(), feed), "unknown_store_revenue"),
        _total(feed * (n - 1), "shared_id_revenue"), _total(feed * n, "reported_revenue"))
