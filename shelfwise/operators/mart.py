"""A clean sales table: every current sale once, with its store and product resolved by agreement.

A dimension key isn't enforced, so an id may have several rows. Rows that say the
same after cleaning are one answer; rows that differ leave the id ambiguous, and
no sale is credited to a guess.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.labels import business_category, lookup
from shelfwise.operators.conform import trim_space

STATES = ("NSW", "VIC", "QLD", "WA", "SA", "TAS")
CATEGORIES = ("Hardware", "Apparel", "Home", "Electronics", "Food", "Garden")
MATCHED, AMBIGUOUS, MISSING = "matched", "ambiguous", "missing"


def canonical(text: Column, spellings: tuple[str, ...]) -> Column:
    """One of ``spellings`` where ``text`` equals it but for the case of A-Z, else ``text`` itself."""
    plain = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.nullif(lookup(plain, {s.lower(): s for s in spellings}, ""), F.lit("")), text)


def resolved(dimension: DataFrame, key: str, columns: dict[str, Column], match: str) -> DataFrame:
    """One row per key: ``match`` and the cleaned columns, which are null unless all rows of the key agree."""
    rows = dimension.filter(F.col(key).isNotNull()).select(key, F.struct(*(c.alias(name) for name, c in columns.items())).alias("row"))
    ids = rows.groupBy(key).agg(F.min("row").alias("low"), F.max("row").alias("high"))
    agree = F.col("low") == F.col("high")  # of structs: nulls inside are equal
    return ids.select(key, F.when(agree, MATCHED).otherwise(AMBIGUOUS).alias(match), *(F.when(agree, F.col(f"low.{name}")).alias(name) for name in columns))


def conformed_sales(current: DataFrame, store: DataFrame, product: DataFrame) -> DataFrame:
    """Current sales (one row per sale) with ``store_match``, ``product_match`` and the columns of whatever matched.

    No sale is lost or doubled, whatever the dimensions hold.
    """
    stores = resolved(store, "store_id", {
        "division": trim_space(F.col("division")), "state_abbr": canonical(trim_space(F.col("state_abbr")), STATES),
        "postcode": trim_space(F.col("postcode")), "store_name": trim_space(F.col("store_name"))}, "store_match")
    products = resolved(product, "product_id", {
        "category": canonical(trim_space(F.col("category")), CATEGORIES),
        "product_name": trim_space(F.col("product_name")), "brand": trim_space(F.col("brand"))}, "product_match")
    joined = current.join(stores, "store_id", "left").join(products, "product_id", "left")
    return joined.select(
        "sale_date", "store_id", "product_id", "gross_revenue", "gross_profit", "quantity_sold",
        F.coalesce("store_match", F.lit(MISSING)).alias("store_match"), "division", "state_abbr", "postcode", "store_name",
        F.coalesce("product_match", F.lit(MISSING)).alias("product_match"), "category", "product_name", "brand",
        business_category(F.col("category")).alias("business_category"))
