"""Data-quality checks over the base tables.

Declared keys are not enforced by the feeds, so these checks find what the
analytic views would silently absorb: repeated and null keys, sales whose
store or product has no dimension row, exact repeated rows and negative
revenue. Every check is a grouped aggregate or a join on ids; nothing is
collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.hashing import frame_key_text
from shelfwise.sources.schemas import BASE_TABLES, DATE_COLUMNS, DECLARED_KEYS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, record_count`` for each base table, repeated rows included."""
    return _union([
        tables[name].agg(F.count(F.lit(1)).alias("record_count")).select(
            F.lit(name).alias("table_name"), "record_count")
        for name in BASE_TABLES
    ])


def table_date_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, min_date, max_date`` for each dated base table."""
    return _union([
        tables[name].agg(F.min(col).alias("min_date"), F.max(col).alias("max_date")).select(
            F.lit(name).alias("table_name"), "min_date", "max_date")
        for name, col in DATE_COLUMNS.items()
    ])


def _any_null(columns: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def key_violations(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]] = DECLARED_KEYS) -> DataFrame:
    """Declared key values that contain a null (``null``) or occur more than once (``duplicate``).

    Keys are rendered as text in key order, parts joined by ``|``, nulls as ``NULL``.
    """
    frames = []
    for name, cols in keys.items():
        df = tables[name]
        counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
        # Only keys that violate, or whose text could equal another key's text
        # (a text part reading NULL or holding the separator), are regrouped by
        # text, so the second aggregation never sees the clean keys.
        text_cols = [c for c in cols if isinstance(df.schema[c].dataType, T.StringType)]
        ambiguous = reduce(lambda a, b: a | b,
                           [(F.col(c) == "NULL") | F.col(c).contains("|") for c in text_cols], F.lit(False))
        candidates = counted.filter(_any_null(cols) | (F.col("row_count") > 1) | ambiguous)
        rendered = candidates.select(
            frame_key_text(df, list(cols)).alias("key_value"),
            _any_null(cols).alias("has_null"), "row_count")
        by_text = rendered.groupBy("key_value").agg(
            F.sum("row_count").alias("row_count"), F.max("has_null").alias("has_null"))
        frames.append(
            by_text.filter(F.col("has_null") | (F.col("row_count") > 1)).select(
                F.lit(name).alias("table_name"), "key_value",
                F.when(F.col("has_null"), "null").otherwise("duplicate").alias("violation"),
                F.col("row_count").cast("bigint").alias("row_count")))
    return _union(frames)


def _parent_flags(fact: DataFrame, store: DataFrame, product: DataFrame) -> DataFrame:
    stores = store.select("store_id").distinct().withColumn("_has_store", F.lit(True))
    products = product.select("product_id").distinct().withColumn("_has_product", F.lit(True))
    return fact.join(stores, "store_id", "left").join(products, "product_id", "left")


def orphan_rows(fact: DataFrame, store: DataFrame, product: DataFrame) -> DataFrame:
    """Sales rows whose non-null store or product id has no dimension row, with ``missing_parent``."""
    flagged = _parent_flags(fact, store, product)
    no_store = F.col("store_id").isNotNull() & F.col("_has_store").isNull()
    no_product = F.col("product_id").isNotNull() & F.col("_has_product").isNull()
    missing = (F.when(no_store & no_product, "both").when(no_store, "dim_store")
               .when(no_product, "dim_product"))
    return flagged.filter(no_store | no_product).select(*fact.columns, missing.alias("missing_parent"))


SLICE_ROWS = 500_000  # rows of the largest table for each slice of a column's values


def _render(c: Column, dtype: T.DataType) -> Column:
    """Value as text: dates YYYY-MM-DD, timestamps in UTC without a zero fraction, others as cast."""
    if isinstance(dtype, T.TimestampType):
        # Counted from the epoch, so that no local time comes in, which can name two moments.
        seconds = (F.unix_micros(c).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
        return (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).cast("string")
    return c.cast("string")


def column_profile(tables: dict[str, DataFrame], k: int = 3, buckets: int | None = None) -> DataFrame:
    """Per base table and column: type, rows, nulls, distinct values and the ``k`` most frequent values.

    Each column's values are counted in their own type (each count reads one
    column of the table, with map-side combining) and only the distinct
    values are rendered as text, so no unpivoted copy of the table crosses a
    shuffle. The top ``k`` per column is found in two exact stages: first
    within ``buckets`` hash slices of each column's values, then over the at
    most ``buckets * k`` survivors, so no task sorts all distinct values of a
    column. By default the slices follow the largest table's row count. Ties go
    to the smaller text.
    """
    buckets = buckets or max(tables[name].count() for name in BASE_TABLES) // SLICE_ROWS + 1
    frames = []
    for name in BASE_TABLES:
        df = tables[name]
        for f in df.schema.fields:
            frames.append(
                df.groupBy(F.col(f.name).alias("_v")).agg(F.count(F.lit(1)).alias("n")).select(
                    F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    _render(F.col("_v"), f.dataType).alias("value"), "n"))
    col_key = ["table_name", "column_name", "data_type"]
    counts = _union(frames).withColumn("_slice", F.pmod(F.xxhash64("value"), F.lit(buckets)))
    is_null = F.col("value").isNull()
    ranked = counts.withColumn("_r", F.row_number().over(
        Window.partitionBy(*col_key, "_slice").orderBy(is_null, F.col("n").desc(), F.col("value").asc())))
    # One pass per slice gives its part of the summary and its own top k; the
    # aggregation reuses the window's partitioning, so it adds no shuffle.
    slices = ranked.groupBy(*col_key, "_slice").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(is_null, F.col("n"))).alias("nulls"),
        F.count("value").alias("values"),
        F.collect_list(F.when(~is_null & (F.col("_r") <= k), F.struct((-F.col("n")).alias("m"), "value"))).alias("top"))
    # At most buckets * k candidates per column meet here; sorted by count descending, then text.
    per_column = slices.groupBy(*col_key).agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_count"),
        F.sum("values").cast("bigint").alias("distinct_count"),
        F.transform(F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k), lambda t: t["value"]).alias("top_values"))
    spark = per_column.sparkSession
    columns = spark.createDataFrame(
        [(name, f.name, f.dataType.simpleString()) for name in BASE_TABLES for f in tables[name].schema.fields],
        "table_name string, column_name string, data_type string")
    zero = F.lit(0).cast("bigint")
    return (columns.join(per_column, col_key, "left").select(
        *col_key,
        F.coalesce("row_count", zero).alias("row_count"),
        F.coalesce("null_count", zero).alias("null_count"),
        F.coalesce("distinct_count", zero).alias("distinct_count"),
        F.coalesce(F.col("top_values"), F.array().cast("array<string>")).alias("top_values")))


def data_quality_report(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]] = DECLARED_KEYS) -> DataFrame:
    """One validation table: per base table and check, the number of failing rows.

    Checks: ``rows``; ``exact_repeats`` (rows beyond the first of identical
    rows); ``null_key``; ``duplicate_key`` (all rows of a complete key seen
    more than once); for the fact also ``orphan_store``, ``orphan_product``
    and ``negative_revenue``. Checks without failures report 0.
    """
    frames = []
    for name in BASE_TABLES:
        df, cols = tables[name], keys[name]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        repeats = copies.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))
        key_counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).withColumn("_null", _any_null(cols))
        key_checks = key_counts.agg(
            F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).alias("null_key"),
            F.coalesce(F.sum(F.when(~F.col("_null") & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("duplicate_key"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        )
        checks = key_checks.crossJoin(repeats).select(
            F.explode(F.array(
                F.struct(F.lit("rows").alias("check_name"), F.col("rows").alias("row_count")),
                F.struct(F.lit("exact_repeats").alias("check_name"), F.col("v").alias("row_count")),
                F.struct(F.lit("null_key").alias("check_name"), F.col("null_key").alias("row_count")),
                F.struct(F.lit("duplicate_key").alias("check_name"), F.col("duplicate_key").alias("row_count")),
            )).alias("c")).select(F.lit(name).alias("table_name"), "c.check_name",
                                  F.col("c.row_count").cast("bigint").alias("row_count"))
        frames.append(checks)
    fact = tables["fact_daily_sales"]
    flagged = _parent_flags(fact, tables["dim_store"], tables["dim_product"])
    fact_checks = flagged.agg(
        F.count(F.when(F.col("store_id").isNotNull() & F.col("_has_store").isNull(), 1)).alias("orphan_store"),
        F.count(F.when(F.col("product_id").isNotNull() & F.col("_has_product").isNull(), 1)).alias("orphan_product"),
        F.count(F.when(F.col("gross_revenue") < 0, 1)).alias("negative_revenue"),
    ).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(c).alias("row_count"))
        for c in ("orphan_store", "orphan_product", "negative_revenue")])).alias("c")).select(
        F.lit("fact_daily_sales").alias("table_name"), "c.check_name",
        F.col("c.row_count").cast("bigint").alias("row_count"))
    frames.append(fact_checks)
    return _union(frames)
