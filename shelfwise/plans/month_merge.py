"""Merging nightly sales loads into a current sales table that is stored by month.

A manifest names the folder of every month. A merge reads the months that its
loads touch, writes them to a new folder and then publishes a new manifest, so
other months keep their files, and a merge that stops midway changes nothing.
The manifest also names the reports of all loads merged so far, which a rerun skips.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.measures import money
from shelfwise.operators.restatements import SALE_KEY, VERSION
from shelfwise.plans.publish import current_version, publish_table
from shelfwise.sources.schemas import SCHEMAS

MANIFEST = "holds string, sale_month date, folder string"
REPORT = "load_date date, sale_month date, rows_inserted long, rows_replaced long, revenue_change decimal(20,2)"
MERGED = "sale_month date, load_date date, gross_revenue decimal(10,2), replaces boolean, replaced_revenue decimal(10,2)"


def _manifest(spark: SparkSession, path: str) -> list[tuple]:
    """What the table consists of: one row for each month and for each report."""
    version = current_version(spark, posixpath.join(path, "manifest"))
    return [tuple(r) for r in spark.read.schema(MANIFEST).parquet(version).collect()] if version else []


def _read(spark: SparkSession, schema, folders: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def current_sales(spark: SparkSession, path: str) -> DataFrame:
    """The current sales table at ``path``: one row per sale, the latest restatement winning."""
    return _read(spark, SCHEMAS["fact_daily_sales"], [folder for holds, _, folder in _manifest(spark, path) if holds == "sales"])


def load_report(spark: SparkSession, path: str) -> DataFrame:
    """What every merged load changed, per sale month."""
    return _read(spark, REPORT, [folder for holds, _, folder in _manifest(spark, path) if holds == "report"])


def _unmerged(sales: DataFrame, done: DataFrame) -> DataFrame:
    """Sales with a whole key from loads that aren't in ``done``, which has a row per load date and so stays small."""
    load_date = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    keyed = sales.filter(" and ".join(f"{k} is not null" for k in SALE_KEY)).select(*SALE_KEY, *VERSION)
    return keyed.withColumns({"load_date": load_date, "sale_month": F.trunc("sale_date", "month")}).join(F.broadcast(done), "load_date", "left_anti")


def _steps(old: DataFrame, new: DataFrame) -> DataFrame:
    """How each load leaves each of its sales, with what was ``current`` after it and ``before`` it.

    Rows of the ``old`` current table have no load date and come first. All
    windows share one key and order, so rows are dealt out and sorted once.
    """
    rows = old.select(*SALE_KEY, *VERSION, F.lit(None).cast("date").alias("load_date"), F.trunc("sale_date", "month").alias("sale_month")).unionByName(new)
    sale = Window.partitionBy("sale_month", *SALE_KEY)
    loads = sale.orderBy("load_date", *VERSION)
    # A load's best version of a sale is its last one; then the best of all loads up to each one.
    best = rows.withColumn("next_load", F.lead("load_date").over(loads)).filter("next_load is null or load_date is null or next_load != load_date")
    steps = best.withColumn("current", F.max(F.struct(*VERSION)).over(loads.rowsBetween(Window.unboundedPreceding, 0)))
    return steps.withColumns({"before": F.lag("current").over(loads), "superseded": F.col("next_load").isNotNull()})


def merge_loads(spark: SparkSession, path: str, sales: DataFrame) -> DataFrame:
    """Merge all loads in ``sales`` that the table at ``path`` doesn't have yet; returns :func:`load_report`.

    A load is the rows that arrived on one UTC date. Merging loads one by one or
    together gives the same table and the same report. Rows with a null key part are left out.
    """
    new = _unmerged(sales, load_report(spark, path).select("load_date").distinct())
    touched = {r[0] for r in new.select("sale_month").distinct().collect()}
    if not touched:
        return load_report(spark, path)
    manifest = _manifest(spark, path)
    old = _read(spark, SCHEMAS["fact_daily_sales"], [folder for holds, m, folder in manifest if holds == "sales" and m in touched])

    # Each sale is written once, with what it replaced; versions that a later load replaced go to a folder
    # beside the table. The report is then summed from a few stored columns instead of merging again.
    folder = posixpath.join(path, "merges", uuid.uuid4().hex)
    merged = posixpath.join(folder, "sales")
    _steps(old, new).filter("load_date is not null or not superseded").select(
        "superseded", "sale_month", *SALE_KEY, "current.*", "load_date", F.col("before").isNotNull().alias("replaces"),
        F.col("before.gross_revenue").alias("replaced_revenue")).write.partitionBy("superseded", "sale_month").parquet(merged)
    revenue = F.coalesce("gross_revenue", F.lit(0)) - F.coalesce("replaced_revenue", F.lit(0))
    spark.read.schema(MERGED).parquet(merged).filter("load_date is not null").groupBy("load_date", "sale_month").agg(
        F.count_if(~F.col("replaces")).alias("rows_inserted"), F.count_if("replaces").alias("rows_replaced"),
        money(F.sum(revenue)).alias("revenue_change")).write.parquet(posixpath.join(folder, "report"))

    kept = [row for row in manifest if row[1] not in touched]
    added = [("sales", m, posixpath.join(merged, "superseded=false", f"sale_month={m}")) for m in sorted(touched)]
    publish_table(spark.createDataFrame([*kept, *added, ("report", None, posixpath.join(folder, "report"))], MANIFEST).coalesce(1), posixpath.join(path, "manifest"))
    return load_report(spark, path)
