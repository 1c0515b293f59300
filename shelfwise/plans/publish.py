"""Publishing tables: whole-table replacement, month-partitioned sales, and restatement merges.

Tables are Parquet folders. A published table is always read back, so
callers continue from stored data rather than from the lineage that built it.

Where tables live: jobs that take only ``(spark, root)`` publish under the
session's shared checkpoint folder (``spark.checkpoint.dir``), falling back
to the SQL warehouse folder; both are cluster-wide settings.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.performance import sales_breakdown
from shelfwise.operators.quality import table_date_ranges, table_row_counts
from shelfwise.sources.schemas import BASE_TABLES, SCHEMAS
from shelfwise.sources.tables import read_table

FACT_KEY = ["sale_date", "store_id", "product_id"]


def workspace(spark: SparkSession, name: str) -> str:
    """A folder for job ``name`` under the session's checkpoint folder (or warehouse folder)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return posixpath.join(base.rstrip("/"), "shelfwise", name)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the new version of the table at ``path`` and return the stored table.

    Every version has a folder of its own and becomes current when its write
    job has committed: a run that stops midway changes nothing, and results
    already handed out stay readable. Find the current one with
    :func:`current_version`.
    """
    target = posixpath.join(path, _next_version(df.sparkSession, path))
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the current version of the table at ``path``, or None before the first."""
    versions = committed_versions(spark, path)
    return posixpath.join(path, versions[-1]) if versions else None


def _next_version(spark: SparkSession, path: str) -> str:
    versions = committed_versions(spark, path)
    return f"v{int(versions[-1][1:]) + 1 if versions else 1}"


def publish_month_partitions(fact: DataFrame, path: str) -> DataFrame:
    """Publish sales partitioned by ``sale_month``, replacing only the months present in ``fact``.

    Uses dynamic partition overwrite: months absent from the load are left
    untouched, and re-publishing the same load gives the same table.
    """
    rows = fact.withColumn("sale_month", F.trunc("sale_date", "month"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("sale_month").parquet(path))
    return fact.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def latest_restatements(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(current, rejected)``: one row per sale key, the latest restatement winning; null-key rows rejected.

    The winner has the latest ``loaded_at``; ties go to the largest
    revenue, then profit, then units, with nulls lowest. This is a
    maximum, so merging loads in any order or grouping gives the same
    table, and exact repeats collapse. Partial aggregation keeps a hot key
    from reaching one task with all its rows.
    """
    null_key = F.col("sale_date").isNull() | F.col("store_id").isNull() | F.col("product_id").isNull()
    rejected = sales.filter(null_key).withColumn("reason", F.lit("null key part"))
    winner = F.max(F.struct("loaded_at", "gross_revenue", "gross_profit", "quantity_sold")).alias("w")
    current = sales.filter(~null_key).groupBy(*FACT_KEY).agg(winner).select(
        *FACT_KEY, "w.gross_revenue", "w.gross_profit", "w.quantity_sold", "w.loaded_at")
    return current, rejected


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed version folders (``v<number>`` holding ``_SUCCESS``) of a versioned table, oldest first."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(name)
    return sorted(found, key=lambda n: int(n[1:]))


def upsert_sales(spark: SparkSession, path: str, load: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge ``load`` into the versioned current-sales table at ``path``; return ``(current, rejected)``.

    Each merge writes a new version folder next to the old one, so a merge
    that stops midway leaves the previous version as the current table, and
    rerunning the merge produces the same result.
    """
    previous = current_version(spark, path)
    schema = SCHEMAS["fact_daily_sales"]
    sales = load.select(*schema.fieldNames())
    if previous:
        sales = spark.read.schema(schema).parquet(previous).unionByName(sales)
    current, rejected = latest_restatements(sales)
    return publish_table(current, path).select(*schema.fieldNames()), rejected


def retail_setup_load(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Load the five base tables with declared types, publish them and the wide sales table, and report.

    Returns ``table_name, record_count, min_date, max_date`` computed from
    the published tables. Each table is replaced whole, so a rerun after a
    stop leaves neither partial nor doubled tables.
    """
    published = {}
    for name in BASE_TABLES:
        published[name] = publish_table(read_table(spark, source_root, name), posixpath.join(target_root, name))
    publish_table(sales_breakdown(published["fact_daily_sales"], published["dim_store"], published["dim_product"]),
                  posixpath.join(target_root, "product_sales_breakdown"))
    counts = table_row_counts(published)
    ranges = table_date_ranges(published)
    return counts.join(ranges, "table_name", "left").select("table_name", "record_count", "min_date", "max_date")

