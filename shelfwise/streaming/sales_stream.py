"""Streaming ingestion of arriving daily sales files.

Sales files land in a folder as they arrive (late files included) and are
read with Structured Streaming's file source and the declared schema.
Progress lives in a checkpoint folder; every micro-batch is written with
``foreachBatch`` to locations keyed by its batch id and overwritten on
replay, so a restart from saved progress neither loses nor repeats rows.

Daily totals are kept without streaming state: each batch stores its sums per
store and day in a partition of its own, and reading adds the partitions up. A
file arriving weeks late therefore updates its day, and no watermark ever drops it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.dates import DateLike, date_lit
from shelfwise.operators.events import state_daily_from_totals
from shelfwise.operators.forecast import series_from_state_daily
from shelfwise.operators.performance import store_performance_from_totals
from shelfwise.sources.schemas import FACT_DAILY_SALES

KEY = ["store_id", "sale_date"]
TOTAL_TYPE = "decimal(38,2)"
TOTALS_SCHEMA = f"store_id bigint, sale_date date, revenue {TOTAL_TYPE}, profit {TOTAL_TYPE}, quantity bigint, batch_id bigint"


def sales_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the sales files under ``landing`` (searched recursively), declared schema."""
    reader = spark.readStream.schema(FACT_DAILY_SALES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def merge_into_totals(batch: DataFrame, batch_id: int, totals_path: str, since: DateLike = None) -> None:
    """Store one micro-batch's sums per store and day as its own partition of the totals.

    A replayed batch replaces its own partition only, so a stop at any moment
    loses nothing that other batches stored, and no batch counts twice.
    """
    rows = batch if since is None else batch.filter(F.col("sale_date") >= date_lit(since))
    sums = (rows.filter(F.col("store_id").isNotNull())
            .groupBy(*KEY).agg(F.sum("gross_revenue").cast(TOTAL_TYPE).alias("revenue"),
                               F.sum("gross_profit").cast(TOTAL_TYPE).alias("profit"),
                               F.sum("quantity_sold").cast("bigint").alias("quantity")))
    _overwrite_partitions(sums.withColumn("batch_id", F.lit(batch_id).cast("bigint")), totals_path, ["batch_id"])


def store_day_totals_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                            since: DateLike = None, max_files_per_trigger: int | None = None,
                            available_now: bool = True):
    """Keep per store_id and sale_date totals (revenue, profit, units) current as files arrive.

    Each micro-batch stores its sums in a partition of ``<output>/totals`` of its
    own, which a replay after a restart replaces; reading adds them up. Read the
    result with
    :func:`read_store_day_totals`. With ``available_now`` (the default) it
    processes every file present and returns when done; otherwise it keeps
    running and the query handle is returned.
    """
    totals_path = posixpath.join(output, "totals")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_totals(batch, batch_id, totals_path, since)

    builder = sales_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(merge_batch)
    return _run(builder, checkpoint, available_now)


def read_store_day_totals(spark: SparkSession, output: str) -> DataFrame:
    """The current totals: ``store_id, sale_date, revenue, profit, quantity`` (decimal sums, bigint units)."""
    parts = spark.read.schema(TOTALS_SCHEMA).parquet(posixpath.join(output, "totals"))
    return parts.groupBy(*KEY).agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("profit").cast("decimal(20,2)").alias("profit"),
        F.sum("quantity").cast("bigint").alias("quantity"))


def validity_rules() -> list[tuple[str, F.Column]]:
    """Reasons a sales row is invalid, each with the condition that flags it, in checking order."""
    return [
        ("null sale_date", F.col("sale_date").isNull()),
        ("null store_id", F.col("store_id").isNull()),
        ("null product_id", F.col("product_id").isNull()),
        ("null gross_revenue", F.col("gross_revenue").isNull()),
        ("negative gross_revenue", F.col("gross_revenue") < 0),
        ("negative quantity_sold", F.col("quantity_sold") < 0),
    ]


def invalid_reason() -> F.Column:
    """The first failed validity rule of a sales row, null for a valid row."""
    reason = None
    for text, failed in validity_rules():
        reason = F.when(failed, text) if reason is None else reason.when(failed, text)
    return reason


def ingest_sales_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append valid arriving sales rows to ``<output>/curated`` and invalid ones, with a reason, to ``<output>/quarantine``.

    Both tables are partitioned by batch id and each batch overwrites only
    its own partition, so replays after a restart never duplicate rows.
    """
    curated_path = posixpath.join(output, "curated")
    quarantine_path = posixpath.join(output, "quarantine")
    columns = FACT_DAILY_SALES.fieldNames()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", invalid_reason()).withColumn("batch_id", F.lit(batch_id))
        tagged.persist()
        try:
            _overwrite_partitions(tagged.filter(F.col("reason").isNull()).select(*columns, "batch_id"),
                                  curated_path, ["batch_id"])
            _overwrite_partitions(tagged.filter(F.col("reason").isNotNull()), quarantine_path, ["batch_id"])
        finally:
            tagged.unpersist()

    builder = sales_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(write_batch)
    return _run(builder, checkpoint, available_now)


def read_curated(spark: SparkSession, output: str) -> DataFrame:
    """The curated sales table, declared columns only."""
    return spark.read.schema(FACT_DAILY_SALES).parquet(posixpath.join(output, "curated")).select(*FACT_DAILY_SALES.fieldNames())


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The quarantined rows with their reason."""
    schema = T.StructType([*FACT_DAILY_SALES.fields, T.StructField("reason", T.StringType()), T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(posixpath.join(output, "quarantine"))


def store_performance_view(spark: SparkSession, output: str, store: DataFrame, since: DateLike = "2024-01-01") -> DataFrame:
    """Store daily performance from the streamed totals, joined to the store table as it is now."""
    totals = read_store_day_totals(spark, output)
    if since is not None:
        totals = totals.filter(F.col("sale_date") >= date_lit(since))
    return store_performance_from_totals(totals, store)


def state_series_view(spark: SparkSession, output: str, store: DataFrame) -> DataFrame:
    """The per-state daily revenue series (``series, ts, total_revenue``) from the streamed totals."""
    return series_from_state_daily(state_daily_from_totals(read_store_day_totals(spark, output), store))
