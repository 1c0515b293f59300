"""Reading the retail tables with their declared types.

Each table is one Parquet dataset under a root folder, named after the table.
Columns are selected and cast to the declared schema, so later operators can
rely on exact decimal and date types whatever the writer chose; the casts are
projections that keep Parquet column pruning and filter pushdown intact.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a table under a root folder: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` in order, cast to their declared types."""
    schema = SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one retail table from ``root`` with its declared schema."""
    return conform(spark.read.parquet(table_path(root, name)), name)


@dataclass(frozen=True)
class RetailTables:
    """The retail tables of one data set, as lazily read DataFrames."""

    dim_store: DataFrame
    dim_product: DataFrame
    fact_daily_sales: DataFrame
    weather_data: DataFrame
    events_data: DataFrame
    event_calendar: DataFrame
    scenario_rules: DataFrame
    state_trends: DataFrame
    category_margins: DataFrame

    def base(self) -> dict[str, DataFrame]:
        """The five base tables by name."""
        return {
            "dim_store": self.dim_store,
            "dim_product": self.dim_product,
            "fact_daily_sales": self.fact_daily_sales,
            "weather_data": self.weather_data,
            "events_data": self.events_data,
        }


def star_load(spark: SparkSession, root: str) -> RetailTables:
    """Read all nine retail tables under ``root`` with their declared types."""
    return RetailTables(**{name: read_table(spark, root, name) for name in SCHEMAS})
