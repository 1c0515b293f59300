"""Running totals and positions in descending value order, without one task per group.

A Pareto ranking needs, for every row of a group, the sum of the values of all
rows at or above it, and its position. A window partitioned by the group alone
would sort the whole group in one task, and a group (a state, a category) can
hold a large share of all rows. The prefix sums are therefore built in levels,
each of which only ever orders a bounded number of entries:

1. Rows collapse to their distinct values per group (a value shared by many
   rows becomes one entry with a row count), which also gives SQL's RANGE
   semantics: peers share one running total.
2. Distinct values are placed in *magnitude buckets*: the integer part with
   all but the three (coarse) or six (fine) leading digits zeroed, signed.
   Both keys never decrease as the value grows, and a fine bucket lies inside
   one coarse bucket. Windows over coarse buckets per group, over fine buckets
   per coarse bucket, and over values per fine bucket each see at most about a
   thousand entries per decade of magnitude.
3. Positions inside one tied value are split the same way by the magnitude of
   the first tie column, so even a value shared by a third of all rows is
   numbered by many tasks.

Every window has a deterministic order, so recomputing a lost partition gives
the same answer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def magnitude_bucket(v: Column, digits: int = 3) -> Column:
    """Signed integer part of ``v`` keeping only its ``digits`` leading digits; monotone in ``v``."""
    int_text = F.floor(F.abs(v)).cast("decimal(38,0)").cast("string")
    length = F.length(int_text)
    kept = F.concat(F.substring(int_text, 1, digits), F.repeat(F.lit("0"), length - digits))
    magnitude = F.when(length <= digits, int_text).otherwise(kept).cast("decimal(38,0)")
    return F.when(v < 0, -magnitude).otherwise(magnitude)


def _combine(*parts: Column) -> Column:
    """Sum of partial sums where null means 'no non-null value'; null only when all are null."""
    present = reduce(lambda x, y: x | y, [p.isNotNull() for p in parts])
    total = reduce(lambda x, y: x + y, [F.coalesce(p, F.lit(0)) for p in parts])
    return F.when(present, total)


def _join(left: DataFrame, right: DataFrame, keys: list[str], extra: list[str]) -> DataFrame:
    """Inner join on null-safe equality of ``keys``, keeping left columns and ``extra`` right columns."""
    a, b = left.alias("_l"), right.alias("_x")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_x.{k}")) for k in keys]
    return a.join(b, cond, "inner").select("_l.*", *[F.col(f"_x.{c}").alias(c) for c in extra])


def _offsets(stats: DataFrame, within: list[str], order: Column, prefix: str) -> DataFrame:
    """Per entry of ``stats``: sum and row count of the entries before it in ``within`` by ``order``."""
    before = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (stats.withColumn(f"{prefix}_sum", F.sum("_sum").over(before))
            .withColumn(f"{prefix}_rows", F.coalesce(F.sum("_rows").over(before), F.lit(0))))


def ranked_prefix(df: DataFrame, group_cols: list[str], value: str, tie_cols: list[str]) -> DataFrame:
    """Add positions and running totals in ``value`` descending order (nulls last) within groups.

    Added columns:

    * ``peer_running`` — sum of ``value`` over the group's rows whose value is
      greater or equal (null-value rows get the whole group sum);
    * ``peer_rank`` — 1 more than the number of rows with a greater value, so ties share it;
    * ``position`` — 1-based row position, ties in ``value`` broken by
      ``tie_cols`` ascending (nulls first);
    * ``row_running`` — sum of ``value`` over positions 1..``position``;
    * ``group_total`` and ``group_rows`` — the group's sum and row count.
    """
    g = list(group_cols)
    v = F.col(value)
    desc = v.desc_nulls_last()

    # Level 1: distinct values with their row counts and sums.
    values = df.groupBy(*g, value).agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    values = values.withColumn("_b1", magnitude_bucket(v, 3)).withColumn("_b2", magnitude_bucket(v, 6))

    # Level 2: coarse buckets per group, fine buckets per coarse bucket.
    coarse = values.groupBy(*g, "_b1").agg(F.sum("_sum").alias("_sum"), F.sum("_rows").alias("_rows"))
    coarse = _offsets(coarse, g, F.col("_b1").desc_nulls_last(), "_c")
    by_group = Window.partitionBy(*g)
    coarse = (coarse.withColumn("group_total", F.sum("_sum").over(by_group))
              .withColumn("group_rows", F.sum("_rows").over(by_group)))
    fine = values.groupBy(*g, "_b1", "_b2").agg(F.sum("_sum").alias("_sum"), F.sum("_rows").alias("_rows"))
    fine = _offsets(fine, [*g, "_b1"], F.col("_b2").desc_nulls_last(), "_f")
    values = _offsets(values, [*g, "_b1", "_b2"], desc, "_v")
    values = _join(values, coarse, [*g, "_b1"], ["_c_sum", "_c_rows", "group_total", "group_rows"])
    values = _join(values, fine, [*g, "_b1", "_b2"], ["_f_sum", "_f_rows"])
    values = values.select(
        *g, value, "group_total", "group_rows",
        _combine(F.col("_c_sum"), F.col("_f_sum"), F.col("_v_sum")).alias("_above_sum"),
        (F.col("_c_rows") + F.col("_f_rows") + F.col("_v_rows")).alias("_above_rows"),
        F.col("_sum").alias("_value_sum"))
    rows = _join(df, values, [*g, value], ["group_total", "group_rows", "_above_sum", "_above_rows", "_value_sum"])

    # Level 3: positions inside one value, split by the magnitude of the first tie column.
    first_tie = tie_cols[0] if tie_cols else None
    numeric = first_tie is not None and isinstance(df.schema[first_tie].dataType, (T.IntegralType, T.DecimalType))
    tie_bucket = magnitude_bucket(F.col(first_tie), 3) if numeric else F.lit(None).cast("decimal(38,0)")
    rows = rows.withColumn("_t", tie_bucket)
    ties = rows.groupBy(*g, value, "_t").agg(F.count(F.lit(1)).alias("_rows"), F.lit(0).alias("_sum"))
    ties = _offsets(ties, [*g, value], F.col("_t").asc_nulls_first(), "_t").select(*g, value, "_t", "_t_rows")
    rows = _join(rows, ties, [*g, value, "_t"], ["_t_rows"])
    order = Window.partitionBy(*g, value, "_t").orderBy(*[F.col(c).asc_nulls_first() for c in tie_cols] or [F.lit(1)])
    within = F.col("_t_rows") + F.row_number().over(order)
    return (
        rows
        .withColumn("peer_running", _combine(F.col("_above_sum"), F.col("_value_sum")))
        .withColumn("peer_rank", (F.col("_above_rows") + 1).cast("bigint"))
        .withColumn("position", (F.col("_above_rows") + within).cast("bigint"))
        .withColumn("row_running", _combine(F.col("_above_sum"), v * within))
        .drop("_t", "_t_rows", "_above_sum", "_above_rows", "_value_sum")
    )
