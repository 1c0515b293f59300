"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of characters other than space, tab, newline, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, in storage that all executors share.

    The files go to the session's ``spark.checkpoint.dir``; where that is not
    set, to a folder beside the SQL warehouse.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints"))
    return df.checkpoint()


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``."""
    return spark.read.parquet(posixpath.join(root, f"{name}.parquet"))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed only once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def in_groups(items: Column) -> Column:
    """Cut an array into about as many parts as each part has items, so that work with the square of a part's size stays small."""
    size = F.greatest(F.ceil(F.sqrt(F.size(items))), F.lit(1)).cast("int")
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), size)
    return F.transform(starts, lambda start: F.slice(items, start, size))


def words(text: Column) -> Column:
    """The words of a text as an array; none for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def folding(separators: str) -> bytes:
    """A table for ``bytes.translate`` on UTF-8: A-Z in lower case, and a space for each ASCII character that ``separators`` matches."""
    return bytes(b if b > 127 else 32 if re.match(separators, chr(b)) else ord(chr(b).lower()) for b in range(256))
