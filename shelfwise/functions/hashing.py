"""Repeatable key hashes for sampling and cohorts.

A key is rendered as text (dates YYYY-MM-DD, integers in digits, text as
given, null parts as ``NULL``, parts joined by ``|``); its hash is the first
eight hexadecimal digits of the MD5 of that text, read as an unsigned integer.
The hash depends only on the key, never on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_part(c: Column, dtype: T.DataType | None = None) -> Column:
    """Text of one key part; dates as YYYY-MM-DD, null as ``NULL``."""
    text = F.date_format(c, "yyyy-MM-dd") if isinstance(dtype, T.DateType) else c.cast("string")
    return F.coalesce(text, F.lit("NULL"))


def key_text(parts: list[tuple[Column, T.DataType | None]]) -> Column:
    """The ``|``-joined text of a key."""
    return F.concat_ws("|", *[key_part(c, t) for c, t in parts])


def key_hash(text: Column) -> Column:
    """First 8 hex digits of MD5(text) as an unsigned integer (bigint)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def frame_key_text(df, columns: list[str]) -> Column:
    """Key text of ``columns`` of ``df``, typed by the frame's schema."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return key_text([(F.col(c), types[c]) for c in columns])
