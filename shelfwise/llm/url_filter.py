"""Filtering web pages by host rules and by a list of URLs.

A blocked Bloom filter of the listed URLs is sent to every task. Pages whose
canonical URL it rules out are done; possible hits go on to a join with the list
itself, which removes the false positives. The filter grows with the list up to
``MOST_BLOCKS``; a list beyond that size only makes more pages take part in the join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (verdict, host, path): the longest rule that fits a URL decides.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
IN_BLOCK = 4  # listed URLs, on average, in a block of 64 bits
MARKS = 4  # bits that a URL sets in its block
MOST_BLOCKS = 1 << 20


def host(url: Column) -> Column:
    """The host of a URL, A-Z in lower case; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """The path of a URL, without query and fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(host: Column, path: Column) -> Column:
    """One form for the addresses of a page: no scheme, query, fragment, ``www.``, file ending or closing slash."""
    return F.concat(F.regexp_replace(host, r"^(www\.)+|:[0-9]*$", ""), F.regexp_replace(path, r"(/index)?(\.html?)?/*$", ""))


def rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule for the host or a domain above it whose path the path starts with: (rule, verdict), or null."""
    fitting = F.lit(None)
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        fitting = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _place(url: Column, blocks: Column) -> tuple[Column, Column]:
    """The block of the filter that a URL belongs to and the bits that it sets there."""
    hashed = F.xxhash64(url, F.lit(1))
    bits = F.lit(0).cast("long")
    for k in range(MARKS):
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(hashed, 6 * k).bitwiseAND(63).cast("int"))
        bits = bits.bitwiseOR(bit)
    return F.pmod(F.xxhash64(url), blocks), bits


def filter_size(listed: DataFrame) -> DataFrame:
    """One row: how many blocks the filter of these URLs has, ``MOST_BLOCKS`` at most."""
    return listed.agg(F.greatest(F.lit(1), F.least(F.lit(MOST_BLOCKS), F.ceil(F.count("*") / IN_BLOCK))).cast("long").alias("blocks"))


def bloom_filter(listed: DataFrame, blocks: Column) -> DataFrame:
    """The filter of the column ``url``: at most one row of bits for each block."""
    block, bits = _place(F.col("url"), blocks)
    return listed.select(block.alias("block"), bits.alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits"))


def judge(pages: DataFrame, listed: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Allow or block every page by its URL.

    Needs columns page_id and url; others are ignored. ``listed`` has canonical
    URLs to block in its column ``url`` (see :func:`canonical`), repeats, nulls
    and empty ones allowed, and may itself be empty. A rule that
    fits decides; other pages are blocked if they are listed. Returns page_id,
    host, path, rule (null where none fits) and verdict. A null URL, or one
    without ``://``, has an empty host and path, and is allowed. Repeated rows
    of ``pages`` stay.
    """
    listed = listed.select("url").filter("url <> ''").distinct()
    blocks = filter_size(listed).scalar()
    own = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    own = own.withColumn("fit", rule(F.col("host"), F.col("path"), rules)).withColumn("page_url", canonical(F.col("host"), F.col("path")))
    block, bits = _place(F.col("page_url"), blocks)
    own = own.withColumn("page_block", block).withColumn("page_bits", bits)
    seen = F.broadcast(bloom_filter(listed, blocks))
    own = own.join(seen, own["page_block"] == seen["block"], "left")
    possible = F.col("fit").isNull() & F.coalesce(F.col("bits").bitwiseAND(F.col("page_bits")) == F.col("page_bits"), F.lit(False))

    def out(rows: DataFrame, verdict: Column) -> DataFrame:
        return rows.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", verdict).alias("verdict"))

    hits = own.filter(possible).drop("block", "bits").join(listed, F.col("page_url") == listed["url"], "left")
    return out(own.filter(~possible), F.lit("allow")).union(out(hits, F.when(F.col("url").isNull(), "allow").otherwise("block")))
