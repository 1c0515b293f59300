"""Document fingerprints as Merkle trees.

A text is divided into sections (at blank lines), paragraphs (lines) and short
phrases. The hash of a branch is made of the hashes below it, so equal roots mean
equal texts, and where roots differ, the branches that differ lead to the edits.

A phrase ends where a hash of its last two bytes says so. That works in any script,
and an edit changes only the phrases that it touches.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import bound

TOGETHER = 2_000  # documents, on average, in a run of neighbours
MOST_RUNS = 100_000
PHRASE = 10  # bytes in a phrase, on average
LONGEST = 64


def _phrase_pattern() -> str:
    """Matches a phrase in a text whose bytes are read as Latin-1: up to two bytes whose hashes add up to a multiple of ``PHRASE``."""
    def those(place: int, rest: int) -> str:
        return "[" + "".join(f"\\x{b:02x}" for b in range(256) if zlib.crc32(bytes([place, b])) % PHRASE == rest) + "]"

    ends = "|".join(those(0, k) + those(1, -k % PHRASE) for k in range(PHRASE))
    return rf"(?s).{{1,{LONGEST - 1}}}?(?:(?<={ends})|\z)|.{{{LONGEST}}}"


PHRASES = _phrase_pattern()


def _hashed(below: Column) -> Column:
    """The hash of a branch, made of the hashes below it."""
    return F.sha2(F.concat_ws(",", below).cast("binary"), 256)


def tree(text: Column) -> Column:
    """The tree of a text: the hashes of its paragraphs by section, and the different branches of all levels (phrases, paragraphs and sections). A null text counts as empty."""
    def phrases(paragraph: Column) -> Column:
        found = F.regexp_extract_all(F.decode(paragraph.cast("binary"), "ISO-8859-1"), F.lit(PHRASES), F.lit(0))
        return F.transform(found, lambda p: F.sha2(p.cast("binary"), 256))

    def branches(leaves: Column, paragraphs: Column) -> Column:
        # A branch without siblings is all of its parent, so it says nothing new.
        siblings = F.filter(F.concat(paragraphs, F.array(F.transform(paragraphs, _hashed))), lambda those: F.size(those) > 1)
        every = F.flatten(F.concat(F.flatten(leaves), siblings))
        return F.struct(paragraphs.alias("paragraphs"), F.array_distinct(F.transform(every, lambda b: F.xxhash64(b))).alias("branches"))

    leaves = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), lambda s: F.transform(F.split(s, "\n"), phrases))
    return bound(leaves, lambda known: bound(F.transform(known, lambda s: F.transform(s, _hashed)), lambda paragraphs: branches(known, paragraphs)))


def sections(of: Column) -> Column:
    """The hashes of a tree's sections."""
    return F.transform(of["paragraphs"], _hashed)


def root(of: Column) -> Column:
    """The hash of a whole tree."""
    return _hashed(sections(of))


def likeness(a: Column, b: Column) -> Column:
    """The share of two trees' branches, from phrases up to sections, that both have: 1 for equal texts, 0 for texts with nothing in common."""
    both = F.size(F.array_intersect(a["branches"], b["branches"]))
    either = F.size(a["branches"]) + F.size(b["branches"]) - both
    return F.when(either > 0, both / either).otherwise(1.0)  # only empty texts have no branches


def differing_paragraphs(a: Column, b: Column) -> Column:
    """Where ``a`` differs from ``b``: (section, paragraph), both from 0. Sections that ``b`` also has aren't looked into."""
    other = sections(b)
    known = F.flatten(b["paragraphs"])
    branches = F.transform(a["paragraphs"], lambda s, i: F.when(
        F.array_contains(other, _hashed(s)), F.array().cast("array<struct<section:int,paragraph:int>>"),
    ).otherwise(F.filter(
        F.transform(s, lambda p, j: F.when(~F.array_contains(known, p), F.struct(i.alias("section"), j.alias("paragraph")))), lambda x: x.isNotNull(),
    )))
    return F.flatten(branches)


def with_next(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Documents in runs of neighbours by doc_id, so that ``lead`` over the returned window finds the next document; after the last comes the first.

    Ids chosen by a hash start the runs, whatever the ids' range. The first
    document of a run also stands, as a guest, at the end of the run before.
    """
    n = docs.count()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(max(TOGETHER, n // MOST_RUNS))) == 0
    first = docs.agg(F.min("doc_id")).first()[0]
    starts = sorted(r["doc_id"] for r in docs.filter(chosen).select("doc_id").collect())  # about MOST_RUNS ids at most
    array = F.expr(f"array({', '.join(f'{s}L' if s > -(1 << 63) else f'bigint({s})' for s in starts)})").cast("array<long>")

    def halve(range_: Column, _: Column) -> Column:
        middle = F.floor((range_["low"] + range_["high"]) / 2).cast("int")
        below = (range_["low"] < range_["high"]) & (F.get(array, middle) <= F.col("doc_id"))
        return F.struct(F.when(below, middle + 1).otherwise(range_["low"]).alias("low"), F.when(below, range_["high"]).otherwise(middle).alias("high"))

    steps = F.sequence(F.lit(1), F.lit(len(starts).bit_length() + 1))
    run = F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.lit(len(starts)).alias("high")), halve, lambda r: r["low"])
    places = F.filter(F.array(
        F.struct(F.col("run").alias("run"), F.lit(0).alias("guest")),
        F.when(chosen, F.struct((F.col("run") - 1).alias("run"), F.lit(1).alias("guest"))),
        F.when(F.col("doc_id") == F.lit(first), F.struct(F.lit(len(starts)).alias("run"), F.lit(2).alias("guest"))),
    ), lambda x: x.isNotNull())
    placed = docs.withColumn("run", run).withColumn("place", F.explode(places)).withColumn("run", F.col("place.run")).withColumn("guest", F.col("place.guest")).drop("place")
    return placed, Window.partitionBy("run").orderBy(F.col("guest") == 2, "doc_id")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited copy of it, and compare both and the next document.

    The copy's second half (by code points, rounded down) is replaced by as many
    from the start of the next document by doc_id, or all it has. Needs columns
    doc_id (unique) and text; others are ignored; a null text counts as empty.
    Returns doc_id, n_chars, edited (text), fingerprint, edited_fingerprint,
    near_edited and near_next. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    placed, order = with_next(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.lead("text").over(order), F.lit(1), half))
    trees = placed.withColumn("edited", edited).withColumn("tree", tree(F.col("text")))
    trees = trees.withColumn("next_tree", F.lead("tree").over(order)).filter("guest = 0").withColumn("edited_tree", tree(F.col("edited")))
    return trees.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "edited",
        root(F.col("tree")).alias("fingerprint"), root(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"), likeness(F.col("tree"), F.col("next_tree")).alias("near_next"),
    )


def with_digest(compared: DataFrame) -> DataFrame:
    """The result of :func:`compare_edits` with the SHA-256 of the edited text in its place."""
    digest = F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")
    return compared.select("doc_id", "n_chars", digest, "fingerprint", "edited_fingerprint", "near_edited", "near_next")
