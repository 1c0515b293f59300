"""Removing long passages that occur more than once anywhere in a corpus.

The corpus is seen as a de Bruijn graph of word k-mers. Only some k-mers are
nodes: from every window of words the one with the smallest hash, so equal
windows always pick equal nodes. The stretch of text whose windows pick a node
is an edge at that node. A repeated node with one kind of edge lies inside a
path that never branches, and the whole stretch is repeated. Where a node has
several kinds of edge, paths part: there each kind sends one stretch, found by
its source coordinates, to be compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.frames import settle

NODE = 8  # words in a k-mer
STEPS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F)  # odd multipliers of the polynomial hashes


@lru_cache(len(STEPS))
def _powers(step: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of an odd number modulo 2^64 and of its inverse."""
    each = [np.full(size, s, np.uint64) for s in (step, pow(step, -1, 1 << 64))]
    for powers in each:
        powers[:1] = 1
        np.multiply.accumulate(powers, out=powers)
    return each[0], each[1]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Spans:
    """Hashes of any stretches of a sequence of numbers, each in constant time."""

    def __init__(self, values: np.ndarray, step: int):
        size = 1 << max(12, int(len(values)).bit_length())
        powers, self.inverse = _powers(step, size)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[: len(values)], dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a text and where its words start and end."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    turns = np.flatnonzero(np.diff(inside))
    return raw, turns[::2], turns[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    raw, starts, ends = word_bounds((text or "").encode("utf-8", "surrogatepass"))
    return Spans(raw.astype(np.uint64) + np.uint64(1), STEPS[0]).hashes(starts, ends)


def stretches(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """For each node that windows of a text pick: the first and last of these windows, the node's hash and the edge's."""
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 4
    spans = Spans(words, STEPS[1])
    starts = np.arange(len(words) - NODE + 1)
    nodes = spans.hashes(starts, starts + NODE)
    picked = np.lib.stride_tricks.sliding_window_view(nodes, window - NODE + 1).argmin(axis=1) + np.arange(len(words) - window + 1)
    first = np.flatnonzero(np.diff(picked, prepend=-1))
    last = np.append(first[1:], len(picked)) - 1
    return first, last, nodes[picked[first]].view(np.int64), spans.hashes(first, last + window).view(np.int64)


def edges(docs: DataFrame, window: int) -> DataFrame:
    """The edges of every document: doc_id, first and last window, node and edge."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(word_hashes(t.as_py()), window) for t in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
            columns = [np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in range(4)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64())],
                names=["doc_id", "first", "last", "node", "edge"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, first int, last int, node long, edge long")


def windows(texts: DataFrame, window: int) -> DataFrame:
    """Two independent hashes of every window in the given stretches of each text (``spans``: first and last window)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
            for doc, text, spans in zip(*(batch.column(k).to_pylist() for k in range(3))):
                words = word_hashes(text)
                starts = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans])
                for column, values in zip(out, (np.full(len(starts), doc), starts, *(Spans(words, step).hashes(starts, starts + window).view(np.int64) for step in STEPS[1:]))):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), t) for c, t in zip(out, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], names=["doc_id", "first", "one", "two"])

    return texts.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, first int, one long, two long")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Every run of windows whose words also start elsewhere: doc_id, first, last."""
    nodes = edges(docs, window).groupBy("node").agg(F.count("*").alias("n"), F.min("edge").alias("low"), F.max("edge").alias("high"))
    nodes = nodes.filter("n > 1").select("node", (F.col("low") != F.col("high")).alias("parts"))
    repeated = settle(edges(docs, window).join(nodes, "node"))
    inside = repeated.filter("not parts").select("doc_id", "first", "last")

    parting = repeated.filter("parts").drop("parts")
    kinds = settle(parting.groupBy("node", "edge").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("source")))
    along = parting.join(kinds.filter("n > 1").select("node", "edge"), ["node", "edge"]).select("doc_id", "first", "last")

    sources = kinds.select("source.*").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    compared = windows(docs.join(sources, "doc_id"), window)
    twice = compared.groupBy("one", "two").agg(F.count("*").alias("n")).filter("n > 1").select("one", "two")
    beside = compared.join(twice, ["one", "two"]).select("doc_id", "first", F.col("first").alias("last"))
    return inside.union(along).union(beside)


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Take every passage of at least ``window`` words that occurs more than once out of all documents.

    Needs columns doc_id (unique) and text; others are ignored. A word goes if it
    lies in ``window`` consecutive words that also start at another place, in the
    same document or another. Returns doc_id, n_words, n_removed and kept (the
    words left, joined by single spaces). Null and blank texts have no words;
    texts shorter than the window lose none. Rows without a doc_id are left out. An empty table gives an empty result.
    """
    # The filter makes every join below read the same shuffled texts.
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    found = repeated_windows(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                totals.append(len(words))
                if spans:
                    cover = np.zeros(len(words) + 1, np.int64)
                    np.add.at(cover, [s["first"] for s in spans], 1)
                    np.add.at(cover, [s["last"] + window for s in spans], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(found, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(clean, "doc_id long, n_words long, n_removed long, kept string")


def with_digest(cleaned: DataFrame) -> DataFrame:
    """The result of :func:`without_repeats` with the SHA-256 of the kept words in their place."""
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
