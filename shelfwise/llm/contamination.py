"""Finding the passages of test sets in training documents.

Each task indexes its documents in shards. An index holds the words before the
sorted suffixes of a shard as a wavelet matrix, whose ranks narrow down, from a
phrase's last word to its first, which suffixes start with the phrase. Every
eighth place of the text is kept with its suffix; other suffixes step back through
the text until they meet one. The places of all phrases merge into the spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.frames import folding

WORDS = folding("[^0-9A-Za-z]")
ORIGINAL_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SHARD = 1 << 20  # words of an index, about
PART = 1000  # words of a document that are indexed as one text; longer ones are cut, with an overlap
SAMPLED = 8
BLOCK = 2_000_000  # words of test items, about, that are searched for at a time
HITS = "doc_id long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"


class Bits:
    """A row of bits that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        inside = self.blocks[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[at >> 6] + np.bitwise_count(inside)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.blocks[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``words`` start, in order. Each 0 ends a text: a suffix is compared up to there, then by its place."""
    ends = np.flatnonzero(words == 0)
    rank = words.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    key = rank << 42 | np.roll(rank, -1) << 21 | np.roll(rank, -2)
    order = np.argsort(key)
    tied, starts, key = np.arange(len(words)), order, key[order]
    compared = 3
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[starts] = tied[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        left = ~(new & np.append(new[1:], True))
        if not left.any():
            return order
        tied, starts = tied[left], starts[left]
        key = rank[starts] << 32 | rank[starts + compared]
        turn = np.argsort(key)
        starts, key = starts[turn], key[turn]
        order[tied] = starts
        compared *= 2


class Index:
    """An index of texts of numbered words, each text with a 0 before and after it."""

    def __init__(self, words: np.ndarray):
        order = suffix_order(words)
        sampled = order % SAMPLED == 0
        sampled |= words[order - 1] == 0  # a text's first word: nothing before it belongs to the text
        self.sampled, self.places = Bits(sampled), order[sampled]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(words))])
        self.levels: list[tuple[int, int, Bits]] = []
        column = words.astype(np.int32)[order - 1]
        for bit in reversed(range(max(1, int(words.max()).bit_length()))):
            ones = column & (1 << bit) != 0
            self.levels.append((bit, len(ones) - int(ones.sum()), Bits(ones)))
            column = np.concatenate([column[~ones], column[ones]])
        starts = np.flatnonzero(np.diff(column, prepend=-1))
        self.starts = np.zeros(len(self.first), np.int64)
        self.starts[column[starts]] = starts

    def before(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the suffixes with ``word`` in front of them are, of those before ``at``, when all are sorted: one past the last."""
        where = at
        for bit, zeros, bits in self.levels:
            ones = bits.ones(where)
            where = np.where(word >> bit & 1, zeros + ones, where - ones)
        return self.first[word] + where - self.starts[word]

    def step_back(self, at: np.ndarray) -> np.ndarray:
        """The suffix that starts one word earlier in the text."""
        where, word = at, np.zeros(len(at), np.int64)
        for bit, zeros, bits in self.levels:
            one, ones = bits[where], bits.ones(where)
            where = np.where(one, zeros + ones, where - ones)
            word |= one.astype(np.int64) << bit
        return self.first[word] + where - self.starts[word]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of the phrases: the phrase's row and the place in the text.

        A row has a phrase's words from the last to the first, then zeros; -1 is a word that the index doesn't have.
        """
        found = np.flatnonzero((phrases >= 0).all(axis=1) & (phrases[:, 0] > 0))
        low, high = self.first[phrases[found, 0]], self.first[phrases[found, 0] + 1]
        for column in phrases.T[1:]:
            word = column[found]
            more = word > 0
            low[more], high[more] = self.before(word[more], low[more]), self.before(word[more], high[more])
            some = low < high
            found, low, high = found[some], low[some], high[some]
        sizes = high - low
        rows = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        steps, places, open_ = 0, np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(open_):
            known = self.sampled[rows]
            places[open_[known]] = self.places[self.sampled.ones(rows[known])] + steps
            open_, rows, steps = open_[~known], self.step_back(rows[~known]), steps + 1
        return np.repeat(found, sizes), places


class Phrases:
    """The distinct windows of some test items, each with the items that have it."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        owners: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            words = (text or "").encode("utf-8", "surrogatepass").translate(WORDS).split()
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[at : at + window]), set()).add(item)
        self.owners = list(map(sorted, owners.values()))
        self.sizes = np.array(list(map(len, owners)), np.int64)
        self.words = sorted({w for phrase in owners for w in phrase})
        number = {w: i for i, w in enumerate(self.words)}
        self.rows = np.full((len(owners), window), -1, np.int64)
        for row, phrase in zip(self.rows, owners):
            row[: len(phrase)] = [number[w] for w in reversed(phrase)]

    def numbered(self, vocabulary: pa.Array) -> np.ndarray:
        """The phrases in the numbers of an index's vocabulary, as :meth:`Index.find` takes them."""
        own = pc.fill_null(pc.index_in(pa.array(self.words, pa.binary()), value_set=vocabulary), -1).to_numpy()
        return np.where(self.rows < 0, 0, np.append(own, 0)[self.rows])


class Shard:
    """Words of documents that are indexed together."""

    def __init__(self, size: int, part: int):
        self.size, self.part = size, part
        self.words, self.parts = [b""], []

    def add(self, doc: int, words: list[bytes], overlap: int) -> Iterator[Shard]:
        """Take in a document; gives out the shard each time it is full."""
        for start in range(0, max(1, len(words)), self.part):
            context = min(start, overlap)
            self.parts.append((len(self.words), context, min(self.part, len(words) - start), doc, start))
            if words:
                self.words += words[start - context : start + self.part + overlap]
                self.words.append(b"")
            if len(self.words) >= self.size:
                yield self
                self.words, self.parts = [b""], []

    def hits(self, phrases: Phrases) -> pa.RecordBatch:
        """A row for each part of a document: its words, the spans that phrases cover, and the items they are from."""
        coded = pa.array(self.words, pa.binary()).dictionary_encode()
        at, context, size, doc, offset = np.array(self.parts, np.int64).reshape(-1, 5).T
        spans, items = [[] for _ in doc], [set() for _ in doc]
        if len(self.words) > 1 and len(phrases.sizes):
            phrase, place = Index(coded.indices.to_numpy().astype(np.int64)).find(phrases.numbered(coded.dictionary))
            filled = np.flatnonzero(size)
            own = filled[np.searchsorted(at[filled], place, side="right") - 1]
            for part, k in np.unique(np.stack([own, phrase]), axis=1).T.tolist():
                items[part].update(phrases.owners[k])
            change = np.zeros(len(self.words) + 1, np.int64)
            np.add.at(change, place, 1)
            np.add.at(change, place + phrases.sizes[phrase], -1)
            turns = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).reshape(-1, 2)
            own = filled[np.searchsorted(at[filled], turns[:, 0], side="right") - 1]
            shift = at[own] + context[own]
            for part, start, end in zip(own.tolist(), np.maximum(turns[:, 0] - shift, 0).tolist(), np.minimum(turns[:, 1] - shift, size[own]).tolist()):
                if start < end:
                    spans[part].append({"start": int(offset[part]) + start, "end": int(offset[part]) + end})
        types = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string()))
        columns = (doc, size, spans, list(map(list, items)))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "n_words", "spans", "items"])


def _searched(docs: DataFrame, items: DataFrame, window: int, sizes: tuple[int, int]) -> DataFrame:
    rows = [(r["item"], r["text"]) for r in items.select("item", "text").collect()]  # about BLOCK words
    phrases = docs.sparkSession.sparkContext.broadcast(Phrases(rows, window))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(*sizes)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or b"").translate(WORDS).split()
                for full in shard.add(doc, words, window - 1):
                    yield full.hits(phrases.value)
        yield shard.hits(phrases.value)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(search, HITS)


def find(docs: DataFrame, items: DataFrame, window: int = 10, sizes: tuple[int, int] = (SHARD, PART)) -> DataFrame:
    """Find every window of ``window`` consecutive words of test items in the documents.

    Needs doc_id and text in ``docs``, item_id and text in ``items``; other columns
    are ignored. Words are runs of letters, digits and characters beyond ASCII, A-Z
    in lower case. An item of fewer words is one window; one without words, such as
    a null text, has none. Returns per document doc_id, n_words, n_hit (words inside
    an occurrence), spans (the runs of such words, counted from 0, end exclusive)
    and items (whose windows occur, in order). ``sizes`` bound the words of an index
    and of a text in it, and don't change the result. Rows that share a doc_id count as
    one document, rows that share an item_id as one item. Without items nothing is hit; without documents the result is empty.
    """
    items = items.select(F.col("item_id").cast("string").alias("item"), "text").filter("item is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // (6 * BLOCK) + 1
    found = None
    for block in range(blocks):
        own = _searched(docs, items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block), window, sizes)
        found = own if found is None else found.union(own.withColumn("n_words", F.lit(0).cast("long")))
    each = found.groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"), F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for spans in batch.column(2).to_pylist():
                own: list[dict] = []
                for span in spans:
                    if own and span["start"] <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], span["end"])
                    else:
                        own.append(span)
                merged.append(own)
            hit = pa.array([sum(s["end"] - s["start"] for s in own) for own in merged], pa.int64())
            columns = [batch.column(0), batch.column(1), hit, pa.array(merged, batch.column(2).type), batch.column(3)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_hit", "spans", "items"])

    return each.mapInArrow(merge, HITS.replace("spans", "n_hit long, spans", 1))


def removed(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents without the spans that :func:`find` gives for them; what stood around a span stays, and so do all other columns."""

    def cut(text: str | None, spans: list | None) -> str | None:
        if not spans:
            return text
        words = [m.span() for m in ORIGINAL_WORD.finditer(text)]
        borders = [0, *(x for s in spans for x in (words[s["start"]][0], words[s["end"] - 1][1])), len(text)]
        return "".join(text[a:b] for a, b in list(pairwise(borders))[::2])

    spans = found.filter("n_hit > 0").select(F.col("doc_id").alias("hit_doc_id"), F.col("spans").alias("hit_spans"))
    joined = docs.join(spans, F.col("doc_id") == F.col("hit_doc_id"), "left")
    return joined.withColumn("text", F.udf(cut, "string", useArrow=True)("text", "hit_spans")).select(*docs.columns)
