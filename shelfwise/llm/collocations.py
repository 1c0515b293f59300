"""Phrases whose words occur together far more often than alone, by best-first growth.

The score of a phrase compares its count with those of its two parts. A phrase is
never more frequent than its second part, so its first word alone bounds the
score: the rarer the word, the higher the scores that may grow from it. Phrases
grow word by word from the rarest first words. Growth ends in a language once as
many phrases as wanted score above the bound of all first words that are left.

The corpus is stored once as word numbers, with a vocabulary for each block of
texts, so that every step of growth reads numbers instead of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import settle

# For bytes.translate on UTF-8: A-Z in lower case, a point for whatever ends a piece, a space for a tab.
PIECES = bytes(ord(".") if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
BLOCK = 1_000_000  # words, about, that share a vocabulary
FILTER = 1 << 26  # bits of the largest filter
SPREAD = np.uint64(0x9E3779B97F4A7C15)
RESULT = "lang string, phrase string, a long, l long, r long, n long, score long"
COUNTED = "lang string, phrase string, size int, n long, before long, after long"


def encoded(docs: DataFrame) -> DataFrame:
    """The texts of each language in blocks: lang, n_words, vocabulary and the words' numbers in it (32-bit; 0 ends a piece)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[str, list[bytes]] = {}
        total = 0

        def full() -> pa.RecordBatch:
            coded = [pa.array([b".", *words], pa.binary()).dictionary_encode() for words in blocks.values()]
            numbers = [c.indices.to_numpy().astype("<i4") for c in coded]
            columns = [
                pa.array(list(blocks), pa.string()), pa.array([np.count_nonzero(n) for n in numbers], pa.int64()),
                pa.array([c.dictionary for c in coded], pa.list_(pa.binary())), pa.array([n.tobytes() for n in numbers], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["lang", "n_words", "vocabulary", "numbers"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or b"").translate(PIECES).replace(b".", b" . ").split()
                blocks.setdefault(lang, []).extend((*words, b"."))
                total += len(words)
                if total >= BLOCK:
                    yield full()
                    blocks, total = {}, 0
        yield full()

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary"))
    return texts.mapInArrow(encode, "lang string, n_words long, vocabulary array<binary>, numbers binary")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    for batch in batches:
        for lang, vocabulary, numbers in zip(*(batch.column(name) for name in ("lang", "vocabulary", "numbers"))):
            yield lang.as_py(), vocabulary.values, np.frombuffer(numbers.as_py(), "<i4")


def word_counts(blocks: DataFrame, least: int) -> DataFrame:
    """lang, phrase (one word) and n of the words that occur ``least`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, vocabulary, numbers in _blocks(batches):
            n = np.bincount(numbers, minlength=len(vocabulary))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * (len(n) - 1), pa.string()), vocabulary[1:].cast(pa.string()), pa.array(n[1:], pa.int64())], names=["lang", "phrase", "n"])

    counts = blocks.mapInArrow(count, "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _followed(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each."""
    mixed = (phrases ^ words) * SPREAD
    return mixed ^ mixed >> np.uint64(31)


class Filter:
    """A set of phrases as one bit for each of their hashes: others may pass as well, which costs time but changes no count."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64(64 * len(self.bits) - 1)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def filter_of(phrases: DataFrame) -> Filter:
    """The filter of lang and phrase. It has sixteen bits or more for each, up to ``FILTER`` in all."""
    size = min(FILTER, max(64, 1 << (16 * phrases.count()).bit_length()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = []
            for lang, phrase in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                mixed = _hashes([lang.encode()])
                for word in _hashes(phrase.split(b" ")):
                    mixed = _followed(mixed, word)
                places.append(int(mixed[0]) & (size - 1))
            at = np.array(places, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], names=["block", "bits"])

    rows = phrases.select("lang", F.col("phrase").cast("binary")).mapInArrow(place, "block long, bits long")
    found = rows.groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()  # at most FILTER / 64 rows
    bits = np.zeros(size // 64, np.uint64)
    bits[found["block"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return Filter(bits)


def grown(blocks: DataFrame, words: Filter, wanted: Filter, known: int | None, sizes: range, least: int) -> DataFrame:
    """Phrases with a number of words in ``sizes`` that occur ``least`` times or more.

    All their words must pass ``words``, and their first ``known`` words, or the
    whole phrase if None, must pass ``wanted``. Returns lang, phrase, size, n
    and whole: whether no one word stands before, or after, every occurrence.
    """
    shared = blocks.sparkSession.sparkContext.broadcast((words, wanted))  # bounded by FILTER

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, wanted = shared.value
        for lang, vocabulary, numbers in _blocks(batches):
            hashes = _hashes(vocabulary.to_pylist())
            hashes[0] = 0
            single = _followed(_hashes([lang.encode()]), hashes)
            usable = words(single)
            usable[0] = False
            text = np.concatenate([[0], numbers, np.zeros(sizes.stop, np.int64)]).astype(np.int64)
            open_ = usable[text]
            at = np.flatnonzero(open_)
            phrase, mixed = text[at], single[text[at]]
            for size in range(1, sizes.stop):
                if size > 1:
                    more = open_[at + size - 1]
                    at, phrase, mixed = at[more], phrase[more], mixed[more]
                    last = text[at + size - 1]
                    phrase, mixed = phrase * len(vocabulary) + last, _followed(mixed, hashes[last])
                if size == known:
                    own = wanted(mixed)
                    at, phrase, mixed = at[own], phrase[own], mixed[own]
                if size == 1 or not len(at):
                    continue
                order = np.argsort(phrase)
                new = np.append(True, np.diff(phrase[order]) != 0)
                starts = np.flatnonzero(new)
                phrase[order] = np.cumsum(new) - 1  # numbers that leave room for the next word
                if size not in sizes:
                    continue
                first, n = at[order[starts]], np.diff(np.append(starts, len(at)))
                beside = [hashes[text[at[order] + shift]] for shift in (-1, size)]
                beside = [np.where((low := np.minimum.reduceat(b, starts)) == np.maximum.reduceat(b, starts), low, 0).view(np.int64) for b in beside]
                if known is None:
                    own = wanted(mixed[order[starts]])
                    first, n, beside = first[own], n[own], [b[own] for b in beside]
                joined = pc.binary_join_element_wise(*(vocabulary.take(pa.array(text[first + k])) for k in range(size)), b" ")
                columns = [pa.array([lang] * len(n), pa.string()), joined.cast(pa.string()), pa.array(np.full(len(n), size, np.int32)), pa.array(n, pa.int64()), *map(pa.array, beside)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "size", "n", "before", "after"])

    counts = blocks.mapInArrow(count, COUNTED).groupBy("lang", "phrase", "size")
    counts = counts.agg(F.sum("n").alias("n"), *(f(side).alias(f"{f.__name__}_{side}") for f in (F.min, F.max) for side in ("before", "after"))).filter(F.col("n") >= least)
    apart = [(F.col(f"min_{side}") != F.col(f"max_{side}")) | (F.col(f"min_{side}") == 0) for side in ("before", "after")]
    return counts.select("lang", "phrase", "size", "n", (apart[0] & apart[1]).alias("whole"))


def frontiers(words: DataFrame, most: int = 1 << 20) -> dict[str, list[tuple[int, int]]]:
    """For each language the steps of growth, as the least and largest count of the first words that each takes.

    A step takes a third of the occurrences of all these words, or ``most`` words, about.
    """
    level = F.floor(F.log2("n") * 8)
    rows = words.groupBy("lang", level.alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("total"), F.min("n").alias("low"), F.max("n").alias("high")).orderBy("lang", "low").collect()
    steps: dict[str, list[tuple[int, int]]] = {}
    for lang in {r["lang"] for r in rows}:
        own = [r for r in rows if r["lang"] == lang]
        third, steps[lang], taken, count, low = sum(r["total"] for r in own) / 3, [], 0, 0, None
        for r in own:
            low, taken, count = low or r["low"], taken + r["total"], count + r["words"]
            if taken >= third or count >= most or r is own[-1]:
                steps[lang].append((low, r["high"]))
                taken, count, low = 0, 0, None
    return steps


def parts(phrases: DataFrame) -> DataFrame:
    """Each phrase once for every cut: its words up to there (head) and after it (tail)."""
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    return cuts.withColumns({"head": F.array_join(F.slice(words, F.lit(1), F.col("cut")), " "), "tail": F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " ")})


def scored(phrases: DataFrame, known: DataFrame, totals: DataFrame) -> DataFrame:
    """Add n (words of the language), l and r (the counts of the parts) and score, each for the cut with the lowest score."""
    cuts = parts(phrases)
    for part, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    score = F.expr("(1000 * cast(a as decimal(16, 0)) * cast(n as decimal(16, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    cuts = cuts.join(totals, "lang").withColumn("lowest", F.struct(score.alias("score"), "cut", "l", "r"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min("lowest").alias("lowest"))
    return best.select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def mine(docs: DataFrame, longest: int = 5, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of each language whose words attract each other most.

    Needs columns text and lang; others are ignored. A null lang is ``und``, a null
    text has no words. Phrases have 2 to ``longest`` words within a piece of text
    (up to a line end or one of ``.,;:!?``), A-Z in lower case, and occur ``least``
    times or more. One that always stands in the same longer phrase is left out. Returns lang, rank
    (from 1; by score, then count, then phrase), phrase, a (its count), l and r (the
    counts of its parts), n (words of the language) and score, 1000 * a * n / (l * r)
    rounded down, for the cut with the lowest score. Repeated rows count each time. An empty table gives an empty result.
    """
    blocks = settle(encoded(docs))
    totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    n = {r["lang"]: r["n"] for r in totals.collect()}
    words = settle(word_counts(blocks, least))
    frequent, steps = filter_of(words), frontiers(words)
    known = words.select("lang", "phrase", "n")
    results = docs.sparkSession.createDataFrame([], RESULT)
    while steps:
        now = {lang: own.pop(0) for lang, own in steps.items()}
        own_blocks = blocks.filter(F.col("lang").isin(list(now)))
        bounds = F.create_map(*(x for lang, step in now.items() for x in (F.lit(lang), F.array(*map(F.lit, step)))))[F.col("lang")]
        first = words.filter(F.col("n").between(bounds[0], bounds[1]))

        def starting(phrases: DataFrame) -> DataFrame:
            return phrases.withColumn("first", F.split_part("phrase", F.lit(" "), F.lit(1))).join(first.select("lang", F.col("phrase").alias("first")), ["lang", "first"], "left_semi").drop("first")

        pairs = settle(starting(grown(own_blocks, frequent, filter_of(first), 1, range(2, 3), least)))
        longer = settle(starting(grown(own_blocks, frequent, filter_of(pairs), 2, range(3, longest + 1), least)))
        phrases = pairs.union(longer)
        known = known.union(phrases.select("lang", "phrase", "n"))
        phrases = phrases.filter(F.col("whole") | (F.col("size") == longest))
        tails = parts(phrases).select("lang", F.col("tail").alias("phrase")).filter("instr(phrase, ' ') > 0").distinct()
        tails = settle(tails.join(known, ["lang", "phrase"], "left_anti"))
        counted = grown(own_blocks, frequent, filter_of(tails), None, range(2, longest), least)
        known = known.union(settle(counted.join(tails, ["lang", "phrase"], "left_semi").select("lang", "phrase", "n")))
        results = results.union(settle(scored(phrases, known, totals)))

        steps = {lang: own for lang, own in steps.items() if own}
        limit = F.create_map(F.lit(""), F.lit(0), *(x for lang, own in steps.items() for x in (F.lit(lang), F.lit(1000 * n[lang] // own[0][0]))))
        above = {r["lang"]: r["count"] for r in results.filter(F.col("score") > limit[F.col("lang")]).groupBy("lang").count().collect()}
        steps = {lang: own for lang, own in steps.items() if above.get(lang, 0) < most}
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = results.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
