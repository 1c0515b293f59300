"""Packing documents into fixed-length training sequences.

How documents combine depends only on their lengths, so the plan is made on the
histogram of lengths, which has no more bins than a sequence has tokens, whatever
the corpus holds. Patterns of two or three lengths that fill a sequence exactly
are enumerated, non-negative least squares fits how often each repeats, the
repeats are rounded, and what is left over is packed best-fit, longest first.
The plan names places by length and rank; documents take theirs in parallel.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import settle

REMEMBERED = 160_000_000  # bytes of words and their ids, about, that a Python worker keeps
TOGETHER = 2_000_000  # characters of text whose new words are encoded in one call
RANKED_TOGETHER = 20_000  # pieces, on average, that one task puts in order
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class WordEncoder:
    """Token ids of words under a vocabulary in lower case whose tokens don't span white space, nor letters and punctuation."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known, self.size = {"": b""}, 0

    def _keep(self, word: str, ids: bytes) -> None:
        self.known[word] = ids
        self.size += len(word) + len(ids) + 200

    def learn(self, words: set[str]) -> None:
        """Encode words that aren't known yet: first what they consist of, as many differ only in case or closing punctuation."""
        split = {}
        for word in words:
            letters = word.rstrip(string.punctuation)
            split[word] = (letters.translate(LOWER), word[len(letters):]) if letters.isalpha() else (word, "")
        new = list({part for parts in split.values() for part in parts if part not in self.known})
        for part, own in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self._keep(part, np.array(own.ids, "<u4").tobytes())
        for word, (letters, rest) in split.items():
            if word not in self.known:
                self._keep(word, self.known[letters] + self.known[rest])

    def ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The token ids of each text as little-endian 32-bit integers."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text.replace("\n", " ").split(" "))
            size += len(text)
            if size > TOGETHER:
                yield from self._joined(waiting)
                waiting, size = [], 0
        yield from self._joined(waiting)

    def _joined(self, texts: list[list[str]]) -> Iterator[bytes]:
        if self.size > REMEMBERED:
            self.known, self.size = {"": b""}, 0
        if new := set().union(*texts).difference(self.known):
            self.learn(new)
        for words in texts:
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, vocabulary: str, limit: int, separator: int = 0) -> DataFrame:
    """Token counts and checksums of each document, cut where it is longer than ``limit`` tokens.

    ``vocabulary`` is a file of the ``tokenizers`` library as :class:`WordEncoder`
    needs it. Each document ends with the ``separator`` id, also where
    its text is null or empty. Returns doc_id, piece, start, length and
    ids_crc32 (of the ids as little-endian 32-bit integers).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        end = np.array([separator], "<u4").tobytes()
        for batch in batches:
            rows = []
            texts = (t or "" for t in batch.column(1).to_pylist())
            for doc, ids in zip(batch.column(0).to_pylist(), encoder(vocabulary).ids(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                    own = ids[at : at + 4 * limit]
                    rows.append((doc, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


@dataclass(frozen=True)
class Plan:
    """Places for runs of equally long pieces: the piece of length ``length`` and rank ``first + i`` goes to sequence ``sequence + i`` at ``offset``."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = self.length << 48 | self.first
        at = np.searchsorted(key, length << 48 | rank, side="right") - 1
        return self.sequence[at] + rank - self.first[at], self.offset[at]


def fitted_repeats(patterns: np.ndarray, have: np.ndarray, steps: int = 150) -> np.ndarray:
    """How often to repeat each pattern of lengths so that together they use ``have`` pieces of each length: non-negative least squares.

    Multiplicative updates keep every repeat non-negative and never raise the squared error.
    """
    used = [patterns[:, k] for k in range(patterns.shape[1])]
    have = have.astype(float)
    have[0] = 0  # length 0 fills up patterns of fewer pieces
    wanted = sum(have[u] for u in used)
    repeats = np.full(len(patterns), have.sum() / max(1, 3 * len(patterns)))
    for _ in range(steps):
        made = sum(np.bincount(u, repeats, len(have)) for u in used)
        made[0] = 0
        repeats *= wanted / np.maximum(sum(made[u] for u in used), 1e-12)
    return repeats


def plan_sequences(counts: dict[int, int], limit: int) -> Plan:
    """Put ``counts[length]`` pieces of each length into as few sequences of ``limit`` tokens as it can."""
    have = np.zeros(limit + 1, np.int64)
    for length, n in counts.items():
        have[length] = n
    left, taken = have.copy(), np.zeros(limit + 1, np.int64)
    runs: list[tuple[int, int, int, int]] = []
    total = 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        runs.append((length, int(taken[length]), sequence, offset))
        taken[length] += n
        left[length] -= n

    lengths = np.flatnonzero(have[:limit])
    a, b = np.meshgrid(lengths, np.union1d([0], lengths), indexing="ij")
    c = limit - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    patterns = np.stack([a[fits], b[fits], c[fits]], axis=1)
    patterns = patterns[(patterns[:, 2] == 0) | (have[patterns[:, 2]] > 0)]
    if len(patterns):
        summed = np.floor(np.cumsum(fitted_repeats(patterns, have)) + 0.5).astype(np.int64)
        repeats = np.diff(summed, prepend=0)
        for k in np.flatnonzero(repeats):
            own = [int(x) for x in patterns[k] if x]
            n = min(int(repeats[k]), *(int(left[x]) // own.count(x) for x in own))
            if n > 0:
                offset = 0
                for length in own:
                    put(length, n, total, offset)
                    offset += length
                total += n

    gaps: list[list[tuple[int, int]]] = [[] for _ in range(limit + 1)]  # by free room: first sequence, how many
    free = np.zeros(limit + 1, bool)
    for length in range(limit, 0, -1):
        while (n := int(left[length])) > 0:
            room = length + int(np.argmax(free[length:]))
            if free[room]:
                sequence, many = gaps[room].pop()
                if many > n:
                    gaps[room].append((sequence + n, many - n))
                free[room] = bool(gaps[room])
                many = min(many, n)
            else:
                many, room, sequence = -(-n // (limit // length)), limit, total
                total += many
            put(length, many, sequence, limit - room)
            gaps[room - length].append((sequence, many))
            free[room - length] = True
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return Plan(*table.T, total)


def with_rank(pieces: DataFrame, together: int = RANKED_TOGETHER) -> tuple[DataFrame, dict[int, int]]:
    """Number the pieces of each length from 0 (``rank``) and count them.

    A length that many pieces share is spread over several tasks by a hash of
    the piece, each with its own range of ranks.
    """
    n = pieces.count()
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n // together + 1)))
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = settle(sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("row", F.row_number().over(own) - 1).join(starts.drop("n"), ["length", "part"])
    counts = {r["length"]: r["n"] for r in starts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    return ranked.withColumn("rank", F.col("before") + F.col("row")).drop("part", "row", "before"), counts


def pack(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``limit`` tokens.

    Needs columns doc_id (unique) and text; others are ignored. Documents longer
    than ``limit`` are cut into full pieces and a rest; a null text counts as
    empty and takes its separator's one token. Returns the columns of
    :func:`token_pieces` with sequence_id and offset, the piece's place there.
    An empty table gives an empty result.
    """
    pieces = settle(token_pieces(docs, vocabulary, limit))
    ranked, counts = with_rank(pieces)
    plan = pieces.sparkSession.sparkContext.broadcast(plan_sequences(counts, limit))  # at most a few runs for each pattern of lengths

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["sequence_id"], rows["offset"] = plan.value.place(rows["length"].to_numpy(), rows.pop("rank").to_numpy())
            yield rows

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*columns, "rank").mapInPandas(place, f"{PIECES}, sequence_id long, offset long")
