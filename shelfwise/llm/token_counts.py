"""Exact token counts of every prefix of a text under a byte-level BPE vocabulary.

The encoding of a prefix is the encoding of a shorter prefix plus one last
token, so one pass over a text finds the last token, and with it the count, of
every prefix in turn. The counts are stored beside the text. Truncation and
budget questions ("how long is the first half in tokens", "where do 1,024
tokens end") are then answered by looking them up, without encoding again.

Texts are cut into units, each a run of white space and the word after it, at
which no token can cross, and the counts of a unit are remembered: a corpus has
far fewer different units than units.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How the vocabulary's tokenizer cuts a text before it merges bytes.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
UNITS = regex.compile(r"\p{White_Space}*\P{White_Space}+|\p{White_Space}+")
BLANK_START = regex.compile(r"^\p{White_Space}+")
CONTRACTIONS = ("'re", "'ve", "'ll")
REMEMBERED = 600_000  # entries of each kind that a Python worker keeps


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class PrefixCounter:
    """Token counts of all prefixes under one vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        letters = byte_letters()
        self.letters = dict(enumerate(letters))
        names = [*letters, *(a + b for a, b in merges)]
        self.number = {name: i for i, name in enumerate(names)}
        self.halves = {self.number[a + b]: (self.number[a], self.number[b]) for a, b in merges}
        self.rank = {halves: i for i, halves in enumerate(self.halves.values())}
        self.found = ahocorasick.Automaton()
        for name, i in self.number.items():
            self.found.add_word(name, (len(name), i))
        self.found.make_automaton()
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.units: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}  # by a word, the steps of one space and the word
        self.pieces: dict[str, list[int]] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.edges = lru_cache(None)(self._edges)

    def _edges(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts at one edge of a token from its outermost byte up, each with the rank at which it grows."""
        chain = [(token, float("inf"))]
        while (halves := self.halves.get(chain[-1][0])) is not None:
            chain.append((halves[side], self.rank[halves]))
        return chain[::-1]

    def _fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their text is encoded: no earlier merge joins them across the border."""
        a, b = self.edges(left, 1), self.edges(right, 0)
        i = j = 0
        while True:
            (x, grows_x), (y, grows_y) = a[i], b[j]
            across = self.rank.get((x, y), float("inf"))
            if across < grows_x and across <= grows_y:
                return False
            if grows_x == grows_y == float("inf"):
                return True
            if grows_x <= grows_y:
                i += 1
            else:
                j += 1

    def _piece(self, piece: str) -> list[int]:
        """Counts after each character of a piece in which any bytes may merge.

        Of the tokens that end at a place, exactly one follows on from the last
        token of the prefix before it; it is the last token of this prefix.
        """
        if (known := self.pieces.get(piece)) is not None:
            return known
        text = piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters)
        counts, last, apart = [0], [-1], self.apart
        done = 0
        for end, (length, token) in self.found.iter(text):
            if end < done:
                continue
            start = end + 1 - length
            if start:
                pair = (last[start], token)
                if (fits := apart.get(pair)) is None:
                    fits = apart[pair] = self._fits(*pair)
                if not fits:
                    continue
            done += 1
            counts.append(counts[start] + 1)
            last.append(token)
        if len(text) == len(piece):
            del counts[0]
        else:
            ends = accumulate(len(c.encode("utf-8", "surrogatepass")) for c in piece)
            counts = [counts[e] for e in ends]
        self.pieces[piece] = counts
        return counts

    def _plain(self, unit: str) -> list[int]:
        """Counts after each character of a unit without special tokens."""
        word = BLANK_START.sub("", unit)
        blanks = unit[: len(unit) - len(word)]
        counts = [*self._piece(blanks)] if blanks else []  # a prefix that ends here ends in one run of white space
        done = 0
        at = 0
        for piece in PIECES.findall(unit):
            own = [1, 2, self._piece(piece)[-1]] if piece in CONTRACTIONS else self._piece(piece)
            for k, n in enumerate(own):
                if at + k >= len(blanks):
                    counts.append(done + n)
            at += len(piece)
            done += own[-1]
        return counts

    def counts(self, unit: str) -> list[int]:
        """Counts after each character of a unit; a special token counts once its last character is there."""
        if self.special is None or not (found := list(self.special.finditer(unit))):
            return self._plain(unit)
        counts: list[int] = []
        start = 0
        for m in found:
            base = counts[-1] if counts else 0
            counts += [base + n for n in self._plain(unit[start:m.end() - 1])] if m.end() - 1 > start else []
            base = base + (self._plain(unit[start:m.start()])[-1] if m.start() > start else 0)
            counts.append(base + 1)
            start = m.end()
        base = counts[-1]
        return counts + [base + n for n in (self._plain(unit[start:]) if start < len(unit) else [])]

    def _new(self, unit: str) -> bytes:
        counts = self._piece(unit) if unit[1:].isalpha() and unit[0] == " " else self.counts(unit)
        return array("h", map(sub, counts, [0, *counts])).tobytes()

    def _steps(self, unit: str) -> bytes:
        if (known := self.units.get(unit)) is None:
            self.units[unit] = known = self._new(unit)
        return known

    def steps(self, text: str) -> bytes:
        """What each character adds to the count, as 16-bit integers; their running sum counts every prefix."""
        for known in (self.units, self.spaced, self.pieces, self.apart):
            if len(known) > REMEMBERED:
                known.clear()
        spaced = self.spaced
        first, *rest = text.split(" ")
        found = list(map(spaced.get, rest))
        if None in found:
            for i, step in enumerate(found):
                if step is None:
                    word = rest[i]
                    if (step := spaced.get(word)) is None:
                        if not word or word[0].isspace() or word[-1].isspace():
                            return b"".join(map(self._steps, UNITS.findall(text)))
                        unit = " " + word
                        spaced[word] = step = self._new(unit) if word.isalpha() else b"".join(map(self._new, UNITS.findall(unit)))
                    found[i] = step
        if not first or first[-1].isspace():
            return b"".join(map(self._steps, UNITS.findall(text)))
        return b"".join([*map(self._steps, UNITS.findall(first)), *found])


@lru_cache(4)
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def with_prefix_counts(df: DataFrame, vocabulary: str, budget: int, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each row's ``keep`` columns with the token counts of all prefixes of its text.

    Adds ``n_tokens`` (long, of the whole text), ``prefix_steps`` (binary, what
    each character adds to the count as little-endian 16-bit integers; read it
    with :func:`tokens_before`) and ``fits_chars`` (long, the longest prefix, in
    characters, within ``budget`` tokens). ``vocabulary`` is a byte-level BPE
    file readable on every executor. A null text counts as empty: no tokens.
    """
    fields = [df.schema[c] for c in keep]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "n_tokens long, prefix_steps binary, fits_chars long"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = counter(vocabulary)
        for batch in batches:
            totals, steps, fits = [], [], []
            for value in batch.column(len(keep)).to_pylist():
                steps.append(own := vocab.steps(value or ""))
                counts = np.cumsum(np.frombuffer(own, "<i2"), dtype=np.int64)
                totals.append(int(counts[-1]) if len(counts) else 0)
                within = len(counts) if totals[-1] <= budget else int(np.flatnonzero(counts <= budget)[-1:].sum() + (counts[0] <= budget))
                fits.append(within)
            columns = [*batch.columns[: len(keep)], pa.array(totals, pa.int64()), pa.array(steps, pa.binary()), pa.array(fits, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "n_tokens", "prefix_steps", "fits_chars"])

    return df.select(*keep, F.col(text)).mapInArrow(count, schema)


def tokens_before(steps: Column, chars: Column) -> Column:
    """Tokens in the first ``chars`` characters (all, where the text is shorter), from stored ``prefix_steps``."""

    def total(stored: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(s, "<i2")[: int(n)].sum(dtype=np.int64)) for s, n in zip(stored, ends)], dtype="int64")

    return F.pandas_udf(total, T.LongType())(steps, chars)
