"""Language identification by word frequencies, backing off to character n-grams for unseen words.

A word that the training texts know is scored by its log frequency in each
language. An unseen word is scored by its longest character n-grams that are
known, trying shorter and shorter ones.

Some language is always the likeliest, also for a text in none of them. So the
model also tells how much of a text looks familiar: words that it knows, and the
parts of other words whose n-grams it knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_CHARS = 60_000_000  # characters of labelled text that a model is fitted on, about
VOCABULARY = 60_000  # words, and as many n-grams, that a model keeps
LEAST_VOCABULARY = 2_000  # for each language, where there are so many that they need more
LONGEST_GRAM = 5
FAMILIAR_GRAM = 3
HASHES = 1 << 40  # different hashes that a sample is drawn by
SCORED = 500_000  # different tokens, about, that a Python worker remembers scores of
TOGETHER = 2_000_000  # characters of text whose new tokens are scored at once
LETTERS = regex.compile(r"\p{L}+")
SYLLABLES = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]")  # many different letters or no blanks between words, so each letter counts


class Model:
    """Log frequencies of words and n-grams by language."""

    def __init__(self, languages: list[str], words: dict[str, list[float]], grams: dict[str, list[float]], priors: list[float]):
        self.languages, self.priors = languages, np.array(priors)
        self.rows = np.array([[0.0] * len(languages), *words.values(), *grams.values()], np.float32)
        self.words = {w: i for i, w in enumerate(words, 1)}
        self.grams = {g: i for i, g in enumerate(grams, 1 + len(words))}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages) + 3))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "scores")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self._forget()

    def _parts(self, word: str) -> tuple[list[int], float]:
        """The rows whose mean scores a word, and how many of its letters look familiar.

        All letters of a known word do, else the share of its n-grams that are known.
        """
        if row := self.words.get(word):
            return [row], len(word)
        marked, get = f"<{word}>", self.grams.get

        def known(n: int) -> list[int]:
            return [row for i in range(len(marked) - n + 1) if (row := get(marked[i : i + n]))]

        familiar = known(FAMILIAR_GRAM)
        found = next((rows for n in range(min(LONGEST_GRAM, len(marked)), 0, -1) if (rows := familiar if n == FAMILIAR_GRAM else known(n))), [])
        if not word.isascii() and SYLLABLES.search(word):
            return found, sum(c in self.grams for c in word)
        return found, len(word) * len(familiar) / (len(marked) - FAMILIAR_GRAM + 1)

    def word_score(self, word: str) -> np.ndarray:
        rows, _ = self._parts(word)
        return self.rows[rows or [0]].mean(axis=0)

    def _learn(self, tokens: set[str]) -> None:
        """Remember the scores of tokens, and last their numbers of familiar letters, letters and letter runs."""
        rows, weights, starts, letters = [], [], [], []
        for token in tokens:
            starts.append(len(rows))
            rows.append(0)  # no score, so that every token has a row
            weights.append(0.0)
            words = [token] if token.isalpha() else LETTERS.findall(token)
            familiar = 0.0
            for word in words:
                found, some = self._parts(word)
                familiar += some
                rows += found
                weights += [1 / len(found)] * len(found) if found else []
            letters.append((familiar, sum(map(len, words)), len(words)))
        scores = np.add.reduceat(self.rows[rows] * np.array(weights)[:, None], starts, axis=0)
        self.known |= zip(tokens, range(len(self.known), len(self.known) + len(tokens)))
        self.scores = np.concatenate([self.scores, np.hstack([scores, letters])])

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """For each text the likeliest language and its probability times the familiar share of the letters; ``und`` with 0 without letters."""
        waiting, size = [], 0
        for text in texts:
            waiting.append((text or "").lower().split())
            size += len(text or "")
            if size > TOGETHER:
                yield from self._predicted(waiting)
                waiting, size = [], 0
        yield from self._predicted(waiting)

    def _predicted(self, texts: list[list[str]]) -> Iterator[tuple[str, float]]:
        if len(self.known) > SCORED:
            self._forget()
        if new := set().union(*texts).difference(self.known):
            self._learn(new)
        for tokens in texts:
            total = self.scores[list(map(self.known.__getitem__, tokens))].sum(axis=0) if tokens else [0]
            if not total[-1] or not self.languages:
                yield "und", 0.0
                continue
            evidence = self.priors + total[:-3] / total[-1] * min(total[-1], 20)  # words aren't independent, so many count as twenty
            shares = np.exp(evidence - evidence.max())
            best = int(shares.argmax())
            yield self.languages[best], float(shares[best] / shares.sum() * total[-3] / total[-2])


def _log_shares(counts: DataFrame, key: str, sampled: dict[str, float]) -> dict[str, list[float]]:
    """The keys most frequent in any language with their log share in each, less the mean over the languages.

    ``sampled`` has the characters that each language's counts come from, about,
    so that a language with little text gets as many keys as one with much.
    """
    languages = list(sampled)
    wide = counts.groupBy(key).pivot("lang", languages).agg(F.sum("n")).na.fill(0)
    shares = F.array(*(F.col(f"`{c}`") / float(max(1, n)) for c, n in sampled.items()))
    rows = wide.orderBy(F.desc(F.array_max(shares)), key).limit(max(VOCABULARY, LEAST_VOCABULARY * len(languages))).collect()
    if not rows:
        return {}
    table = np.array([[r[c] for c in languages] for r in rows], float)
    shares = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(rows)))
    return {r[key]: v for r, v in zip(rows, (shares - shares.mean(axis=1, keepdims=True)).tolist())}


def shared_out(sizes: dict[str, int], most: int) -> dict[str, float]:
    """Share out ``most`` evenly: what a language can't use, as it has less, goes to the others."""
    given: dict[str, float] = {}
    for lang in sorted(sizes, key=sizes.get):
        given[lang] = min(sizes[lang], (most - sum(given.values())) / (len(sizes) - len(given)))
    return {lang: given[lang] for lang in sorted(sizes)}


def _grams(text: Column, n: int) -> Column:
    """All runs of ``n`` characters of a text."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))


def fit(labelled: DataFrame) -> Model:
    """Fit a model on rows with text and lang, on a hash sample of about ``SAMPLE_CHARS`` characters if there are more.

    The sample is shared out over the languages, so a rare one is learned from all
    it has. Languages and how frequent they are come from all rows. Rows with a
    null text or lang are left out.
    """
    labelled = labelled.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    found = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("size")).collect()
    if not found:
        return Model([], {}, {}, [])
    totals, sizes = {r["lang"]: r["n"] for r in found}, {r["lang"]: r["size"] for r in found}
    sampled = shared_out(sizes, SAMPLE_CHARS)
    languages = list(sampled)
    below = F.create_map(*(F.lit(x) for c in languages for x in (c, int(sampled[c] / max(1, sizes[c]) * HASHES) + 1)))
    sample = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(HASHES)) < F.element_at(below, F.col("lang")))
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
    words = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    marked = F.concat(F.lit("<"), F.col("word"), F.lit(">"))
    # No single marks: every word has them, in any language.
    grams = words.select("lang", "n", F.explode(F.concat(_grams(F.col("word"), 1), *(_grams(marked, n) for n in range(2, LONGEST_GRAM + 1)))).alias("gram"))
    priors = np.log([totals[c] / sum(totals.values()) for c in languages]).tolist()
    return Model(languages, _log_shares(words.filter("n > 1"), "word", sampled), _log_shares(grams, "gram", sampled), priors)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id with the predicted language (lang_pred) and its probability (score), which is low where little of the text looks familiar.

    Only the text is read. Null texts and texts without a letter get ``und`` and 0.
    """
    fitted = docs.sparkSession.sparkContext.broadcast(model)  # at most VOCABULARY words and n-grams

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(fitted.value.predict(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a third, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
