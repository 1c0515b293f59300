"""Small corpora for the tests of the corpus operators. All texts and personal data in them are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="a", lang="en"):
    rows = [(i, t, lang, source, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed=5, n=60):
    """Nulls, blanks, ties, repeats, unusual white space and letters, and one very long text."""
    rng = random.Random(seed)
    words = ["the", "a", "of", "thing,", "café", "ß", "日本", "\U0001f600", "x.\n", "\n\n", " ", "\t", "AND", "12", "###", "|", "\x1c", "é", "don't", "we're"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(n)]
    return [None, "", " \n\t", *texts, *texts[:5], "word " * 20_000, "a" * 5_000]
