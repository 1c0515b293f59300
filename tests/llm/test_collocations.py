"""Collocations against a count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from corpus_rows import documents, odd_texts
from shelfwise.llm import collocations


def by_counting(rows, longest, least, most):
    totals, counts = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    kept = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *part) for p, a in kept.items() for part in (p[1:-1], p[2:]) if counts[(p[0], *part)] == a}
    found = {}
    for (lang, *words), a in kept.items():
        if (lang, *words) not in inside:
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank + 1, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, own in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:most])
    )


@pytest.mark.parametrize("least, most, steps", [(3, 2000, 1), (2, 15, 1), (4, 25, 0)])
def test_finds_the_highest_scores(spark, monkeypatch, least, most, steps):
    rng = random.Random(least)
    words = [f"w{i}" for i in range(60)] + ["Café", "日本", "\x1c", "\U0001f600"]
    fixed = [" ".join(rng.choices(words, k=6)) for _ in range(12)]

    def text():
        return "".join(rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words[: rng.choice([4, 64])]) + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(60))

    rows = [(text(), lang) for lang in ("a", "b", None) for _ in range(40)] + [(t, "odd") for t in odd_texts(n=40)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    if not steps:
        monkeypatch.setattr(collocations, "FILTER", 64)  # lets nearly everything pass
    assert sorted(map(tuple, collocations.mine(docs, 5, least, most).collect())) == by_counting(rows, 5, least, most)


def test_growth_ends_before_the_frequent_words(spark, monkeypatch):
    # Made-up words: rare ones in pairs, frequent ones at random.
    rng = random.Random(1)
    rows = [(" ".join(rng.choices("abcdefgh", k=200)) + f". x{i % 20} y{i % 20}", "en") for i in range(200)]
    taken, whole = [], collocations.grown
    monkeypatch.setattr(collocations, "grown", lambda *args: taken.append(args) or whole(*args))
    found = collocations.mine(spark.createDataFrame(rows, "text string, lang string"), 3, 5, 10).collect()
    assert [tuple(r) for r in found] == by_counting(rows, 3, 5, 10) and len(taken) == 3


def test_nothing_frequent_gives_an_empty_result(spark):
    assert collocations.mine(documents(spark, [])).count() == 0
    assert collocations.mine(documents(spark, [None, "", "one two"])).count() == 0
