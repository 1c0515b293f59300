"""The audit of sources against exact arithmetic on plain counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpus_rows import documents, odd_texts
from shelfwise.llm import divergence


def by_hand(rows, least, top):
    counts, having = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        having[lang or ""].update(set(words))
    out = []
    for lang, own in having.items():
        terms = sorted((t for t, n in own.items() if n >= least), key=str.encode)
        groups = {source: c for (other, source), c in counts.items() if other == lang}
        groups[None] = sum(groups.values(), Counter())
        total = {k: sum(c[t] for t in terms) + 2 * len(terms) for k, c in groups.items()}
        share = {k: [1 + 10**9 * (c[t] + 2) // total[k] for t in terms] for k, c in groups.items()}
        for source in groups.keys() - {None}:
            pairs = [(-sum((p - q) ** 2 // (p + q) for p, q in zip(share[source], share[k])), k.encode()) for k in groups.keys() - {None, source}]
            own = [(-((p - q) ** 2 // (p + q)), t.encode()) for t, p, q in zip(terms, share[source], share[None]) if groups[source][t] and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                out += [(lang, source, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("bits", [12, 2])
def test_equals_exact_arithmetic(spark, monkeypatch, bits):
    monkeypatch.setattr(divergence, "RUN_BITS", bits)
    monkeypatch.setattr(divergence, "STREAMED", 100 if bits == 2 else 200_000)
    rng = random.Random(bits)
    letters = ["a", "B", "ab", "é", "z", "日", "\U0001f600"]
    words = ["".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(120)]
    rows = [(" ".join(rng.choices(words[k * 9 :], k=rng.randint(0, 50))), lang, f"s{k}") for k in range(7) for lang in ("en", "de") for _ in range(12)]
    rows += [(t, None, rng.choice([None, "x", "y"])) for t in odd_texts(n=40)] + [("1 2", "none", s) for s in "ab"] + [(None, "en", "empty")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    assert sorted(map(tuple, divergence.audit(docs, 5, 6).collect())) == by_hand(rows, 5, 6)


def test_transducer_numbers_terms_in_order():
    rng = random.Random(3)
    terms = sorted({bytes(rng.choices(b"ab\xc3\xff", k=rng.randint(1, 7))) for _ in range(900)})
    made = divergence.Transducer(terms)
    others = [b"c", b"a" * 5000, b"\x00", *(t + b"a" for t in terms if t + b"a" not in terms)]
    assert made.places(terms + others).tolist() == [*range(len(terms)), *[-1] * len(others)]
    assert len(made.sizes) < len({t[:k] for t in terms for k in range(8)}) / 3  # ends are shared


def test_shares_are_exact_beyond_64_bits():
    counts, total = np.array([10**14 + 7, 1, 3 * 10**14]), np.array([3 * 10**14] * 3)
    assert divergence.shares(counts, total).tolist() == [10**9 * int(c) // (3 * 10**14) for c in counts]


def test_empty_table(spark):
    assert divergence.audit(documents(spark, [])).count() == 0
