"""Near-duplicate groups and repeated passages against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from corpus_rows import documents, odd_texts
from shelfwise.llm import simhash, substrings


def groups_by_all_pairs(prints, distance):
    root = {i: i for i in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in prints}


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, distance):
    rng = random.Random(distance)
    centre, prints = rng.getrandbits(64), set()
    for _ in range(350):
        near = centre
        for _ in range(rng.choice([1, 2, 3, 4])):
            near ^= 1 << rng.randrange(64)
        prints.add(near)
    prints = dict(enumerate(sorted(prints | {rng.getrandbits(64) for _ in range(150)})))
    frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in prints.items()], "print long, node long")
    found = {i: i for i in prints} | {r["node"]: r["root"] for r in simhash.components(simhash.links(frame, distance)).collect()}
    assert found == groups_by_all_pairs(prints, distance)


def test_thresholds_cover_the_distance():
    for distance in range(5):
        thresholds = simhash.allocate([16] * (distance + 1), [100, 5, 5, 5, 5][: distance + 1], 1000, distance)
        assert sum(t + 1 for t in thresholds) == distance + 1


def test_documents_with_odd_texts(spark):
    rows = simhash.near_duplicates(documents(spark, odd_texts())).collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    assert prints[0] == prints[1] == prints[2] == 0
    assert {r["doc_id"]: r["component_id"] for r in rows} == groups_by_all_pairs(prints, 2)
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def kept_by_brute_force(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(i, i + window)}
        out.append((len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return out


def test_repeated_passages(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=90)
    texts = odd_texts(n=10)
    for _ in range(40):
        cut = sorted(rng.sample(range(91), 2))
        texts.append(" ".join([*rng.choices(vocabulary, k=rng.randint(0, 50)), *passage[cut[0] : cut[1]], *rng.choices(vocabulary, k=20)]))
    texts += [" ".join(rng.choices("ab", k=30)) for _ in range(20)]
    for window in (12, 35):
        rows = substrings.without_repeats(documents(spark, texts), window).orderBy("doc_id").collect()
        assert [tuple(r)[1:] for r in rows] == kept_by_brute_force(texts, window)
    assert substrings.without_repeats(documents(spark, [])).count() == 0
