"""Passages of test items in documents against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from corpus_rows import documents, odd_texts
from shelfwise.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(texts, items, window):
    windows = {}
    for item, text in items:
        words = split(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[at : at + window]), set()).add(str(item))
    rows = []
    for text in texts:
        words, hit, own = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[at : at + size]))) is not None:
                    own |= found
                    hit |= set(range(at, at + size))
        rows.append((len(words), sorted(hit), sorted(own)))
    return rows


@pytest.mark.parametrize("part, shard, block", [(1000, 1 << 20, 2_000_000), (7, 300, 20)])
def test_finds_every_window(spark, monkeypatch, part, shard, block):
    monkeypatch.setattr(contamination, "BLOCK", block)
    rng = random.Random(part)
    few = ["a", "b", "C", "é", "9", "日本"]
    items = [(i, " ".join(rng.choices(few, k=rng.choice([2, 5, 6, 9])))) for i in range(12)]
    items += [(20, None), (21, "..."), (22, "\U0001f600"), (3, "b b b b b b"), (None, "a")]
    texts = odd_texts(n=30) + [" ".join(rng.choices(few, k=rng.randint(0, 80))) for _ in range(80)] + ["a b, " * 300] * 3
    want = by_brute_force(texts, [i for i in items if i[0] is not None], 5)
    docs = documents(spark, texts).repartition(2)
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = {r["doc_id"]: r for r in contamination.find(docs, table, 5, (shard, part)).collect()}
    assert len(rows) == len(texts)
    for i, (n_words, hit, own) in enumerate(want):
        spans = [k for s in rows[i]["spans"] for k in range(s["start"], s["end"])]
        assert (rows[i]["n_words"], spans, rows[i]["items"], rows[i]["n_hit"]) == (n_words, hit, own, len(hit)), texts[i]


def test_suffixes_are_in_order():
    rng = np.random.default_rng(1)
    words = np.concatenate([[0], *(np.append(rng.integers(1, 3, rng.integers(1, 30)), 0) for _ in range(60)), [1, 2] * 40, [0], [1, 2] * 40, [0]])
    ends = np.flatnonzero(words == 0)
    by_hand = sorted(range(len(words)), key=lambda i: (words[i : (end := ends[np.searchsorted(ends, i)])].tolist() + [0], end))
    assert contamination.suffix_order(words).tolist() == by_hand


def test_spans_are_cut_out_and_other_columns_stay(spark):
    docs = documents(spark, ["Keep: one, TWO three! and this", None, "nothing here"])
    items = spark.createDataFrame([(1, "One two three")], "item_id long, text string")
    cleaned = contamination.removed(docs, contamination.find(docs, items)).orderBy("doc_id").collect()
    assert [r["text"] for r in cleaned] == ["Keep: ! and this", None, "nothing here"] and cleaned[0]["source"] == "a"


def test_empty_tables(spark):
    docs, items = documents(spark, ["a b", ""]), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination.find(docs, items).orderBy("doc_id").collect()] == [(0, 2, 0, [], []), (1, 0, 0, [], [])]
    assert contamination.find(documents(spark, []), items).count() == 0
