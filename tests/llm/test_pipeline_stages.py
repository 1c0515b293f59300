"""The stages of the corpus pipeline on rows made for the test."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_root
from corpus_rows import documents
from shelfwise.llm import mixing, pii
from shelfwise.llm.frames import read


def test_columns_with_clashing_names_stay(spark):
    docs = read(spark, data_root("sf0.001"), "documents")
    extra = ["found", "lang_pred", "passes", "score", "document", "mixed_id", "size", "number", "rank", "component_id"]
    docs = docs.withColumns({name: F.lit(i) for i, name in enumerate(extra)})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        assert kept.select(*extra).distinct().collect() == [tuple(range(len(extra)))], name
    assert corpus_pipeline.packed(spark, docs, "").count() >= docs.count()


@pytest.mark.parametrize("n", [1, 2, 3, 50, 20_000])
def test_many_finds_in_one_text(spark, n):
    # Made-up addresses.
    text = " é ".join(f"to a{i}@b.de 1.2.3.{i % 300}" for i in range(n)) + " end"
    want = " é ".join("to [EMAIL] " + ("[IP]" if i % 300 < 256 else f"1.2.3.{i % 300}") for i in range(n)) + " end"
    started = time.time()
    assert pii.mask(documents(spark, [text])).first()["text"] == want
    row = pii.report(documents(spark, [text])).first()
    assert (row["n_email"], row["n_ip"]) == (n, sum(i % 300 < 256 for i in range(n)))
    assert time.time() - started < 60  # the square of this many finds takes minutes


def test_slots_are_never_broadcast(spark):
    docs = documents(spark, ["a b c " * 200] * 20)
    _, mixture = mixing.mix(docs)
    plan = mixture._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_whole_run_returns_packed_pieces(spark):
    packed = corpus_pipeline.run(spark, data_root("sf0.001")).toPandas()
    assert packed["doc_id"].nunique() > 100 and os.environ["TOKENIZER_DIR"]
    ordered = packed.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
