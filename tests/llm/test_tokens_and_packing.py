"""Token counts and packing against the tokenizer library itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from corpus_rows import documents, odd_texts
from shelfwise.llm import packing, token_counts

COUNTED = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PACKED = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_prefix_counts_as_the_library_counts_it():
    library, own = Tokenizer.from_file(COUNTED), token_counts.PrefixCounter(COUNTED)
    for text in [t[:80] for t in odd_texts() if t] + ["a<|endoftext|>b", "<|endoftext|>", "we'res 'll", "a  \n b\x85 c"]:
        counts = np.cumsum(np.frombuffer(own.steps(text), "<i2")).tolist()
        assert counts == [len(library.encode(text[: i + 1], add_special_tokens=False).ids) for i in range(len(text))], text


def test_stored_counts_answer_budget_questions(spark):
    texts = odd_texts()
    rows = token_counts.with_prefix_counts(documents(spark, texts), COUNTED, 7)
    rows = rows.withColumn("before", token_counts.tokens_before("prefix_steps", "fits_chars")).collect()
    library = Tokenizer.from_file(COUNTED)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert row["before"] <= 7 and row["before"] == len(library.encode(text[: row["fits_chars"]], add_special_tokens=False).ids)
        assert row["n_tokens"] > 7 or row["fits_chars"] == len(text)


def test_packing_keeps_every_token_and_fills_sequences(spark):
    texts, library, limit = odd_texts(), Tokenizer.from_file(PACKED), 256
    rows = packing.pack(documents(spark, texts), PACKED, limit).toPandas()
    for doc, own in rows.sort_values(["doc_id", "piece"]).groupby("doc_id"):
        ids = np.array([*library.encode(texts[doc] or "", add_special_tokens=False).ids, 0], "<u4")
        assert own["start"].tolist() == list(range(0, len(ids), limit))
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[at : at + limit].tobytes()) for at in own["start"]]
    assert rows["doc_id"].nunique() == len(texts)
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= limit
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // limit) + 2


def test_plan_is_close_to_the_fewest_possible_sequences():
    lengths = np.clip(np.random.default_rng(0).lognormal(6.3, 1.1, 20_000).astype(int), 1, 2048)
    plan = packing.plan_sequences(dict(zip(*(a.tolist() for a in np.unique(lengths, return_counts=True)))), 2048)
    assert plan.sequences <= 1.001 * lengths.sum() / 2048 + 1


def test_empty_table(spark):
    empty = documents(spark, [])
    assert packing.pack(empty, PACKED).count() == 0
    assert token_counts.with_prefix_counts(empty, COUNTED, 7).count() == 0


def test_words_encode_as_in_their_text():
    library, own = Tokenizer.from_file(PACKED), packing.WordEncoder(PACKED)
    texts = ["It's it'S IT'S, 'tis 'S' s' x's.", "ÉTÉ, été... ΣΑΣ! Σας ß-ß İ i̇", "a1b2, 12.5% (x) \"y\"", "<|endoftext|> x<|endoftext|>. <|ENDOFTEXT|>", "é É, ñ. ́", "don't!! we'll?' ##x## _a_ a_", "日本、語。 ´` ﬁ ½ Ⅳ ª", "a b\tc\x85d  e"]
    texts += [t for t in odd_texts() if t]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in own.ids(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
