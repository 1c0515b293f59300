"""The corpus operators applied to whole tables, with production parameters.

Each function takes a session and the folder that holds the tables, and returns a
table of ids, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import collocations, contamination, divergence, language, merkle, mixing, packing, pii, quality_rules, simhash, substrings, token_counts
from shelfwise.llm.frames import read

TOKEN_LIMIT = 1024
SEQUENCE = 2048
SHINGLE, DIFFERING_BITS = 3, 2
PASSAGE = 35
TEST_WINDOW = 10


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 1,024 tokens."""
    docs = read(spark, root, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = token_counts.with_prefix_counts(docs, _vocabulary("byte_bpe_50k.json"), TOKEN_LIMIT, keep=("doc_id", "n_bytes"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fits_chars")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality_rules.judge(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack(read(spark, root, "documents"), _vocabulary("word_bpe_49k.json"), SEQUENCE)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash of every document and its group of near-duplicates."""
    return simhash.near_duplicates(read(spark, root, "documents"), SHINGLE, DIFFERING_BITS)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.report(read(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the two thirds that aren't held out."""
    docs = read(spark, root, "documents")
    model = language.fit(docs.filter(~language.held_out(F.col("doc_id"))))
    return language.identify(docs, model).select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mixture of all sources takes from every document."""
    return mixing.taken(read(spark, root, "documents"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy, and how alike they are."""
    return merkle.with_digest(merkle.compare_edits(read(spark, root, "documents")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages of 35 words or more that occur more than once."""
    return substrings.with_digest(substrings.without_repeats(read(spark, root, "documents"), PASSAGE))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in passages of test items, and which items these are."""
    found = contamination.find(read(spark, root, "documents"), read(spark, root, "benchmark"), TEST_WINDOW)
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations.mine(read(spark, root, "documents"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are from each other, and the ten terms that set each source apart."""
    return divergence.audit(read(spark, root, "documents"))
