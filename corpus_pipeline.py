"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage
before it kept, and returns them with the columns of the table ``documents``; the
last returns the packed pieces.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import language, mixing, packing, pii, simhash
from shelfwise.llm.frames import read

SURE = 0.5  # least probability of a predicted language


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised, learned from the labelled ones, and fill in ``lang``."""
    model = language.fit(docs)
    found = language.identify(docs, model).filter((F.col("lang_pred") != "und") & (F.col("score") >= SURE)).select("doc_id", "lang_pred")
    kept = docs.select("doc_id", F.struct(*docs.columns).alias("document")).join(found, "doc_id")
    document = F.col("document").withField("lang", F.coalesce("document.lang", "lang_pred"))
    return kept.select(document.alias("document")).select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    first = simhash.near_duplicates(docs, shingle=3, distance=2).filter("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data."""
    return pii.mask(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2048)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("mixing", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the table ``documents``, each from the Parquet files that the one before it wrote.

    The files go to a new folder under the session's ``spark.checkpoint.dir``, or
    beside the SQL warehouse where that is not set, and stay there.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = posixpath.join(shared, f"corpus-{uuid.uuid4().hex}")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(posixpath.join(folder, name))
        docs = spark.read.parquet(posixpath.join(folder, name))
    return docs
