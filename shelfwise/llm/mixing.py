"""Mixing sources of text to target weights.

Each source's documents, one after another, are cut into blocks of a fixed number
of words. Output shards draw how many blocks they get from each source; a slot's
number within its source leads through a pseudorandom permutation to a block, so
a source is used up evenly before any block repeats. Slots and blocks meet in a
join on the block's index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import BLANKS, WORD, settle, words

BLOCK = 128
SHARD = 1024
SLOTS = 500_000  # slots, on average, that one task deals out
TOGETHER = 20_000  # documents, on average, whose running total one task makes
ROUNDS = 12


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """Where a pseudorandom permutation of ``size`` numbers takes ``index``.

    In each round a hash decides for pairs of numbers whether they swap places.
    """

    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.xxhash64(*seed, turn) - x, size)
        return F.when(F.xxhash64(*seed, turn, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Each source's size and the words that it shall give (target).

    Sources by name (null last) take the weights in turn and share the total size
    of all by them. None gives more than ``most`` times its size; what it can't
    give is shared by the others.
    """
    every = Window.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")).cast("double"))
    sources = sources.withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    up = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    given = F.coalesce(F.sum("limit").over(up.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(up.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.sum("source_size").over(every) - given) / sharing)
    target = F.least("limit", F.max("level").over(every) * F.col("weight"))
    return sources.select("source", "number", "source_size", target.alias("target"))


def placed(sizes: DataFrame) -> DataFrame:
    """Each document with the number of words before it in its source (``before``), in partial totals that are joined."""
    parts = F.lit(sizes.count() // TOGETHER + 1)
    sizes = sizes.withColumn("part", F.pmod(F.xxhash64("doc_id"), parts))
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = sizes.groupBy("number", "part").agg(F.sum("size").alias("n")).select("number", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    own = Window.partitionBy("number", "part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("own", F.coalesce(F.sum("size").over(own), F.lit(0))).join(totals, ["number", "part"]).withColumn("before", F.col("start") + F.col("own"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Choose what a mixture of all documents takes from each.

    Needs columns doc_id (unique), text and source; others are ignored. A null
    text has no words, and a null source is a source of its own. Returns two tables:

    - documents: doc_id, size (words), source_size and target of its source;
    - the mixture: shard, slot, pass (how often the block was used before),
      doc_id, start and length of the words that the slot takes from the document.

    The same documents always give the same mixture. Empty tables give empty ones.
    """
    sizes = settle(docs.select(F.col("doc_id").cast("long"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = settle(source_targets(sizes, weights, most).withColumn("blocks", F.ceil(F.col("source_size") / BLOCK)))
    sources = sources.withColumn("slots", F.when(F.col("source_size") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size"))).otherwise(0).cast("long"))
    named = sources.withColumnRenamed("source", "name")
    documents = settle(sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).select("doc_id", "size", "number", "source_size", "target"))

    # Slots are numbered by source and dealt over the shards by a permutation of them all: a multinomial draw of
    # each shard's sources, given how much each source gives in total.
    total = F.sum("slots").over(Window.partitionBy())
    start = F.coalesce(F.sum("slots").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = sources.select("number", "blocks", "slots", total.alias("total"), start.alias("start")).filter("slots > 0")
    tasks = (sources.agg(F.sum("slots")).first()[0] or 0) // SLOTS + 1
    runs = runs.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SHARD)))).repartition(tasks, "number", "run")
    slots = runs.withColumn("draw", F.explode(F.sequence(F.col("run") * SHARD, F.least((F.col("run") + 1) * SHARD, "slots") - 1)))
    slots = slots.withColumn("pass", F.floor(F.col("draw") / F.col("blocks")))
    slots = slots.select(
        "number", "pass",
        permuted(F.col("start") + F.col("draw"), F.col("total"), F.lit(seed)).alias("place"),
        permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("number"), F.col("pass")).alias("block"),
    )

    pieces = placed(documents).filter("size > 0")
    pieces = pieces.withColumn("block", F.explode(F.sequence(F.floor(F.col("before") / BLOCK), F.floor((F.col("before") + F.col("size") - 1) / BLOCK))))
    first = F.greatest(F.col("block") * BLOCK - F.col("before"), F.lit(0))
    pieces = pieces.select("number", "block", "doc_id", first.alias("start"), (F.least((F.col("block") + 1) * BLOCK - F.col("before"), "size") - first).alias("length"))
    # Slots grow with the corpus, which their plan doesn't show, so they must not be broadcast.
    mixture = slots.hint("merge").join(pieces, ["number", "block"]).select(F.floor(F.col("place") / SHARD).alias("shard"), (F.col("place") % SHARD).alias("slot"), "pass", "doc_id", "start", "length")
    return documents.drop("number"), mixture


def taken(docs: DataFrame, **options) -> DataFrame:
    """What :func:`mix` takes from each document: doc_id, size, source_size, target and taken (words, repeats counted)."""
    documents, mixture = mix(docs, **options)
    sums = mixture.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    return documents.join(sums, "doc_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents as :func:`mix` takes them: without those it leaves out, with only the words it takes.

    A text taken more than once stands in its row as often, each time on a new
    line. n_chars follows the text; all other columns stay.
    """
    _, mixture = mix(docs, **options)
    passes = mixture.groupBy("doc_id", "pass").agg(F.sum("length").alias("n"), F.sort_array(F.collect_list(F.struct("start", "length"))).alias("parts"))
    passes = passes.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("pass", "n", "parts"))).alias("passes")).withColumnRenamed("doc_id", "mixed_id")
    own = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text")
    joined = own.join(passes, F.col("doc_id") == F.col("mixed_id")).withColumn("mixed_words", words(F.col("text")))

    def text(turn: Column) -> Column:
        parts = F.transform(turn["parts"], lambda p: F.slice("mixed_words", (p["start"] + 1).cast("int"), p["length"].cast("int")))
        return F.when(turn["n"] == F.size("mixed_words"), F.btrim("text", F.lit(BLANKS))).otherwise(F.array_join(F.flatten(parts), " "))

    changed = joined.select("document", F.array_join(F.transform("passes", text), "\n").alias("text"))
    document = F.col("document").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return changed.select(document.alias("document")).select("document.*")
