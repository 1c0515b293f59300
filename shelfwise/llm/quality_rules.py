"""Judging text quality by weak supervision.

Simple rules each vote good or bad, or abstain. No rule decides alone:
expectation-maximisation estimates from all documents how often each is right,
and a document is kept by the probability that its votes give it. Documents with
the same votes are alike, so the estimate works on counts of vote patterns.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.frames import BLANKS, bound, settle, words

SYMBOLS = "#*$%&|<>"
SIGNED = r"(?:[#*$%&|<>@=_~^+/\\{}\[\]]|[.,;:!?]{2})[^\x20\x09-\x0D]*+"  # from a word's first sign, or second mark in a row, to its end
STEPS = 40

# (name, measure, good below, bad from): a rule votes good below the first bound, bad from the second, and else
# abstains. The first three look at plain writing from different sides and vote both ways, so they can confirm or
# outvote each other. The others look for one fault only: that a text doesn't have it says little, so they have no first bound.
RULES = (
    ("symbols", "n_symbols / n_words", 0.05, 0.2),
    ("signed words", "n_signed / n_words", 0.05, 0.2),
    ("marks and digits", "n_marks / word_chars", 0.06, 0.1),
    ("long words", "word_chars / n_words", None, 12.0),
    ("repeated lines", "n_dup_lines / n_lines", None, 0.3),
    ("repeated words", "n_repeat_words / n_words", None, 0.4),
    ("capitals", "n_capitals / word_chars", None, 0.5),
    ("exclamations", "n_exclaimed / n_words", None, 0.5),
)


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in runs of ``window`` words that occur twice or more, the first occurrence included.

    The runs' hashes are sorted with their places in the low bits, so equal runs become neighbours.
    These hashes are shortened, so the words of neighbours are compared as well; where
    some differ, the runs are sorted again by their words.
    """
    n = F.size(words)
    low = F.length(F.bin(n))
    runs = F.transform(F.sequence(F.lit(0), n - window), lambda i: F.call_function("shiftleft", F.xxhash64(*(F.get(words, i + k) for k in range(window))), low).bitwiseOR(i.cast("long")))

    def places(ordered: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(F.call_function("shiftright", a.bitwiseXOR(b), low) == 0, F.lit(False))

        twice = F.filter(ordered, lambda x, k: same(x, F.get(ordered, k - 1)) | same(x, F.get(ordered, k + 1)))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), low) - 1

        def place(x: Column) -> Column:
            return x.bitwiseAND(mask).cast("int")

        def differ(x: Column, y: Column) -> Column:
            return same(x, y) & ~reduce(and_, (F.get(words, place(x) + k) == F.get(words, place(y) + k) for k in range(window)))

        def sorted_places(found: Column) -> Column:
            own = F.transform(found, place)
            mistaken = F.exists(F.transform(found, lambda x, k: F.coalesce(differ(x, F.get(found, k + 1)), F.lit(False))), lambda x: x)
            read = F.sort_array(F.transform(own, lambda at: F.struct(F.slice(words, at + 1, window).alias("run"), at.alias("place"))))
            return F.when(mistaken, bound(read, confirmed)).otherwise(F.sort_array(own))

        return bound(twice, sorted_places)

    def confirmed(read: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            return F.coalesce(x["run"] == F.get(read, k)["run"], F.lit(False))

        return F.sort_array(F.transform(F.filter(read, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["place"]))

    def cover(at: Column, place: Column) -> Column:
        return F.struct((at["n"] + F.least(F.lit(window), place - at["last"])).alias("n"), place.alias("last"))

    start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
    total = bound(F.sort_array(runs), lambda ordered: F.aggregate(places(ordered), start, cover, lambda at: at["n"]))
    return F.when(n >= window, total).otherwise(0)


def measures(docs: DataFrame) -> DataFrame:
    """What the rules look at in each text. A null text has no words and no lines."""
    text = F.coalesce("text", F.lit(""))

    def of(characters: str) -> Column:
        return (F.length("text") - F.length(F.translate("text", characters, ""))).cast("long")

    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    own = docs.select("doc_id", text.alias("text")).withColumn("words", words(F.col("text"))).withColumn("lines", lines)
    return own.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
        of(SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        of(string.ascii_uppercase).alias("n_capitals"),
        of("!").alias("n_exclaimed"),
        F.regexp_count("text", F.lit(SIGNED)).cast("long").alias("n_signed"),
        of(string.punctuation + string.digits).alias("n_marks"),
    )


def vote(measure: str, good: float | None, bad: float) -> Column:
    """1 for good, 0 for bad, null for no vote; also null without words."""
    value = F.when(F.col("n_words") > 0, F.expr(measure))
    return F.when(value >= bad, 0).when(value < F.lit(good), 1)


def _weight(votes: Column, accuracies: Column, label: int) -> Column:
    """How likely the votes are for a document of this label."""
    pairs = F.zip_with(votes, accuracies, lambda v, a: F.when(v.isNull(), 1.0).when(v == label, a).otherwise(1 - a))
    return F.aggregate(pairs, F.lit(1.0), lambda product, x: product * x)


def probability(votes: Column, state: Column) -> Column:
    """The probability that a document with these votes is good."""
    good = state["share"] * _weight(votes, state["accuracies"], 1)
    return good / (good + (1 - state["share"]) * _weight(votes, state["accuracies"], 0))


def estimate(votes: DataFrame, rules: int) -> DataFrame:
    """One row: the share of good documents and each rule's accuracy, by expectation-maximisation over all vote patterns.

    There are at most three to the power of ``rules`` patterns. Accuracies stay
    between 0.55 and 0.99: a rule is better than chance and never certain.
    """
    patterns = votes.groupBy("votes").agg(F.count("*").alias("n")).agg(F.collect_list(F.struct("votes", "n")).alias("patterns"))

    def total(rows: Column, value) -> Column:
        return F.aggregate(rows, F.lit(0.0), lambda s, r: s + value(r))

    def step(state: Column, _: Column) -> Column:
        def updated(judged: Column) -> Column:
            def accuracy(j: Column) -> Column:
                voted = F.filter(judged, lambda r: F.get(r["votes"], j).isNotNull())
                right = total(voted, lambda r: r["n"] * F.when(F.get(r["votes"], j) == 1, r["good"]).otherwise(1 - r["good"]))
                return F.least(F.lit(0.99), F.greatest(F.lit(0.55), (right + 0.8) / (total(voted, lambda r: r["n"]) + 1)))

            share = (total(judged, lambda r: r["n"] * r["good"]) + 0.8) / (total(judged, lambda r: r["n"]) + 1)
            return F.struct(share.alias("share"), F.transform(F.sequence(F.lit(0), F.lit(rules - 1)), accuracy).alias("accuracies"))

        judged = F.transform("patterns", lambda r: F.struct(r["votes"].alias("votes"), r["n"].alias("n"), probability(r["votes"], state).alias("good")))
        return F.get(F.transform(F.array(judged), updated), F.lit(0))

    start = F.struct(F.lit(0.5).alias("share"), F.array_repeat(F.lit(0.8), rules).alias("accuracies"))
    return patterns.select(F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step).alias("state"))


def judge(docs: DataFrame, rules: tuple = RULES, least: float = 0.5) -> DataFrame:
    """Judge every document by rules that vote.

    Needs columns doc_id and text; others are ignored. Returns doc_id, the base
    measures (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words),
    base_failed (fewer than 50 words, or more than half of them repeated), kept
    (not base_failed, and at least ``least`` likely to be good) and quality, this
    probability. Null and blank texts have no words and fail. Repeated rows stay.
    """
    voted = settle(measures(docs).withColumn("votes", F.array(*(vote(*rule[1:]) for rule in rules))))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = voted.withColumn("state", estimate(voted, len(rules)).scalar()).withColumn("quality", probability(F.col("votes"), F.col("state")))
    return judged.select(*base, failed.alias("base_failed"), (~failed & (F.col("quality") >= least)).alias("kept"), "quality")
