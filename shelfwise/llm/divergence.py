"""How the vocabulary of each source differs from that of others in its language.

The terms that enough documents of a language use are sorted and numbered. Runs of
them become minimal acyclic transducers: automata that share what terms have in
common at their ends, and in which the numbers along a term's arcs add up to its
place in the run. A second pass streams all texts through them, which leaves out
other words and counts each source's terms by place. Places follow the
order of the terms, so they also break ties.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import folding, settle

TERMS = folding("[^A-Za-z]")
RUN_BITS = 12  # a transducer has up to 4,096 terms
STREAMED = 200_000  # documents whose words one stream brings to a run
REMEMBERED = 500_000  # different words that a task counts before it passes them on
ONE = 1_000_000_000  # shares are in billionths


class Transducer:
    """Maps one or more sorted, distinct terms to 0, 1, 2 and so on."""

    def __init__(self, terms: list[bytes]):
        self.size = len(terms)
        states: dict[tuple, int] = {}
        self.sizes: list[int] = []  # how many terms end at or after a state
        path: list[list] = [[False]]  # of the last term: whether one ends here, then the arcs

        def close(length: int) -> None:
            """States beyond ``length`` letters get no more arcs: equal ones become one."""
            while len(path) > length + 1:
                state = tuple(path.pop())
                if state not in states:
                    states[state] = len(self.sizes)
                    self.sizes.append(state[0] + sum(self.sizes[to] for _, to in state[1:]))
                path[-1][-1] = (path[-1][-1], states[state])

        last = b""
        for term in terms:
            same = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
            close(same)
            for letter in term[same:]:
                path[-1].append(letter)
                path.append([False])
            path[-1][0] = True
            last = term
        close(0)
        self.start = len(self.sizes)
        arcs = []
        for number, (ends, *own) in enumerate([*states, path[0]]):
            before = int(ends)
            for letter, to in own:
                arcs.append((number << 8 | letter, to, before))
                before += self.sizes[to]
        self.arcs, self.to, self.before = np.array(arcs, np.int64).reshape(-1, 3).T.copy()
        self.ends = np.array([state[0] for state in [*states, path[0]]])

    def places(self, words: list[bytes]) -> np.ndarray:
        """The number of each word; -1 for one that is not a term."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        state, place = np.full(len(words), self.start), np.zeros(len(words), np.int64)
        open_, step = np.flatnonzero(sizes), 0
        while len(open_):
            arc = state[open_] << 8 | letters[starts[open_] + step]
            at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            known = self.arcs[at] == arc
            state[open_[~known]] = -1
            open_, at = open_[known], at[known]
            state[open_], place[open_] = self.to[at], place[open_] + self.before[at]
            step += 1
            open_ = open_[sizes[open_] > step]
        return np.where((state >= 0) & self.ends[state], place, -1)


def vocabulary(docs: DataFrame, least: int) -> DataFrame:
    """The terms of each language that ``least`` documents or more have: lang, term and ordinal, which follows their order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = {}

        def rows() -> pa.RecordBatch:
            langs = [lang for lang, own in seen.items() for _ in own]
            terms, n = ([x for own in seen.values() for x in part(own)] for part in (dict.keys, dict.values))
            return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(terms, pa.binary()), pa.array(n, pa.int64())], names=["lang", "term", "n"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                seen.setdefault(lang, Counter()).update(set(text.as_py().translate(TERMS).split()))
                if sum(map(len, seen.values())) > REMEMBERED:
                    yield rows()
                    seen = {}
        yield rows()

    counts = docs.mapInArrow(count, "lang string, term binary, n long").groupBy("lang", "term").agg(F.sum("n").alias("n"))
    kept = settle(counts.filter(F.col("n") >= least).select("lang", "term"))
    ranges = (kept.count() >> RUN_BITS) + 1
    return settle(kept.repartitionByRange(ranges, "lang", "term").sortWithinPartitions("lang", "term").withColumn("ordinal", F.monotonically_increasing_id()))


def term_runs(terms: DataFrame) -> DataFrame:
    """The terms that go into each transducer, in order: lang, run (the ordinal of the first), first, size and terms."""
    ordered = F.array_sort(F.collect_list("term")).alias("terms")
    runs = terms.groupBy("lang", F.shiftright("ordinal", RUN_BITS).alias("part")).agg(F.min("ordinal").alias("run"), F.min("term").alias("first"), F.count("*").alias("size"), ordered)
    return runs.drop("part")


def source_counts(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Stream all texts through the transducers: lang, run, source, counts and total.

    A count stands above the ``RUN_BITS`` bits of its term's place in the run. Every
    ``STREAMED`` documents have streams of their own, so that more documents don't make longer streams.
    """
    streams = docs.count() // STREAMED + 1
    borders: dict[str, list[tuple[bytes, int]]] = {}
    for row in runs.select("lang", "first", "run").collect():  # one of 4,096 terms
        borders.setdefault(row["lang"], []).append((bytes(row["first"]), row["run"]))
    shared = docs.sparkSession.sparkContext.broadcast({lang: sorted(own) for lang, own in borders.items()})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the words of each source and send them, in order, to the run that they would belong to."""
        stream = TaskContext.get().partitionId() % streams
        seen: dict[tuple[str, str], Counter] = {}

        def rows() -> pa.RecordBatch:
            out = []
            for (lang, source), own in seen.items():
                words = sorted(own)
                runs = shared.value.get(lang, [])
                cuts = [*(bisect_left(words, first) for first, _ in runs), len(words)]
                for (_, run), start, end in zip(runs, cuts, cuts[1:]):
                    if start < end:
                        part = words[start:end]
                        out.append((stream, lang, run, source, part, np.fromiter(map(own.__getitem__, part), np.int64, len(part)).tobytes()))
            types = (pa.int32(), pa.string(), pa.int64(), pa.string(), pa.list_(pa.binary()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 6, types)], names=["stream", "lang", "run", "source", "terms", "counts"])

        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
                seen.setdefault((lang, source), Counter()).update(text.as_py().translate(TERMS).split())
                if sum(map(len, seen.values())) > REMEMBERED:
                    yield rows()
                    seen = {}
        yield rows()

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each run's terms come first, then the words of one source after another."""
        key, transducer, counts = None, None, None

        def row() -> pa.RecordBatch:
            places = np.flatnonzero(counts)
            columns = [pa.array([x] * len(places), t) for x, t in zip(key, (pa.string(), pa.int64(), pa.string()))]
            return pa.RecordBatch.from_arrays([*columns, pa.array(places), pa.array(counts[places])], names=["lang", "run", "source", "place", "n"])

        for batch in batches:
            for lang, run, source, terms, n in zip(*(batch.column(k) for k in range(1, 6))):
                if key is not None and key != (lang.as_py(), run.as_py(), source.as_py()):
                    yield row()
                    key = None
                if not source.is_valid:
                    transducer = Transducer(terms.as_py())
                    continue
                if key is None:
                    key, counts = (lang.as_py(), run.as_py(), source.as_py()), np.zeros(transducer.size, np.int64)
                places = transducer.places(terms.as_py())
                counts[places[places >= 0]] += np.frombuffer(n.as_py(), np.int64)[places >= 0]
        if key is not None:
            yield row()

    each = F.explode(F.sequence(F.lit(0), F.lit(streams - 1))).alias("stream")
    none = runs.select(each, "lang", "run", F.lit(None).cast("string").alias("source"), "terms", F.lit(None).cast("binary").alias("counts"))
    words = docs.mapInArrow(deal, none.schema)
    key = ("stream", "lang", "run")
    ordered = none.union(words).repartition(*key).sortWithinPartitions(*key, F.asc_nulls_first("source"))
    counts = ordered.mapInArrow(recount, "lang string, run long, source string, place long, n long").groupBy("lang", "run", "source", "place").agg(F.sum("n").alias("n"))
    packed = F.collect_list(F.shiftleft("n", RUN_BITS).bitwiseOR(F.col("place"))).alias("counts")  # at most one for each term of the run
    return counts.groupBy("lang", "run", "source").agg(packed, F.sum("n").alias("total"))


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``counts`` of ``total`` in billionths, rounded down: long division, as the product may pass 64 bits."""
    share = np.zeros_like(counts)
    for _ in range(3):
        counts = counts * 1000
        share, counts = share * 1000 + counts // total, counts % total
    return share


def compared(groups: DataFrame, runs: DataFrame, counts: DataFrame, top: int) -> DataFrame:
    """Differences within each run of terms: between sources (item, value), and of each source's ``top`` terms from its language (place, value)."""

    bits = RUN_BITS

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        size, terms = int(rows["size"].iloc[0]), int(rows["n_terms"].iloc[0])
        each = np.zeros((len(rows), size), np.int64)
        for own, counts in zip(each, rows["counts"]):
            if counts is not None:
                own[counts & (1 << bits) - 1] = counts >> bits
        totals = rows["total"].to_numpy(np.int64)
        each, totals = np.vstack([each, each.sum(axis=0)]), np.append(totals, totals.sum())
        share = 1 + shares(each + 2, np.maximum(totals + 2 * terms, 1)[:, None])
        out = []
        for k, source in enumerate(rows["source"]):
            apart = (share[k] - share) ** 2 // (share[k] + share)
            out += [(source, item, None, value) for j, (item, value) in enumerate(zip(rows["source"], apart.sum(axis=1).tolist())) if j != k]
            more = np.flatnonzero((each[k] > 0) & (share[k] > share[-1]))
            out += [(source, None, place, int(apart[-1][place])) for place in more[np.lexsort((more, -apart[-1][more]))][:top].tolist()]
        frame = pd.DataFrame(out, columns=["source", "item", "place", "value"]).astype({"place": "Int64", "value": "int64"})
        return frame.assign(lang=rows["lang"].iloc[0], run=rows["run"].iloc[0])

    # A run without terms makes every pair of sources appear, also in a language without terms.
    every = runs.select("lang", "run", "size").union(groups.select("lang", F.lit(-1).cast("long"), F.lit(0).cast("long")).distinct())
    rows = every.join(groups, "lang").join(counts.select("lang", "run", "source", "counts"), ["lang", "run", "source"], "left")
    return rows.groupBy("lang", "run").applyInPandas(compare, "lang string, run long, source string, item string, place long, value long")


def audit(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """How far each source of a language is from every other, and which terms set it apart.

    Needs columns text, lang and source; others are ignored, and nulls read as
    empty. Terms are runs of letters and characters beyond ASCII, A-Z in lower
    case, that ``least`` documents of the language have. A term's share p is 1 +
    1,000,000,000 * (its count + 2) / (all counts + 2 * terms), rounded down, and
    the difference of two shares (p - q)^2 / (p + q), rounded down. Returns lang,
    source, part, item, value and rank: in part ``pair`` the other sources with the
    summed differences of all terms, in part ``term`` the ``top`` terms that the source uses more
    than its language. Equal values are in order of the items. Repeated rows count each time. An
    empty table gives an empty result.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    terms = vocabulary(docs, least)
    runs = settle(term_runs(terms))
    counts = settle(source_counts(docs, runs))
    totals = counts.groupBy("lang", "source").agg(F.sum("total").alias("total"))
    sizes = runs.groupBy("lang").agg(F.sum("size").alias("n_terms"))
    groups = settle(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0))
    found = settle(compared(groups, runs, counts, top))

    def ranked(rows: DataFrame, part: str, tie: str) -> DataFrame:
        best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie)
        return rows.withColumn("part", F.lit(part)).withColumn("rank", F.row_number().over(best))

    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = found.filter("item is not null").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    own = ranked(found.filter("place is not null").withColumn("ordinal", F.col("run") + F.col("place")), "term", "ordinal").filter(F.col("rank") <= top)
    named = own.drop("item").join(terms.select("ordinal", F.col("term").cast("string").alias("item")), "ordinal")
    return ranked(pairs, "pair", "item").select(*columns).union(named.select(*columns))
