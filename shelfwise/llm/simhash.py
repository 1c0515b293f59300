"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Two fingerprints within ``d`` bits must, by the pigeonhole principle, be close in
at least one of several groups of bits whose thresholds are chosen so that they
can't all be exceeded. Bits that tend to be set together share a group. How many
bits each group may differ by comes from a dynamic programme over the number of
candidates that each choice is estimated to bring. Probing by the groups' bits
gives buckets; small buckets compare their members, large ones let members meet
at the points halfway between them, so work grows with members and not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwise.llm.frames import settle

BITS = 64
AT_ONCE = 50_000  # hashes whose bits are counted together


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), AT_ONCE):
        ones += np.unpackbits(hashes[at : at + AT_ONCE, None].view(np.uint8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the SimHash of its lower-cased (A-Z) word shingles as a signed 64-bit integer."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, print long")


def bit_groups(prints: DataFrame, groups: int) -> list[list[int]]:
    """Split the bits into groups of nearly equal size, correlated bits together, by counts over all fingerprints."""

    def together(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((BITS, BITS))
        for frame in frames:
            bits = np.unpackbits(frame["print"].to_numpy()[:, None].view(np.uint8), axis=1, bitorder="little").astype(np.float32)
            n += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": n.ravel()})

    cells = prints.select("print").mapInPandas(together, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    total, both = max(1, prints.count()), np.zeros(BITS * BITS)
    for cell in cells:
        both[cell["cell"]] = cell["n"]
    both = both.reshape(BITS, BITS) / total
    share = both.diagonal()
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(both - np.outer(share, share)) / np.outer(spread, spread)
    left, out = list(range(BITS)), []
    for g in range(groups):
        group = [left.pop(0)]
        while len(group) < (BITS * (g + 1)) // groups - (BITS * g) // groups:
            group.append(left.pop(int(np.argmax(alike[np.ix_(group, left)].sum(axis=0)))))
        out.append(sorted(group))
    return out


def allocate(widths: list[int], pairs: list[int], members: int, distance: int) -> list[int]:
    """Thresholds of the groups that catch every pair within ``distance`` bits at the least estimated number of candidates.

    They sum to ``distance + 1`` less the number of groups; -1 leaves a group
    out. ``pairs`` has how many pairs agree on all bits of each group. A
    threshold of t probes once for each choice of t bits to ignore.
    """

    def candidates(group: int, units: int) -> float:
        if not units:
            return 0.0
        probes = comb(widths[group], units - 1)
        return probes * (members + pairs[group] * 2 ** (units - 1))

    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in range(len(widths)):
        best = {
            total: min(
                (best[total - units][0] + candidates(group, units), [*best[total - units][1], units - 1])
                for units in range(total + 1) if total - units in best
            )
            for total in range(distance + 2)
        }
    return best[distance + 1][1]


def _mask(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _probes(groups: list[list[int]], thresholds: list[int]) -> Column:
    masks = [
        F.struct(F.lit(g).alias("group"), F.lit(_mask([b for b in bits if b not in ignored])).alias("mask"))
        for g, (bits, t) in enumerate(zip(groups, thresholds)) if t >= 0
        for ignored in combinations(bits, t)
    ]
    return F.array(*masks)


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has each different fingerprint once, as ``print`` with a ``node``
    that stands for it. Fingerprints within the distance are linked directly or
    through others within the distance; no others are.
    """
    groups = bit_groups(prints, distance + 1)
    members = prints.count()
    agree = [prints.groupBy(F.col("print").bitwiseAND(_mask(bits))).count().agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0] for bits in groups]
    thresholds = allocate([len(g) for g in groups], [int(p or 0) for p in agree], members, distance)

    probed = prints.withColumn("probe", F.explode(_probes(groups, thresholds)))
    probed = probed.select("node", "print", F.col("probe.mask").alias("mask"), F.col("print").bitwiseAND(F.col("probe.mask")).alias("key"))
    sizes = probed.groupBy("mask", "key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = settle(probed.join(sizes, ["mask", "key"]))

    near, odd = distance // 2, distance % 2
    points = sum(comb(BITS, k) for k in range(near + odd + 1))
    few = shared.filter(F.col("n") <= 2 * points)
    other = few.select("mask", "key", F.col("node").alias("b"), F.col("print").alias("other"))
    compared = few.join(other, ["mask", "key"]).filter((F.col("node") < F.col("b")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= distance))

    # Members that differ by at most half the distance from one point are within the distance of each other.
    flips = F.array(*(
        F.struct(F.lit(_mask(list(bits))).alias("bits"), F.lit(k <= near).alias("near"))
        for k in range(near + odd + 1) for bits in combinations(range(BITS), k)
    ))
    many = shared.filter(F.col("n") > 2 * points).select("node", "print").distinct().withColumn("flip", F.explode(flips))
    point = Window.partitionBy(F.col("print").bitwiseXOR(F.col("flip.bits")))  # holds one fingerprint a flip at most
    met = many.select("node", F.min(F.when(F.col("flip.near"), F.col("node"))).over(point).alias("hub"))
    met = met.filter("hub <> node").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    return compared.select(F.col("node").alias("a"), "b").union(met).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, root).

    Rounds of joins replace each node's links by links to its smallest
    neighbour until nothing changes; no component is gathered in one task.
    """

    def towards_smallest(pairs: DataFrame) -> DataFrame:
        both = pairs.union(pairs.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("root")).withColumn("root", F.least("a", "root"))
        return both.join(smallest, "a").select("root", "a", "b")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = settle(edges.select("a", "b"))
    before = None
    while (now := state(edges)) != before:
        before = now
        starred = towards_smallest(edges)
        larger = starred.filter("b > a").select(F.col("root").alias("a"), "b")
        smaller = towards_smallest(settle(larger.filter("a <> b").distinct()))
        linked = smaller.filter("b < a").select(F.col("root").alias("a"), "b").union(smaller.select(F.col("root"), "a"))
        edges = settle(linked.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Each document's SimHash and the group of near-duplicates that it belongs to.

    Needs columns doc_id (unique) and text; others are ignored. Returns doc_id,
    fingerprint (16 lowercase hex digits) and component_id, the smallest doc_id
    that links of at most ``distance`` differing bits lead to, the document's own
    included. Null and blank texts have fingerprint zero and are linked like any
    other. An empty table gives an empty result.
    """
    prints = settle(fingerprints(docs, shingle))
    different = settle(prints.groupBy("print").agg(F.min("doc_id").alias("node")))
    found = components(links(different, distance))
    grouped = different.join(found, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    return prints.join(grouped, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
