"""Near-duplicate documents by SimHash, searched with vantage-point trees.

A fingerprint has a bit set if most shingles of the text have it set in their
hash, so near copies differ in few bits. The search is exact. If two
fingerprints differ in at most d bits, then in one of their thirds they differ
in at most d // 3. Each third has a vantage-point tree: a node splits
fingerprints by their distance to a vantage point, and by the triangle
inequality only those just inside the border can have a partner outside. These
are copied to the outer shard too, so every pair meets in a shard.

The trees are built from a bounded sample, which only decides where the borders
run. Shards that are still large are compared block against block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factlens.llm.components import components
from factlens.session import checkpointed

#: Fingerprints that a tree is built from, at most.
SAMPLE = 4096
#: Fingerprints wanted in a shard, and the most that a task compares with each other at once.
SHARD, BLOCK = 2048, 16384
#: The thirds of a fingerprint, as bit masks.
THIRDS = (0x1FFFFF, 0x1FFFFF << 21, 0x3FFFFF << 42)


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    Letters A-Z count as lower case. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()  # for bytes, both look at ASCII only
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of a text column as a ``bigint`` with the same bits."""
    @F.arrow_udf("bigint")
    def convert(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return convert(text)


def build_tree(sample: np.ndarray, mask: int, depth: int, seed: int = 0) -> tuple | None:
    """A vantage-point tree as nested (vantage point, radius, inside, outside); None is a shard."""
    if depth == 0 or len(sample) < 8:
        return None
    point = int(sample[np.random.default_rng(seed).integers(len(sample))]) & mask
    distance = np.bitwise_count((sample & np.uint64(mask)) ^ np.uint64(point))
    radius = int(np.median(distance))
    if distance.max() <= radius:
        radius = int(distance.max()) - 1
    inside = distance <= radius
    if radius < 0 or inside.all() or not inside.any():
        return None  # all alike
    return (point, radius, build_tree(sample[inside], mask, depth - 1, 2 * seed + 1),
            build_tree(sample[~inside], mask, depth - 1, 2 * seed + 2))


def shards(tree: tuple | None, points: np.ndarray, mask: int, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Numbers of the tree's shards, and which points belong there: any two within ``reach`` share a shard."""
    waiting = [(tree, 1, np.arange(len(points)))]
    while waiting:
        node, number, rows = waiting.pop()
        if node is None:
            yield number, rows
            continue
        point, radius, inner, outer = node
        distance = np.bitwise_count((points[rows] & np.uint64(mask)) ^ np.uint64(point)).astype(int)
        waiting.append((inner, 2 * number, rows[distance <= radius]))
        waiting.append((outer, 2 * number + 1, rows[distance > radius - reach]))


def linked(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each point, the first point of its group when those within ``max_bits`` are linked.

    Points that are reached leave the search, so a dense group costs little more than reading it.
    """
    root = np.arange(len(points))
    left, values = np.arange(len(points)), points
    waiting: list[int] = []
    while len(left):
        if not waiting:
            waiting, start = [left[0]], left[0]
            left, values = left[1:], values[1:]
        near = np.bitwise_count(values ^ points[waiting.pop()]) <= max_bits
        if near.any():
            reached = left[near]
            root[reached] = start
            waiting.extend(reached.tolist())
            left, values = left[~near], values[~near]
    return root


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all ids whose fingerprints are within ``max_bits``, by groups rather than by pairs.

    ``prints`` has one row (id, fingerprint) for each different fingerprint.
    """
    spark, reach = prints.sparkSession, max_bits // 3
    count = prints.count()
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / SHARD))))
    sample = np.array([r[0] for r in prints.select("fingerprint").orderBy(F.xxhash64("fingerprint"))
                       .limit(min(SAMPLE, max(1, count // 8))).collect()], np.int64).view(np.uint64)
    trees = spark.sparkContext.broadcast([build_tree(sample, mask, depth) for mask in THIRDS])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            for third, (tree, mask) in enumerate(zip(trees.value, THIRDS, strict=True)):
                for number, rows in shards(tree, points, mask, reach):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), 3 * number + third)), batch["id"].take(pa.array(rows)),
                         batch["fingerprint"].take(pa.array(rows))], ["shard", "id", "fingerprint"])

    placed = checkpointed(prints.select("id", "fingerprint").mapInArrow(place, "shard bigint, id bigint, fingerprint bigint"))
    # one row per shard, of which a sample of bounded size allows a few thousand
    blocks = placed.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meetings = (placed.join(F.broadcast(blocks), "shard")
                .withColumn("mine", mine)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("shard", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"),
                        "id", "fingerprint"))

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        root = linked(group["fingerprint"].to_numpy().view(np.uint64), max_bits)
        far = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[far], "b": ids[root[far]]})

    return meetings.groupBy("shard", "one", "two").applyInPandas(connect, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id of each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; component_id is the smallest id that links lead to, the document's own
    included. NULL and empty texts have fingerprint 0 and are linked like any
    other. Rows without an id link nothing, but have the component that their
    fingerprint belongs to, or NULL.
    """
    prints = checkpointed(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")))
    classes = (prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    found = components(near_links(classes, max_bits))
    named = (classes.join(found, "id", "left")
             .select("fingerprint", F.coalesce("component_id", "id").alias("component_id")))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows without an id stay. Columns stay as they are.
    """
    later = (near_duplicates(docs, shingle, max_bits).where("doc_id != component_id")
             .select(F.col("doc_id").alias("_id")).distinct())
    return docs.join(later, docs["doc_id"] == later["_id"], "left_anti")
