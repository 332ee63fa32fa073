"""Assignment of documents to shards of nearly equal size through fixed slots.

Documents are hashed into thousands of slots, whose number never changes. A
small versioned table says which shard holds each slot. To rebalance, only that
table is edited: slots move from full shards to emptier ones and all other
documents stay where they are. Only built-in functions touch the documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factlens.sources.versions import publish, published

#: Slots; the slot map and the totals that it is made from have this many rows at most.
SLOTS = 8192


def slotted(docs: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes and 1), text_crc32 and _slot of each row; NULL texts have no bytes.

    Rows without an id are spread by their text.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return (docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
            .withColumn("_slot", F.pmod(F.xxhash64(F.coalesce("doc_id", "text_crc32")), F.lit(SLOTS)).cast("int")))


def edited_map(sizes: dict[int, int], shards: int, before: dict[int, int] | None = None,
               tolerance: float = 0.001) -> dict[int, int]:
    """The shard of each slot: as ``before``, but for slots that must move to even out the shards.

    Shards above the mean by more than ``tolerance`` give up slots, the largest
    that fit first. Those, and slots that had no shard yet, go to the emptiest
    shard one after another, from the largest down.
    """
    before = before or {}
    held: dict[int, list[int]] = {shard: [] for shard in range(shards)}
    waiting = []
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        held.get(before.get(slot, -1), waiting).append(slot)
    mean = sum(sizes.values()) / shards
    load = {shard: sum(sizes[s] for s in slots) for shard, slots in held.items()}
    for shard, slots in held.items():
        for slot in list(slots):
            if load[shard] <= mean * (1 + tolerance):
                break
            if sizes[slot] <= load[shard] - mean:
                slots.remove(slot)
                load[shard] -= sizes[slot]
                waiting.append(slot)
    emptiest = [(size, shard) for shard, size in load.items()]
    heapq.heapify(emptiest)
    for slot in sorted(waiting, key=lambda s: (-sizes[s], s)):
        size, shard = emptiest[0]
        held[shard].append(slot)
        load[shard] += sizes[slot]
        heapq.heapreplace(emptiest, (size + sizes[slot], shard))
    while True:  # each move narrows the gap between the fullest and the emptiest shard
        full, empty = max(load, key=load.get), min(load, key=load.get)
        gap = load[full] - load[empty]
        slot = min(held[full], key=lambda s: (abs(sizes[s] - gap / 2), s), default=None)
        if gap <= mean * tolerance or slot is None or sizes[slot] >= gap:
            break
        held[full].remove(slot)
        held[empty].append(slot)
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]
    return {slot: shard for shard, slots in held.items() for slot in slots}


def stored_map(spark: SparkSession, path: str) -> dict[int, int]:
    """The newest complete version of the slot map at ``path``; no slots if there is none."""
    slots = published(spark, path)
    return {} if slots is None else {r.slot: r.shard for r in slots.collect()}


def assign_shards(docs: DataFrame, map_path: str, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of each row; ``slot`` counts a shard's rows from 0.

    The slot map is read from ``map_path`` (its newest version), edited if the
    shards are uneven, and stored there as a new version if it changed. A version
    whose write was stopped is passed over, and an empty table stores none. Each
    row of ``docs`` has its own row and place, repeated rows too.
    """
    spark = docs.sparkSession
    rows = slotted(docs)
    totals = {r["_slot"]: r for r in rows.groupBy("_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    before = stored_map(spark, map_path)
    now = before | edited_map({slot: r["size"] for slot, r in totals.items()}, shards, before)
    if now != before:
        publish(spark.createDataFrame(sorted(now.items()), "slot int, shard int").coalesce(1), map_path)
    begins, ends = [], dict.fromkeys(range(shards), 0)
    for slot in sorted(totals):
        begins.append((slot, now[slot], ends[now[slot]]))
        ends[now[slot]] += totals[slot]["n"]
    places = spark.createDataFrame(begins, "_slot int, shard int, _begin bigint")
    order = Window.partitionBy("_slot").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("_place", F.row_number().over(order) - 1)
            .join(F.broadcast(places), "_slot")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_begin") + F.col("_place")).alias("slot")))
