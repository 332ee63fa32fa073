"""Prefix trie of conversations: which openings they share, and what a prompt cache would save on them.

A node stands for one sequence of first turns; all conversations that begin
with it are its members. A 128-bit digest names each node, built from the
turns and their places in a running window.

Most prefixes belong to one conversation only. A count-min sketch of all
digests tells which: its estimates are never too low, so an estimate of one
proves a prefix unshared, and everything past it as well. Those tails are
returned where they are. Only prefixes that may be shared are shuffled and
grouped exactly. The sketch has a fixed largest size; with far more prefixes
than cells it proves less, and more rows are grouped exactly.

Of a node's members, the one with the smallest id owns it. A conversation owns
its nodes from some depth on, so sums over a subtree are plain sums over the
members: each adds only what it owns.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factlens.session import checkpointed

#: Hash rows of the sketch, and its cells at most: 32 MB on the driver and on each executor.
SKETCH_ROWS = 2
MOST_CELLS = 1 << 23
_CHUNK = 1 << 18
#: Members from which a node's rows are spread over several tasks, and over how many.
COMMON = 100_000
SPREAD = 64

WORD = r"[^\x20\x09-\x0D]+"
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"


def _cells(high: np.ndarray, low: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The cell of each digest in every row of the sketch."""
    high, low = high.view(np.uint64), low.view(np.uint64)
    for row in range(SKETCH_ROWS):
        yield ((high + np.uint64(row) * low) % np.uint64(width)).astype(np.int64) + row * width


def prefix_counts(prefixes: DataFrame, prefixes_expected: int) -> np.ndarray:
    """Count-min sketch of the digests in columns high and low, with eight to sixteen cells for each expected one.

    Every task counts its own rows; the counts are added up in pieces, each by one task.
    """
    cells_wanted = max(1024, min(16 * prefixes_expected, MOST_CELLS))
    width = (1 << cells_wanted.bit_length() - 1) // SKETCH_ROWS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_ROWS * width, np.int32)
        for batch in batches:
            for cells in _cells(batch["high"].to_numpy(), batch["low"].to_numpy(), width):
                np.add.at(counts, cells, 1)
        for piece in range(0, len(counts), _CHUNK):
            part = counts[piece:piece + _CHUNK]
            if part.any():
                yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()),
                                                  "counts": [zlib.compress(part.tobytes(), 1)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch["piece"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                part = np.frombuffer(zlib.decompress(counts), np.int32)
                sums[piece] = np.minimum(sums.get(piece, 0) + part.astype(np.int64), 2**31 - 1)  # no overflow
        for piece, part in sums.items():
            yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()),
                                              "counts": [part.astype(np.int32).tobytes()]})

    schema = "piece int, counts binary"
    summed = prefixes.select("high", "low").mapInArrow(count, schema).repartition("piece").mapInArrow(add, schema)
    sketch = np.zeros(SKETCH_ROWS * width, np.int32)
    for row in summed.collect():  # the sketch: 32 MB at most
        part = np.frombuffer(row.counts, np.int32)
        sketch[row.piece:row.piece + len(part)] = part
    return sketch


def prefix_rows(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation and depth, from 0 (no turn) on: the prefix's digest (high, low), the digest of the
    one before, the words up to here and before the last turn, and whether the conversation ends here."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    said = turns.where("conv_id is not null").select(
        "conv_id", F.lit(True).alias("said"), "turn", F.unhex(content).alias("content"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    ids = (turns if conversations is None else turns.select("conv_id").union(conversations.select("conv_id")))
    starts = ids.select("conv_id").where("conv_id is not null").distinct().select(
        "conv_id", F.lit(False).alias("said"), F.lit(None).cast("bigint").alias("turn"),
        F.lit(None).cast("binary").alias("content"), F.lit(0).cast("bigint").alias("words"))
    by_turn = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "content")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, 0)
    numbered = said.unionByName(starts).select(
        "*", (F.row_number().over(by_turn) - 1).cast("bigint").alias("depth"),
        F.sum("words").over(so_far).alias("words_here"), F.lead("said").over(by_turn).isNull().alias("is_end"))
    own = [F.when(F.col("said"), F.xxhash64(F.lit(half), "depth", "content")).otherwise(0) for half in (1, 2)]
    placed = numbered.select("*", own[0].alias("_high"), own[1].alias("_low"))
    return placed.select(
        "conv_id", "depth", "is_end", "words_here", (F.col("words_here") - F.col("words")).alias("words_before"),
        F.bit_xor("_high").over(so_far).alias("high"), F.bit_xor("_low").over(so_far).alias("low"),
        "_high", "_low").select(
        "*", F.col("high").bitwiseXOR(F.col("_high")).alias("high_before"),
        F.col("low").bitwiseXOR(F.col("_low")).alias("low_before")).drop("_high", "_low")


def _ends_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, joined by commas, from rows in order of node and id; ids are never held together."""
    node, digest = None, hashlib.sha256()

    def finished(nodes: list, digests: list[str]) -> pa.RecordBatch:
        high, low = (pa.array([n[i] for n in nodes], pa.int64()) for i in (0, 1))
        return pa.RecordBatch.from_arrays([high, low, pa.array(digests, pa.string())], ["high", "low", "ends_sha256"])

    for batch in batches:
        if not batch.num_rows:
            continue
        high, low = batch["high"].to_numpy(), batch["low"].to_numpy()
        begins = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]).tolist()
        nodes, digests = [], []
        for begin, end in zip(begins, [*begins[1:], batch.num_rows], strict=True):
            ids = ",".join(map(str, batch["conv_id"][begin:end].to_pylist())).encode()
            here = (int(high[begin]), int(low[begin]))
            if here == node:
                digest.update(b"," + ids)
                continue
            if node is not None:
                nodes.append(node)
                digests.append(digest.hexdigest())
            node, digest = here, hashlib.sha256(ids)
        if nodes:
            yield finished(nodes, digests)
    if node is not None:
        yield finished([node], [digest.hexdigest()])


def _grouped(rows: DataFrame) -> DataFrame:
    """The nodes of prefixes that may be shared, grouped exactly. Rows of very common ones are spread over tasks."""
    node = ["high", "low"]
    copies = F.when(F.col("members") >= COMMON, SPREAD).otherwise(1)
    owners = (rows.groupBy(*node).agg(F.min("conv_id").alias("owner"), F.count("*").alias("n"), F.count_if("is_end").alias("n_ends"),
                                      F.max("members").alias("members"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), copies - 1))).drop("members"))
    known = rows.withColumn("part", F.pmod(F.xxhash64("conv_id"), copies).cast("int")).join(owners, [*node, "part"])

    conversation = Window.partitionBy("conv_id")
    up = conversation.orderBy("depth")
    owned = F.col("owner") == F.col("conv_id")
    childless = owned & (F.col("n") == F.col("n_ends"))
    told = known.select(
        "*", owned.alias("owned"),
        F.max(F.when(~owned, F.col("depth"))).over(conversation).alias("last_shared"),
        F.max(F.when(~owned, F.col("words_here"))).over(conversation).alias("shared_words"),
        # a conversation that ends past these rows ends in a leaf of its own
        F.coalesce(F.max(F.when(F.col("is_end"), childless)).over(conversation), F.lit(True)).alias("has_leaf"),
        F.when(F.lag("depth").over(up) == F.col("depth") - 1, F.lag("owner").over(up))
        .when(F.col("depth") > 0, F.col("conv_id")).alias("parent"))
    branches = ~F.col("owned") & ~F.col("is_end") & (F.col("last_shared") == F.col("depth"))
    goes_on = F.col("owned") & ~F.col("is_end")
    return told.groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.max(F.when(F.col("owned"), F.col("parent"))).alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.count_if(branches | goes_on).alias("n_children"), F.count_if("has_leaf").alias("n_leaves"),
        F.coalesce(F.sum(F.when(~F.col("owned"), F.col("shared_words") - F.col("words_before"))), F.lit(0)).alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes: conv_id (smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    ``turns`` has conv_id, turn, role and text; a NULL role or text counts as
    empty, and other columns don't matter. Turns are taken in order of ``turn``,
    NULL first; ties are put in a fixed order of their content. Rows without a
    conv_id are left out. ``conversations`` may name further ids, of
    conversations without any turn; they end at the root. ``saved_tokens`` are
    the words of the subtree's turns that members other than the first repeat.
    ``ends_sha256`` digests the ids of the members that end in the node,
    ascending and joined by commas. Without any conversation there is no node.
    """
    rows = checkpointed(prefix_rows(turns, conversations))
    sketch = prefix_counts(rows, rows.count())
    shared = turns.sparkSession.sparkContext.broadcast(sketch)

    @F.arrow_udf("bigint")
    def estimate(high: pa.Array, low: pa.Array) -> pa.Array:
        counts = shared.value
        found = [counts[cells] for cells in _cells(high.to_numpy(), low.to_numpy(), len(counts) // SKETCH_ROWS)]
        return pa.array(np.minimum.reduce(found).astype(np.int64))

    counted = checkpointed(rows.withColumns({"members": estimate("high", "low"),
                                             "members_before": estimate("high_before", "low_before")}))
    unshared = (F.col("members") == 1) & (F.col("members_before") == 1) & (F.col("depth") > 0)
    number = lambda n: F.lit(n).cast("bigint")
    no_ends: Column = F.sha2(F.lit(""), 256)
    tails = counted.where(unshared).select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), number(1).alias("n_convs"),
        (~F.col("is_end")).cast("bigint").alias("n_children"), number(1).alias("n_leaves"), number(0).alias("saved_tokens"),
        F.when(F.col("is_end"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(no_ends).alias("ends_sha256"))

    maybe_shared = counted.where(~unshared)
    ends = (maybe_shared.where("is_end").select("high", "low", "conv_id").repartition("high", "low")
            .sortWithinPartitions("high", "low", "conv_id").mapInArrow(_ends_digests, "high bigint, low bigint, ends_sha256 string"))
    nodes = (_grouped(maybe_shared).join(ends, ["high", "low"], "left")
             .withColumn("ends_sha256", F.coalesce("ends_sha256", no_ends)))
    return tails.unionByName(nodes.select(*tails.columns))
