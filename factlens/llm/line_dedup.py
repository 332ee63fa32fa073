"""Removal of lines that an earlier document already holds.

Hashes of the lines are partitioned by range and sorted by hash, document and
position, so each partition streams past every holder of a line in order and
keeps the first. The result is a compressed bitmap of kept lines for each
document that loses any; texts are not moved until someone applies it.

A line held by a large share of all documents would fill one range. Before the
exchange each batch of documents therefore settles what it can: of the holders
within a batch only the smallest document can be the first of all. The others'
lines are settled and spread by document instead of by hash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

#: Shorter lines (code points without surrounding space) are never removed.
MIN_LENGTH = 10
_LINE = "high bigint, low bigint, doc_id bigint, line int, settled boolean"


def line_key(line: bytes) -> bytes | None:
    """Lower-case line without surrounding white space, or None if it is too short to count."""
    key = line.strip(b" \t\n\x0b\f\r").lower()
    if len(key) < MIN_LENGTH or len(key) < 4 * MIN_LENGTH and len(key.decode()) < MIN_LENGTH:
        return None
    return key


def _batch_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each line that counts; settled rows are certain to be removed."""
    for batch in batches:
        digests, docs, at = [], [], []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            for i, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                key = line_key(line)
                if key is not None:
                    digests.append(xxhash.xxh3_128_digest(key))
                    docs.append(doc)
                    at.append(i)
        keys = np.frombuffer(b"".join(digests), ">i8").reshape(-1, 2).astype(np.int64)
        doc_ids = np.array(docs, np.int64)
        order = np.lexsort((doc_ids, keys[:, 1], keys[:, 0]))
        keys, doc_ids = keys[order], doc_ids[order]
        new = np.ones(len(order), bool)
        new[1:] = (keys[1:] != keys[:-1]).any(1)
        first = doc_ids[new][np.cumsum(new) - 1] if len(order) else doc_ids
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(doc_ids),
             pa.array(np.array(at, np.int32)[order]), pa.array(doc_ids != first)],
            ["high", "low", "doc_id", "line", "settled"])


def _later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and positions of the lines to remove, from rows in order of hash and document."""
    last, first = None, None  # the latest hash and its first document
    for batch in batches:
        settled = batch["settled"].to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(~settled)
        keys = np.stack([batch["high"].to_numpy()[rows], batch["low"].to_numpy()[rows]], 1)
        doc_ids = batch["doc_id"].to_numpy()
        remove = settled.copy()
        if len(rows):
            new = np.ones(len(rows), bool)
            new[1:] = (keys[1:] != keys[:-1]).any(1)
            holders = doc_ids[rows][new]
            if last is not None and tuple(keys[0]) == last:
                holders[0] = first
            holders = holders[np.cumsum(new) - 1]
            remove[rows] = doc_ids[rows] != holders
            last, first = tuple(keys[-1]), holders[-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids[remove]), batch["line"].filter(pa.array(remove))], ["doc_id", "line"])


@F.arrow_udf(BinaryType())
def _bitmap(lines: pa.Array) -> pa.Array:
    out = []
    for removed in lines:
        at = np.array(removed.as_py())
        keep = np.ones(at.max() // 8 * 8 + 8, bool)  # whole bytes
        keep[at] = False
        out.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
    return pa.array(out, pa.binary())


def keep_bitmaps(docs: DataFrame) -> DataFrame:
    """doc_id, n_dropped and keep (a compressed bitmap) of each document that loses lines.

    A line counts if its key (see ``line_key``) has ten code points. It stays in
    the document with the smallest id that holds it, as often as it stands
    there, and goes from all others. Bit i tells whether line i stays; lines
    past the bitmap's end stay, and so does all of a document without a row.
    Rows without an id or a text take no part; a row that is repeated with its
    id counts once.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = docs.select("doc_id", "text").where("doc_id is not null and text is not null").mapInArrow(_batch_lines, _LINE)
    # 128-bit hashes are uniform, so equal parts of their range hold equal shares without sampling
    place = F.when(F.col("settled"), F.xxhash64("doc_id")).otherwise(F.col("high"))
    in_range = F.floor((place / F.lit(2.0 ** 64) + 0.5) * ranges).cast("int")
    ordered = (lines.repartitionById(ranges, F.least(in_range, F.lit(ranges - 1)))
               .sortWithinPartitions("high", "low", "doc_id", "line"))
    removed = ordered.mapInArrow(_later_lines, "doc_id bigint, line int")
    return (removed.groupBy("doc_id").agg(F.collect_set("line").alias("_lines"))
            .select("doc_id", F.size("_lines").cast("bigint").alias("n_dropped"), _bitmap("_lines").alias("keep")))


def kept_text(text: str, keep: bytes | None) -> str:
    """The lines of ``text`` that a bitmap keeps, joined as they were."""
    if keep is None:
        return text
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i >= len(bits) or bits[i])


@F.arrow_udf(StringType())
def _kept_texts(texts: pa.Array, keeps: pa.Array) -> pa.Array:
    return pa.array((kept_text(t.as_py(), k.as_py()) for t, k in zip(texts, keeps, strict=True)), pa.string())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with texts without repeated lines, and n_dropped (0 if nothing went).

    All other columns and rows stay as they are; a document may be left with an empty text.
    """
    found = keep_bitmaps(docs).select(F.col("doc_id").alias("_id"), F.col("n_dropped").alias("_n"), "keep")
    # the bitmaps of a partition are small beside its texts, which then need no sort
    joined = docs.join(found.hint("shuffle_hash"), docs["doc_id"] == found["_id"], "left")
    names = [c for c in docs.columns if c not in ("text", "n_dropped")]
    text = F.when(found["keep"].isNull(), docs["text"]).otherwise(_kept_texts(docs["text"], found["keep"]))
    return joined.select(*(docs[c] for c in names), text.alias("text"), F.coalesce(found["_n"], F.lit(0)).alias("n_dropped"))
