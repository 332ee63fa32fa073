"""Benchmark passages in training documents, found by winnowing.

Of every ten consecutive words, documents and benchmark items keep the k-grams
with the smallest hash. That choice depends on the ten words alone, so any ten
words that a document shares with an item have a common fingerprint. Matching
fingerprints are joined and extended word by word in both directions, which
also throws out chance matches.

Documents only send fingerprints that may occur in the benchmark; a bitmap of
fixed size, whatever the benchmark's, tells which.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlens.session import checkpointed

#: Words in a shared passage, and in a fingerprint.
WINDOW, GRAM = 10, 5
#: Bits of the benchmark's bitmap: 8 MB.
BITS = 1 << 26
#: Characters that texts are hashed in at a time, where they are shorter.
PIECE = 1 << 20

_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_NONE = np.uint64((1 << 64) - 1)


def normal_words(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_WORDS).split()


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base)]), dtype=np.uint64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, all computed together."""
    joined = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(joined == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    sums = np.concatenate([[np.uint64(0)], np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(joined)), dtype=np.uint64)])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(joined))[starts]
    return hashes ^ (hashes >> np.uint64(29))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words."""
    out = np.full(max(0, len(hashes) - size + 1), np.uint64(size))
    for i in range(size):
        out = (out ^ hashes[i:len(out) + i]) * np.uint64(0xFF51AFD7ED558CCD)
        out ^= out >> np.uint64(32)
    return out


def winnowed(hashes: np.ndarray) -> np.ndarray:
    """Positions whose hash is the smallest in some window of ten words; ties all stay."""
    width = WINDOW - GRAM + 1
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width).min(1)
    edge = np.zeros(width - 1, np.uint64)
    highest = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, windows, edge]), width).max(1)
    return np.flatnonzero(hashes == highest)


def fingerprints(texts: list[list[bytes]], short: list[int], bitmap: np.ndarray | None = None) -> Iterator[tuple]:
    """(text number, key, first word, words before it, passage) of each fingerprint of the texts.

    ``short`` lists the lengths of whole items below ten words, of which every
    run counts. The passage holds all words that a shared window around the
    fingerprint can reach. With a bitmap, only keys that it knows are returned.
    """
    everything = [word for words in texts for word in words]
    if not everything:
        return
    hashes, start = word_hashes(everything), 0
    for number, words in enumerate(texts):
        own = hashes[start:start + len(words)]
        start += len(words)
        for size in (GRAM + WINDOW, *short):  # the first stands for winnowed fingerprints
            whole = size <= WINDOW
            keys = grams(own, size if whole else GRAM)
            at = np.arange(len(keys)) if whole else winnowed(keys)
            keys = keys[at] + np.uint64(size)
            if bitmap is not None:
                bit = keys & np.uint64(BITS - 1)
                known = (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
                keys, at = keys[known], at[known]
            for key, i in zip(keys.view(np.int64).tolist(), at.tolist(), strict=True):
                before = 0 if whole else min(i, WINDOW - GRAM)
                reach = size if whole else WINDOW
                yield number, key, i, before, b" ".join(words[i - before:i + reach]).decode()


def shared_words(left: str, before: int, right: str, right_before: int, size: int) -> tuple[int, int] | None:
    """Words before and after a common fingerprint's first word that two passages share, or None if too few.

    ``size`` is the number of words that must be shared.
    """
    a, b = left.split(" "), right.split(" ")
    back = 0
    while back < min(before, right_before) and a[before - back - 1] == b[right_before - back - 1]:
        back += 1
    ahead = 0
    for x, y in zip(a[before:], b[right_before:], strict=False):
        if x != y:
            break
        ahead += 1
    return (back, ahead) if back + ahead >= size else None


_HIT = "array<struct<key:bigint,at:int,before:int,passage:string>>"


def _pieces(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    piece, size = [], 0
    for text in texts:
        piece.append(normal_words(text.as_py()))
        size += sum(map(len, piece[-1]))
        if size > PIECE:
            yield piece
            piece, size = [], 0
    yield piece


def _described(table: DataFrame, name: str, short: list[int], bitmap=None) -> DataFrame:
    """(name, n_words, hits) of each row; without a bitmap, an item below ten words is one fingerprint as a whole."""
    @F.arrow_udf(f"struct<n_words:bigint,hits:{_HIT}>")
    def describe(texts: pa.Array) -> pa.Array:
        known = None if bitmap is None else np.frombuffer(bitmap.value, np.uint8)
        counts, hits = [], []
        for piece in _pieces(texts):
            first = len(hits)
            counts += map(len, piece)
            hits += [[] for _ in piece]
            parts = [(piece, short)] if known is not None else [
                ([words if len(words) >= WINDOW else [] for words in piece], []),
                *(([words if len(words) == n else [] for words in piece], [n]) for n in short)]
            for words, sizes in parts:
                for number, key, at, before, passage in fingerprints(words, sizes, known):
                    hits[first + number].append({"key": key, "at": at, "before": before, "passage": passage})
        kind = pa.list_(pa.struct({"key": pa.int64(), "at": pa.int32(), "before": pa.int32(), "passage": pa.string()}))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(hits, kind)], ["n_words", "hits"])

    return table.select(name, describe("text").alias("_d")).select(name, "_d.*")


def _bitmap(keys: DataFrame) -> bytes:
    """A bit for each key's last digits; the result has a fixed size."""
    bit = F.col("key").bitwiseAND(F.lit(BITS - 1)) + 1
    parts = (keys.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    whole = np.zeros(BITS // 8, np.uint8)
    for row in parts.collect():  # BITS / 32768 rows of 4 KB at most
        whole[(row.part - 1) * 4096:row.part * 4096] = np.frombuffer(row.bits, np.uint8)
    return whole.tobytes()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit and items (sorted ids of the items found) of each document.

    A document word is hit if it stands in a run of ten words (or a whole
    shorter item) that an item holds. NULL has no words. Rows that share an id
    have the hits of all of them; rows without one have none, nor do items
    without one.
    """
    spark = docs.sparkSession
    lengths = _described_lengths(benchmark)
    items = checkpointed(_described(benchmark.where("item_id is not null"), "item_id", lengths)
                         .select("item_id", F.explode("hits").alias("hit")).select("item_id", "hit.*"))
    bitmap = spark.sparkContext.broadcast(_bitmap(items))
    described = checkpointed(_described(docs, "doc_id", lengths, bitmap))

    # items with the same passage are matched once
    passages = (items.groupBy("key", F.col("before").alias("item_before"), F.col("passage").alias("item_passage"))
                .agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))

    @F.arrow_udf("struct<back:int,ahead:int>")
    def compare(left: pa.Array, before: pa.Array, right: pa.Array, right_before: pa.Array) -> pa.Array:
        out = []
        for a, i, b, j in zip(*(x.to_pylist() for x in (left, before, right, right_before)), strict=True):
            found = shared_words(a, i, b, j, min(WINDOW, b.count(" ") + 1))
            out.append(found and {"back": found[0], "ahead": found[1]})
        return pa.array(out, pa.struct({"back": pa.int32(), "ahead": pa.int32()}))

    found = (described.where("doc_id is not null").select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*")
             .join(passages, "key")
             .withColumn("shared", compare("passage", "before", "item_passage", "item_before"))
             .where("shared is not null")
             .groupBy("doc_id").agg(
                 F.collect_set(F.struct((F.col("at") - F.col("shared.back")).alias("start"),
                                        (F.col("at") + F.col("shared.ahead")).alias("end"))).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    n_hit = F.aggregate(
        F.sort_array("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda done, span: F.struct(F.greatest(done["end"], span["end"]).alias("end"),
                                    (done["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))).alias("words")),
        lambda done: done["words"])
    hits = found.select("doc_id", n_hit.cast("bigint").alias("n_hit"), "items")
    return (described.select("doc_id", "n_words").join(hits, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _described_lengths(benchmark: DataFrame) -> list[int]:
    """The lengths below ten words that whole items have."""
    @F.arrow_udf("int")
    def length(texts: pa.Array) -> pa.Array:
        return pa.array([len(normal_words(t.as_py())) for t in texts], pa.int32())

    rows = benchmark.select(length("text").alias("n")).where(f"n between 1 and {WINDOW - 1}").distinct().collect()
    return sorted(r.n for r in rows)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a word that is hit; columns stay as they are.

    Every row is tested on its own text, also if it has no id or shares one.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))
    hit = (benchmark_hits(docs.select(row.alias("doc_id"), "text"), benchmark).where("n_hit > 0")
           .select(F.col("doc_id").alias("_row")).distinct())
    return docs.join(hit, row.eqNullSafe(hit["_row"]), "left_anti")
