"""Corpus jobs over the ``documents`` table: one function of (spark, data_dir) each.

The jobs return digests of what the operators find (counts, hashes, span texts),
so results of two runs or versions can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factlens.llm import (byte_bpe, credentials, decontamination, licenses, line_dedup, personal_data, quality_rules,
                          sharding, simhash, token_counts, toxicity)
from factlens.session import store_path
from factlens.sources.tables import read_table


#: Labelled documents that toxicity is learned from, about and at most.
TOXICITY_EXAMPLES = 20_000


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
            .select("doc_id", "n_bytes", "n_tokens", "over_limit"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by rule, a digest of the rules' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return personal_data.find_personal_data(docs).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", _sha256(F.col("base_spans")).alias("base_sha256"), "spans")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document and whether it passes the quality rules."""
    return quality_rules.quality_verdicts(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.coalesce("boilerplate_chars", F.lit(0)).alias("boilerplate_chars"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and headers in each document."""
    return licenses.license_scan(read_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id of its group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in benchmark passages, and a digest of the items found."""
    hits = decontamination.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       _sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document before and after the removal of repeated ones, with a digest of what stays."""
    docs = (read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("n_lines", F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + F.lit(1).cast("bigint")))
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def find_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaked credentials in each document: counts by rule, a digest of the rules' spans, and all spans."""
    found = credentials.find_credentials(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == credentials.KINDS.index(kind))).cast("bigint")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in credentials.RULES),
                        _sha256(credentials.written(F.col("base"))).alias("base_sha256"),
                        credentials.written(F.col("spans")).alias("spans"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), decode=True)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document and its place there, with shards of nearly equal size in bytes."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), store_path(spark, data_dir, "slot_map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from ``labels`` without the third of ids held out for tests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, TOXICITY_EXAMPLES / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))
    grammar = toxicity.learn_grammar(docs.join(F.broadcast(drawn), "doc_id"))  # the drawn labels are few
    return toxicity.score_documents(docs, grammar).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
