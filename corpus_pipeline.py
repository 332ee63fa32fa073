"""The corpus pipeline: from raw documents to token ids, stage by stage.

Each stage works on everything that the stage before has kept. ``run`` stores a
stage's result as Parquet in the shared folder and reads it again, so a later
stage never repeats an earlier one, even if executors are lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factlens.llm import byte_bpe, decontamination, line_dedup, quality_rules, simhash
from factlens.llm.jobs import tokenizer_file
from factlens.session import store_path
from factlens.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars for texts that a stage has altered."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return _measured(quality_rules.apply_quality(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document holds."""
    return _measured(line_dedup.drop_repeated_lines(docs).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in place of their texts."""
    return byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    place = store_path(spark, sf_dir, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/stage={number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
