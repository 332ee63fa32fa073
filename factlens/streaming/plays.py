"""Play index maintained from play-by-play documents read as a stream.

Each micro-batch keeps the newest document of every game it holds, drops
games whose stored document is at least as new, indexes the rest and writes
them to a folder named by the batch id. A retried batch ignores and overwrites
its own folder and the stream's checkpoint records finished batches, so a run
resumed after a stop neither adds nor loses anything. A document without plays
is stored as one row without a play. The served index takes, for each
game, the plays of its newest stored document: a newer document replaces
all plays of its game and an older one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factlens.operators.plays import INDEX_COLUMNS, index_plays, parse_plays
from factlens.sources.ingest import current_documents
from factlens.sources.tables import schema_of


def _stored(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _upsert_batch(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        docs = current_documents(batch)
        stored = _stored(spark, table_path)
        if stored is not None:
            newest = stored.where(F.col("batch_id") != batch_id).groupBy("game_id").agg(F.max("last_updated_on").alias("_stored"))
            docs = docs.join(newest, on="game_id", how="left") \
                .where(F.col("_stored").isNull() | (F.col("last_updated_on") > F.col("_stored"))).drop("_stored")
        indexed = docs.select("game_id", "last_updated_on").join(index_plays(parse_plays(docs)), on="game_id", how="left")
        indexed.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
    return write


def run_play_index(spark: SparkSession, source_path: str, table_path: str,
                   checkpoint_path: str) -> None:
    """Process every play-by-play document not yet seen, then stop.

    ``source_path`` is a folder of feed files or a glob of them.
    """
    stream = spark.readStream.schema(schema_of("plays")).parquet(source_path)
    query = (stream.writeStream.foreachBatch(_upsert_batch(table_path))
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()


def served_index(spark: SparkSession, table_path: str) -> DataFrame:
    """The index as served: each game's plays from its newest stored document."""
    stored = spark.read.parquet(table_path)
    newest = stored.groupBy("game_id").agg(F.max("last_updated_on").alias("last_updated_on"))
    current = stored.join(newest, on=["game_id", "last_updated_on"], how="left_semi")
    return current.where("game_play_index is not null").dropDuplicates(["game_id", "game_play_index"]).select(*INDEX_COLUMNS)
