"""Per-symbol article sentiment counters from news fetches read as a stream.

An article is ``(symbol, news_url)``; its label comes from its earliest row
(fetched_at, then fetch_id, then position). The stream keeps one state entry
per article (a streaming aggregation without a watermark, so no row is ever
dropped as late) and, in update mode, writes the articles each batch changed
to a folder named by the batch id. Because every written row is the running
earliest row of its article, the earliest of all written rows is the
article's true label whatever the arrival order; the counters are an
aggregation over those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factlens.sources.tables import schema_of

LABELS = ("Positive", "Negative", "Neutral")


def _earliest_row() -> F.Column:
    return F.min(F.struct("fetched_at", "fetch_id", "position", "sentiment")).alias("first")


def _write_changes(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
    return write


def run_article_state(spark: SparkSession, source_path: str, table_path: str,
                   checkpoint_path: str) -> None:
    """Fold every news row not yet seen into the per-article state, then stop.

    ``source_path`` is a folder of feed files or a glob of them.
    """
    stream = spark.readStream.schema(schema_of("news")).parquet(source_path)
    articles = stream.groupBy("symbol", "news_url").agg(_earliest_row())
    query = (articles.writeStream.outputMode("update").foreachBatch(_write_changes(table_path))
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()


def article_sentiment(spark: SparkSession, table_path: str) -> DataFrame:
    """Distinct articles per symbol by label, and the symbol's first fetch time."""
    changes = spark.read.parquet(table_path)
    articles = changes.groupBy("symbol", "news_url").agg(F.min("first").alias("first"))
    label = F.col("first.sentiment")
    return articles.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("articles"),
        *[F.count_if(label == lab).alias(lab.lower()) for lab in LABELS],
        F.count_if(label.isNull()).alias("unlabelled"),
        F.min("first.fetched_at").alias("first_seen"))
