"""Streaming jobs: each processes what is new in its feed, then serves its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factlens.session import store_path
from factlens.streaming import news as news_stream
from factlens.streaming import plays as plays_stream


def feed_glob(data_dir: str, name: str) -> str:
    """A glob naming one table's file(s), usable as a file-stream source."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def play_feed_stream_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the play index from the play-by-play feed read as a stream."""
    table = store_path(spark, data_dir, "play_index_stream")
    plays_stream.run_play_index(spark, feed_glob(data_dir, "plays"), table,
                                store_path(spark, data_dir, "play_index_stream_checkpoint"))
    return plays_stream.served_index(spark, table)


def news_stream_article_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol article sentiment counters from the news feed read as a stream."""
    table = store_path(spark, data_dir, "article_state_stream")
    news_stream.run_article_state(spark, feed_glob(data_dir, "news"), table,
                                  store_path(spark, data_dir, "article_state_stream_checkpoint"))
    return news_stream.article_sentiment(spark, table)
