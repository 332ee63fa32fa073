"""Landing jobs over the raw feeds: ``job(spark, data_dir) -> DataFrame``.

Each writes a stored table under the session's shared folder and returns
what it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factlens.session import store_path
from factlens.sources import ingest
from factlens.sources.tables import Tables


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land bars by date without repeats; impossible rows are set aside."""
    table = store_path(spark, data_dir, "bars")
    ingest.ingest_bars(Tables(spark, data_dir).bars, table)
    return ingest.landed(spark, table).select("symbol", "exchange", "bar_date", "open", "high", "low", "close",
                                            "adjusted_close", "volume")


def ingest_play_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the current play-by-play document of every game by game day."""
    table = store_path(spark, data_dir, "plays")
    ingest.ingest_play_feed(Tables(spark, data_dir).plays, table)
    return spark.read.parquet(table).select("game_id", "season", "start_time", "last_updated_on", "at_bats",
                                            "game_day")


def split_feed_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split play-by-play documents into per-day, per-game JSON-lines folders."""
    path = store_path(spark, data_dir, "plays_by_game")
    ingest.split_feed_by_game(Tables(spark, data_dir).plays, path)
    written = spark.read.text(path)
    return written.groupBy(F.col("start_date").cast("date").alias("start_date"),
                           F.col("game_id").cast("bigint").alias("game_id")) \
        .agg(F.count(F.lit(1)).alias("docs"))


def ingest_season_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the season-total documents and return their entries."""
    path = store_path(spark, data_dir, "season_feed")
    ingest.ingest_season_feed(Tables(spark, data_dir).season_feeds, path)
    return ingest.season_feed_entries(spark.read.parquet(path))


def constituent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in how many fetched membership lists each index component stands."""
    return ingest.constituent_counts(Tables(spark, data_dir).index_lists)
