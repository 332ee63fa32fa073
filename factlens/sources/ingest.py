"""Landing jobs: raw feeds to stored, partitioned tables.

Each job reads its feed with the declared schema, removes repeated
deliveries, sets aside rows that cannot be right, and writes with dynamic
partition overwrite, so a load replaces exactly the partitions it contains
and a rerun of the same input is idempotent. Rows are clustered by the partition
column before writing; partitions too large for one task are split.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factlens.functions.columns import utc_date
from factlens.operators.gamestats import current_entries
from factlens.operators.news import parse_news
from factlens.session import checkpointed
from factlens.sources.tables import schema_of

PRICE_FIELDS = ("open", "high", "low", "close", "adjusted_close")


def write_partitions(df: DataFrame, path: str, column: str, fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions it holds."""
    (df.hint("rebalance", F.col(column)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).format(fmt).save(path))


def stored_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``, with no rows if nothing was stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def land_game_logs(logs: DataFrame, path: str) -> list[dt.date | None]:
    """Land game-log entries by game day (UTC), the newest delivery of each, and return the days written.

    Files of several days can hold entries of one game day, so a landed day
    takes in what is new and keeps the rest; other days are neither read nor
    written. Loading a file again changes nothing. If a game moves to another
    date, its former day has to be landed again too.
    """
    spark = logs.sparkSession
    incoming = checkpointed(logs.withColumn("game_day", utc_date("game.start_time")))
    days = [r.game_day for r in incoming.select("game_day").distinct().collect()]  # as many as the calendar has, at most
    touched = F.col("game_day").isin([d for d in days if d]) | (F.col("game_day").isNull() & F.lit(None in days))
    known = stored_table(spark, path, incoming.schema).where(touched)
    newest = Window.partitionBy("feed_object", "game.id", "team.id", "player.id").orderBy(F.col("last_updated_on").desc())
    merged = (known.unionByName(incoming).withColumn("_newest", F.row_number().over(newest))
              .where("_newest = 1").drop("_newest"))
    write_partitions(checkpointed(merged), path, "game_day")  # read before its folders are replaced
    return days


def landed_game_logs(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Landed entries, of the game days from ``first`` to ``last`` if given; only those days' folders are read."""
    schema = schema_of("gamelogs").add("game_day", "date")
    days = F.lit(True)
    if first:
        days = days & (F.col("game_day") >= first)
    if last:
        days = days & (F.col("game_day") <= last)
    return current_entries(stored_table(spark, path, schema).where(days)).withColumn("game_day", utc_date("game_time"))


def replace_content(rows: DataFrame, path: str, code: str) -> DataFrame:
    """Replace one content code's rows in the table at ``path``, also by none; returns the stored rows."""
    place = f"{path}/content_def_code={code}"
    rows.hint("rebalance").write.mode("overwrite").parquet(place)
    return rows.sparkSession.read.schema(rows.schema).parquet(place).withColumn("content_def_code", F.lit(code))


def bar_problems(bars: DataFrame) -> DataFrame:
    """Bars with a reason when impossible: a negative price, or high below low."""
    negative = F.lit(False)
    for c in PRICE_FIELDS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    inverted = (F.col("high") > 0) & (F.col("low") > 0) & (F.col("high") < F.col("low"))
    reason = F.when(negative, F.lit("negative_price")).when(F.coalesce(inverted, F.lit(False)), F.lit("high_below_low"))
    return bars.withColumn("reason", reason)


def ingest_bars(bars: DataFrame, table_path: str) -> None:
    """Land bars by date: one row per (symbol, exchange, bar_date), and each impossible row with its ``reason``.

    Valid and impossible rows share a table, so that a reloaded date replaces
    both, even if no row of it is valid any more. ``landed`` tells them apart.
    """
    checked = bar_problems(bars.dropDuplicates())  # before repeats go, so that an impossible copy can't push out a valid one
    valid = checked.where(F.col("reason").isNull()).dropDuplicates(["symbol", "exchange", "bar_date"])
    write_partitions(valid.unionByName(checked.where(F.col("reason").isNotNull())), table_path, "bar_date")


def ingest_news(news: DataFrame, table_path: str) -> None:
    """Land news by fetch date with parsed publication times; rows whose time
    can't be read have the ``reason`` ``unreadable_time``."""
    reason = F.when(F.col("published_at").isNull(), F.lit("unreadable_time"))
    write_partitions(parse_news(news).withColumn("reason", reason), table_path, "fetch_date")


def landed(spark: SparkSession, table_path: str) -> DataFrame:
    """The valid rows of a landed table."""
    return spark.read.parquet(table_path).where(F.col("reason").isNull()).drop("reason")


def quarantined(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of a landed table that were set aside, with their reason."""
    return spark.read.parquet(table_path).where(F.col("reason").isNotNull())


def current_documents(plays: DataFrame) -> DataFrame:
    """The document with the greatest ``last_updated_on`` of every game, partitioned by game.

    Documents are large, so they are not sorted: the ids and stamps alone tell
    which ones to keep. Only documents that share their game's newest stamp are
    compared as a whole, and one of them stays.
    """
    cols = [c for c in plays.columns if c != "game_id"]
    stamps = plays.groupBy("game_id", "last_updated_on").agg(F.count(F.lit(1)).alias("_copies"))
    newest = stamps.groupBy("game_id").agg(F.max_by("_copies", "last_updated_on").alias("_copies"),
                                           F.max("last_updated_on").alias("last_updated_on"))
    alone = F.col("game_id").isNotNull() & F.coalesce(F.col("_copies") == 1, F.lit(False))
    kept = plays.join(F.broadcast(newest.where(alone)), on=["game_id", "last_updated_on"], how="left_semi")
    shared = newest.where(~alone).select(F.col("game_id").alias("_game"))
    latest = (plays.join(F.broadcast(shared), F.col("game_id").eqNullSafe(F.col("_game")), "left_semi")
              .groupBy("game_id").agg(F.max_by(F.struct(*cols), F.col("last_updated_on")).alias("_doc")))
    one_of_several = latest.select("game_id", *[F.col(f"_doc.{c}").alias(c) for c in cols])
    return kept.select("game_id", *cols).union(one_of_several).repartition("game_id")


def ingest_play_feed(plays: DataFrame, table_path: str) -> None:
    """Land one current play-by-play document per game, partitioned by game day."""
    docs = current_documents(plays).withColumn("game_day", utc_date("start_time"))
    write_partitions(docs, table_path, "game_day")


def split_feed_by_game(plays: DataFrame, path: str) -> None:
    """Write every document as a JSON line under start_date=<day>/game_id=<id>."""
    lines = plays.select(F.to_json(F.struct(*plays.columns)).alias("value"),
                         utc_date("start_time").alias("start_date"), F.col("game_id").alias("_game"))
    (lines.withColumnRenamed("_game", "game_id").repartition("start_date", "game_id")
     .write.mode("overwrite").partitionBy("start_date", "game_id").text(path))


def append_new_rows(spark: SparkSession, rows: DataFrame, key: list[str], path: str) -> None:
    """Append to the table at ``path`` the rows whose key is not stored yet (NULL equals NULL).

    The anti-join against what is stored makes a rerun, or a run resumed after
    a stop, add nothing twice; a stopped write leaves no committed files.
    """
    fresh = rows.dropDuplicates(key)
    try:
        stored = spark.read.parquet(path).select(*[F.col(c).alias(f"_stored_{c}") for c in key])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_stored_{c}")) for c in key])
        fresh = fresh.join(stored, same, how="left_anti")
    except Exception as exc:  # first load: no table yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    fresh.write.mode("append").parquet(path)


def ingest_season_feed(documents: DataFrame, path: str) -> None:
    """Land the newest season-total document of each league, season and feed
    object, replacing the whole table each run."""
    key = ["feed_object", "league", "season"]
    rest = [c for c in documents.columns if c not in key]
    newest = documents.groupBy(*key).agg(F.max_by(F.struct(*rest), F.struct("last_updated_on", "fetch_id")).alias("_d"))
    newest.select(*key, "_d.*").write.mode("overwrite").partitionBy("feed_object").parquet(path)


def season_feed_entries(documents: DataFrame) -> DataFrame:
    """One row per entry of the season documents, repeated entries once."""
    return documents.select("feed_object", "league", "season", "last_updated_on",
                            F.inline(F.array_distinct("totals")))


def list_constituents(lists: DataFrame) -> DataFrame:
    """Every distinct (code, name, sector) among the components of fetched membership lists."""
    return (lists.select(F.inline("components")).where(F.col("code").isNotNull())
            .select("code", "name", "sector").distinct())


def constituent_counts(lists: DataFrame) -> DataFrame:
    """In how many fetched membership lists each index component stands, most first.

    Fetches of one index and date are parts of one list; a component that stands
    in it twice counts once. Of differing names the first in order is shown.
    """
    members = lists.select("index_code", "fetch_date", F.inline("components")).where(F.col("code").isNotNull())
    once = members.groupBy("index_code", "fetch_date", "code", "exchange").agg(
        F.min(F.initcap(F.trim("name"))).alias("name"), F.min("sector").alias("sector"))
    return (once.groupBy("index_code", "code", "exchange")
            .agg(F.min("name").alias("name"), F.min("sector").alias("sector"), F.count(F.lit(1)).alias("lists"))
            .orderBy(F.col("lists").desc(), "index_code", "code", "exchange"))
