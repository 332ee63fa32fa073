"""News: publication times, latest-fetch sentiment, recent items, article counts.

``news`` is the largest table and one symbol may hold a large share of it.
Per-symbol work therefore goes through aggregations (partial aggregation
before the shuffle) rather than windows over a symbol: the latest fetch of a
symbol is found by ``max_by`` and then selected by an equi-join on
``(symbol, fetch_id)``, whose groups are single provider responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factlens.functions.columns import collapse_spaces, utc_date

# Publication text looks like 'Mon, 05 Oct 2026 22:10:00 -0400': a weekday,
# then local date and time with the UTC offset. The weekday is skipped.
PUBLISHED_PATTERN = "dd MMM yyyy HH:mm:ss Z"
PUBLISHED_DATE_PATTERN = "dd MMM yyyy"

# Recency weights of the sentiment score: items at most N days old weigh W.
AGE_WEIGHTS = ((3, 1.0), (7, 0.5), (14, 0.25), (30, 0.125))
OLD_WEIGHT = 0.05
LABEL_SIGNS = (("Positive", 1.0), ("Negative", -1.0), ("Neutral", 0.0))
RECENT_DAYS = 3
FIRST_POSITIONS = 3


def published_at(published: Column) -> Column:
    """UTC instant of the publication text; NULL when it cannot be read."""
    return F.try_to_timestamp(F.substring(published, 6, 100), F.lit(PUBLISHED_PATTERN))


def published_local_date(published: Column) -> Column:
    """The calendar date written in the publication text (local to its offset)."""
    return F.try_to_date(F.substring(published, 6, 11), PUBLISHED_DATE_PATTERN)


def parse_news(news: DataFrame) -> DataFrame:
    """One row per (fetch_id, position) with parsed publication time and fetch date."""
    return (news.dropDuplicates(["fetch_id", "position"])
            .withColumn("published_at", published_at(F.col("published")))
            .withColumn("published_local_date", published_local_date(F.col("published")))
            .withColumn("fetch_date", utc_date("fetched_at")))


def latest_fetch(news: DataFrame) -> DataFrame:
    """Rows of each symbol's latest fetch (greatest fetched_at, then fetch_id), copies once."""
    latest = news.groupBy("symbol").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
    return news.join(latest, on=["symbol", "fetch_id"], how="left_semi").dropDuplicates(["fetch_id", "position"])


def item_age() -> Column:
    """Days from the item's written (local) publication date to the UTC fetch date."""
    return F.datediff(utc_date("fetched_at"), published_local_date(F.col("published")))


def age_weight(age: Column) -> Column:
    out = F.lit(OLD_WEIGHT)
    for days, weight in reversed(AGE_WEIGHTS):
        out = F.when(age <= days, F.lit(weight)).otherwise(out)
    return out


def news_sentiment(news: DataFrame) -> DataFrame:
    """Counts by label and the recency-weighted sentiment of each symbol's latest fetch."""
    rows = latest_fetch(news)
    age = item_age()
    sign = F.lit(None).cast("double")
    for label, value in LABEL_SIGNS:
        sign = F.when(F.col("sentiment") == label, F.lit(value)).otherwise(sign)
    contribution = F.when(age.isNotNull(), sign * age_weight(age))
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("count"),
        *[F.count_if(F.col("sentiment") == label).alias(label.lower()) for label, _ in LABEL_SIGNS],
        F.coalesce(F.sum(contribution), F.lit(0.0)).alias("weighted"))


def recent_news(news: DataFrame) -> DataFrame:
    """Items of the latest fetch that are recent or among the first in provider order."""
    rows = latest_fetch(news).withColumn("_age", item_age())
    kept = rows.where((F.col("_age") <= RECENT_DAYS) | (F.col("position") <= FIRST_POSITIONS))
    counts = kept.groupBy("symbol").agg(F.count(F.lit(1)).alias("num_items"))
    return kept.join(counts, on="symbol", how="inner").select(
        "symbol", "position", collapse_spaces("title").alias("title"), "news_url", "sentiment",
        published_local_date(F.col("published")).alias("published_local_date"), "num_items")


def approx_distinct_articles(news: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct articles and exact rows per source and per symbol, in one pass."""
    keys = F.array(F.struct(F.lit("source").alias("group_kind"), F.col("source_name").alias("group_value")),
                   F.struct(F.lit("symbol").alias("group_kind"), F.col("symbol").alias("group_value")))
    return (news.select("news_url", F.inline(keys))
            .groupBy("group_kind", "group_value")
            .agg(F.approx_count_distinct("news_url", rsd).cast("bigint").alias("articles_est"),
                 F.count(F.lit(1)).alias("rows")))
