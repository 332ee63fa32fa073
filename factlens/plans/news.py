"""News jobs: landing, sentiment, recent items, the served list payload and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factlens.operators import news as nw
from factlens.operators import signals as sg
from factlens.operators.market import select_fundamentals as fundamentals
from factlens.operators.market import top_bottom_lists
from factlens.operators.sentiment import label_missing
from factlens.plans import market
from factlens.plans.signals import AS_OF
from factlens.session import checkpointed, store_path
from factlens.sources import ingest
from factlens.sources.tables import Tables

INGEST_COLUMNS = ("symbol", "fetch_id", "position", "news_url", "sentiment", "published_at",
                  "published_local_date", "fetch_date")


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the news feed partitioned by fetch date; returns the stored rows of
    the loaded dates."""
    table = store_path(spark, data_dir, "news")
    ingest.ingest_news(Tables(spark, data_dir).news, table)
    return ingest.landed(spark, table).select(*INGEST_COLUMNS)


def news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment counts and recency-weighted score of each symbol's latest fetch."""
    return nw.news_sentiment(Tables(spark, data_dir).news)


def recent_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's recent or leading news items."""
    return nw.recent_news(Tables(spark, data_dir).news)


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct articles per source and per symbol."""
    return nw.approx_distinct_articles(Tables(spark, data_dir).news)


def _with_statements_and_news(rows: DataFrame, t: Tables) -> DataFrame:
    """Add statements, sentiment and recent news, computed only for the stocks in ``rows``."""
    stocks = rows.select("symbol", "exchange").distinct()
    news = t.news.join(stocks, on="symbol", how="left_semi")
    companies = t.companies.join(stocks, on=["symbol", "exchange"], how="left_semi")
    statements = sg.statement_arrays(sg.rank_statements(sg.stock_features(t.bars, companies, AS_OF)))
    sentiment = nw.news_sentiment(news).select("symbol", F.col("count").alias("news_count"), "weighted")
    recent = nw.recent_news(news).select("symbol", "num_items").distinct()
    empty = F.array().cast("array<struct<signal:string,score:double,statement:string>>")
    return (rows.join(statements, on=["symbol", "exchange"], how="left")
            .join(sentiment, on="symbol", how="left").join(recent, on="symbol", how="left")
            .withColumn("statements", F.coalesce(F.col("statements"), empty))
            .withColumn("num_items", F.coalesce(F.col("num_items"), F.lit(0)).cast("bigint")))


def enriched_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served daily-gain list with statements, sentiment and recent-news count."""
    listed = checkpointed(market.daily_gain_list(spark, data_dir))  # a few members, used in each join below
    return _with_statements_and_news(listed, Tables(spark, data_dir)).select(
        *listed.columns, "statements", "news_count", "weighted", "num_items",
        F.lit("Daily gain").alias("list_description"))


def enriched_ticker_list(spark: SparkSession, data_dir: str, **request) -> DataFrame:
    """The served lists of every market statistic and window, custom ones
    included, with statements, sentiment and recent-news count.

    ``request`` may name ``stat_name`` and ``rolling_days``, and set ``sector``,
    ``index``, ``cap_min``, ``cap_max`` and the size ``k`` (at most 10).
    """
    lists = top_bottom_lists(market.all_finance_stats(spark, data_dir), **request).select(
        "stat_name", "stat_rolling_days", "stat_date", "symbol", "exchange", "name", "sector", "stat_value",
        "top_rank", "bottom_rank", "top_bottom", "objects_count")
    listed = checkpointed(lists)  # a few members a list, used in each join below
    title = F.concat(F.initcap(F.replace(F.col("stat_name"), F.lit("_"), F.lit(" "))), F.lit(", window of "),
                     F.col("stat_rolling_days"), F.lit(" days"))
    return _with_statements_and_news(listed, Tables(spark, data_dir)).select(
        *listed.columns, "statements", "news_count", "weighted", "num_items", title.alias("list_description"))


def ticker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per S&P stock above 1,000 million: fundamentals, statements, sentiment."""
    t = Tables(spark, data_dir)
    base = fundamentals(t.companies, index="SNP", min_cap=1000.0) \
        .join(t.companies.select("symbol", "exchange", "industry"), on=["symbol", "exchange"], how="left")
    out = _with_statements_and_news(base, t)
    return out.select("symbol", "exchange", "name", "sector", "industry", "market_cap_mln", "pe_ratio",
                      "week52_low", "week52_high", "is_dji", "trend_value", "statements", "news_count",
                      "weighted")


def sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label news items whose sentiment is missing with a model fitted on the rest."""
    return label_missing(Tables(spark, data_dir).news)


# Reference SQL (DuckDB, tables as views under their names).

NEWS_SENTIMENT_SQL = """
WITH n AS (SELECT DISTINCT * FROM news),
l AS (SELECT * FROM n QUALIFY dense_rank() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) = 1),
a AS (SELECT *, date_diff('day', CAST(try_strptime(substr(published, 6, 11), '%d %b %Y') AS DATE),
                          CAST(fetched_at AS DATE)) AS age FROM l)
SELECT symbol, count(*) AS count, count_if(sentiment = 'Positive') AS positive,
       count_if(sentiment = 'Negative') AS negative, count_if(sentiment = 'Neutral') AS neutral,
       coalesce(sum(CASE sentiment WHEN 'Positive' THEN 1.0 WHEN 'Negative' THEN -1.0 WHEN 'Neutral' THEN 0.0 END
                    * CASE WHEN age IS NULL THEN NULL WHEN age <= 3 THEN 1.0 WHEN age <= 7 THEN 0.5 WHEN age <= 14 THEN 0.25
                           WHEN age <= 30 THEN 0.125 ELSE 0.05 END)::DOUBLE, 0.0) AS weighted
FROM a GROUP BY symbol
"""

REFERENCE_SQL = {"news_sentiment": NEWS_SENTIMENT_SQL}
