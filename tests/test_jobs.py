"""Jobs end to end: play parsing, landing reruns, streams, exports and packages."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from factlens.plans import feeds, news, questions, streams, titles, trends
from factlens.session import store_path
from factlens.sources import ingest


def test_index_keeps_the_newest_document(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    indexed = feeds.ingest_play_feed(spark, data_dir)
    plays = spark.read.parquet(os.path.join(data_dir, "plays.parquet"))
    assert indexed.count() == plays.select("game_id").distinct().count()
    newest = plays.groupBy("game_id").agg(F.max("last_updated_on").alias("m"))
    assert indexed.join(newest, "game_id").where("last_updated_on <> m").count() == 0


def test_landing_bars_twice_is_idempotent(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    first = feeds.ingest_bars(spark, data_dir).count()
    second = feeds.ingest_bars(spark, data_dir)
    assert second.count() == first == second.dropDuplicates(["symbol", "exchange", "bar_date"]).count()
    assert second.where("high > 0 AND low > 0 AND high < low").count() == 0


def test_trend_history_rerun_adds_nothing(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    first = trends.append_trend_history(spark, data_dir).count()
    assert trends.append_trend_history(spark, data_dir).count() == first
    source = spark.read.parquet(os.path.join(data_dir, "trend_points.parquet"))
    assert first == source.dropDuplicates(["item", "point_date", "sample_date"]).count()


def test_stream_article_counts_match_batch(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    streamed = streams.news_stream_article_sentiment(spark, data_dir)
    articles = spark.read.parquet(os.path.join(data_dir, "news.parquet")).groupBy("symbol", "news_url").agg(
        F.min(F.struct("fetched_at", "fetch_id", "position", "sentiment")).alias("f"))
    expected = articles.groupBy("symbol").agg(F.count(F.lit(1)).alias("articles"),
                                              F.count_if(F.col("f.sentiment").isNull()).alias("unlabelled"))
    got = streamed.select("symbol", "articles", "unlabelled")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    again = streams.news_stream_article_sentiment(spark, data_dir)
    assert again.exceptAll(streamed).count() == 0


def test_catalog_export_round_trip(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    exported = titles.export_question_catalog(spark, data_dir)
    back = spark.read.option("header", True).csv(store_path(spark, data_dir, "title_question_catalog_csv"))
    assert back.columns == exported.columns
    assert exported.count() > 0
    assert sorted(back.collect(), key=str) == sorted(exported.collect(), key=str)


def test_packages_are_repeatable_and_avoid_repeats(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    first = spark.createDataFrame(questions.assemble_packages(spark, data_dir).collect())
    again = questions.assemble_packages(spark, data_dir).collect()
    assert sorted(first.collect()) == sorted(again)
    per_package = first.groupBy("package_no").agg(F.count(F.lit(1)).alias("n"),
                                                  F.countDistinct("question_code", "stat_object").alias("groups"))
    groups = first.select("question_code", "stat_object").distinct().count()
    assert per_package.where(F.col("groups") < F.least(F.col("n"), F.lit(groups))).count() == 0


def test_a_reloaded_date_without_valid_rows_loses_its_old_ones(spark, tmp_path):
    schema = ("symbol string, exchange string, bar_date date, open double, high double, low double, close double, "
              "adjusted_close double, volume bigint")
    monday, tuesday = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    rows = [("A", "X", day, 1.0, 2.0, 1.0, 1.0, 1.0, 5) for day in (monday, tuesday)]
    path = str(tmp_path / "bars")
    ingest.ingest_bars(spark.createDataFrame(rows, schema), path)
    impossible = [("A", "X", tuesday, -1.0, 2.0, 1.0, 1.0, 1.0, 5)]  # made up for the test
    ingest.ingest_bars(spark.createDataFrame(impossible, schema), path)
    assert [r.bar_date for r in ingest.landed(spark, path).collect()] == [monday]
    assert [(r.bar_date, r.reason) for r in ingest.quarantined(spark, path).collect()] == [(tuesday, "negative_price")]


def test_appending_treats_null_keys_as_equal(spark, tmp_path):
    rows = spark.createDataFrame([("A", None), ("A", "x"), ("A", None)], "code string, sector string")
    path = str(tmp_path / "history")
    for _ in range(2):
        ingest.append_new_rows(spark, rows, ["code", "sector"], path)
        assert spark.read.parquet(path).count() == 2


def test_replaced_content_may_be_empty(spark, tmp_path):
    rows = spark.createDataFrame([(1,)], "n int")
    path = str(tmp_path / "questions")
    ingest.replace_content(rows, path, "B")
    assert ingest.replace_content(rows, path, "A").collect() == [(1, "A")]
    assert ingest.replace_content(rows.where("n > 1"), path, "A").count() == 0
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, "B")]
