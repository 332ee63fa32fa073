"""Every query with reference SQL returns what the SQL returns, on small and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from factlens.plans import market, news, questions, titles, trends
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rolling_features_within_rounding(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(market.rolling_features(spark, data_dir), data_dir, market.TOLERANT_SQL["rolling_features"],
                tolerance=0.0011)


# The SQL of these jobs states part of their columns or rows.

@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_title_questions_match_a_self_join(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    made = questions.title_questions(spark, data_dir)
    assert made.where("content_def_code <> 'TT-2026'").count() == 0
    assert_same(made.drop("title_type", "stat_name", "content_def_code"), data_dir, questions.TITLE_QUESTIONS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stock_questions_match_a_self_join(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    made = questions.stock_questions(spark, data_dir)
    assert {r[0] for r in made.select("question_code").distinct().collect()} >= {"FIN.daily_gain", "FIN.ytd_gain"}
    custom = made.where("question_code IN ('FIN.ytd_gain', 'FIN.close_change_pct')")
    assert_same(custom.drop("stat_object", "stat_date", "type", "content_def_code"), data_dir,
                questions.STOCK_QUESTIONS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_constituent_trends_match_and_are_stored_once(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    for _ in range(2):
        history = trends.constituent_trend_import(spark, data_dir).withColumn("points", F.size("series")).drop("series")
        assert_same(history, data_dir, trends.CONSTITUENT_TREND_IMPORT_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sector_lists_match(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    made = market.sector_lists(spark, data_dir).where("question_code like '%daily_gain' or question_code like '%volume_sum'")
    assert made.count() > 0
    assert_same(made, data_dir, market.SECTOR_LISTS_SQL)
