"""Operators on small hand-made rows: worked examples, ties, NULLs and brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from factlens.operators import gamestats as gs
from factlens.operators import market as mk
from factlens.operators import news as nw
from factlens.operators import questions as qs
from factlens.operators import trends as tr
from factlens.operators.ranking import ordered_position, top_bottom, value_ranks

D0 = dt.date(2026, 1, 1)


def day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def test_cohort_profile_and_candidates_example(spark):
    rows = [("Q", "player", "2026", 1, i, float(v)) for i, v in enumerate([40, 30, 30, 20, 10])]
    rows.append(("Q", "player", "2026", 1, 99, None))  # a NULL value never ranks
    bound = spark.createDataFrame(rows, "question_code string, stat_object string, season string, "
                                        "team_id bigint, player_id bigint, stat_value double")
    prof = qs.cohort_profile(bound).orderBy("player_id").collect()
    assert [r.internal_dense_rank for r in prof] == [1, 2, 2, 3, 4]
    assert [r.internal_rank for r in prof] == [1, 2, 2, 4, 5]
    assert {r.objects_count for r in prof} == {5}
    cand = qs.eligible_candidates(qs.cohort_profile(bound), max_items=4).orderBy("player_id").collect()
    assert [r.stat_value for r in cand] == [40.0, 30.0, 30.0]
    assert {(r.num_ranks, r.objects_count, r.value_range) for r in cand} == {(2, 5, 30.0)}
    assert [r.rank_items_count for r in cand] == [1, 2, 2]


def test_pairs_scores_and_slots_example(spark):
    rows = [("Q", "player", "2026", 1, i, float(v)) for i, v in enumerate([40, 30, 30, 20, 10])]
    bound = spark.createDataFrame(rows, "question_code string, stat_object string, season string, "
                                        "team_id bigint, player_id bigint, stat_value double")
    cand = qs.eligible_candidates(qs.cohort_profile(bound), max_items=10)
    pairs = qs.ranked_pairs(cand)
    assert pairs.count() == 9
    assert pairs.where(F.col("value_1") == F.col("value_2")).count() == 0
    scored = {(r.value_1, r.value_2): r.question_score for r in qs.score_pairs(pairs).collect()}
    assert scored[(40.0, 10.0)] == pytest.approx(77.5)
    assert scored[(40.0, 20.0)] == pytest.approx(110.833, abs=1e-3)
    assert scored[(30.0, 10.0)] == pytest.approx(118.333, abs=1e-3)
    assert scored[(40.0, 30.0)] == pytest.approx(144.167, abs=1e-3)
    assert scored[(20.0, 10.0)] == pytest.approx(159.167, abs=1e-3)
    slots5 = qs.difficulty_slots(qs.score_pairs(pairs), 5).orderBy("question_code_row").collect()
    assert [r.slot_num for r in slots5] == [1, 1, 2, 2, 3, 3, 4, 4, 5]
    slots3 = qs.difficulty_slots(qs.score_pairs(pairs), 3).orderBy("question_code_row").collect()
    assert [r.slot_num for r in slots3] == [1, 1, 1, 2, 2, 2, 3, 3, 3]


def test_ratio_averages_names(spark):
    stats = spark.createDataFrame(
        [("player", "2026", 1, 7, "hits", 10.0), ("player", "2026", 1, 7, "batter_walks", 20.0),
         ("player", "2026", 1, 7, "plate_appearances", 100.0),
         ("player", "2026", 1, 8, "hits", 5.0),  # no denominator: no row
         ("player", "2026", 1, 9, "hits", 3.0), ("player", "2026", 1, 9, "plate_appearances", 20.0)],
        "stat_object string, season string, team_id bigint, player_id bigint, stat_name string, stat_value double")
    ratio = gs.Ratio("reach", ("hits", "batter_walks"), ("plate_appearances",), 100.0, 1, 50)
    out = {r.player_id: (r.stat_value, r["count"])
           for r in gs.ratio_stats(stats, [ratio], ["stat_object", "season", "team_id", "player_id"]).collect()}
    assert out == {7: (15.0, 200)}


def test_rolling_features_example(spark):
    bars = spark.createDataFrame([("A.X", day(i), float(c), 1) for i, c in enumerate([8, 10, 12, 14])],
                                 "code string, bar_date date, adj_close double, volume bigint") \
        .withColumn("symbol", F.lit("A")).withColumn("exchange", F.lit("X"))
    out = mk.with_history_features(bars, rolling_days=(2,)).orderBy("bar_date").collect()
    assert out[-1].close_avg_2 == 12.0 and out[-1].close_std_2 == pytest.approx(1.633)
    assert out[0].close_std_2 == 0.0 and out[-1].volume_sum_2 == 3


def _bars(spark, closes, volumes=None, symbol="S", exchange="NYSE", high=None, low=None):
    volumes = volumes or [100] * len(closes)
    rows = [(symbol, exchange, day(i), float(c), float(high or c), float(low or c), v)
            for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, "symbol string, exchange string, bar_date date, close double, "
                                       "high double, low double, volume bigint")


def _company(spark, symbol="S", exchange="NYSE", sector="Energy", low=None, high=None):
    return spark.createDataFrame(
        [(symbol, exchange, "n", sector, None, False, True, 2000.0, 10.0, low, high, None)],
        "symbol string, exchange string, name string, sector string, industry string, is_dji boolean, "
        "is_snp boolean, market_cap_mln double, pe_ratio double, week52_low double, week52_high double, "
        "trend_value double")


def test_ordered_position_is_a_total_order(spark):
    df = spark.range(0, 997).select(((F.col("id") * 7919) % 997).alias("v"), F.col("id").alias("k"))
    out = ordered_position(df.repartition(5), ["v", "k"], "pos", "n").collect()
    assert sorted(r.pos for r in out) == list(range(997)) and {r.n for r in out} == {997}
    assert all(r.pos == r.v for r in out)


def test_top_bottom_keeps_ties(spark):
    rows = spark.createDataFrame([("c", i, float(v)) for i, v in enumerate([5, 5, 5, 4, 3, 1, 1])]
                                 + [("c", 99, None)], "cohort string, k bigint, value double")
    out = {r.k: (r.top_rank, r.bottom_rank, r.top_bottom)
           for r in top_bottom(rows, ["cohort"], "value", 2, keys=["k"]).collect()}
    assert out == {0: (1, 5, "TOP"), 1: (1, 5, "TOP"), 2: (1, 5, "TOP"), 5: (6, 1, "BOTTOM"), 6: (6, 1, "BOTTOM")}


def test_value_ranks_match_dense_rank(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [3, 3, 2, 9, 2, 1]], "c string, v double")
    out = sorted((r.v, r.dr, r.rk) for r in value_ranks(df, ["c"], "v", dense="dr", rank="rk").collect())
    assert out == [(1.0, 4, 6), (2.0, 3, 4), (2.0, 3, 4), (3.0, 2, 2), (3.0, 2, 2), (9.0, 1, 1)]


def test_news_sentiment_example(spark):
    fetched = dt.datetime(2026, 12, 31, 12, 0, 0)

    def pub(days_back: int) -> str:
        d = dt.date(2026, 12, 31) - dt.timedelta(days=days_back)
        return d.strftime("%a, %d %b %Y 10:00:00 -0400")

    rows = [("S", 1, 1, "Positive", pub(3)), ("S", 1, 2, "Negative", pub(4)), ("S", 1, 3, "Neutral", pub(8)),
            ("S", 1, 4, "Positive", pub(31)),
            ("S", 0, 1, "Positive", pub(0))]  # an older fetch does not count
    df = spark.createDataFrame(
        [(s, f, p, f"S title {p}", f"u{p}", None, "src", [], sent, pb,
          fetched if f == 1 else fetched - dt.timedelta(days=1)) for s, f, p, sent, pb in rows],
        "symbol string, fetch_id bigint, position int, title string, news_url string, text string, "
        "source_name string, topics array<string>, sentiment string, published string, fetched_at timestamp")
    out = nw.news_sentiment(df).collect()[0]
    assert (out["count"], out.positive, out.negative, out.neutral) == (4, 2, 1, 1)
    assert out.weighted == pytest.approx(0.55)


def test_trend_zscore_example(spark):
    aligned = spark.createDataFrame([("T", day(i), v) for i, v in enumerate([10, 10, 10, 20, 20, 20])],
                                    "item string, point_date date, trend int")
    out = tr.trend_zscore(aligned).collect()[0]
    assert out.avg == 15.0 and out.std == pytest.approx(5.4772, abs=1e-4)
    assert out.z == pytest.approx(0.9129, abs=1e-4)


def test_caller_defines_market_statistics_in_two_stages(spark):
    closes = [10.0, 12.0, 0.0, 15.0]
    bars = _bars(spark, closes).withColumns({"adjusted_close": F.col("close"), "open": F.col("close")})
    listing = spark.createDataFrame([("S", "NYSE", "Sample", "Common Stock")], "code string, exchange string, name string, type string")
    companies = spark.createDataFrame([("S", "NYSE", "Energy", False, True, 5.0)],
                                      "symbol string, exchange string, sector string, is_dji boolean, is_snp boolean, "
                                      "market_cap_mln double")
    enriched = mk.enrich_prices(bars, listing, companies)
    last = bars.agg(F.max("bar_date")).first()[0]
    peak = mk.MarketStat("off_peak", (2,), "adj_close - peak_{days}", condition="peak_{days} > 0",
                             history={"known": "coalesce(adj_close, 0)"},
                             derived={"peak_{days}": "max(known) OVER ({by_date} ROWS {days} PRECEDING)"})
    hidden = mk.MarketStat("hidden", (1,), "adj_close", condition="adj_close > 100")
    stats = [mk.close_change_pct((1, 2, 3, 9)), mk.ytd_gain(last - dt.timedelta(days=1)), peak, hidden]
    got = {(r.stat_name, r.stat_rolling_days): r.stat_value
           for r in mk.finance_stats(enriched, last, custom=stats, built_in=False).collect()}
    # One row earlier the price is missing; nine rows earlier there is none.
    assert got == {("close_change_pct", "2"): pytest.approx(25.0), ("close_change_pct", "3"): pytest.approx(50.0),
                   ("ytd_gain", "10"): 0.0, ("off_peak", "2"): 0.0}
    clash = mk.MarketStat("clash", (1,), "known", history={"known": "1"})
    with pytest.raises(ValueError):
        mk.finance_stats(enriched, last, custom=[peak, clash])


def test_lookups_filter_by_what_they_name(spark):
    start = dt.datetime(2026, 4, 1)
    stats = spark.createDataFrame(
        [("player", 1, 7, "hits", 2.0, 100, start + dt.timedelta(days=1)), ("player", 2, 7, "hits", 1.0, 101, start),
         ("player", 1, 8, "runs", 3.0, 100, start), ("team", 1, None, "hits", 9.0, 100, start)],
        "stat_object string, team_id bigint, player_id bigint, stat_name string, stat_value double, game_id bigint, "
        "game_time timestamp")
    fields = "request_id string, stat_object string, team_id bigint, player_id bigint, game_id bigint, stat_name string"
    requests = spark.createDataFrame(
        [("a", "player", None, 7, None, None), ("b", None, 1, None, None, None), ("c", "player", 1, None, 100, None),
         ("d", "player", None, None, None, None), ("e", "team", None, 7, None, None)], fields)
    got = gs.lookup_game_stats(stats, requests).select("request_id", "stat_value").collect()
    assert [r.stat_value for r in got if r.request_id == "a"] == [1.0, 2.0]
    assert {k: sorted(r.stat_value for r in got if r.request_id == k) for k in "bcde"} == \
        {"b": [9.0], "c": [2.0, 3.0], "d": [1.0, 2.0, 3.0], "e": []}
    with pytest.raises(Exception, match="unknown stat_object"):
        gs.lookup_game_stats(stats, spark.createDataFrame([("x", "umpire", None, None, None, None)], fields)).collect()


def test_season_values_round_as_written_and_count_repeats(spark):
    stats = "batting struct<hits:bigint,batting_avg:double>, pitching struct<innings_pitched:double>, fielding struct<errors:bigint>"
    schema = ("feed_object string, league string, season string, last_updated_on string, totals array<struct<"
              f"team:struct<id:bigint>, player:struct<id:bigint>, stats:struct<{stats.replace(' struct', ':struct')}>>>")

    def entry(team, hits, average):
        return ((team,), None, ((hits, average), (None,), (0,)))

    docs = [("team", "L", "S", "2026-01-02", [entry(1, 5, 0.235), entry(1, 5, 0.004), entry(2, 9, 1.005)]),
            ("team", "L", "S", "2026-01-01", [entry(3, 1, 0.5)]), ("team", "L", "T", "2026-01-01", [])]
    got = gs.season_stats(spark.createDataFrame(docs, schema))
    assert sorted((r.team_id, r.stat_name, r.stat_value, r["count"], r.dense_rank) for r in got.collect()) == [
        (1, "batting_avg", 0.24, 1, 2), (1, "hits", 5.0, 2, 2), (2, "batting_avg", 1.01, 1, 1), (2, "hits", 9.0, 1, 1)]


@pytest.mark.parametrize("many", [False, True])
def test_ranks_equal_window_ranks(spark, many):
    pick = random.Random(2)
    values = [0.0, -0.0, 1e-9, -1e-9, 1.5, -2.0, -2.5, 1e12, 1e12 + 1, float("inf"), None] + [float(pick.randint(-3000, 90000)) for _ in range(3000)]
    rows = spark.createDataFrame([(pick.choice(["a", "b", None]), i, v) for i, v in enumerate(values)], "c string, i int, v double")
    w = Window.partitionBy("c")
    down = w.orderBy(F.col("v").desc())
    want = rows.where("v is not null").select("c", "v", "i", F.dense_rank().over(down).alias("d"), F.rank().over(down).alias("r"),
                                              F.count("*").over(w).alias("n"), F.min("v").over(w).alias("lo"), F.max("v").over(w).alias("hi"))
    found = value_ranks(rows, ["c"], "v", dense="d", rank="r", count="n", min_value="lo", max_value="hi", many_values=many)
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
