"""Stored results stay right after retries, reloads and odd keys; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from factlens.operators.gamestats import attach_display_names
from factlens.operators.packaging import with_package_ids
from factlens.operators.ranking import value_ranks
from factlens.operators.trends import trend_zscore
from factlens.session import store_path
from factlens.sources import ingest
from factlens.sources.tables import schema_of
from factlens.streaming import plays as play_stream

PLAY = '{"description": "a", "playStatus": {"batter": {"id": 1}, "outCount": 0}, "pitch": {"result": "BALL"}}'


def _document(spark, stamp: str, plays: list[str]):
    at_bats = [(1, "TOP", "AAA", plays)] if plays else []
    return spark.createDataFrame([(7, "2026-regular", dt.datetime(2026, 5, 1, 18), stamp, at_bats)], schema_of("plays"))


def test_retried_batch_keeps_its_plays_and_an_empty_document_clears_them(spark, tmp_path):
    table = str(tmp_path / "index")
    write = play_stream._upsert_batch(table)
    write(_document(spark, "2026-05-01T20:00:00Z", [PLAY, PLAY]), 0)
    write(_document(spark, "2026-05-01T20:00:00Z", [PLAY, PLAY]), 0)  # stopped before the commit
    assert play_stream.served_index(spark, table).count() == 2
    write(_document(spark, "2026-05-01T21:00:00Z", []), 1)
    assert play_stream.served_index(spark, table).count() == 0


def test_ranks_keep_rows_with_an_unknown_cohort(spark):
    rows = spark.createDataFrame([(None, 1, 5.0), (None, 2, 7.0), ("s", 3, 1.0), ("s", 4, None)],
                                 "season string, id int, v double")
    ranked = {r.id: r.dense_rank for r in value_ranks(rows, ["season"], "v").collect()}
    assert ranked == {1: 2, 2: 1, 3: 1}


def test_scores_on_short_calendars(spark):
    for days in range(3):
        rows = [("a", dt.date(2026, 1, 1 + i), 10 * i) for i in range(days)]
        scored = trend_zscore(spark.createDataFrame(rows, "item string, point_date date, trend int")).collect()
        assert [r["last"] for r in scored] == ([] if days == 0 else [10 * (days - 1) / 2])


def test_player_without_an_id_has_no_display_name(spark):
    stats = spark.createDataFrame([("player", 1, None), ("team", 1, None), ("player", 1, 5)],
                                  "stat_object string, team_id bigint, player_id bigint")
    teams = spark.createDataFrame([(1, "Rome ", "Owls")], "id bigint, city string, team_name string")
    players = spark.createDataFrame([(5, "Ada", "Poe")], "id bigint, first_name string, last_name string")
    names = {(r.stat_object, r.player_id): r.display_name for r in attach_display_names(stats, teams, players).collect()}
    assert names == {("player", None): None, ("team", None): "Rome Owls", ("player", 5): "Ada Poe (Rome Owls)"}


def test_impossible_copy_of_a_bar_does_not_replace_the_valid_one(spark, tmp_path):
    day = dt.date(2026, 1, 5)
    rows = [("A", "NYSE", day, 1.0, low + 1, low, 1.0, 1.0, 5) for low in (-3.0, 1.0, -2.0)]
    ingest.ingest_bars(spark.createDataFrame(rows, schema_of("bars")), str(tmp_path / "bars"))
    assert [r.low for r in ingest.landed(spark, str(tmp_path / "bars")).collect()] == [1.0]
    assert ingest.quarantined(spark, str(tmp_path / "bars")).count() == 2


def test_large_partition_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(400_000).select(F.lit("one").alias("code"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        ingest.write_partitions(rows, str(tmp_path / "table"), "code")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "table/code=one").glob("*.parquet"))) > 1


def test_place_of_a_remote_source_does_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    before = store_path(spark, "s3a://bucket/tables", "x")
    monkeypatch.chdir(tmp_path)
    assert store_path(spark, "s3a://bucket/tables", "x") == before


def test_changed_questions_make_a_new_package(spark):
    ids = lambda rows: [r.package_id for r in with_package_ids(spark.createDataFrame(
        rows, "content_def_code string, package_no int, slot_num int, question string")).orderBy("package_no", "slot_num").collect()]
    first = ids([("c", 1, 1, "a?"), ("c", 1, 2, "b?"), ("c", 2, 1, "d?")])
    again = ids([("c", 2, 1, "d?"), ("c", 1, 2, "b?"), ("c", 1, 1, "a?")])
    changed = ids([("c", 1, 1, "a?"), ("c", 1, 2, "x?"), ("c", 2, 1, "d?")])
    assert first == again and first[0] == first[1] != first[2]
    assert changed[0] != first[0] and changed[2] == first[2]


def test_constituents_count_once_per_list(spark):
    part = "array<struct<code:string,exchange:string,name:string,sector:string>>"
    a, b = ("A", "NYSE", "Alpha", None), ("B", "NYSE", " BETA ", "Energy")
    lists = spark.createDataFrame([(1, "DJI", dt.date(2026, 1, 1), [a, a, b]), (2, "DJI", dt.date(2026, 1, 1), [b]),
                                   (3, "DJI", dt.date(2026, 1, 8), [a]), (4, "DJI", dt.date(2026, 1, 15), [])],
                                  f"fetch_id bigint, index_code string, fetch_date date, components {part}")
    assert [(r.code, r["name"], r.lists) for r in ingest.constituent_counts(lists).collect()] == [("A", "Alpha", 2), ("B", "Beta", 1)]


def test_newest_season_document_is_landed_once(spark, data_root, tmp_path):
    feeds = spark.read.parquet(f"{data_root}/sf0.001/season_feeds.parquet")
    ingest.ingest_season_feed(feeds, str(tmp_path / "feed"))
    stored = spark.read.parquet(str(tmp_path / "feed"))
    key = ["feed_object", "league", "season"]
    newest = {tuple(r[c] for c in key): r.last for r in feeds.groupBy(*key).agg(F.max("last_updated_on").alias("last")).collect()}
    assert {tuple(r[c] for c in key): r.last_updated_on for r in stored.collect()} == newest
    assert ingest.season_feed_entries(stored).count() > stored.count()
