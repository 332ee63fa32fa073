"""Game logs by day: partial sums, landing, league ranks and the season's history. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factlens.operators import gamestats as gs
from factlens.sources import ingest
from factlens.sources.tables import schema_of
from factlens.sources.versions import publish, published

DAY = dt.date(2026, 5, 1)


def _entry(game: int, team: int | None, hits: int | None, *, day: int = 0, player: int | None = None, stamp: str = "a") -> tuple:
    start = None if day < 0 else dt.datetime(2026, 5, 1 + day, 18)
    batting = None if hits is None else (None, None, hits, *[None] * 9)
    return ("player" if player else "team", "2026-regular", DAY, stamp, (game, start, "A", "B"), (team, "A"),
            (player, "F", "L", "P", 1) if player else None, (batting, None, None))


def _logs(spark, rows):
    return spark.createDataFrame(rows, schema_of("gamelogs"))


@pytest.fixture(scope="module")
def teams(spark):
    rows = [(1, "X", "A", "A", "MLB"), (2, "X", "B", "B", "MLB"), (3, "X", "C", "C", "other")]
    return spark.createDataFrame(rows, schema_of("teams"))


def test_ranks_stay_within_a_league(spark, teams):
    logs = _logs(spark, [_entry(1, 1, 5), _entry(1, 2, 9), _entry(2, 3, 7), _entry(3, 77, 6), _entry(4, None, 8)])
    ranks = {r.team_id: r.dense_rank for r in gs.game_stats_season(logs, teams).collect()}
    assert ranks == {2: 1, 1: 2, 3: 1, None: 1, 77: 2}  # unknown teams are a league of their own


def test_sums_of_days_equal_a_recount(spark, teams):
    rows = [_entry(g, 1 + g % 3, g, day=g % 20, player=(g % 5) or None) for g in range(1, 90)] + [_entry(95, 1, 4, day=-1)]
    logs = _logs(spark, rows)
    days = gs.day_totals(gs.current_entries(logs))
    for n, prev in ((7, 0), (3, 2)):
        last = DAY + dt.timedelta(days=15 - prev)
        want = {}
        for g in range(1, 90):
            played = DAY + dt.timedelta(days=g % 20)
            if last - dt.timedelta(days=n - 1) <= played <= last:
                key = (1 + g % 3, (g % 5) or None)
                want[key] = want.get(key, 0) + g
        found = gs.trailing_totals(days, DAY + dt.timedelta(days=15), (n,), prev).collect()
        assert {(r.team_id, r.player_id): r.stat_value for r in found} == want
    season = gs.season_totals(days, teams).agg(F.sum("stat_value")).first()[0]
    assert season == sum(range(1, 90)) + 4  # also the entry without a date


def test_a_loaded_day_leaves_others_alone_and_requests_read_their_days_only(spark, tmp_path):
    path = str(tmp_path / "logs")
    ingest.land_game_logs(_logs(spark, [_entry(d, 1, 5, day=d) for d in range(10)]), path)
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "logs").rglob("*.parquet")}
    late = [_entry(4, 1, 6, day=4, stamp="b"), _entry(40, 2, 1, day=4), _entry(5, 1, 0, day=5, stamp="A")]
    for _ in range(2):
        assert sorted(ingest.land_game_logs(_logs(spark, late), path)) == [DAY + dt.timedelta(days=d) for d in (4, 5)]
    assert all(f.stat().st_mtime_ns == t for f, t in before.items() if not str(f.parent).endswith(("05-05", "05-06")))
    week = ingest.landed_game_logs(spark, path, DAY + dt.timedelta(days=3), DAY + dt.timedelta(days=9))
    pruned = week._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "game_day" in pruned and "2026-05-04" in pruned and "2026-05-10" in pruned
    hits = {r.game_id: r.hits for r in week.select("game_id", "stats.batting.hits").collect()}
    assert hits == {3: 5, 4: 6, 40: 1, 5: 5, 6: 5, 7: 5, 8: 5, 9: 5}  # the older copy of game 5 came too late


def test_history_after_a_change_keeps_earlier_dates(spark, teams, tmp_path):
    logs = [_entry(1, 1, 2), _entry(2, 2, 3, day=2), _entry(3, 1, 4, day=5)]
    days = gs.day_totals(gs.current_entries(_logs(spark, logs)))
    history = {(r.as_of.day, r.team_id): (r.stat_value, r.dense_rank) for r in gs.season_progress(days, teams).collect()}
    assert history == {(1, 1): (2, 1), (3, 1): (2, 2), (3, 2): (3, 1), (6, 1): (6, 1), (6, 2): (3, 2)}
    later = gs.season_progress(days, teams, since=dt.date(2026, 5, 3)).collect()
    assert {(r.as_of.day, r.team_id): (r.stat_value, r.dense_rank) for r in later} == {k: v for k, v in history.items() if k[0] >= 3}


def test_difference_between_team_and_players(spark):
    logs = _logs(spark, [_entry(1, 1, 5), _entry(1, 1, 2, player=8), _entry(1, 1, None, player=9), _entry(1, 2, 5),
                         _entry(2, 1, 3), _entry(2, 1, 3, player=8), _entry(3, None, 3), _entry(3, None, 1, player=8)])
    assert [tuple(r) for r in gs.reconcile_game_logs(logs).collect()] == [(1, 1, "hits", 5, 2, 3)]


def test_readers_of_a_version_finish_while_the_next_is_stored(spark, tmp_path):
    path = str(tmp_path / "result")
    assert published(spark, path) is None
    old = publish(spark.range(1000), path)
    new = publish(spark.range(10), path)
    spark.range(5).write.parquet(f"{path}/version=9")  # stopped before it was pointed to
    assert (old.count(), new.count(), published(spark, path).count()) == (1000, 10, 10)
    assert publish(spark.range(0), path).count() == published(spark, path).count() == 0
