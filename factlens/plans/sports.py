"""Sports statistics jobs over game logs, games, teams and players."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factlens.operators import gamestats as gs
from factlens.operators import plays as pl
from factlens.operators.definitions import load_definitions
from factlens.session import checkpointed, store_path
from factlens.sources import ingest
from factlens.sources.tables import Tables
from factlens.sources.versions import day_digests, first_changed_day, publish, published

SEASON_END = dt.date(2026, 9, 28)
TRAILING_DAYS = (7, 30)

# Composed statistics of the season job: (name, numerators, denominators, factor, minimums).
SEASON_RATIOS = (
    gs.Ratio("avg_hits", ("hits",), ("at_bats",), 1000.0, min_numerator=1, min_denominator=50),
    gs.Ratio("reach_rate", ("hits", "batter_walks"), ("plate_appearances",), 100.0,
             min_numerator=1, min_denominator=50),
)

# User-defined season metrics: an aggregate applied to a row expression.
PLAYER_METRICS = (
    gs.Metric("max_hits", "max", "stats.batting.hits"),
    gs.Metric("times_on_base", "sum", "stats.batting.hits + stats.batting.batter_walks"),
)


def game_stats_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season totals per team and player with league dense rank."""
    t = Tables(spark, data_dir)
    return gs.game_stats_season(t.gamelogs, t.teams)


def game_stats_trailing_days(spark: SparkSession, data_dir: str, as_of=SEASON_END) -> DataFrame:
    """Totals over the last 7 and 30 days up to ``as_of``."""
    return gs.game_stats_trailing_days(Tables(spark, data_dir).gamelogs, as_of, TRAILING_DAYS)


def game_stats_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-game values for every team and player."""
    return gs.game_stats_per_game(Tables(spark, data_dir).gamelogs)


def ingest_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the game-log feed by game day and return the landed entries' keys."""
    path = store_path(spark, data_dir, "game_logs")
    ingest.land_game_logs(Tables(spark, data_dir).gamelogs, path)
    return ingest.landed_game_logs(spark, path).select(*gs.ENTRY_KEYS, "season", "game_day", "last_updated_on")


def reconcile_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team totals of a game that differ from the sum over the team's players."""
    return gs.reconcile_game_logs(Tables(spark, data_dir).gamelogs)


def season_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season totals and league ranks after each game day, kept as a history by date.

    Totals per day are compared with those of the last run. Only dates from the
    first changed day on are written again.
    """
    t = Tables(spark, data_dir)
    path = store_path(spark, data_dir, "season_progress")
    days = checkpointed(gs.day_totals(gs.current_entries(t.gamelogs)))
    digests = day_digests(gs.with_league(days, t.teams), "game_day")
    since = first_changed_day(digests, published(spark, f"{path}/days"))
    if since is not None:
        ingest.write_partitions(gs.season_progress(days, t.teams, since), f"{path}/history", "as_of")
        publish(digests, f"{path}/days")
    history = ingest.stored_table(spark, f"{path}/history", gs.PROGRESS_SCHEMA)
    # a date without entries any more keeps its old rows in the store, but is no date of the season
    dates = days.select("season", F.col("game_day").alias("as_of")).distinct()
    same = history["season"].eqNullSafe(dates["season"]) & (history["as_of"] == dates["as_of"])
    return history.join(F.broadcast(dates), same, "left_semi").select("as_of", *gs.SEASON_COLUMNS)


def season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked statistics of every team and player from the season-total feed."""
    return gs.season_stats(Tables(spark, data_dir).season_feeds)


def custom_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season metrics from user-chosen aggregates (max hits, times on base)."""
    return gs.custom_metric(Tables(spark, data_dir).gamelogs, PLAYER_METRICS)


def ratio_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composed season ratios (hit average per 1,000 at-bats, reach rate)."""
    return gs.season_ratio_stats(gs.unranked_totals(Tables(spark, data_dir).gamelogs), SEASON_RATIOS)


def attach_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season statistics with team and player display names."""
    t = Tables(spark, data_dir)
    return gs.attach_display_names(gs.game_stats_season(t.gamelogs, t.teams), t.teams, t.players) \
        .select(*gs.SEASON_COLUMNS, "team_name", "display_name")


def sports_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top and bottom five per season statistic."""
    return gs.sports_top_lists(game_stats_season(spark, data_dir), 5)


def missing_gamelog_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed game days still lacking team or player game logs."""
    t = Tables(spark, data_dir)
    return gs.missing_gamelog_days(t.games, t.gamelogs)


def incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game days whose completed games lack play-by-play."""
    t = Tables(spark, data_dir)
    return gs.incomplete_days(t.games, t.plays)


CATALOG_COLUMNS = ("stat_source", "stat_object", "stat_timeframe", "competition_day", "season", "team_id",
                   "player_id", "stat_name", "stat_value", "count", "dense_rank")


def _catalog(t: Tables) -> DataFrame:
    # Season and trailing-day totals come from one aggregation of the game logs.
    timeframes = gs.game_stats_timeframes(t.gamelogs, t.teams, SEASON_END, TRAILING_DAYS)
    # Enabled statistic names of a hand-edited sheet: broadcast is bounded.
    enabled = F.broadcast(load_definitions(t.question_defs, "sports").select("stat_name").distinct())
    logs = (timeframes.join(enabled, on="stat_name", how="left_semi")
            .withColumn("stat_source", F.lit("GameLogs")))
    ratios = (gs.season_ratio_stats(gs.unranked_totals(t.gamelogs), SEASON_RATIOS)
              .withColumn("stat_timeframe", F.lit("season")).withColumn("competition_day", F.lit("N/A")))
    situational = pl.situational_stats(pl.enrich_plays(pl.current_plays(t.plays), t.games, t.teams))
    pbp = situational.select(
        F.lit("PlayByPlay").alias("stat_source"), F.concat(F.lit("pbp-"), F.col("role")).alias("stat_object"),
        F.lit("season").alias("stat_timeframe"), F.lit("N/A").alias("competition_day"), "season",
        F.lit(None).cast("bigint").alias("team_id"), "player_id", "stat_name", "stat_value", "count",
        "dense_rank")
    return (logs.select(*CATALOG_COLUMNS).unionByName(ratios.select(*CATALOG_COLUMNS))
            .unionByName(pbp.select(*CATALOG_COLUMNS)))


def stat_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sports statistics job: every enabled statistic in one long table,
    written partitioned by source, replacing the previous output."""
    path = store_path(spark, data_dir, "stats")
    rows = _catalog(Tables(spark, data_dir)).hint("rebalance", F.col("stat_source"))
    return publish(rows, path, ["stat_source"]).select(*CATALOG_COLUMNS)


# Reference SQL (DuckDB, tables as views under their names) for the sports jobs above.

# The counting statistics of the game-log feed, by group: every bigint field.
COUNTING_FIELDS = {
    "batting": ("at_bats", "runs", "hits", "second_base_hits", "third_base_hits", "homeruns", "runs_batted_in",
                "batter_walks", "batter_strikeouts", "stolen_bases", "plate_appearances"),
    "pitching": ("earned_runs", "pitcher_strikeouts", "pitcher_walks", "hits_allowed", "pitches_thrown", "wins",
                 "losses", "saves"),
    "fielding": ("put_outs", "assists", "errors"),
}

SEASON_FIELDS = [f"stats.{group}.{name}" for group, names in COUNTING_FIELDS.items() for name in names] \
    + ["stats.batting.batting_avg", "stats.pitching.innings_pitched"]

SEASON_STATS_SQL = f"""
WITH d AS (SELECT * FROM season_feeds
           QUALIFY last_updated_on = max(last_updated_on) OVER (PARTITION BY feed_object, league, season)),
e AS (SELECT feed_object AS stat_object, league, season, unnest(totals) AS t FROM d),
v AS (SELECT stat_object, league, season, t.team.id AS team_id, t.player.id AS player_id, unnest([
      {", ".join(f"{{'k': '{f.split('.')[-1]}', 'v': CAST(t.{f} AS VARCHAR)}}" for f in SEASON_FIELDS)}]) AS s FROM e),
r AS (SELECT stat_object, league, season, team_id, player_id, s.k AS stat_name,
             CAST(round(CAST(s.v AS DECIMAL(18, 6)), 2) AS DOUBLE) AS stat_value FROM v),
c AS (SELECT *, count(*) AS count FROM r WHERE stat_value > 0 GROUP BY ALL)
SELECT *, dense_rank() OVER (PARTITION BY league, stat_object, season, stat_name ORDER BY stat_value DESC) AS dense_rank
FROM c
"""

CURRENT_ENTRIES_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM gamelogs)
QUALIFY row_number() OVER (PARTITION BY feed_object, game.id, team.id, player.id
                           ORDER BY last_updated_on DESC) = 1
"""

GAME_STATS_SEASON_SQL = f"""
WITH e AS ({CURRENT_ENTRIES_SQL}),
long AS (
""" + "\nUNION ALL\n".join(
    f"""  SELECT feed_object AS stat_object, season, team.id AS team_id, player.id AS player_id,
         '{name}' AS stat_name, round(CAST(sum(stats.{group}.{name}) AS DOUBLE), 2) AS stat_value,
         count_if(stats.{group}.{name} > 0) AS count
  FROM e GROUP BY ALL"""
    for group, names in COUNTING_FIELDS.items() for name in names) + """
)
SELECT stat_object, season, team_id, player_id, stat_name, stat_value, count,
       CAST(dense_rank() OVER (PARTITION BY league, stat_object, season, stat_name ORDER BY stat_value DESC) AS INTEGER)
         AS dense_rank
FROM long LEFT JOIN (SELECT id, league FROM teams) ON id = team_id WHERE stat_value > 0
"""

RECONCILE_GAME_LOGS_SQL = f"""
WITH e AS (SELECT * FROM ({CURRENT_ENTRIES_SQL}) WHERE game.id IS NOT NULL AND team.id IS NOT NULL),
v AS (
""" + "\nUNION ALL\n".join(
    f"""  SELECT game.id AS game_id, team.id AS team_id, '{name}' AS stat_name,
         coalesce(sum(stats.{group}.{name}) FILTER (feed_object = 'team'), 0) AS team_value,
         coalesce(sum(stats.{group}.{name}) FILTER (feed_object = 'player'), 0) AS players_value
  FROM e GROUP BY ALL HAVING count_if(feed_object = 'team') > 0 AND count_if(feed_object = 'player') > 0"""
    for group, names in COUNTING_FIELDS.items() for name in names) + """
)
SELECT *, team_value - players_value AS difference FROM v WHERE team_value <> players_value
"""

# Every date's totals on their own, from all entries up to it.
SEASON_PROGRESS_SQL = f"""
WITH e AS (SELECT *, CAST(game.start_time AS DATE) AS played FROM ({CURRENT_ENTRIES_SQL}) WHERE game.start_time IS NOT NULL),
d AS (SELECT DISTINCT season AS s, played AS as_of FROM e),
long AS (
""" + "\nUNION ALL\n".join(
    f"""  SELECT as_of, feed_object AS stat_object, season, team.id AS team_id, player.id AS player_id,
         '{name}' AS stat_name, round(CAST(sum(stats.{group}.{name}) AS DOUBLE), 2) AS stat_value,
         count_if(stats.{group}.{name} > 0) AS count
  FROM e JOIN d ON s IS NOT DISTINCT FROM season AND played <= as_of GROUP BY ALL"""
    for group, names in COUNTING_FIELDS.items() for name in names) + """
)
SELECT as_of, stat_object, season, team_id, player_id, stat_name, stat_value, count,
       CAST(dense_rank() OVER (PARTITION BY as_of, league, stat_object, season, stat_name ORDER BY stat_value DESC)
            AS INTEGER) AS dense_rank
FROM long LEFT JOIN (SELECT id, league FROM teams) ON id = team_id WHERE stat_value > 0
"""

SPORTS_TOP_LISTS_SQL = f"""
WITH s AS ({GAME_STATS_SEASON_SQL}),
r AS (SELECT stat_object, season, team_id, player_id, stat_name, stat_value,
             CAST(rank() OVER (PARTITION BY stat_object, season, stat_name ORDER BY stat_value DESC) AS INTEGER)
               AS top_rank,
             CAST(rank() OVER (PARTITION BY stat_object, season, stat_name ORDER BY stat_value ASC) AS INTEGER)
               AS bottom_rank,
             count(*) OVER (PARTITION BY stat_object, season, stat_name) AS objects_count
      FROM s)
SELECT stat_object, season, team_id, player_id, stat_name, stat_value, top_rank, bottom_rank,
       CASE WHEN top_rank <= 5 THEN 'TOP' ELSE 'BOTTOM' END AS top_bottom, objects_count
FROM r WHERE top_rank <= 5 OR bottom_rank <= 5
"""

MISSING_GAMELOG_DAYS_SQL = """
WITH done AS (SELECT id, season, game_date FROM games WHERE upper(trim(played_status)) = 'COMPLETED'),
objs AS (SELECT unnest(['team', 'player']) AS feed_object)
SELECT DISTINCT o.feed_object, d.season, d.game_date AS game_day
FROM done d CROSS JOIN objs o
WHERE NOT EXISTS (
  SELECT 1 FROM gamelogs g JOIN done d2 ON g.game.id = d2.id
  WHERE g.feed_object = o.feed_object AND d2.game_date = d.game_date AND d2.season = d.season)
"""

ATTACH_DISPLAY_NAMES_SQL = f"""
WITH s AS ({GAME_STATS_SEASON_SQL})
SELECT s.*, trim(t.city) || ' ' || trim(t.team_name) AS team_name,
       CASE WHEN s.stat_object = 'team' THEN trim(t.city) || ' ' || trim(t.team_name)
            ELSE p.first_name || ' ' || p.last_name || ' (' || trim(t.city) || ' ' || trim(t.team_name) || ')'
       END AS display_name
FROM s LEFT JOIN teams t ON t.id = s.team_id LEFT JOIN players p ON p.id = s.player_id
"""

REFERENCE_SQL = {
    "season_stats": SEASON_STATS_SQL,
    "game_stats_season": GAME_STATS_SEASON_SQL,
    "sports_top_lists": SPORTS_TOP_LISTS_SQL,
    "reconcile_game_logs": RECONCILE_GAME_LOGS_SQL,
    "season_progress": SEASON_PROGRESS_SQL,
    "missing_gamelog_days": MISSING_GAMELOG_DAYS_SQL,
    "attach_display_names": ATTACH_DISPLAY_NAMES_SQL,
}
