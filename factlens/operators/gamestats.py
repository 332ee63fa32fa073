"""Sports statistics from the daily game-log feed.

All counting statistics of a grouping are computed by one aggregation (one
scan, one shuffle) and turned into the long ``(stat_name, stat_value)`` form
afterwards with ``inline``. The de-duplication of re-delivered entries and the
aggregations are clustered on ``(feed_object, team_id, player_id)``, a subset
of every grouping key used here, so the job shuffles the game logs once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from factlens.functions.columns import safe_div, utc_date
from factlens.operators.ranking import top_bottom, value_ranks

STAT_GROUPS = ("batting", "pitching", "fielding")
ENTRY_KEYS = ("feed_object", "game_id", "team_id", "player_id")


def counting_stats(gamelogs: DataFrame) -> list[tuple[str, str]]:
    """(group, field) of every bigint statistic in the feed's ``stats`` struct."""
    stats = gamelogs.schema["stats"].dataType
    assert isinstance(stats, StructType)
    out = []
    for group in STAT_GROUPS:
        for field in stats[group].dataType.fields:
            if isinstance(field.dataType, LongType):
                out.append((group, field.name))
    return out


def current_entries(gamelogs: DataFrame) -> DataFrame:
    """Latest delivery of every (feed_object, game, team, player) entry.

    Re-loaded day files repeat entries with a later ``last_updated_on``; the
    greatest stamp wins and exact copies collapse to one row. Returns flat
    key columns plus the original structs.
    """
    flat = gamelogs.select(
        "feed_object", "season", "day", "last_updated_on",
        F.col("game.id").alias("game_id"), F.col("game.start_time").alias("game_time"),
        F.col("team.id").alias("team_id"), F.col("player.id").alias("player_id"),
        "stats")
    clustered = flat.repartition("feed_object", "team_id", "player_id")
    latest = Window.partitionBy(*ENTRY_KEYS).orderBy(F.col("last_updated_on").desc())
    return (clustered.withColumn("_rn", F.row_number().over(latest))
            .where(F.col("_rn") == 1).drop("_rn"))


def _stat_entries(fields: Sequence[tuple[str, str]], agg_value: str = "_v", agg_count: str = "_c") -> Column:
    return F.array(*[
        F.struct(F.lit(name).alias("stat_name"), F.col(f"{agg_value}_{name}").alias("stat_value"),
                 F.col(f"{agg_count}_{name}").alias("count"))
        for _, name in fields])


def _sum_and_count(fields: Sequence[tuple[str, str]]) -> list[Column]:
    cols = []
    for group, name in fields:
        c = F.col(f"stats.{group}.{name}")
        cols.append(F.sum(c).alias(f"_v_{name}"))
        cols.append(F.count_if(c > 0).alias(f"_c_{name}"))
    return cols


def _rounded(long: DataFrame) -> DataFrame:
    """Values rounded to 2 places, positive ones only."""
    return long.withColumn("stat_value", F.round(F.col("stat_value").cast("double"), 2)).where(F.col("stat_value") > 0)


def _finish(long: DataFrame, rank_cohort: Sequence[str]) -> DataFrame:
    """Round to 2 places, keep positive values, dense-rank inside the cohort."""
    return value_ranks(_rounded(long), rank_cohort, "stat_value", dense="dense_rank")


def unranked_totals(gamelogs: DataFrame) -> DataFrame:
    """Season totals without ranks, as ratios need them."""
    return _rounded(_merged(day_totals(current_entries(gamelogs))))


SEASON_COLUMNS = ("stat_object", "season", "team_id", "player_id", "stat_name", "stat_value", "count",
                  "dense_rank")
ENTITY = ("stat_object", "season", "team_id", "player_id")
PROGRESS_SCHEMA = ("stat_object string, season string, team_id bigint, player_id bigint, stat_name string, "
                   "stat_value double, count bigint, dense_rank int, as_of date")


def day_totals(entries: DataFrame) -> DataFrame:
    """Sums of every counting statistic per team or player and game day (UTC; NULL without a start time).

    ``entries`` are current entries. Sums of days add up to the totals of any
    period, so a reloaded day changes its own rows only. Column ``_v_<name>``
    holds a statistic's sum and ``_c_<name>`` the entries in which it is positive.
    """
    return entries.groupBy(F.col("feed_object").alias("stat_object"), "season", "team_id", "player_id",
                           utc_date("game_time").alias("game_day")).agg(*_sum_and_count(counting_stats(entries)))


def _stat_names(days: DataFrame) -> list[tuple[str, str]]:
    return [("", c[3:]) for c in days.columns if c.startswith("_v_")]


def _merged(days: DataFrame, *by: str) -> DataFrame:
    """Totals per team or player (and ``by``) over several days, in long form."""
    sums = [F.sum(c).alias(c) for c in days.columns if c.startswith(("_v_", "_c_"))]
    return days.groupBy(*ENTITY, *by).agg(*sums).select(*ENTITY, *by, F.inline(_stat_entries(_stat_names(days))))


def with_league(stats: DataFrame, teams: DataFrame) -> DataFrame:
    """``stats`` with the league of the row's team; NULL where the team is NULL or unknown."""
    return stats.join(teams.select(F.col("id").alias("team_id"), "league"), "team_id", "left")


def season_totals(days: DataFrame, teams: DataFrame) -> DataFrame:
    """Season totals from ``day_totals`` rows, ranked within the team's league."""
    return _finish(with_league(_merged(days), teams), ["league", "stat_object", "season", "stat_name"]) \
        .select(*SEASON_COLUMNS)


def game_stats_season(gamelogs: DataFrame, teams: DataFrame) -> DataFrame:
    """Season totals of every counting statistic per team and player, ranked within the league.

    Rows whose team is NULL or unknown are ranked together, as a league of their own.
    """
    return season_totals(day_totals(current_entries(gamelogs)), teams)


def _windows(as_of, intervals: Sequence[int], prev: int) -> list[tuple[str, dt.date, dt.date]]:
    """(name, first day, last day) of each trailing window ``[as_of-(N+prev-1), as_of-prev]``."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return [(f"last{n}days", as_of - dt.timedelta(days=n + prev - 1), as_of - dt.timedelta(days=prev)) for n in intervals]


def _in_frames(days: DataFrame, windows: Sequence[tuple[str, dt.date, dt.date]], season: bool = False) -> DataFrame:
    """Day rows once for each window that their day falls in, and once for the season if asked for."""
    frames = [F.struct(F.lit(name).alias("stat_timeframe"), F.lit(f"{lo.isoformat()}...{hi.isoformat()}").alias("competition_day"),
                       F.lit(lo).alias("lo"), F.lit(hi).alias("hi")) for name, lo, hi in windows]
    if season:
        no_day = F.lit(None).cast("date")
        frames.append(F.struct(F.lit("season").alias("stat_timeframe"), F.lit("N/A").alias("competition_day"),
                               no_day.alias("lo"), no_day.alias("hi")))
    held = F.filter(F.array(*frames), lambda w: w["lo"].isNull() | F.col("game_day").between(w["lo"], w["hi"]))
    return days.select("*", F.inline(held)).drop("lo", "hi")


def trailing_totals(days: DataFrame, as_of, intervals: Sequence[int] = (7, 30), prev: int = 0) -> DataFrame:
    """Totals over trailing windows from ``day_totals`` rows; only the windows' days are read."""
    windows = _windows(as_of, intervals, prev)
    recent = days.where(F.col("game_day").between(F.lit(min(w[1] for w in windows)), F.lit(max(w[2] for w in windows))))
    long = _merged(_in_frames(recent, windows), "stat_timeframe", "competition_day")
    return _finish(long, ["stat_object", "season", "stat_timeframe", "stat_name"]) \
        .select(*SEASON_COLUMNS, "stat_timeframe", "competition_day")


def game_stats_trailing_days(gamelogs: DataFrame, as_of, intervals: Sequence[int] = (7, 30),
                             prev: int = 0) -> DataFrame:
    """Totals over trailing windows ``[as_of-(N+prev-1), as_of-prev]`` of game dates."""
    return trailing_totals(day_totals(current_entries(gamelogs)), as_of, intervals, prev)


def season_progress(days: DataFrame, teams: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Season totals and league ranks as they stood after each game day, from ``day_totals`` rows.

    A season's dates are the days on which any of its entries falls. A team or
    player is listed from its first day on. ``since`` leaves out earlier dates.
    """
    dated = days.where(F.col("game_day").isNotNull())
    # One row per season with its days, which the calendar bounds: small enough to broadcast.
    calendar = dated.groupBy("season").agg(F.collect_set("game_day").alias("_days"))
    own = Window.partitionBy(*ENTITY).orderBy("game_day")
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    running = dated.select(*ENTITY, "game_day", F.lead("game_day").over(own).alias("_next"),
                           *[F.sum(c).over(so_far).alias(c) for c in days.columns if c.startswith(("_v_", "_c_"))])
    season = running["season"].eqNullSafe(calendar["season"])
    standing = running.join(F.broadcast(calendar), season).drop(calendar["season"]).withColumn("as_of", F.explode(F.filter(
        "_days", lambda d: (d >= F.greatest("game_day", F.lit(since))) & (F.col("_next").isNull() | (d < F.col("_next"))))))
    long = standing.select("as_of", *ENTITY, F.inline(_stat_entries(_stat_names(days))))
    return _finish(with_league(long, teams), ["as_of", "league", "stat_object", "season", "stat_name"]) \
        .select("as_of", *SEASON_COLUMNS)


def reconcile_game_logs(gamelogs: DataFrame) -> DataFrame:
    """Statistics in which a team's logged total of a game differs from the sum over its players.

    Only sides with entries of both kinds are compared; NULL fields count as 0.
    """
    fields = counting_stats(gamelogs)
    entries = current_entries(gamelogs).where("game_id is not null and team_id is not null")
    is_team = F.col("feed_object") == "team"
    sums = [F.coalesce(F.sum(F.when(side, F.col(f"stats.{group}.{name}"))), F.lit(0)).alias(f"_{kind}_{name}")
            for group, name in fields for kind, side in (("t", is_team), ("p", F.col("feed_object") == "player"))]
    sides = entries.groupBy("game_id", "team_id").agg(
        F.count_if(is_team).alias("_teams"), F.count_if(F.col("feed_object") == "player").alias("_players"), *sums)
    pairs = F.array(*[F.struct(F.lit(name).alias("stat_name"), F.col(f"_t_{name}").alias("team_value"),
                               F.col(f"_p_{name}").alias("players_value")) for _, name in fields])
    return (sides.where("_teams > 0 and _players > 0").select("game_id", "team_id", F.inline(pairs))
            .where("team_value <> players_value").withColumn("difference", F.col("team_value") - F.col("players_value")))


def game_stats_per_game(gamelogs: DataFrame) -> DataFrame:
    """Per-game values of every counting statistic, ranked across all games."""
    fields = counting_stats(gamelogs)
    entries = current_entries(gamelogs)
    agg = entries.groupBy(F.col("feed_object").alias("stat_object"), "season", "game_id", "team_id",
                          "player_id").agg(F.min("game_time").alias("game_time"), *_sum_and_count(fields))
    long = agg.select("stat_object", "season", "game_id", "game_time", "team_id", "player_id",
                      F.inline(_stat_entries(fields)))
    return _finish(long, ["stat_object", "season", "stat_name"]) \
        .select(*SEASON_COLUMNS, "game_id", "game_time")


LOOKUP_KEYS = ("team_id", "player_id", "game_id", "stat_name")


def lookup_game_stats(stats: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer many lookups of per-game statistics at once, each in game order.

    A request has a ``request_id`` and names a ``stat_object`` (``team`` or
    ``player``; NULL means ``team``, anything else is an error) and any of
    ``team_id``, ``player_id``, ``game_id`` and ``stat_name``; NULL ones don't
    filter. Requests are told apart by which fields they name (16 ways at most),
    so a statistic row meets its requests by equal keys.
    """
    def named(keep, prefix: str) -> list[Column]:
        return [F.when(F.getbit(keep, F.lit(i)) == 1, F.col(c)).alias(f"{prefix}{c}") for i, c in enumerate(LOOKUP_KEYS)]

    wanted = F.coalesce(F.col("stat_object"), F.lit("team"))
    checked = F.when(wanted.isin("team", "player"), wanted) \
        .otherwise(F.raise_error(F.concat(F.lit("unknown stat_object: "), wanted)))
    fields = sum((F.col(c).isNotNull().cast("int") * (1 << i) for i, c in enumerate(LOOKUP_KEYS)), F.lit(0))
    asked = requests.select("request_id", checked.alias("_object"), fields.alias("_fields"),
                            *[F.col(c).alias(f"_r_{c}") for c in LOOKUP_KEYS])
    ways = asked.agg(F.collect_set("_fields")).scalar()
    offered = stats.withColumn("_way", F.explode(ways))
    offered = offered.select("*", *named(F.col("_way"), "_s_"))
    same = (F.col("stat_object") == F.col("_object")) & (F.col("_way") == F.col("_fields"))
    for c in LOOKUP_KEYS:
        same = same & F.col(f"_s_{c}").eqNullSafe(F.col(f"_r_{c}"))
    return offered.join(asked, same, how="inner").select("request_id", *stats.columns) \
        .orderBy("request_id", "game_time", "game_id", "team_id", "player_id", "stat_name")


def season_stats(documents: DataFrame) -> DataFrame:
    """Ranked statistic rows of the newest season-total documents, averages included.

    One row per team or player, statistic and value; ``count`` is the number of
    entries that hold the value.
    """
    key = ["feed_object", "league", "season"]
    newest = documents.groupBy(*key).agg(F.max("last_updated_on").alias("last_updated_on"))
    entries = documents.join(newest, on=[*key, "last_updated_on"], how="left_semi") \
        .select(F.col("feed_object").alias("stat_object"), "league", "season", F.inline("totals"))
    groups = entries.schema["stats"].dataType
    values = F.array(*[F.struct(F.lit(f.name).alias("stat_name"),
                                F.round(F.col(f"stats.{g}.{f.name}").cast("double"), 2).alias("stat_value"))
                       for g in STAT_GROUPS for f in groups[g].dataType.fields])
    entity = ["stat_object", "league", "season", "team_id", "player_id", "stat_name", "stat_value"]
    long = entries.select("stat_object", "league", "season", F.col("team.id").alias("team_id"),
                          F.col("player.id").alias("player_id"), F.inline(values)).where(F.col("stat_value") > 0)
    counted = long.groupBy(*entity).agg(F.count(F.lit(1)).alias("count"))
    return value_ranks(counted, ["league", "stat_object", "season", "stat_name"], "stat_value") \
        .select(*entity, "count", "dense_rank")


@dataclass(frozen=True)
class Metric:
    """A user-defined statistic: an aggregate function applied to a row expression.

    ``agg`` names any Spark aggregate (``sum``, ``max``, ``avg``...); ``expr``
    is a Column or SQL text over the game-log entry (``stats.batting.hits``).
    """
    name: str
    agg: str
    expr: Column | str

    def column(self) -> Column:
        return F.expr(self.expr) if isinstance(self.expr, str) else self.expr


def custom_metric(gamelogs: DataFrame, metrics: Sequence[Metric], feed_object: str = "player") -> DataFrame:
    """Season statistics from user-chosen aggregates and row expressions."""
    entries = current_entries(gamelogs).where(F.col("feed_object") == feed_object)
    aggs = []
    for m in metrics:
        value = m.column()
        aggs.append(F.call_function(m.agg, value).alias(f"_v_{m.name}"))
        aggs.append(F.count_if(value > 0).alias(f"_c_{m.name}"))
    agg = entries.groupBy("season", "team_id", "player_id").agg(*aggs)
    long = agg.select("season", "team_id", "player_id",
                      F.inline(_stat_entries([("", m.name) for m in metrics])))
    return _finish(long, ["season", "stat_name"]) \
        .select("season", "team_id", "player_id", "stat_name", "stat_value", "count", "dense_rank")


@dataclass(frozen=True)
class Ratio:
    """A composed statistic: several numerator names over several denominator names.

    Every qualifying (numerator, denominator) pair gives one quotient; the
    value is the average quotient times ``factor`` (names are averaged, not
    added). Side values below their minimum do not qualify.
    """
    name: str
    numerators: tuple[str, ...]
    denominators: tuple[str, ...]
    factor: float
    min_numerator: float = 0.0
    min_denominator: float = 0.0


def ratio_stats(stats: DataFrame, ratios: Sequence[Ratio], entity: Sequence[str], *,
                base_col: str = "stat_name", count_side: str = "denominator") -> DataFrame:
    """Ratio statistics per entity.

    The average over all numerator x denominator pairs equals
    ``mean(numerators) * mean(1/denominators)``, so one aggregation per entity
    suffices (no self-join). ``count`` is the rounded sum over pairs of the
    denominators (or numerators with ``count_side='numerator'``).
    Returns ``entity + (ratio, stat_value, count)``.
    """
    spark = stats.sparkSession
    sides = []
    for r in ratios:
        sides += [(r.name, "n", s, float(r.min_numerator)) for s in r.numerators]
        sides += [(r.name, "d", s, float(r.min_denominator)) for s in r.denominators]
    factors = {r.name: float(r.factor) for r in ratios}
    # The ratio catalogue is configuration (a handful of rows): broadcast is bounded.
    side_df = spark.createDataFrame(sides, "ratio string, side string, _base string, min_value double")
    joined = stats.join(F.broadcast(side_df), stats[base_col] == side_df["_base"], "inner") \
        .where(F.col("stat_value") >= F.col("min_value"))
    is_n, is_d = F.col("side") == "n", F.col("side") == "d"
    agg = joined.groupBy(*entity, "ratio").agg(
        F.avg(F.when(is_n, F.col("stat_value"))).alias("_mean_n"),
        F.avg(F.when(is_d, safe_div(F.lit(1.0), F.col("stat_value")))).alias("_mean_inv_d"),
        F.count_if(is_n).alias("_k_n"), F.count_if(is_d).alias("_k_d"),
        F.sum(F.when(is_n, F.col("stat_value"))).alias("_sum_n"),
        F.sum(F.when(is_d, F.col("stat_value"))).alias("_sum_d"))
    factor = F.coalesce(*[F.when(F.col("ratio") == name, F.lit(f)) for name, f in factors.items()])
    if count_side == "numerator":
        count = F.col("_k_d") * F.col("_sum_n")
    else:
        count = F.col("_k_n") * F.col("_sum_d")
    return (agg.where((F.col("_k_n") > 0) & (F.col("_k_d") > 0))
            .select(*entity, "ratio",
                    F.round(F.col("_mean_n") * F.col("_mean_inv_d") * factor, 2).alias("stat_value"),
                    F.round(count).cast("bigint").alias("count"))
            .where(F.col("stat_value").isNotNull()))


def season_ratio_stats(season: DataFrame, ratios: Sequence[Ratio]) -> DataFrame:
    """Composed ratios over season totals, ranked per (stat_object, season, stat_name)."""
    entity = ["stat_object", "season", "team_id", "player_id"]
    out = ratio_stats(season, ratios, entity).withColumnRenamed("ratio", "stat_name")
    return value_ranks(out, ["stat_object", "season", "stat_name"], "stat_value", dense="dense_rank") \
        .select(*SEASON_COLUMNS).withColumn("stat_source", F.lit("ComposedStats"))


def team_names(teams: DataFrame) -> DataFrame:
    """``team_id -> team_name`` as ``trim(city) + ' ' + trim(team_name)``."""
    return teams.select(F.col("id").alias("team_id"),
                        F.concat(F.trim("city"), F.lit(" "), F.trim("team_name")).alias("team_name"))


def attach_display_names(stats: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``team_name`` and ``display_name`` (team name, or ``First Last (Team)``)."""
    names = players.select(F.col("id").alias("player_id"),
                           F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("_player"))
    out = stats.join(team_names(teams), on="team_id", how="left").join(names, on="player_id", how="left")
    display = F.when(F.col("stat_object") == "team", F.col("team_name")) \
        .otherwise(F.concat(F.col("_player"), F.lit(" ("), F.col("team_name"), F.lit(")")))
    return out.withColumn("display_name", display).drop("_player")


def sports_top_lists(season: DataFrame, k: int = 5) -> DataFrame:
    """Top and bottom k per (stat_object, season, stat_name), ties included."""
    rows = season.select("stat_object", "season", "team_id", "player_id", "stat_name", "stat_value")
    return top_bottom(rows, ["stat_object", "season", "stat_name"], "stat_value", k,
                      keys=["team_id", "player_id"]) \
        .select("stat_object", "season", "team_id", "player_id", "stat_name", "stat_value", "top_rank",
                "bottom_rank", "top_bottom", "objects_count")


def completed_games(games: DataFrame) -> DataFrame:
    """Games whose status is COMPLETED (case and surrounding spaces ignored)."""
    return games.where(F.upper(F.trim(F.col("played_status"))) == "COMPLETED")


def missing_gamelog_days(games: DataFrame, gamelogs: DataFrame,
                         feed_objects: Sequence[str] = ("team", "player")) -> DataFrame:
    """(feed_object, season, game_day) with completed games but no game-log entry
    for any of that day's completed games."""
    done = completed_games(games).select(F.col("id").alias("game_id"), "season",
                                         F.col("game_date").alias("game_day"))
    logged = (gamelogs.select("feed_object", F.col("game.id").alias("game_id")).distinct()
              .join(done, on="game_id", how="inner").select("feed_object", "season", "game_day"))
    wanted = done.select("season", "game_day").distinct() \
        .withColumn("feed_object", F.explode(F.array(*[F.lit(f) for f in feed_objects])))
    return wanted.join(logged, on=["feed_object", "season", "game_day"], how="left_anti") \
        .select("feed_object", "season", "game_day").distinct()


def incomplete_days(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Days with a completed game lacking play-by-play, listing all completed
    games of the day sorted by id, and how many lack plays."""
    done = completed_games(games).select("id", "matchname", "game_date")
    fetched = plays.select(F.col("game_id").alias("id")).distinct().withColumn("_has", F.lit(True))
    flagged = done.join(fetched, on="id", how="left")
    per_day = flagged.groupBy(F.col("game_date").alias("game_day")).agg(
        F.count_if(F.col("_has").isNull()).alias("missing"),
        F.sort_array(F.collect_list(F.struct(F.col("id"), F.col("matchname")))).alias("games"))
    return per_day.where(F.col("missing") > 0)


def game_stats_timeframes(gamelogs: DataFrame, teams: DataFrame, as_of, intervals: Sequence[int] = (7, 30),
                          prev: int = 0) -> DataFrame:
    """Season and trailing-window totals in one aggregation.

    Season rows are ranked within their league and carry competition_day
    ``N/A``; window rows are ranked across leagues.
    """
    days = day_totals(current_entries(gamelogs))
    long = _merged(_in_frames(days, _windows(as_of, intervals, prev), season=True), "stat_timeframe", "competition_day")
    ranked = with_league(long, teams).withColumn("league", F.when(F.col("stat_timeframe") == "season", F.col("league")))
    return _finish(ranked, ["league", "stat_object", "season", "stat_timeframe", "stat_name"]) \
        .select(*SEASON_COLUMNS, "stat_timeframe", "competition_day")
