"""Search-interest series: nesting, a shared calendar, z-scores and trending teams.

An item's sample covers about three months of daily points, so per-item
arrays and the shared calendar are bounded by the sample length, not by the
number of items. The calendar is therefore carried as one broadcast array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_POINTS = 85
TEAM_CATEGORY = "Baseball"


def latest_sample(points: DataFrame) -> DataFrame:
    """Rows of each item's latest sample (greatest sample_date)."""
    latest = points.groupBy("item").agg(F.max("sample_date").alias("sample_date"))
    return points.join(latest, on=["item", "sample_date"], how="left_semi")


def nest_trend_series(points: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """One dated series per item from its latest sample; short series are dropped."""
    rows = latest_sample(points).where(F.col("trend").isNotNull())
    nested = rows.groupBy("item").agg(
        F.first("category_id").alias("category_id"), F.first("category_name").alias("category_name"),
        F.max("sample_date").alias("sample_date"), F.count(F.lit(1)).alias("points"),
        F.sort_array(F.collect_list(F.struct("point_date", "trend"))).alias("_s"))
    series = F.transform("_s", lambda x: F.struct(x["trend"].alias("trend"), x["point_date"].alias("point_date")))
    return nested.where(F.col("points") >= min_points).select(
        "item", "category_id", "category_name", "sample_date", "points", series.alias("series"))


def align_trends(points: DataFrame, category: str = TEAM_CATEGORY) -> DataFrame:
    """Every team item on every date of the shared calendar; gaps as NULL."""
    rows = latest_sample(points).where(F.col("category_name") == category)
    # The calendar holds at most one entry per day of the samples: a scalar subquery.
    calendar = rows.select("point_date").distinct().agg(F.array_sort(F.collect_list("point_date"))).scalar()
    grid = rows.select("item").distinct().select("item", F.explode(calendar).alias("point_date"))
    values = rows.groupBy("item", "point_date").agg(F.max("trend").alias("trend"))
    return grid.join(values, on=["item", "point_date"], how="left").select("item", "point_date", "trend")


def trend_zscore(aligned: DataFrame, roll: int = 3) -> DataFrame:
    """(mean of the last ``roll`` calendar dates - mean) / sample deviation, per item."""
    days = aligned.select("point_date").distinct()  # with fewer than ``roll`` dates, all are recent
    cutoff = F.coalesce(
        days.agg(F.try_element_at(F.sort_array(F.collect_list("point_date"), asc=False), F.lit(roll))).scalar(),
        days.agg(F.min("point_date")).scalar())
    recent = F.col("point_date") >= cutoff
    stats = aligned.groupBy("item").agg(
        F.avg("trend").alias("avg"), F.stddev_samp("trend").alias("std"),
        F.avg(F.when(recent, F.col("trend"))).alias("last"))
    z = F.when(F.col("std") != 0, (F.col("last") - F.col("avg")) / F.col("std"))
    return stats.select("item", "avg", "std", "last", z.alias("z"))


def team_items(teams: DataFrame) -> DataFrame:
    """The search term of every team: trimmed city and name."""
    return teams.select(F.col("id").alias("team_id"),
                        F.concat(F.trim("city"), F.lit(" "), F.trim("team_name")).alias("item"))


def trending_teams(scores: DataFrame, teams: DataFrame, top: int = 30, min_trend: float = 0.0) -> DataFrame:
    """Team ids of the ``top`` items with z above ``min_trend`` (z descending, then item)."""
    best = scores.where(F.col("z") > min_trend).orderBy(F.col("z").desc(), F.col("item")).limit(top)
    return team_items(teams).join(best.select("item"), on="item", how="left_semi").select("team_id")


def trending_filter(stats: DataFrame, scores: DataFrame, teams: DataFrame, top: int = 30,
                    min_trend: float = 0.0) -> DataFrame:
    """Statistic rows of trending teams only (team and player rows)."""
    # At most ``top`` names' teams: broadcast.
    ids = F.broadcast(trending_teams(scores, teams, top, min_trend))
    return stats.join(ids, on="team_id", how="left_semi")


def snapshot_rows(scores: DataFrame, teams: DataFrame, snapshot_date) -> DataFrame:
    """Scores with the team id of their item (NULL when none) and the snapshot date."""
    ids = team_items(teams).groupBy("item").agg(F.min("team_id").alias("team_id"))
    return scores.join(ids, on="item", how="left").select(
        F.lit(snapshot_date).cast("date").alias("snapshot_date"), "item", "team_id", "avg", "std", "last", "z")
