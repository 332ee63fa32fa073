"""Search-interest jobs over trend_points and teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factlens.operators import gamestats as gs
from factlens.operators import trends as tr
from factlens.session import store_path
from factlens.sources.ingest import append_new_rows, list_constituents, write_partitions
from factlens.sources.tables import Tables

STOCK_CATEGORY = "Finance"
TREND_KEY = ["item", "point_date", "sample_date"]


def append_trend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append samples not stored yet to the trend history; returns the history."""
    path = store_path(spark, data_dir, "trend_history")
    append_new_rows(spark, Tables(spark, data_dir).trend_points, TREND_KEY, path)
    return spark.read.parquet(path).select("item", "point_date", "trend", "category_id", "category_name",
                                           "sample_date")


def nest_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's latest sample as one dated series."""
    return tr.nest_trend_series(Tables(spark, data_dir).trend_points)


def constituent_trend_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each index constituent's search-interest series to the history; returns the history."""
    t = Tables(spark, data_dir)
    series = tr.nest_trend_series(t.trend_points).where(F.col("category_name") == STOCK_CATEGORY) \
        .drop("points").withColumnRenamed("item", "code")
    rows = list_constituents(t.index_lists).join(series, on="code", how="inner")
    path = store_path(spark, data_dir, "constituent_trends")
    append_new_rows(spark, rows, ["code", "name", "sector", "category_id", "sample_date"], path)
    return spark.read.parquet(path)


def align_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team series on one shared calendar."""
    return tr.align_trends(Tables(spark, data_dir).trend_points)


def trend_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent search interest of each team against its own average."""
    return tr.trend_zscore(tr.align_trends(Tables(spark, data_dir).trend_points))


def trending_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season statistics of the 30 most-trending teams."""
    t = Tables(spark, data_dir)
    scores = tr.trend_zscore(tr.align_trends(t.trend_points))
    return tr.trending_filter(gs.game_stats_season(t.gamelogs, t.teams), scores, t.teams, top=30, min_trend=0.0) \
        .select(*gs.SEASON_COLUMNS)


def trending_teams_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score team search interest and store the run's snapshot, replacing that date only."""
    t = Tables(spark, data_dir)
    points = t.trend_points
    snapshot_date = points.agg(F.max("sample_date")).scalar()
    rows = tr.snapshot_rows(tr.trend_zscore(tr.align_trends(points)), t.teams, snapshot_date)
    path = store_path(spark, data_dir, "trending_teams")
    write_partitions(rows, path, "snapshot_date")
    stored = spark.read.parquet(path)
    return stored.join(rows.select("snapshot_date").distinct(), on="snapshot_date", how="left_semi") \
        .select("snapshot_date", "item", "team_id", "avg", "std", "last", "z")


# Reference SQL (DuckDB, tables as views under their names).

ALIGN_TRENDS_SQL = """
WITH latest AS (SELECT * FROM trend_points
                QUALIFY sample_date = max(sample_date) OVER (PARTITION BY item)),
teams AS (SELECT * FROM latest WHERE category_name = 'Baseball'),
cal AS (SELECT DISTINCT point_date FROM teams),
items AS (SELECT DISTINCT item FROM teams)
SELECT i.item, c.point_date, max(t.trend) AS trend
FROM items i CROSS JOIN cal c LEFT JOIN teams t ON t.item = i.item AND t.point_date = c.point_date
GROUP BY i.item, c.point_date
"""

TREND_ZSCORE_SQL = f"""
WITH a AS ({ALIGN_TRENDS_SQL}),
cut AS (SELECT min(point_date) AS d FROM (SELECT DISTINCT point_date FROM a ORDER BY point_date DESC LIMIT 3)),
s AS (SELECT item, avg(trend) AS avg, stddev_samp(trend) AS std,
             avg(CASE WHEN point_date >= (SELECT d FROM cut) THEN trend END) AS last FROM a GROUP BY item)
SELECT item, avg, std, last, CASE WHEN std <> 0 THEN (last - avg) / std END AS z FROM s
"""

CONSTITUENT_TREND_IMPORT_SQL = """
WITH c AS (SELECT DISTINCT u.code, u.name, u.sector FROM (SELECT unnest(components) AS u FROM index_lists)
           WHERE u.code IS NOT NULL),
l AS (SELECT * FROM trend_points QUALIFY sample_date = max(sample_date) OVER (PARTITION BY item)),
s AS (SELECT item, any_value(category_id) AS category_id, any_value(category_name) AS category_name,
             any_value(sample_date) AS sample_date, count(*) AS points FROM l WHERE trend IS NOT NULL GROUP BY item)
SELECT code, name, sector, category_id, category_name, sample_date, points
FROM c JOIN s ON s.item = c.code WHERE points >= 85 AND category_name = 'Finance'
"""

REFERENCE_SQL = {"align_trends": ALIGN_TRENDS_SQL, "trend_zscore": TREND_ZSCORE_SQL}
