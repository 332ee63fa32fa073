"""Title jobs over titles and the question definition sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factlens.operators import titles as tt
from factlens.operators.definitions import load_definitions
from factlens.session import store_path
from factlens.sources.tables import Tables


def title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles ranked per type, genre and enabled title statistic."""
    t = Tables(spark, data_dir)
    return tt.title_stats(t.titles, load_definitions(t.question_defs))


def title_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top and bottom five titles per statistic and genre."""
    t = Tables(spark, data_dir)
    return tt.title_top_lists(tt.title_stats(t.titles, load_definitions(t.question_defs)), t.titles, 5)


def title_question_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title question definitions for every statistic, type and genre."""
    return tt.title_question_catalog(Tables(spark, data_dir).question_defs)


def export_question_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the title question catalogue as a CSV folder with a header; returns it."""
    catalog = tt.title_question_catalog(Tables(spark, data_dir).question_defs) \
        .select("question_code", "stat_name", "title_type", "genre", "level")
    path = store_path(spark, data_dir, "title_question_catalog_csv")
    catalog.write.mode("overwrite").option("header", True).csv(path)
    return catalog


# Reference SQL (DuckDB, tables as views under their names).

TITLE_QUESTION_CATALOG_SQL = """
WITH d AS (SELECT trim(stat_name) AS stat, trim(stat_object) AS title_type, value1_template, value2_template,
                  list_filter(list_transform(string_split(coalesce(question_description, ''), ','), lambda g: trim(g)),
                              lambda g: g <> '') AS genres
           FROM question_defs WHERE trim(domain) = 'titles'),
g AS (SELECT stat, title_type, value1_template, value2_template,
             unnest(CASE WHEN len(genres) = 0 THEN [NULL] ELSE genres END) AS genre FROM d)
SELECT concat_ws('.', title_type, stat, genre) AS question_code, concat_ws('.', stat, genre) AS stat_name,
       title_type, genre, 'Easy' AS level, value1_template, value2_template
FROM g
"""

REFERENCE_SQL = {"title_question_catalog": TITLE_QUESTION_CATALOG_SQL}
