"""Title statistics: per type and genre rankings and the title question catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlens.functions.columns import tokens
from factlens.operators.ranking import top_bottom, value_ranks

ALL_GENRES = "All"
MIN_VOTES = 100
NUMERIC_COLUMNS = ("average_rating", "num_votes", "runtime_minutes", "start_year")


def title_definitions(definitions: DataFrame) -> DataFrame:
    """Enabled title definitions, one row per (definition, genre); 'All' without genres."""
    genres = tokens("question_description")
    return definitions.where(F.col("domain") == "titles").select(
        "question_code", F.element_at("stat_objects", 1).alias("title_type"), F.col("stat_name").alias("stat"),
        F.explode(F.when(F.size(genres) > 0, genres).otherwise(F.array(F.lit(ALL_GENRES)))).alias("genre"))


def title_stats(titles: DataFrame, definitions: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Every qualifying title per (definition, genre), ranked in (type, genre, stat)."""
    # Title definitions are a hand-edited sheet: broadcast is bounded.
    defs = F.broadcast(title_definitions(definitions).select("title_type", "genre", "stat").distinct())
    genres = F.array_union(F.array(F.lit(ALL_GENRES)),
                           F.filter(tokens("genres"), lambda g: g != F.lit("\\N")))
    values = F.create_map(*[x for c in NUMERIC_COLUMNS for x in (F.lit(c), F.col(c).cast("double"))])
    rows = (titles.where(F.col("num_votes") >= min_votes)
            .select("tconst", "title_type", "start_year", "num_votes", values.alias("_values"),
                    F.explode(genres).alias("genre"))
            .join(defs, on=["title_type", "genre"], how="inner"))
    name = F.when(F.col("genre") == ALL_GENRES, F.col("stat")).otherwise(F.concat_ws(".", "stat", "genre"))
    out = rows.select("title_type", "genre", "start_year", "tconst", name.alias("stat_name"),
                      F.round(F.element_at("_values", F.col("stat")), 2).alias("stat_value"),
                      F.col("num_votes").alias("count")).where(F.col("stat_value") > 0)
    return value_ranks(out, ["title_type", "genre", "stat_name"], "stat_value", many_values=True) \
        .select("title_type", "genre", "start_year", "tconst", "stat_name", "stat_value", "count", "dense_rank")


def title_top_lists(stats: DataFrame, titles: DataFrame, k: int = 5) -> DataFrame:
    """Top and bottom k titles per (type, genre, stat), ties included, with titles."""
    rows = stats.select("title_type", "genre", "stat_name", "tconst", "stat_value")
    listed = top_bottom(rows, ["title_type", "genre", "stat_name"], "stat_value", k, keys=["tconst"],
                        count_col=None)
    names = titles.select("tconst", F.trim("primary_title").alias("primary_title"))
    return listed.join(names, on="tconst", how="left").select(
        "title_type", "genre", "stat_name", "tconst", "primary_title", "stat_value", "top_rank", "bottom_rank",
        "top_bottom")


def title_question_catalog(question_defs: DataFrame) -> DataFrame:
    """Question definitions per title statistic, type and genre, disabled ones included."""
    genres = tokens("question_description")
    rows = question_defs.where(F.trim(F.col("domain")) == "titles").select(
        F.trim("stat_name").alias("_stat"), F.trim("stat_object").alias("title_type"),
        "value1_template", "value2_template",
        F.explode_outer(F.when(F.size(genres) > 0, genres)).alias("genre"))
    stat = F.concat_ws(".", "_stat", "genre")
    return rows.select(F.concat_ws(".", "title_type", "_stat", "genre").alias("question_code"),
                       stat.alias("stat_name"), "title_type", "genre", F.lit("Easy").alias("level"),
                       "value1_template", "value2_template")
