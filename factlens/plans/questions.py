"""Question jobs: definitions, cohort ranking, pairs, scores, slots and quiz packages.

Each step is also a job of its own, computed from the raw tables through the
steps before it, so any stage of the question pipeline can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factlens.operators import gamestats as gs
from factlens.operators import packaging as pk
from factlens.operators import questions as qs
from factlens.operators.definitions import DEFINITION_COLUMNS
from factlens.operators.definitions import load_definitions as clean_enabled
from factlens.operators.market import on_latest_date
from factlens.operators.titles import title_definitions, title_stats
from factlens.plans import market
from factlens.session import checkpointed, store_path
from factlens.sources.ingest import append_new_rows, replace_content
from factlens.sources.tables import Tables
from factlens.sources.versions import publish

CONTENT_CODE = "BB-2026"
STOCK_CONTENT_CODE = "FIN-2026"
TITLE_CONTENT_CODE = "TT-2026"
MAX_ITEMS = 10
NUM_SLOTS = 5
START_SLOT = 1
SAMPLE_SIZE = 10
NUM_PACKAGES = 20
SEED = 2026
STAT_RANGE = (5.0, 50.0)

PROFILE_COLUMNS = ("question_code", "stat_object", "season", "team_id", "player_id", "stat_value",
                   "internal_dense_rank", "internal_rank", "objects_count", "min_value", "max_value")
CANDIDATE_COLUMNS = ("question_code", "stat_object", "season", "team_id", "player_id", "stat_value",
                     "internal_dense_rank", "rank_items_count", "num_ranks", "objects_count", "min_value",
                     "value_range")
SLOT_COLUMNS = (*qs.PAIR_COLUMNS, "question_score", "question_code_row", "question_code_count", "slot_num")


def load_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled definitions with typed list fields."""
    return clean_enabled(Tables(spark, data_dir).question_defs).select(*DEFINITION_COLUMNS)


def _bound(t: Tables) -> DataFrame:
    # Later steps join the bound rows back to their own aggregates several
    # times; a checkpoint keeps each of those plans from re-planning the stats.
    return checkpointed(qs.bind_questions(clean_enabled(t.question_defs, "sports"),
                                          gs.game_stats_season(t.gamelogs, t.teams)))


def _candidates(t: Tables) -> DataFrame:
    return checkpointed(qs.eligible_candidates(qs.cohort_profile(_bound(t)), MAX_ITEMS))


def _scored(t: Tables) -> DataFrame:
    return qs.drop_trivial_pairs(qs.score_pairs(qs.ranked_pairs(_candidates(t))))


def bind_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season statistic rows bound to enabled sports definitions."""
    return _bound(Tables(spark, data_dir))


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks, size and value range of every question cohort."""
    return qs.cohort_profile(_bound(Tables(spark, data_dir))).select(*PROFILE_COLUMNS)


def eligible_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading candidates of cohorts with at least two distinct values."""
    return _candidates(Tables(spark, data_dir)).select(*CANDIDATE_COLUMNS)


def trim_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates without the lowest fifth of large cohorts."""
    return qs.trim_tail(_candidates(Tables(spark, data_dir))).select(
        "question_code", "stat_object", "season", "team_id", "player_id", "stat_value", "internal_dense_rank",
        "num_ranks", "objects_count")


def ranked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two candidates of different rank in a cohort, higher first."""
    return qs.ranked_pairs(_candidates(Tables(spark, data_dir))).select(*qs.PAIR_COLUMNS)


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with their difficulty score."""
    scored = qs.score_pairs(qs.ranked_pairs(_candidates(Tables(spark, data_dir))))
    return scored.select(*qs.PAIR_COLUMNS, "rank_diff", "question_score")


def drop_trivial_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored pairs without those whose lower value is near a wide cohort's bottom."""
    return _scored(Tables(spark, data_dir)).select(*qs.PAIR_COLUMNS, "question_score")


def difficulty_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored pairs numbered and cut into difficulty slots."""
    return qs.difficulty_slots(_scored(Tables(spark, data_dir)), NUM_SLOTS, START_SLOT).select(*SLOT_COLUMNS)


def _questions(t: Tables) -> DataFrame:
    slotted = qs.difficulty_slots(_scored(t), NUM_SLOTS, START_SLOT).select(*SLOT_COLUMNS)
    named = qs.side_names(slotted, t.teams, t.players)
    return named.select(*SLOT_COLUMNS, "name_1", "name_2")


def two_answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The question job: store the content code's questions, replacing only that code.

    Returns the stored rows, so later jobs start from the table, not the lineage.
    """
    stored = replace_content(_questions(Tables(spark, data_dir)), store_path(spark, data_dir, "questions"),
                             CONTENT_CODE)
    return stored.select(*SLOT_COLUMNS, "content_def_code", "name_1", "name_2")


SCORE_COLUMNS = ("question_score", "question_code_row", "question_code_count", "slot_num", "content_def_code")


def stock_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock question job: which of two instruments of one type has the higher
    market statistic. Replaces the stored questions of its content code."""
    cohort, side = ["question_code", "stat_object", "stat_rolling_days", "stat_date"], ["code", "name"]
    bound = qs.bind_finance_questions(clean_enabled(Tables(spark, data_dir).question_defs, "finance"),
                                      market.all_finance_stats(spark, data_dir))
    current = on_latest_date(bound, cohort[:3]).select(
        *cohort, "type", "code", F.concat("name", F.lit(" ("), "symbol", F.lit(")")).alias("name"), "stat_value")
    candidates = qs.eligible_candidates(qs.cohort_profile(checkpointed(current), cohort), MAX_ITEMS, cohort)
    scored = qs.score_pairs(qs.ranked_pairs(checkpointed(candidates), cohort, side=side, alike=["type"]))
    slotted = qs.difficulty_slots(scored, NUM_SLOTS, START_SLOT, cohort, ["code"])
    columns = qs.pair_columns([*cohort, "type"], side)
    stored = replace_content(slotted.select(*columns, *SCORE_COLUMNS[:-1]),
                             store_path(spark, data_dir, "stock_questions"), STOCK_CONTENT_CODE)
    return stored.select(*columns, *SCORE_COLUMNS)


def title_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film-title question job: which of two titles of one type and genre has the
    higher statistic. Replaces the stored questions of its content code."""
    t = Tables(spark, data_dir)
    cohort, side = ["question_code", "title_type", "genre", "stat_name"], ["tconst", "name"]
    stats = title_stats(t.titles, clean_enabled(t.question_defs)).where(F.col("start_year").isNotNull())
    rows = stats.select(F.concat_ws(".", "title_type", "stat_name").alias("question_code"), *cohort[1:], "tconst",
                        "stat_value").distinct()
    candidates = qs.eligible_candidates(qs.cohort_profile(checkpointed(rows), cohort), MAX_ITEMS, cohort)
    named = candidates.join(t.titles.select("tconst", F.trim("primary_title").alias("name")), on="tconst")
    scored = qs.drop_trivial_pairs(qs.score_pairs(qs.ranked_pairs(checkpointed(named), cohort, side=side)))
    slotted = qs.difficulty_slots(scored, NUM_SLOTS, START_SLOT, cohort, ["tconst"])
    columns = qs.pair_columns(cohort, side)
    stored = replace_content(slotted.select(*columns, *SCORE_COLUMNS[:-1]),
                             store_path(spark, data_dir, "title_questions"), TITLE_CONTENT_CODE)
    return stored.select(*columns, *SCORE_COLUMNS)


def question_bank(spark: SparkSession, data_dir: str, timeframe: str = "this season") -> DataFrame:
    """The question bank job: all sports, stock and title questions as finished text, stored as one table."""
    defs = clean_enabled(Tables(spark, data_dir).question_defs)
    # A title question's definition is the one that gave its type, statistic and genre.
    titles = title_definitions(defs).groupBy("title_type", "stat", "genre").agg(F.min("question_code").alias("definition"))
    by_title = (title_questions(spark, data_dir).withColumn("stat", F.substring_index("stat_name", ".", 1))
                .join(F.broadcast(titles), ["title_type", "stat", "genre"], "left"))

    def common(rows: DataFrame, domain: str, **fields: str) -> DataFrame:
        own = {"definition": "question_code", "stat_object": "stat_object", "season": None, "days": None} | fields
        return rows.select(F.lit(domain).alias("domain"), "content_def_code", "question_code", "slot_num", "name_1", "name_2",
                           "value_1", "value_2", *[(F.col(c) if c else F.lit(None).cast("string")).alias(n) for n, c in own.items()])

    questions = (common(two_answer_questions(spark, data_dir), "sports", season="season")
                 .unionByName(common(stock_questions(spark, data_dir), "finance", days="stat_rolling_days"))
                 .unionByName(common(by_title, "titles", definition="definition", stat_object="title_type")))
    return publish(pk.written_questions(questions, defs, timeframe), store_path(spark, data_dir, "question_bank"))


def stat_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort profiles of bound rows restricted to one team, and to a value range."""
    t = Tables(spark, data_dir)
    bound = _bound(t)
    team = t.teams.agg(F.min("id")).scalar()
    by_team = qs.cohort_profile(bound.where(F.col("team_id") == team)).withColumn("filter", F.lit("team"))
    lo, hi = STAT_RANGE
    by_range = qs.cohort_profile(bound.where(F.col("stat_value").between(lo, hi))) \
        .withColumn("filter", F.lit("range"))
    return by_team.unionByName(by_range).select("filter", *PROFILE_COLUMNS)


def pair_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slotted pairs about one team, two teams, or one player (each slotted on its own)."""
    t = Tables(spark, data_dir)
    # Used by the main plan and by two parameter lookups: cut the lineage once.
    scored = checkpointed(_scored(t))
    first_two = t.teams.select("id").orderBy("id").limit(2)
    t1, t2 = first_two.agg(F.min("id")).scalar(), first_two.agg(F.max("id")).scalar()
    player = (scored.where(F.col("player_id_1").isNotNull())
              .orderBy(F.col("question_score").desc(), F.col("player_id_1")).limit(1)
              .agg(F.first("player_id_1")).scalar())
    one_team = scored.where(t1.isin(F.col("team_id_1"), F.col("team_id_2")))
    both = scored.where(((F.col("team_id_1") == t1) & (F.col("team_id_2") == t2))
                        | ((F.col("team_id_1") == t2) & (F.col("team_id_2") == t1)))
    one_player = scored.where(player.isin(F.col("player_id_1"), F.col("player_id_2")))
    tagged = (one_team.withColumn("filter", F.lit("one_team"))
              .unionByName(both.withColumn("filter", F.lit("both_teams")))
              .unionByName(one_player.withColumn("filter", F.lit("one_player"))))
    slotted = qs.difficulty_slots(tagged, NUM_SLOTS, START_SLOT, cohort=[*qs.COHORT, "filter"])
    return slotted.select(*qs.PAIR_COLUMNS, "filter", "question_score", "question_code_row", "slot_num")


def question_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per content code, question, object and slot."""
    return pk.question_counts(two_answer_questions(spark, data_dir))


SAMPLE_COLUMNS = (*qs.PAIR_COLUMNS, "content_def_code", "question_code_row", "slot_num", "sampled_offset")


def sample_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded systematic sample of about ten questions per group."""
    return pk.sample_questions(two_answer_questions(spark, data_dir), SAMPLE_SIZE, SEED).select(*SAMPLE_COLUMNS)


def _picked(spark: SparkSession, data_dir: str) -> DataFrame:
    sampled = pk.sample_questions(two_answer_questions(spark, data_dir), SAMPLE_SIZE, SEED)
    return pk.assemble_packages(spark, sampled, NUM_PACKAGES, NUM_SLOTS, SEED)


def assemble_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One question per package and slot, groups not repeated within a package."""
    picked = _picked(spark, data_dir)
    return picked.select("content_def_code", "package_no", "slot_num", "question_code", "stat_object", "season",
                         "team_id_1", "player_id_1", "team_id_2", "player_id_2", "value_1", "value_2",
                         "question_score")


def render_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picked questions rendered as text with answers and formatted values."""
    t = Tables(spark, data_dir)
    return pk.render_questions(_picked(spark, data_dir), clean_enabled(t.question_defs, "sports"), SEED)


def quiz_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packaging job: render packages and append new ones to the package history."""
    t = Tables(spark, data_dir)
    rendered = pk.render_questions(_picked(spark, data_dir), clean_enabled(t.question_defs, "sports"), SEED)
    packages = pk.with_package_ids(rendered)
    path = store_path(spark, data_dir, "quiz_packages")
    append_new_rows(spark, packages, ["package_id", "slot_num"], path)
    return spark.read.parquet(path).join(packages.select("package_id").distinct(), on="package_id",
                                         how="left_semi")


# Reference SQL (DuckDB, tables as views under their names).

def _pairs_sql(rows: str, cohort: str, key: str, alike: str = "true", keep: str = "true") -> str:
    """Pairs of ``rows`` (cohort columns, ``key``, name, v) in slots, by window functions and a self-join."""
    same = " AND ".join(f"a.{c.strip()} = b.{c.strip()}" for c in cohort.split(","))
    return f"""
WITH r AS ({rows}),
k AS (SELECT *, dense_rank() OVER w AS dr, rank() OVER w AS rk, min(v) OVER (PARTITION BY {cohort}) AS lo,
             max(v) OVER (PARTITION BY {cohort}) - min(v) OVER (PARTITION BY {cohort}) AS width
      FROM r WINDOW w AS (PARTITION BY {cohort} ORDER BY v DESC)),
n AS (SELECT *, max(dr) OVER (PARTITION BY {cohort}) AS n FROM k WHERE rk < {MAX_ITEMS} AND width > 0),
p AS (SELECT a.*, b.{key} AS key_2, b.name AS name_2, b.v AS v_2, b.dr AS dr_2,
             round((1 - abs(a.v - b.v) / a.width) * 100, 3)
             + CASE WHEN a.dr < 0.2 * a.n THEN a.dr / a.n * 350 ELSE 70 + a.dr / a.n * 30 END AS score
      FROM n a JOIN n b ON {same} AND a.dr < b.dr AND {alike}),
s AS (SELECT *, row_number() OVER (PARTITION BY {cohort} ORDER BY score, {key}, key_2) AS row,
             count(*) OVER (PARTITION BY {cohort}) AS pairs FROM p WHERE {keep})
SELECT {cohort}, {key} AS {key}_1, name AS name_1, v AS value_1, dr AS dense_rank_1, key_2 AS {key}_2, name_2,
       v_2 AS value_2, dr_2 AS dense_rank_2, score AS question_score, row AS question_code_row,
       pairs AS question_code_count, CAST(ceil(row / greatest(ceil(pairs / {NUM_SLOTS}), 2)) AS INT) AS slot_num
FROM s"""


# Custom statistics only, whose SQL stands beside their job.
STOCK_QUESTIONS_SQL = _pairs_sql(f"""
SELECT trim(d.question_code) AS question_code, s.stat_rolling_days, s.code, s.type, s.name || ' (' || s.symbol || ')' AS name,
       s.stat_value AS v
FROM ({market.CUSTOM_FINANCE_STATS_SQL}) s JOIN question_defs d ON trim(d.stat_name) = s.stat_name
 AND trim(d.domain) = 'finance' AND lower(trim(d.doit)) = 'y'
 AND list_contains(list_transform(string_split(d.rolling_days, ','), lambda t: trim(t)), s.stat_rolling_days)
 AND list_contains(list_transform(string_split(d.stat_object, ','), lambda t: trim(t)), 'Stock')
QUALIFY s.stat_date = max(s.stat_date) OVER (PARTITION BY d.question_code, s.stat_rolling_days)""",
    "question_code, stat_rolling_days", "code", alike="a.type = b.type")

TITLE_QUESTIONS_SQL = _pairs_sql(f"""
SELECT DISTINCT t.title_type || '.' || d.stat || CASE WHEN d.genre = 'All' THEN '' ELSE '.' || d.genre END AS question_code,
       d.genre, t.tconst, trim(t.primary_title) AS name,
       round(CASE d.stat WHEN 'average_rating' THEN t.average_rating WHEN 'num_votes' THEN t.num_votes
                         WHEN 'runtime_minutes' THEN t.runtime_minutes END, 2) AS v
FROM titles t JOIN (
    SELECT trim(stat_name) AS stat, trim(string_split(stat_object, ',')[1]) AS title_type,
           trim(unnest(CASE WHEN trim(coalesce(question_description, '')) = '' THEN ['All']
                            ELSE string_split(question_description, ',') END)) AS genre
    FROM question_defs WHERE trim(domain) = 'titles' AND lower(trim(doit)) = 'y'
      AND trim(stat_name) <> '') d
  ON d.title_type = t.title_type
 AND (d.genre = 'All' OR list_contains(list_transform(string_split(t.genres, ','), lambda g: trim(g)), d.genre))
WHERE t.num_votes >= 100 AND t.start_year IS NOT NULL AND v > 0""",
    "question_code, genre", "tconst", keep="abs(v_2 - lo + 1) / width > 0.1 OR n < 6")
