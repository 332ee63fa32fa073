"""Which-is-higher questions: bind definitions, rank cohorts, pair, score, slot.

A cohort is ``(question_code, stat_object, season)``. Cohort ranks come from
``value_ranks`` (distinct values, joined back). Candidates are cut to ranks
below ``max_items`` before pairing, so each kept row has fewer than
``max_items`` rows strictly above it and at most ``max_items - 1`` distinct
dense ranks exist per cohort. Pairs are therefore formed by an equi-join on
``(cohort, dense rank of side 2)`` after expanding side 1 into its few
lower ranks: no inequality join, no Cartesian product, and output linear in
the kept candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factlens.operators.ranking import value_ranks

COHORT = ("question_code", "stat_object", "season")
SIDE_KEYS = ("team_id", "player_id")


def pair_columns(cohort: Sequence[str] = COHORT, side: Sequence[str] = SIDE_KEYS) -> tuple[str, ...]:
    """Columns of a pair: its cohort, then each side's own columns, value and rank."""
    return (*cohort, *[f"{c}_{i}" for i in ("1", "2") for c in (*side, "value", "dense_rank")])


PAIR_COLUMNS = pair_columns()


def bind_questions(definitions: DataFrame, season_stats: DataFrame, timeframe: str = "season") -> DataFrame:
    """Attach each sports definition to the statistic rows it can ask about.

    Binds on equal ``stat_name`` with exact token membership of the object,
    timeframe and season; needs a team and a positive value.
    """
    # Definition sheets are small, hand-edited configuration: broadcast is bounded.
    defs = definitions.select("question_code", "stat_name", "stat_objects", "stat_timeframes", "season_codes")
    return (season_stats.where(F.col("team_id").isNotNull() & (F.col("stat_value") > 0))
            .join(F.broadcast(defs), on="stat_name", how="inner")
            .where(F.array_contains("stat_objects", F.col("stat_object"))
                   & F.array_contains("stat_timeframes", F.lit(timeframe))
                   & F.array_contains("season_codes", F.col("season")))
            .select("question_code", "stat_object", "season", "team_id", "player_id", "stat_name",
                    "stat_value"))


def bind_finance_questions(definitions: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach each finance definition to the market statistics it can ask about:
    equal ``stat_name``, with the object and the window among the definition's."""
    # Definition sheets are small, hand-edited configuration: broadcast is bounded.
    defs = definitions.select("question_code", "stat_name", "stat_objects", "rolling_days")
    return (stats.join(F.broadcast(defs), on="stat_name", how="inner")
            .where(F.array_contains("stat_objects", F.col("stat_object"))
                   & F.array_contains("rolling_days", F.col("stat_rolling_days").try_cast("int")))
            .drop("stat_objects", "rolling_days"))


def cohort_profile(bound: DataFrame, cohort: Sequence[str] = COHORT) -> DataFrame:
    """Dense rank, rank, size and value range of every row's cohort.

    Also carries ``_value_count`` (rows sharing the value) for later steps.
    """
    return value_ranks(bound, cohort, "stat_value", dense="internal_dense_rank", rank="internal_rank",
                       count="objects_count", min_value="min_value", max_value="max_value",
                       value_count="_value_count")


def eligible_candidates(profile: DataFrame, max_items: int = 10, cohort: Sequence[str] = COHORT) -> DataFrame:
    """Leading candidates of cohorts that still offer two distinct values.

    Keeps ``internal_rank < max_items`` (strict) in cohorts with a value range;
    every row of a kept value is kept, so the tie size is the value count.
    ``num_ranks`` is the largest kept dense rank, found by aggregation.
    """
    cohort = list(cohort)
    kept = profile.where((F.col("max_value") > F.col("min_value")) & (F.col("internal_rank") < max_items))
    ranks = kept.groupBy(*cohort).agg(F.max("internal_dense_rank").alias("num_ranks"))
    return (kept.join(ranks, on=cohort, how="inner").where(F.col("num_ranks") >= 2)
            .withColumn("rank_items_count", F.col("_value_count"))
            .withColumn("value_range", F.col("max_value") - F.col("min_value")))


def trim_tail(candidates: DataFrame) -> DataFrame:
    """In cohorts with at least 5 ranks and 40 objects keep dense ranks up to 80%."""
    large = (F.col("num_ranks") >= 5) & (F.col("objects_count") >= 40)
    return candidates.where(~large | (F.col("internal_dense_rank") <= F.col("num_ranks") * 0.8))


def ranked_pairs(candidates: DataFrame, cohort: Sequence[str] = COHORT,
                 carry: Sequence[str] = ("num_ranks", "value_range", "min_value"),
                 side: Sequence[str] = SIDE_KEYS, alike: Sequence[str] = ()) -> DataFrame:
    """Every two candidates of a cohort with different dense ranks, higher first.

    ``side`` names the columns that each side keeps, ``alike`` those in which
    both sides must agree.
    """
    shared = [*cohort, *alike]

    def one_side(i: str, *more) -> DataFrame:
        return candidates.select(*shared, *[F.col(c).alias(f"{c}_{i}") for c in side],
                                 F.col("stat_value").alias(f"value_{i}"),
                                 F.col("internal_dense_rank").alias(f"dense_rank_{i}"), *more)

    lower = F.explode(F.sequence(F.col("internal_dense_rank") + 1,
                                 F.greatest(F.col("num_ranks"), F.col("internal_dense_rank") + 1)))
    pairs = one_side("1", *carry, lower.alias("dense_rank_2")).join(one_side("2"), on=[*shared, "dense_rank_2"],
                                                                    how="inner")
    return pairs.select(*pair_columns(shared, side), *carry)


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Difficulty score: closer values and higher positions score higher.

    ``round((1 - |v1-v2|/range) * 100, 3)`` plus ``r1/n*350`` when ``r1 < 0.2n``
    else ``70 + r1/n*30``, with r1 the higher side's dense rank, n the cohort's
    number of kept ranks.
    """
    r1 = F.col("dense_rank_1").cast("double")
    n = F.col("num_ranks").cast("double")
    closeness = F.round((F.lit(1.0) - F.abs(F.col("value_1") - F.col("value_2")) / F.col("value_range"))
                        * F.lit(100.0), 3)
    position = F.when(r1 < F.lit(0.2) * n, r1 / n * F.lit(350.0)).otherwise(F.lit(70.0) + r1 / n * F.lit(30.0))
    return (pairs.withColumn("rank_diff", (F.col("dense_rank_2") - F.col("dense_rank_1")).cast("int"))
            .withColumn("question_score", closeness + position))


def drop_trivial_pairs(scored: DataFrame) -> DataFrame:
    """Drop pairs whose lower value sits near the bottom of a wide cohort."""
    near_bottom = F.abs(F.col("value_2") - F.col("min_value") + 1) / F.col("value_range")
    return scored.where((near_bottom > 0.1) | (F.col("num_ranks") < 6))


def difficulty_slots(pairs: DataFrame, num_slots: int = 5, start_slot: int | Column = 1,
                     cohort: Sequence[str] = COHORT, side: Sequence[str] = SIDE_KEYS) -> DataFrame:
    """Number each cohort's pairs by score and cut them into slots.

    ``size = max(ceil(count / (num_slots - start_slot + 1)), 2)`` and
    ``slot = ceil(row / size) + start_slot - 1``; late slots may stay empty.
    Equal scores are ordered by the two sides' ids (NULLs first).
    """
    cohort = list(cohort)
    start = start_slot if isinstance(start_slot, Column) else F.lit(int(start_slot))
    order = [F.col("question_score").asc(),
             *[F.col(f"{c}_{i}").asc_nulls_first() for i in ("1", "2") for c in side]]
    w = Window.partitionBy(*cohort).orderBy(*order)
    counts = pairs.groupBy(*cohort).agg(F.count(F.lit(1)).alias("question_code_count"))
    out = pairs.withColumn("question_code_row", F.row_number().over(w).cast("int")) \
        .join(counts, on=cohort, how="inner")
    size = F.greatest(F.ceil(F.col("question_code_count") / (F.lit(num_slots) - start + 1)), F.lit(2))
    return out.withColumn("slot_num", (F.ceil(F.col("question_code_row") / size) + start - 1).cast("int"))


def pair_filter(pairs: DataFrame, *, team: int | None = None, teams: tuple[int, int] | None = None,
                player: int | None = None) -> DataFrame:
    """Pairs about one team, exactly two given teams, or one player."""
    if team is not None:
        return pairs.where(F.lit(team).isin(F.col("team_id_1"), F.col("team_id_2")))
    if teams is not None:
        a, b = teams
        return pairs.where(((F.col("team_id_1") == a) & (F.col("team_id_2") == b))
                           | ((F.col("team_id_1") == b) & (F.col("team_id_2") == a)))
    if player is not None:
        return pairs.where(F.lit(player).isin(F.col("player_id_1"), F.col("player_id_2")))
    return pairs


def stat_filter(bound: DataFrame, *, team: int | None = None, value_range: tuple[float, float] | None = None,
                predicate: Column | str | None = None) -> DataFrame:
    """Restrict statistic rows before ranking: equality, inclusive range or predicate.

    A predicate that cannot be evaluated raises (it is never read as true).
    """
    if team is not None:
        return bound.where(F.col("team_id") == team)
    if value_range is not None:
        lo, hi = value_range
        return bound.where(F.col("stat_value").between(lo, hi))
    if predicate is not None:
        return bound.where(F.expr(predicate) if isinstance(predicate, str) else predicate)
    return bound


def side_names(questions: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``name_1``/``name_2``: the team name, or ``First Last (Team)`` for players."""
    team = teams.select(F.col("id").alias("_tid"),
                        F.concat(F.trim("city"), F.lit(" "), F.trim("team_name")).alias("_tname"))
    person = players.select(F.col("id").alias("_pid"),
                            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("_pname"))
    out = questions
    for i in ("1", "2"):
        out = (out.join(team, F.col(f"team_id_{i}") == F.col("_tid"), "left")
               .join(person, F.col(f"player_id_{i}") == F.col("_pid"), "left"))
        name = F.when(F.col("stat_object") == "team", F.col("_tname")) \
            .otherwise(F.concat(F.col("_pname"), F.lit(" ("), F.col("_tname"), F.lit(")")))
        out = out.withColumn(f"name_{i}", name).drop("_tid", "_tname", "_pid", "_pname")
    return out
