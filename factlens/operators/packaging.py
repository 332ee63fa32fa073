"""Quiz packages: count, sample, assemble and render stored questions.

Randomness is derived from ``md5(seed, keys)`` (see ``seeded_unit_hash``), so a
seed gives the same result under any partitioning and on any engine.

Package assembly is sequential within a package (each slot avoids groups used
earlier), but packages are independent. For each package and slot the
candidate groups are ordered by a seeded hash and only the first
``num_slots`` are kept (at most ``num_slots - 1`` can be in use already);
an ``aggregate`` fold over the package's slots then picks the first unused
group, resetting the used set when none is left. Group counts are bounded by
the definition catalogue, not by the data, so these per-package arrays stay
small; the question itself is chosen by hash and joined back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factlens.functions.columns import seeded_unit_hash

GROUP = ("content_def_code", "question_code", "stat_object")
QUESTION_KEY = ("season", "team_id_1", "player_id_1", "team_id_2", "player_id_2")


def question_counts(questions: DataFrame) -> DataFrame:
    """Questions per (content, question, object, slot) and per group."""
    per_slot = questions.groupBy(*GROUP, "slot_num").agg(F.count(F.lit(1)).alias("questions_count"))
    w = Window.partitionBy(*GROUP)
    return per_slot.withColumn("group_count", F.sum("questions_count").over(w).cast("bigint"))


def sample_questions(questions: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """Systematic sample of about ``n`` questions per group.

    ``step = floor(count/n)``; step 0 keeps the group whole, otherwise rows with
    ``question_code_row mod step = offset`` are kept, the offset being drawn in
    ``[0, step)`` from the seed and the group key.
    """
    sizes = questions.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_c"))
    step = F.floor(F.col("_c") / F.lit(n))
    offset = F.when(step > 0, F.pmod(seeded_unit_hash(seed, *[F.col(c) for c in GROUP]), step))
    # One row per group: bounded by the definition catalogue.
    offsets = sizes.select(*GROUP, step.alias("_step"), offset.cast("int").alias("sampled_offset"))
    joined = questions.join(offsets, on=list(GROUP), how="inner")
    remainder = F.when(F.col("_step") > 0, F.pmod(F.col("question_code_row"), F.col("_step")))
    keep = (F.col("_step") == 0) | (remainder == F.col("sampled_offset"))
    return joined.where(keep).drop("_step")


def assemble_packages(spark: SparkSession, questions: DataFrame, num_packages: int, num_slots: int,
                      seed: int = 0) -> DataFrame:
    """Pick one question per package and slot.

    Returns ``content_def_code, package_no, slot_num, question_code, stat_object``
    plus the picked question's columns. Slots without questions are skipped.
    """
    group_key = F.concat_ws("\u0001", "question_code", "stat_object")
    numbered = questions.withColumn("_group", group_key).withColumn(
        "_qn", F.row_number().over(Window.partitionBy("content_def_code", "_group", "slot_num")
                                   .orderBy(*[F.col(c).asc_nulls_first() for c in QUESTION_KEY])) - 1)
    slot_groups = numbered.groupBy("content_def_code", "slot_num", "_group") \
        .agg(F.count(F.lit(1)).alias("_size"))
    cands = slot_groups.select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_packages - 1).cast("bigint"))).alias("package_no")) \
        .withColumn("_h", seeded_unit_hash(seed, F.col("content_def_code"), F.col("package_no"),
                                           F.col("slot_num"), F.col("_group")))
    per_slot = cands.groupBy("content_def_code", "package_no", "slot_num").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("_h", "_group"))), 1, num_slots).alias("_top"))
    per_slot = per_slot.withColumn("_cands", F.transform("_top", lambda x: x["_group"]))
    per_package = per_slot.groupBy("content_def_code", "package_no").agg(
        F.array_sort(F.collect_list(F.struct("slot_num", "_cands"))).alias("_slots"))
    init = F.struct(F.array().cast("array<string>").alias("used"),
                    F.array().cast("array<struct<slot_num:int,grp:string>>").alias("picks"))

    def step(acc, slot):
        unused = F.array_except(slot["_cands"], acc["used"])
        has_unused = F.size(unused) > 0
        pick = F.when(has_unused, F.element_at(unused, 1)).otherwise(F.element_at(slot["_cands"], 1))
        used = F.when(has_unused, F.array_union(acc["used"], F.array(pick))).otherwise(F.array(pick))
        picks = F.concat(acc["picks"], F.array(F.struct(slot["slot_num"].alias("slot_num"), pick.alias("grp"))))
        return F.struct(used.alias("used"), picks.alias("picks"))

    folded = per_package.select("content_def_code", "package_no",
                                F.inline(F.aggregate("_slots", init, step)["picks"]))
    picked = folded.withColumnRenamed("grp", "_group").join(
        slot_groups, on=["content_def_code", "slot_num", "_group"], how="inner")
    picked = picked.withColumn("_qn", F.pmod(seeded_unit_hash(seed, F.col("content_def_code"), F.col("package_no"),
                                                              F.col("slot_num"), F.lit("question")),
                                             F.col("_size")))
    return (picked.join(numbered, on=["content_def_code", "slot_num", "_group", "_qn"], how="inner")
            .drop("_group", "_qn", "_size"))


# Named value formats used by question templates.
VALUE_FORMATS: Mapping[str, str] = {
    "INT": "%.0f",
    "FLOAT1": "%.1f",
    "FLOAT2": "%.2f",
    "FLOAT3": "%.3f",
    "PCT2": "%.2f%%",
}

# Phrases that stand for a statistic timeframe inside question text.
TIMEFRAME_PHRASES: Mapping[str, Sequence[str]] = {
    "season": ("this season", "so far this season", "in the current season"),
    "last7days": ("in the last 7 days", "over the past week"),
    "last30days": ("in the last 30 days", "over the past month"),
}


#: Decimals that a value template may ask for, at most.
MOST_DECIMALS = 9


def value_text(value: Column, template: Column) -> Column:
    """A number as ``INT`` (whole), ``FLOATn`` (n decimals) or ``PCTn`` (n decimals and %); NULL for other templates.

    Halves are rounded away from zero on the number's shortest decimal form, so 1.005 has 1.01 for two decimals.
    """
    exact = value.cast("string").try_cast("decimal(38,20)")
    decimals = F.when(template == "INT", 0).otherwise(
        F.regexp_extract(template, r"^(?:FLOAT|PCT)(\d+)$", 1).try_cast("int"))
    text = F.lit(None).cast("string")
    for n in range(MOST_DECIMALS + 1):
        text = F.when(decimals == n, F.round(exact, n).cast("string")).otherwise(text)
    return F.when(F.startswith(template, F.lit("PCT")), F.concat(text, F.lit("%"))).otherwise(text)


def filled_text(text: Column, fields: Mapping[str, Column]) -> Column:
    """``text`` with its placeholders, such as ``{timeframe}``, filled from ``fields``.

    The case of a placeholder doesn't matter. NULL fields fill in nothing,
    unknown placeholders stay, and what was filled in is not filled again.
    """
    values = F.create_map(*[c for name, value in fields.items()
                            for c in (F.lit("{" + name.lower() + "}"), F.coalesce(value.cast("string"), F.lit("")))])
    pieces = F.split(text, r"(?=\{)|(?<=\})")
    return F.array_join(F.transform(pieces, lambda p: F.coalesce(F.try_element_at(values, F.lower(p)), p)), "")


def format_value(value: Column, template: Column) -> Column:
    """Format a number by a named value template; unknown names fall back to
    the plain number."""
    out = F.lit(None).cast("string")
    for name, pattern in VALUE_FORMATS.items():
        out = F.when(template == name, F.format_string(pattern, value)).otherwise(out)
    return F.coalesce(out, value.cast("string"))


def question_fields(timeframe: Column, days: Column | None = None, season: Column | None = None) -> dict[str, Column]:
    """What a question's placeholders stand for, from a row with stat_object and name_1 (and season, if none is given)."""
    return {"timeframe": timeframe, "RollingDays": F.lit(None) if days is None else days, "StatObject": F.col("stat_object"),
            "SeasonCode": F.col("season") if season is None else season, "StatObjectName": F.col("name_1")}


def written_questions(questions: DataFrame, definitions: DataFrame, timeframe: str) -> DataFrame:
    """Every question as text with both answers and their values as text.

    ``questions`` has domain, content_def_code, definition (the question_code of
    its definition), question_code, stat_object, season, days, slot_num, name_1,
    name_2, value_1 and value_2. Both values follow the first template.
    """
    known = (definitions.groupBy(F.col("question_code").alias("definition"))
             .agg(F.min(F.struct("question2objects", "value1_template")).alias("_d")))
    out = questions.join(F.broadcast(known), "definition", "left")  # a hand-edited sheet: small
    text = filled_text(F.col("_d.question2objects"), question_fields(F.lit(timeframe), F.col("days")))
    return out.select("domain", "content_def_code", "question_code", "stat_object", F.col("slot_num").cast("int").alias("slot_num"),
                      text.alias("question_text"), F.col("name_1").alias("answer_1"), F.col("name_2").alias("answer_2"),
                      *[value_text(F.col(f"value_{i}"), F.col("_d.value1_template")).alias(f"value_text_{i}") for i in (1, 2)])


def render_questions(picked: DataFrame, definitions: DataFrame, seed: int = 0,
                     timeframe: str = "season") -> DataFrame:
    """Question text, answers and formatted values for picked questions.

    ``{timeframe}`` in the definition's text becomes a phrase drawn by seed, and
    other placeholders take the first side's fields (see ``question_fields``);
    both values use the definition's first value template (answer 1 is always
    the higher value).
    """
    phrases = list(TIMEFRAME_PHRASES.get(timeframe, (timeframe,)))
    defs = definitions.select("question_code", "question2objects", "value1_template")
    # Definitions are configuration rows: broadcast is bounded.
    out = picked.join(F.broadcast(defs), on="question_code", how="left")
    pick = F.pmod(seeded_unit_hash(seed, F.col("content_def_code"), F.col("package_no"), F.col("slot_num"),
                                   F.lit("timeframe")), F.lit(len(phrases))) + 1
    phrase = F.element_at(F.array(*[F.lit(p) for p in phrases]), pick.cast("int"))
    text = F.trim(F.regexp_replace(filled_text(F.col("question2objects"), question_fields(phrase)), r"\s+", " "))
    return out.select(
        "content_def_code", "package_no", "slot_num", "question_code", "stat_object", "season",
        "team_id_1", "player_id_1", "team_id_2", "player_id_2",
        text.alias("question_text"),
        F.col("name_1").alias("answer_1"), F.col("name_2").alias("answer_2"),
        format_value(F.col("value_1"), F.col("value1_template")).alias("value_1_text"),
        format_value(F.col("value_2"), F.col("value1_template")).alias("value_2_text"),
        F.lit(1).alias("correct_answer"))


def with_package_ids(rendered: DataFrame) -> DataFrame:
    """Add ``package_id``: content code, package number and a digest of the package's questions.

    A repeated run gives the same ids; once a question changes, its package is a new one.
    """
    package = Window.partitionBy("content_def_code", "package_no")
    questions = F.sort_array(F.collect_list(F.to_json(F.struct(*rendered.columns))).over(package))
    return rendered.withColumn("package_id", F.concat_ws(
        "-", "content_def_code", F.col("package_no").cast("string"), F.substring(F.md5(F.array_join(questions, "\n")), 1, 12)))
