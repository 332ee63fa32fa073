"""Question definition sheet: clean, typed, enabled definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlens.functions.columns import tokens

DEFINITION_COLUMNS = (
    "question_code", "domain", "stat_name", "stat_objects", "stat_timeframes", "season_codes",
    "rolling_days", "question2objects", "value1_template", "value2_template", "question_description",
    "start_slot")

_TEXT_FIELDS = ("question_code", "domain", "stat_name", "question2objects", "value1_template",
                "value2_template", "question_description", "sentence_regarding_list")


def is_enabled(doit: str = "doit"):
    """The enable flag: ``y`` in any case, surrounding spaces ignored."""
    return F.lower(F.trim(F.col(doit))) == "y"


def clean_definitions(defs: DataFrame) -> DataFrame:
    """Every sheet row, trimmed and typed (lists as token arrays), with ``enabled``."""
    text = {c: F.coalesce(F.trim(F.col(c)), F.lit("")) for c in _TEXT_FIELDS}
    return defs.select(
        *[text[c].alias(c) for c in _TEXT_FIELDS],
        tokens("stat_object").alias("stat_objects"),
        tokens("stat_timeframes").alias("stat_timeframes"),
        tokens("season_codes").alias("season_codes"),
        F.filter(F.transform(tokens("rolling_days"), lambda t: t.try_cast("int")),
                 lambda v: v.isNotNull()).alias("rolling_days"),
        F.coalesce(is_enabled(), F.lit(False)).alias("enabled"),
        F.lit(1).alias("start_slot"))


def load_definitions(defs: DataFrame, domain: str | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Enabled definitions with a non-empty statistic name, optionally of one domain."""
    out = clean_definitions(defs).where(F.col("enabled") & (F.col("stat_name") != ""))
    if domain is not None:
        out = out.where(F.col("domain") == domain)
    return out.select(*DEFINITION_COLUMNS, *extra)
