"""Quality rules for whole documents, with boilerplate found across documents.

A document fails on its own if it has too few words or repeats itself. Beyond
that, lines that many different documents of one host carry (menus, footers,
notices) are boilerplate: they are removed, and a document of which little is
left is rejected. If that would reject every document of a group that shares its
text, as with many near copies of an article, one of them stays whole. Only
built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factlens.session import checkpointed

#: White space between words, other than a single space.
BLANK = r"[\t-\r][ \t-\r]*| [ \t-\r]+"
_BLANKS = " \t\n\u000b\f\r"
#: Words in a window that counts as a repetition when it occurs again.
WINDOW = 5
#: Takes one word and looks ahead for the window that it begins; words are joined by single spaces.
_EACH_WINDOW = "(?=(" + " ".join(["[^ ]++"] * WINDOW) + "))[^ ]++ ?"


def _repeated_words(ordered: Column) -> Column:
    """Words inside the windows that occur twice or more, from the windows' hashes sorted with their positions."""
    again = F.filter(ordered, lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"])
                     | (x["hash"] == F.get(ordered, i + 1)["hash"]))
    starts = F.sort_array(F.transform(again, lambda x: x["at"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda done, at: F.struct(at.alias("last"), (done["words"] + F.least(F.lit(WINDOW), at - done["last"])).alias("words")),
        lambda done: done["words"])
    return F.when(ordered.isNull(), F.lit(0)).otherwise(covered)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    One row per input row; NULL counts as a text without words. A document fails
    with fewer than ten words, or if over a fifth of its words stand in five-word
    windows that it holds more than once.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    hashed = F.transform(F.col("_windows"), lambda window, i: F.struct(F.xxhash64(window).alias("hash"), i.alias("at")))
    n_words = F.when(F.col("_joined") == "", 0).otherwise(
        F.octet_length("_joined") - F.octet_length(F.replace("_joined", F.lit(" "))) + 1)
    return (docs.withColumn("_joined", F.regexp_replace(F.btrim(text, F.lit(_BLANKS)), BLANK, " "))
            .withColumn("_windows", F.regexp_extract_all("_joined", F.lit(_EACH_WINDOW)))
            .withColumn("_ordered", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(hashed)))
            .withColumn("_lines", lines)
            .withColumns({
                "n_words": n_words.cast("bigint"),
                "word_chars": F.char_length(F.replace("_joined", F.lit(" "))).cast("bigint"),
                "n_symbols": F.octet_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
                "n_repeat_words": _repeated_words(F.col("_ordered")).cast("bigint")})
            .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .drop("_joined", "_windows", "_ordered", "_lines"))


def _line_keys(docs: DataFrame, host: str) -> DataFrame:
    """One row per line of a document: the line's key within its host, its letters and its document.

    The hash of the whole text stands for the document, so only exact copies count as one.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line: F.lower(F.btrim(line, F.lit(_BLANKS)))),
                     lambda line: line != "")
    described = F.transform(F.col("_lines"), lambda line: F.struct(
        F.char_length(line).alias("chars"), F.xxhash64(F.col(host), line).alias("line")))
    return (docs.select("doc_id", host, F.xxhash64("text").alias("document"), lines.alias("_lines"))
            .select("doc_id", "document", F.explode(described).alias("_line"))
            .select("doc_id", "document", "_line.line", "_line.chars"))


def boilerplate_lines(docs: DataFrame, host: str = "source", max_documents: int = 100) -> DataFrame:
    """Keys of the lines that over ``max_documents`` different documents of one host hold, and their number of documents.

    Keys are counted once per document before they are brought together, so a
    line that millions of documents share stays cheap.
    """
    once = _line_keys(docs, host).select("line", "document").distinct()
    return once.groupBy("line").agg(F.count("*").alias("documents")).where(F.col("documents") > max_documents)


def quality_verdicts(docs: DataFrame, host: str = "source", max_documents: int = 100,
                     min_left: float = 0.3) -> DataFrame:
    """Statistics, boilerplate and verdict for each document, with the hash of its text in place of it.

    ``boilerplate`` lists the keys of a document's boilerplate lines and
    ``boilerplate_chars`` their length. ``kept`` is false for a document that
    fails on its own, or of whose characters less than ``min_left`` remain
    without boilerplate. Documents are grouped by their rarest boilerplate line;
    where this would leave none of a group, the one with the smallest id is kept
    and its lines don't count as boilerplate. Rows without an id are judged on
    their own text only; rows that share an id share their boilerplate.
    """
    own = text_statistics(docs.select("doc_id", "text")).withColumn("text_hash", F.xxhash64("text")).drop("text")
    found = (_line_keys(docs, host).join(boilerplate_lines(docs, host, max_documents), "line")
             .groupBy("doc_id").agg(F.collect_set("line").alias("boilerplate"),
                                    F.sum("chars").alias("boilerplate_chars"),
                                    F.min(F.struct("documents", "line"))["line"].alias("_rarest")))
    depleted = F.coalesce(F.col("boilerplate_chars") > (1 - min_left) * F.greatest("word_chars", "boilerplate_chars"),
                          F.lit(False))
    judged = checkpointed(own.join(found, "doc_id", "left").withColumn("_depleted", depleted))  # read twice below
    spared = (judged.where(F.col("_rarest").isNotNull() & ~F.col("base_failed"))
              .groupBy("_rarest").agg(F.min("doc_id").alias("doc_id"), F.bool_and("_depleted").alias("_spared"))
              .where("_spared").select("doc_id", "_spared").distinct())
    unless_spared = lambda c: F.when(F.col("_spared").isNull(), F.col(c))
    return (judged.join(spared, "doc_id", "left")
            .withColumns({"kept": ~F.col("base_failed") & (~F.col("_depleted") | F.col("_spared").isNotNull()),
                          "boilerplate": unless_spared("boilerplate"), "boilerplate_chars": unless_spared("boilerplate_chars")})
            .drop("_rarest", "_depleted", "_spared"))


def apply_quality(docs: DataFrame, host: str = "source", max_documents: int = 100, min_left: float = 0.3) -> DataFrame:
    """The documents that pass, without their boilerplate lines; columns stay as they are.

    Other lines are not altered. Documents without an id, or that share one, pass or fail on their own text.
    """
    verdicts = (quality_verdicts(docs, host, max_documents, min_left)
                .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.min("kept").alias("_kept"), F.first("boilerplate").alias("_drop")))
    drop = verdicts["_drop"]
    left = F.filter(F.split(docs["text"], "\n"), lambda line: ~F.array_contains(
        drop, F.xxhash64(docs[host], F.lower(F.btrim(line, F.lit(_BLANKS))))))
    text = F.when(drop.isNull(), docs["text"]).otherwise(F.array_join(left, "\n"))
    same = docs["doc_id"].eqNullSafe(verdicts["_id"]) & (F.xxhash64(docs["text"]) == verdicts["_hash"])
    return (docs.join(verdicts, same).where(verdicts["_kept"])
            .select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns)))
