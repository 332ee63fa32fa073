"""Leaked credentials in whole texts, including those that come in parts.

Three rules find secrets that are telling on their own. Other parts are weak
evidence: an account name, a random-looking string or a service address alone
is ordinary text. They are reported only where an identifier and a secret stand
in the same scope, a stretch of text around each part. A range window over each
document's parts joins these intervals without forming pairs. Only built-in
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Code points before and after a part in which its counterpart must begin.
SCOPE = 300

#: Each kind's pattern, the group that holds its value, the shortest value, and its role in a credential.
RULES = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, "identifier"),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24, "secret"),
}
WEAK = {
    "account": (r"""(?i)(?:user_?name|user_?id|client_?id|account_?id|access_?key_?id|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]+""",
                0, 8, "identifier"),
    "random": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[^A-Z]*+[A-Z])(?=[^a-z]*+[a-z])[A-Za-z0-9+/_=-]{20,}+", 0, 20, "secret"),
    "endpoint": (r"(?i)\b(?:https?|jdbc:[a-z]+|s3|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+", 0, 10, "endpoint"),
}
KINDS = (*RULES, *WEAK)


def _matches(text: Column, kind: str) -> Column:
    """Each match with the length of the text since the one before; empty for most texts."""
    pattern, group, shortest, _ = (RULES | WEAK)[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.transform(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), values.alias("value")),
                        lambda x, i: F.struct(F.lit(KINDS.index(kind)).alias("kind"), i.alias("at"),
                                              F.char_length(x["gap"]).alias("gap"), F.char_length(x["match"]).alias("length"),
                                              (F.char_length(x["value"]) >= shortest).alias("counts")))
    none = F.array().cast("array<struct<kind:int,at:int,gap:int,length:int,counts:boolean>>")
    return F.when(text.rlike(pattern), parts).otherwise(none)


def credential_parts(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, kind (its place in KINDS), start and end of every part; code points, end exclusive.

    A document without any part has a row of NULLs, as has a match that is too short to count.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    matches = docs.select("doc_id", F.xxhash64(text).alias("text_hash"),
                          F.explode_outer(F.concat(*(_matches(text, kind) for kind in KINDS))).alias("_m"))
    matches = matches.repartition("doc_id", "text_hash").distinct()  # a repeated row counts once; what follows keeps this partitioning
    before = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(before).cast("int")
    return (matches.select("doc_id", "text_hash", "_m.*").withColumn("end", end)
            .select("doc_id", "text_hash", F.when(F.col("counts"), F.col("kind")).alias("kind"),
                    (F.col("end") - F.col("length")).alias("start"), "end"))


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """doc_id, the rules' spans (base) and all reported spans (spans), as arrays of (start, kind, end) in order.

    One row per id and text: a repeated row counts once, and different texts
    without an id, or with the same one, have a row each. NULL counts as an
    empty text. A weak part is reported if an identifier and a secret begin within ``scope``
    code points of it, itself included.
    """
    role = F.element_at(F.array(*(F.lit((RULES | WEAK)[k][3]) for k in KINDS)), F.col("kind") + 1)
    around = Window.partitionBy("doc_id", "text_hash").orderBy("start").rangeBetween(-scope, scope)
    near = lambda name: F.max(F.coalesce(role == name, F.lit(False))).over(around)
    judged = (credential_parts(docs)
              .withColumn("strong", F.col("kind") < len(RULES))
              .withColumn("complete", near("identifier") & near("secret")))
    span = F.struct("start", "kind", "end")
    spans = lambda which: F.sort_array(F.collect_set(F.when(which, span)))
    return judged.groupBy("doc_id", "text_hash").agg(
        spans(F.col("strong")).alias("base"), spans(F.col("strong") | F.col("complete")).alias("spans")).drop("text_hash")


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
