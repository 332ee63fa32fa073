"""Toxicity of documents by a weighted finite-state grammar over clauses.

The first transducer reads words letter by letter and maps each to a class:
insult, harm, intent, target, negation, reporting verb or other. Its insults are
learned: a state is a word's beginning, weighed by how much more often it occurs
in toxic examples. A word takes the weight of the deepest state that the
examples have shown often enough, so unseen forms of a known stem count too.

Further transducers rewrite the classes of a clause in context, one after
another: harm that is intended for someone becomes a threat, an insult near its
target counts more, denied and reported ones count less. The sum over all
clauses that match shifts the odds of the examples' base rate.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from dataclasses import dataclass
from functools import cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Plain English words of each class. Insults here are a start; the examples add to them or outweigh them.
INSULTS = ("idiot", "moron", "stupid", "dumb", "fool", "loser", "scum", "trash", "garbage", "worthless", "pathetic",
           "disgusting", "clown", "coward", "liar", "ugly", "vermin")
CLASSES = {
    "h": ("kill", "hurt", "beat", "shoot", "stab", "burn", "hang", "strangle", "punch", "crush", "destroy"),
    "f": ("will", "ll", "shall", "gonna", "going", "should", "must", "want", "hope"),
    "t": ("you", "your", "yourself", "u", "he", "him", "his", "she", "her", "they", "them", "their", "these", "those"),
    "n": ("not", "no", "never", "nobody", "t", "isn", "aren", "don", "doesn", "without"),
    "r": ("said", "says", "called", "calls", "wrote", "writes", "claimed", "claims", "quoted", "told", "shouted"),
}
INSULT, OTHER = "i", "."

#: Rewriting of a clause's classes, in this order: (class in its context, new class).
REWRITES = tuple((regex.compile(pattern), new) for pattern, new in (
    (r"(?<=f.{0,3})h(?=.{0,3}t)", "T"),          # intent, harm, target: a threat
    (r"(?<=t.{0,3})i|i(?=.{0,2}t)", "A"),        # an insult aimed at someone
    (r"(?<=n.{0,3})[iAT]", "D"),                 # denied
    (r"(?<=r.{0,12})[iAT]", "R"),                # reported speech
))
#: Share of a match's weight that counts, by its class in the end.
SHARES = {"i": 1.0, "A": 1.5, "T": 1.5, "D": 0.2, "R": 0.4}
THREAT_WEIGHT = 3.0

#: Letters of a word that are told apart, with its end as the last one; and of the shortest state.
DEEPEST, SHALLOWEST = 12, 3
END = "$"
#: Examples that a state must occur in; imagined ones at the base rate, which temper its share of toxic ones; and the
#: least weight of an insult.
SUPPORT, TEMPER, LEAST_WEIGHT = 5, 10.0, 2.0
#: Toxic examples that each word of INSULTS starts with.
KNOWN = 20

_CLAUSE_END = regex.compile(r"[.!?;:\n]")
_WORD = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class Grammar:
    """Log-odds of the base rate, and the weight of each insult state (0 where a harmless word leaves its stem)."""
    base: float
    states: dict[str, float]


def _log_odds(rate: float) -> float:
    return math.log(rate / (1 - rate))


def learn_grammar(examples: DataFrame, default_rate: float = 0.1) -> Grammar:
    """The grammar that ``examples`` (text, and toxic as 0 or 1) show.

    Examples that are copies or near copies of each other count once for a word:
    they are told by the smallest hash among their words. NULL texts have no
    words and NULL labels don't count. Without examples of both kinds,
    ``default_rate`` is the base rate and the built-in insults are all there is.
    """
    labelled = examples.where("toxic is not null").select("text", (F.col("toxic") == 1).alias("toxic"))
    kinds = dict(labelled.groupBy("toxic").count().collect())
    rate = kinds[True] / sum(kinds.values()) if len(kinds) == 2 else default_rate
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    told = (labelled.select("toxic", words.alias("words"))
            .select("toxic", "words", F.array_min(F.transform("words", lambda w: F.xxhash64(w))).alias("copies")))
    counted = (told.select("toxic", "copies", F.explode("words").alias("word"))
               .groupBy("word", "copies").agg(F.max("toxic").alias("toxic"))
               .groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")))
    known = examples.sparkSession.createDataFrame([(w, KNOWN, 0) for w in INSULTS], "word string, toxic bigint, clean bigint")
    path = F.concat("word", F.lit(END))
    lengths = F.sequence(F.lit(SHALLOWEST), F.least(F.char_length(path), F.lit(DEEPEST)))
    beginnings = F.transform(lengths, lambda n: F.substring(path, F.lit(1), n))
    states = (counted.union(known).select("toxic", "clean", F.explode(beginnings).alias("state"))
              .groupBy("state").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where(F.col("toxic") + F.col("clean") >= SUPPORT)
              .withColumn("stem", F.substring("state", F.lit(1), F.char_length("state") - 1)))
    suspect = states.where(F.col("toxic") > F.col("clean"))
    harmless = states.where(F.col("toxic") <= F.col("clean")).join(suspect.select(F.col("state").alias("stem")), "stem", "left_semi")
    shares: dict[str, float] = {}
    pure: dict[str, float] = {}
    for r in sorted(suspect.unionByName(harmless).collect(), key=lambda r: len(r.state)):  # stems that the examples can hold
        pure[r.state] = r.toxic / (r.toxic + r.clean)
        shares[r.state] = (r.toxic + TEMPER * rate) / (r.toxic + r.clean + TEMPER)
        if pure[r.state] >= 0.9 * pure.get(r.stem, 1):  # a rare form of a stem is as telling as the stem
            shares[r.state] = max(shares[r.state], shares.get(r.stem, 0))
    weights = {state: _log_odds(share) - _log_odds(rate) for state, share in shares.items()}
    return Grammar(_log_odds(rate), {state: weight if weight >= LEAST_WEIGHT else 0.0 for state, weight in weights.items()})


def word_weight(word: str, states: dict[str, float]) -> float:
    """Weight of a word's deepest known state, or 0."""
    path = (word + END)[:DEEPEST]
    for n in range(len(path), SHALLOWEST - 1, -1):
        if path[:n] in states:
            return states[path[:n]]
    return 0.0


@cache
def _word_classes() -> dict[str, str]:
    return {word: name for name, words in CLASSES.items() for word in words}


def clause_weight(clause: str, states: dict[str, float]) -> float:
    """Weight of all that matches in a lower-case clause."""
    words = _WORD.findall(clause)
    weights = [word_weight(w, states) for w in words]
    classes = "".join(INSULT if weight else _word_classes().get(word, OTHER) for word, weight in zip(words, weights, strict=True))
    for pattern, new in REWRITES:
        classes = pattern.sub(new, classes)
    return sum(SHARES.get(name, 0) * (weight or THREAT_WEIGHT) for name, weight in zip(classes, weights, strict=True)
               if name in SHARES)


def _triggers(states: dict[str, float]) -> ahocorasick.Automaton:
    """Automaton of all beginnings that may make a clause match."""
    found = ahocorasick.Automaton()
    for stem in {s.rstrip(END) for s, weight in states.items() if weight} | set(CLASSES["h"]):
        found.add_word(stem, len(stem))
    found.make_automaton()
    return found


def text_weight(text: str, states: dict[str, float], triggers: ahocorasick.Automaton) -> float:
    """Weight of all clauses of a text. Clauses without a trigger at a word's beginning are passed over."""
    text = text.lower()
    hits = [start for start in (end - size + 1 for end, size in triggers.iter(text))
            if start == 0 or not text[start - 1].isalpha()]
    if not hits:
        return 0.0
    begins = [0, *(m.end() for m in _CLAUSE_END.finditer(text)), len(text)]
    return sum(clause_weight(text[begins[i - 1]:begins[i]], states)
               for i in sorted({min(bisect_right(begins, start), len(begins) - 1) for start in hits}))


def score_documents(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``docs`` with ``toxicity``, the probability (0 to 1) that a text is toxic.

    Texts without a match, NULL and empty ones too, have the base rate. Whole
    texts are read, each on its own, so repeated rows and rows without an id
    need no care. A column named toxicity is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar)
    tools: list[ahocorasick.Automaton] = []

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        base, states = shared.value.base, shared.value.states
        if not tools:
            tools.append(_triggers(states))
        odds = (base + text_weight(t.as_py() or "", states, tools[0]) for t in texts)
        return pa.array([1 / (1 + math.exp(-min(x, 700.0))) for x in odds], pa.float64())

    return docs.withColumn("toxicity", probability("text"))
