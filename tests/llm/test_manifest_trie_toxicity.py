"""Manifest, conversation trie and toxicity against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from factlens.llm import conversation_trie, toxicity
from factlens.llm.dataset_manifest import folded_root, row_digest, with_proofs


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [_sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout,block", [(2, 256), (3, 4), (2, 2)])
def test_manifest_proves_every_row(spark, monkeypatch, fanout, block):
    monkeypatch.setattr("factlens.llm.dataset_manifest.BLOCK", block)  # small blocks take several passes
    rows = [(i, lang, f"text {i}", "x") for lang, n in (("en", 11), ("de", 1), (None, 4), ("", 2)) for i in range(n)]
    rows += [rows[3], rows[3], (None, "en", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, steps string").repartition(5)
    found = with_proofs(docs.withColumn("leaf", row_digest("doc_id", "lang", "text")), "lang", ["doc_id"], fanout)
    found = found.withColumn("folded", folded_root(F.col("leaf"), F.col("steps"))).collect()

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = defaultdict(list)
    for doc_id, lang, text, _ in rows:
        trees[lang].append((doc_id is not None, doc_id or 0, _sha(value(doc_id), value(lang), value(text))))
    subroots = {lang: _root([leaf for *_, leaf in sorted(leaves)], fanout) for lang, leaves in trees.items()}
    root = _root([subroots[lang] for lang in sorted(subroots, key=lambda v: (v is not None, v or ""))], fanout)
    assert sorted(r.leaf for r in found) == sorted(leaf for leaves in trees.values() for *_, leaf in leaves)
    assert all(r.subroot == subroots[r.lang] and r.root == root == r.folded for r in found)
    wrong = spark.createDataFrame([(found[0].steps,)], "steps array<struct<left:string,right:string>>")
    assert wrong.select(folded_root(F.sha2(F.lit("other"), 256), F.col("steps"))).first()[0] != root


def test_manifest_of_an_empty_table(spark):
    assert with_proofs(spark.createDataFrame([], "id int, part int, leaf string"), "part", ["id"]).collect() == []


def _trie(conversations: dict[int, tuple]) -> list[tuple]:
    members, children, below, nodes = defaultdict(list), defaultdict(list), {}, []
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[conversations[c][:d]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves = sum(below[c][0] for c in children[node]) or 1
        saved = (len(members[node]) - 1) * words + sum(below[c][1] for c in children[node])
        below[node] = leaves, saved
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        nodes.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                      len(children[node]), leaves, saved, _sha(ends)))
    return nodes


@pytest.mark.parametrize("cells,common", [(1 << 23, 100_000), (1024, 3)])
def test_trie_equals_plain_grouping(spark, monkeypatch, cells, common):
    """Also with a sketch that is far too small, and with rows of common nodes spread."""
    monkeypatch.setattr(conversation_trie, "MOST_CELLS", cells)
    monkeypatch.setattr(conversation_trie, "COMMON", common)
    pick = random.Random(3)
    said = [("user", "hello there"), ("user", ""), (None, "a b  c"), ("assistant", None), ("user", "hello"), ("userh", "ello")]
    conversations = {c: [pick.choice(said) for _ in range(pick.choice([1, 2, 3, 5, 30]))] for c in range(-20, 300)}
    conversations |= {c: [said[c % 6]] * (c % 40) for c in range(1000, 1200)}  # each opening is another one's whole
    rows = [(c, None if not i else i, role, text, 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "without an id", 1))
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth int").repartition(7)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = conversation_trie.prefix_trie(turns, ids).collect()
    whole = {c: tuple((role or "", text or "") for role, text in turns) for c, turns in conversations.items()}
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, _trie(whole)))


def test_trie_without_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).collect() == []


def test_sketch_is_never_too_low(spark):
    prefixes = spark.range(5000).select(F.xxhash64(F.col("id") % 1700).alias("high"), F.xxhash64(F.lit(1), F.col("id") % 1700).alias("low"))
    sketch = conversation_trie.prefix_counts(prefixes, 1700)
    rows = prefixes.groupBy("high", "low").count().toPandas()
    found = [sketch[c] for c in conversation_trie._cells(rows.high.to_numpy(), rows.low.to_numpy(), len(sketch) // 2)]
    estimates = np.minimum.reduce(found)
    assert (estimates >= rows["count"]).all() and (estimates == rows["count"]).mean() > 0.9


def test_grammar_weighs_clauses_not_words():
    states = {"idiot": 4.0, "mor": 3.0, "more": 0.0}
    weight = lambda text: toxicity.text_weight(text, states, toxicity._triggers(states))
    assert weight("What an idiot.") == weight("idiotic") == 4
    assert weight("You are an IDIOT!") == 6 and weight("one more thing") == weight("videoidiot") == weight("") == 0
    assert weight("You are not an idiot.") == pytest.approx(0.8) and weight("She said he is an idiot") == pytest.approx(1.6)
    assert weight("I will hurt you") == 4.5 and weight("I will not hurt you") == pytest.approx(0.6) and weight("it may hurt you") == 0
    assert weight("No. You morons") == 4.5  # another clause denies nothing


def test_toxicity_is_learned_and_holds_for_unseen_forms(spark):
    pick = random.Random(1)
    words = ["".join(pick.choices("abcdefghij", k=6)) for _ in range(300)]
    def text(toxic: bool) -> str:
        insults = ["zwork" + pick.choice(words)[:3] for _ in range(3 * toxic)]
        body = pick.choices(words, k=40) + insults
        pick.shuffle(body)
        return " ".join(body)
    examples = [(text(i % 5 == 0), int(i % 5 == 0)) for i in range(400)] + [(None, 0), ("", 1), ("abc", None)]
    grammar = toxicity.learn_grammar(spark.createDataFrame(examples, "text string, toxic int"))
    rows = [(i, text(i % 2 == 0)) for i in range(200)] + [(200, None), (201, ""), (None, "zworkxyz and zworkqqq")]
    scored = toxicity.score_documents(spark.createDataFrame(rows, "doc_id int, text string"), grammar).collect()
    right = [(r.toxicity >= 0.7) == (r.doc_id is None or r.doc_id < 200 and r.doc_id % 2 == 0) for r in scored]
    assert np.mean(right) > 0.97 and len(scored) == len(rows)


def test_grammar_without_examples(spark):
    grammar = toxicity.learn_grammar(spark.createDataFrame([], "text string, toxic int"))
    scored = toxicity.score_documents(spark.createDataFrame([("you idiot, you fool",), ("good day",)], "text string"), grammar)
    bad, good = [r.toxicity for r in scored.collect()]
    assert bad > 0.7 and good == pytest.approx(0.1)
