"""Corpus operators against plain Python on small rows; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from factlens.llm import (byte_bpe, components, credentials, decontamination, licenses, line_dedup, personal_data,
                          quality_rules, sharding, simhash, token_counts)

WORDS = ["red", "Blue", "green", "über", "x1", "stone", "river", "cloud", "naïve", "Tree", "12", "moss"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _texts() -> list[str | None]:
    pick = random.Random(5)
    lines = [" ".join(pick.choices(WORDS, k=pick.randint(1, 14))) for _ in range(40)]
    texts = ["\n".join(pick.choices(lines, k=pick.randint(1, 6))) for _ in range(60)]
    return [*texts, texts[0], None, "", " ", "\n\n", "\t a  b c\x1c ", "long " * 20000, "<|endoftext|> it's 𝔘 \r\n\n  'll",
            lines[0] + " " + lines[1], "!?" * 50, "a@b.co +1 (017) 555-7713 then 555-7713 and 10.0.0.256 10.0.0.25"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a row without an id, and columns that share names with results."""
    rows = [(i, t, f"h{i % 2}", "x", 1) for i, t in enumerate(_texts())]
    rows += [rows[3], (None, "a text without an id", None, "x", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, keep string, n_tokens int").repartition(5)


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def _by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect() if r.doc_id is not None}


def test_token_counts_equal_the_library(docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(docs, path).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert r.n_bytes == len((r.text or "").encode())


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = _by_id(byte_bpe.encode_documents(docs, path, decode=True))
    for i, text in enumerate(_texts()):
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert rows[i].decoded == (text or "").encode() and rows[i].n_tokens == len(rows[i].token_ids) // 4


def test_words_are_encoded_as_merged_but_without_merging(tokenizer_dir, monkeypatch):
    with open(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoder = byte_bpe.Encoder(file.read())
    draw = random.Random(5)
    words = ["".join(draw.choices("aeinorstuhlé", k=draw.randint(2, 30))).encode() for _ in range(3000)]  # made-up words
    expected = [byte_bpe.merged(word, encoder.ranks) for word in words]
    monkeypatch.setattr(byte_bpe, "merged", None)  # merging each new pair of entries made rare words slow
    assert [encoder.encode_piece(word).tolist() for word in words] == expected


def _learned(texts) -> personal_data.Potentials:
    counts = sum(map(personal_data.evidence, texts), Counter())
    return personal_data.learn((*key, n) for key, n in counts.items())


def test_random_field_completes_a_later_mention():
    full = [f"call +1 (017) 555-{i:04} or 555-{i:04} today" for i in range(50)]
    potentials = _learned(full)
    base, spans = personal_data.all_spans(full[7] + " and 1234567 too", potentials)
    assert personal_data.written(base) == "phone:5:22"
    assert personal_data.written(spans) == "phone:5:22,phone:26:34"


@pytest.mark.parametrize("later", ["555 123 4567", "(555) 123-4567", "555.123.4567", "555-123-4567", "(0555) 123 4567", "123 4567"])
def test_later_mentions_in_digit_groups_are_found_whole(later):
    potentials = _learned([f"call +1 (017) 555-{i:04} or 555-{i:04} today" for i in range(50)])
    text = f"call +1 (555) 123-4567 now, or {later} on 12 13 days"  # made-up numbers
    start = text.index(", or ") + 5
    assert personal_data.written(personal_data.all_spans(text, potentials)[1]) == f"phone:5:22,phone:{start}:{start + len(later)}"
    assert personal_data.grouped_mentions(text + ", not 555 765 4321", personal_data.rule_spans(text)) == [(start, start + len(later))]


def test_repetition_alone_is_no_personal_data():
    potentials = _learned([f"call +1 (017) 555-{i:04} or 555-{i:04}, host 10.1.2.{i}" for i in range(50)])
    for token in ("ISBN-9780306406157", "build-20260115", "20260115"):  # made-up identifiers
        for text in (f"{token} " * 9, f"call +1 (017) 555-7713 {token} {token} 10.0.0.1 {token} {token}"):
            base, spans = personal_data.all_spans(text, potentials)
            assert spans == base


def test_every_one_of_many_later_mentions_is_found():
    potentials = _learned([f"call +1 (017) 555-{i:04} or 555-{i:04} today" for i in range(50)])
    text = "call +1 (017) 555-7713" + " or word2 555-7713" * 400  # a made-up number
    assert len(personal_data.all_spans(text, potentials)[1]) == 401


def test_personal_data_rules(docs):
    rows = _by_id(personal_data.find_personal_data(docs))
    last = rows[len(_texts()) - 1]
    assert (last.n_email, last.n_ip, last.n_card, last.n_phone) == (1, 1, 0, 1)
    assert last.base_spans.startswith("email:0:6,phone:7:24") and rows[61].base_spans == ""


def test_addresses_with_very_long_parts():
    zeros = "0" * 5000
    assert [personal_data.written(personal_data.rule_spans(t)) for t in (f"1.2.3.{zeros}7", f"1.2.3.{'9' * 5000}")] == ["ip:0:5007", ""]


def test_quality_statistics(docs):
    rows = _by_id(quality_rules.text_statistics(docs))
    for i, text in enumerate(_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        again = {p for k, w in enumerate(windows) if seen[w] > 1 for p in range(k, k + 5)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))


def test_boilerplate_goes_and_depleted_documents_are_rejected(spark):
    own = lambda i: " ".join(f"w{i}q{k}" for k in range(12))
    notice = "all of this site is made by volunteers who like long footers a lot"
    rows = [(i, f"{own(i)} {own(-i)}\n{notice}", "a") for i in range(1, 6)] + [(9, f"{notice}\nonly {9}", "a"), (10, notice, "b")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = _by_id(quality_rules.apply_quality(table, max_documents=3))
    assert sorted(kept) == [1, 2, 3, 4, 5, 10]
    assert kept[1].text == f"{own(1)} {own(-1)}" and kept[10].text == notice


def test_pages_that_are_mostly_a_shared_footer_are_rejected(spark):
    own = lambda i: "\n".join(" ".join(f"w{i}q{k}{line}" for k in range(9)) for line in range(4))
    footer = "all of this site is made by volunteers who like long footers a lot and write them everywhere"
    rows = [(i, f"home news about\npage {i}\n{footer}", "a") for i in range(1, 9)]
    rows += [(i, f"home news about\n{own(i)}\n{footer}", "a") for i in (20, 21)] + [(i, own(30), "a") for i in range(30, 40)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = _by_id(quality_rules.apply_quality(table, max_documents=5))
    assert {i: r.text for i, r in kept.items()} == {20: own(20), 21: own(21)} | {i: own(30) for i in range(30, 40)}


def test_one_of_many_near_copies_stays_whole(spark):
    article = "\n".join(" ".join(f"w{line}q{k}" for k in range(12)) for line in range(5))
    common = "a line that every page of this site holds, be it an article or not, and longer than all others of them"
    rows = [(i, f"{article}\n{common}\ncopy {i}", "a") for i in range(1, 9)]
    rows += [(20, common + "\n" + " ".join(f"own{k}" for k in range(90)), "a")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = _by_id(quality_rules.apply_quality(table, max_documents=5))
    assert sorted(kept) == [1, 20] and kept[1].text == rows[0][1]


def test_licenses_are_found_where_they_stand(spark):
    header = licenses.TEMPLATES["MIT permission"]
    rows = [(1, "some words " * 30 + header + " more words" * 30), (2, "Released under the MIT License."),
            (3, "released under a license"), (4, None), (5, " ".join(header.split()[:20]))]
    found = _by_id(licenses.license_scan(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [x.license for x in found[1].licenses] == ["MIT permission"] and found[1].licenses[0].first_word == 60
    assert [x.license for x in found[2].licenses] == ["MIT notice"]
    assert [found[i].n_licenses for i in (3, 4, 5)] == [0, 0, 0]


def test_versions_and_relatives_of_a_license_are_told_apart(spark):
    header = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published "
              "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    gpl2, gpl3 = (header.format("program", "General Public License", v) for v in (2, 3))
    texts = {
        gpl2: ["GPL-2.0 header"], gpl3: ["GPL-3.0 header"], f"{gpl2}\n{gpl3}": ["GPL-2.0 header", "GPL-3.0 header"],
        header.format("library", "Lesser General Public License", "2.1"): ["LGPL-2.1 header"],
        header.format("program", "Lesser General Public License", 3): ["LGPL-3.0 header"],
        header.format("program", "Affero General Public License", 3): ["AGPL-3.0 header"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0 notice"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0 statement"],
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc.": ["LGPL-3.0 text"],
    }
    rows = [(i, "some words " * 9 + text + " more words" * 9) for i, text in enumerate(texts)]
    found = _by_id(licenses.license_scan(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [[x.license for x in found[i].licenses] for i in range(len(texts))] == list(texts.values())


def test_near_duplicates_equal_all_pairs(docs):
    rows = [r for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None]
    label = {r.doc_id: r.doc_id for r in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                if ((a.fingerprint ^ b.fingerprint) & (1 << 64) - 1).bit_count() <= 4 and label[a.doc_id] < label[b.doc_id]:
                    label[b.doc_id], changed = label[a.doc_id], True
    assert {r.doc_id: r.component_id for r in rows} == label


def test_trees_lose_no_pair():
    pick = np.random.default_rng(3)
    points = pick.integers(0, 1 << 63, 400, dtype=np.uint64)
    near = points ^ (np.uint64(1) << pick.integers(0, 21, 400, dtype=np.uint64))
    both, mask = np.concatenate([points, near]), simhash.THIRDS[0]
    tree = simhash.build_tree(both, mask, 5)
    places = defaultdict(set)
    for number, rows in simhash.shards(tree, both, mask, 1):
        for row in rows:
            places[int(row)].add(number)
    assert len(set().union(*places.values())) > 8 and all(places[i] & places[i + 400] for i in range(400))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (7, 7)], "a bigint, b bigint")
    found = {r.id: r.component_id for r in components.components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}


def test_benchmark_hits_equal_all_windows(docs, spark):
    texts = _texts()
    items = [(1, texts[0]), (2, texts[5]), (3, "Tree moss"), (4, None), (5, "?"), (6, texts[0])]
    windows = defaultdict(set)
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[k:k + size])].add(str(item))
    found = _by_id(decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id bigint, text string")))
    for i, text in enumerate(texts):
        words, hit, named = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    named |= windows[tuple(words[k:k + size])]
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(named))


def test_line_dedup_keeps_the_first_holder(docs):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    first = {}
    for i, text in enumerate(_texts()):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    found = line_dedup.drop_repeated_lines(docs)
    assert found.count() == docs.count()
    for i, r in _by_id(found).items():
        text = _texts()[i]
        assert r.text == (text if text is None else "\n".join(
            line for line in text.split("\n") if len(key(line)) < 10 or first[key(line)] == i))


def test_credential_parts_are_reported_together(spark):
    parts = 'user_id = "bob.smith" and Zx8Qp2Lm9Rt4Vb7Nc3Kd1W at https://api.example.com/v1'
    rows = [(1, parts), (2, 'user_id = "bob.smith" at https://api.example.com/v1'), (3, None),
            (4, "secret=token:abcdefgh"), (5, 'é API_KEY: "abc123"'), (5, 'é API_KEY: "abc123"')]
    found = _by_id(credentials.find_credentials(spark.createDataFrame(rows, "doc_id bigint, text string"))
                   .withColumn("spans", credentials.written("spans")))
    assert found[1].base == [] and found[1].spans == "account:0:20,random:26:48,endpoint:52:78"
    assert [found[i].spans for i in (2, 3, 4, 5)] == ["", "", "", "assign:2:18"]


def test_shards_are_even_and_rebalancing_moves_little(docs, tmp_path):
    rows = sharding.assign_shards(docs, str(tmp_path / "map"), 4).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    sizes = {slot: 100 + slot % 7 for slot in range(1000)}
    before = sharding.edited_map(sizes, 10)
    after = sharding.edited_map(sizes, 11, before)
    load = Counter()
    for slot, shard in after.items():
        load[shard] += sizes[slot]
    assert max(load.values()) - min(load.values()) < 200
    assert sum(before[s] != after[s] for s in sizes) < 110


def test_pipeline_stages_accept_odd_and_empty_tables(docs, spark, tmp_path):
    spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id bigint, text string") \
        .write.parquet(str(tmp_path / "benchmark.parquet"))
    for table in (docs.select("doc_id", "text", "source"), docs.select("doc_id", "text", "source").where("false")):
        left = table.withColumn("n_chars", table.doc_id)
        for _, stage in corpus_pipeline.STAGES:
            columns, left = left.columns, stage(spark, left, str(tmp_path))
        assert left.count() <= table.count() and columns == ["doc_id", "text", "source", "n_chars"]


def test_shards_after_an_empty_table_and_a_stopped_write(spark, tmp_path):
    path, schema = str(tmp_path / "map"), "doc_id bigint, text string"
    assert sharding.assign_shards(spark.createDataFrame([], schema), path, 4).collect() == []
    docs = spark.createDataFrame([(i, "x" * (i % 9)) for i in range(300)], schema)
    for stopped in ("0", "1"):
        (tmp_path / "map" / f"version={stopped}" / "_temporary").mkdir(parents=True)
        assert len(sharding.assign_shards(docs, path, 4).collect()) == 300
    placed = {r.doc_id: r.shard for r in sharding.assign_shards(docs, path, 4).collect()}
    assert placed == {r.doc_id: r.shard for r in sharding.assign_shards(docs.unionAll(docs.limit(0)), path, 4).collect()}


def test_documents_without_an_id_or_with_the_same_are_judged_on_their_own(spark):
    good = [" ".join(f"{a}{b}" for b in range(12)) for a in ("up", "down", "left")]
    rows = [(None, good[0]), (None, good[1]), (None, "too short"), (None, None), (7, good[2]), (7, "short too"), (7, good[2])]
    kept = quality_rules.apply_quality(spark.createDataFrame([(*r, "h") for r in rows], "doc_id bigint, text string, source string"))
    assert sorted(r.text for r in kept.collect()) == sorted([*good, good[2]])


def test_contaminated_rows_without_an_id_or_with_a_shared_one_go_alone(spark):
    passage = "one two three four five six seven eight nine ten"
    rows = [(None, passage), (None, "a clean text"), (None, None), (7, f"so {passage} then"), (7, "clean too"), (8, passage), (9, "")]
    left = decontamination.drop_contaminated(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                             spark.createDataFrame([(1, passage)], "item_id bigint, text string"))
    assert sorted(map(str, left.collect())) == sorted(map(str, spark.createDataFrame(
        [rows[i] for i in (1, 2, 4, 6)], "doc_id bigint, text string").collect()))


def test_words_longer_than_a_block_are_encoded_alike(tokenizer_dir, monkeypatch):
    with open(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoder = byte_bpe.Encoder(file.read())
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdeinrstuoé日語", k=pick.randint(20, 200))).encode() for _ in range(200)]
    whole = [encoder.encode_piece(w) for w in words]
    monkeypatch.setattr(byte_bpe, "BLOCK", 7)
    assert [encoder.encode_piece(w) for w in words] == whole


def test_credentials_of_rows_without_an_id_stand_in_their_own_text(spark):
    rows = [(None, "secret=abcdefgh"), (None, "so token: 12345678"), (None, None), (3, "password=qwertyui"), (3, "x")]  # made up
    found = credentials.find_credentials(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r.doc_id or 0, r.spans) for r in found.withColumn("spans", credentials.written("spans")).collect()) == [
        (0, ""), (0, "assign:0:15"), (0, "assign:3:18"), (3, ""), (3, "assign:0:17")]


def test_credential_rules_equal_a_plain_search(spark):
    pick = random.Random(8)
    parts = ["secret", "Token", "api_key", "=", ": ", '"', "AKIA", "QWERTY1234567890", "deadbeef0123456789abcdef", "é𝔘", " ", "\n", "abc12."]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(300)]  # made-up credentials
    rules = {"assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    found = _by_id(credentials.find_credentials(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
                   .withColumn("base", credentials.written("base")))
    for i, text in enumerate(texts):
        spans = sorted((m.start(), kind, m.end()) for kind, (pattern, group, least) in enumerate(rules.values())
                       for m in re.finditer(pattern, text) if len(m[group]) >= least)
        assert found[i].base == ",".join(f"{list(rules)[k]}:{a}:{b}" for a, k, b in spans)


def test_common_notices_and_identifiers_are_found(spark):
    texts = {
        "Licensed under the MIT License.": ["MIT notice"], "Licensed under the BSD 3-Clause License.": ["BSD-3-Clause notice"],
        "distributed under the Apache 2.0 license": ["Apache-2.0 notice"], "// SPDX-License-Identifier: MIT": ["MIT identifier"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0 identifier"],
        "SPDX-License-Identifier: CC-BY-NC-SA-2.5": ["CC-BY-NC-SA-2.5 identifier"],
        "SPDX-License-Identifier: none": [], "Licensed under the old licence": [],
    }
    rows = [(i, f"{before}{text}\n{before}") for before in ("", "some words " * 9) for i, text in
            enumerate(texts, len(texts) * bool(before))]
    found = _by_id(licenses.license_scan(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [[x.license for x in found[i].licenses] for i in range(len(rows))] == [*texts.values()] * 2
