"""Personal data in whole texts: fixed rules, completed by a skip-chain random field.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers in
their full form. Later mentions are often shorter (a phone number without its
country code) and may be written in groups of digits, which are joined. So they
and every other token with a digit or an ``@`` become nodes of a conditional
random field. Neighbouring nodes are linked, and so are mentions
of the same or a similar token, however far apart. Loopy message passing over
these links gives all mentions of one thing the same label within a document.
Repetition alone is no evidence: a label can only spread from a mention that a
rule has found.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Documents, about, from which the field's potentials are learned.
SAMPLE = 5000
#: How often a token that no rule covers is personal data, before its links are looked at.
MISSED = 0.02
#: Pairs of equal labels that linked mentions are taken to have shown for each kind before learning.
SAME = 100

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_GROUP = re.compile(r"[0-9]+")
_BETWEEN = re.compile(r"[ ().-]{1,3}")
_MARK = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_EDGE = " \t\"'`()[]{}<>|*#$&!?,;:.=/\\%"


class Span(NamedTuple):
    """Where something stands in a text (code points, end exclusive), and its place in KINDS."""

    start: int
    kind: int
    end: int


def _emails(text: str):
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        else:
            end = max(end, at + 1)  # a local part can't reach over an @
        at = text.find("@", end)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def rule_spans(text: str) -> list[Span]:
    """Full forms of personal data, by start and kind; matches of one kind don't overlap."""
    if not _MARK.search(text):
        return []
    found = [Span(a, 0, b) for a, b in _emails(text)]
    found += [Span(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    found += [Span(m.start(), 2, m.end()) for m in _CARD.finditer(text)
              if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    if "+" in text:
        found += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


class Node(NamedTuple):
    """A node of the field: its span, shape, identity and, if a rule has found it, its label."""

    start: int
    end: int
    shape: str
    same: str
    label: int | None


def _node(text: str, start: int, end: int, label: int | None) -> Node:
    token = text[start:end]
    shape = re.sub(r"[0-9]+", lambda d: f"9{min(len(d[0]), 20)}", re.sub(r"[^\W\d_]+", "a", token))
    if len(shape) > 40:
        shape = xxhash.xxh64_hexdigest(shape.encode())
    digits = _digits(token)
    return Node(start, end, shape, digits[-7:] if len(digits) >= 7 and "@" not in token else token.casefold(), label)


def grouped_mentions(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Where digit groups outside the spans together repeat the end of a card or phone number that the rules have found.

    At least seven digits must agree; a zero may stand before them, as in national phone numbers.
    """
    numbers = {_digits(text[s.start:s.end]) for s in spans if KINDS[s.kind] in ("card", "phone")}
    ends = {number[-k:] for number in numbers for k in range(7, len(number) + 1)}
    if not ends:
        return []
    out, groups, i, passed, covered = [], [m.span() for m in _GROUP.finditer(text)], 0, 0, 0
    while i < len(groups):
        start = groups[i][0]
        while passed < len(spans) and spans[passed].start <= start:
            covered = max(covered, spans[passed].end)
            passed += 1
        limit = spans[passed].start if passed < len(spans) else len(text)
        digits, last = "", None
        if start >= covered and not (start and (text[start - 1].isalnum() or text[start - 1] == "@")):
            for j in range(i, len(groups)):
                a, b = groups[j]
                if b > limit or len(digits) + b - a > 20 or j > i and not _BETWEEN.fullmatch(text, groups[j - 1][1], a):
                    break
                digits += text[a:b]
                if j > i and (digits in ends or digits[0] == "0" and digits[1:] in ends) and not text[b:b + 1].isalnum():
                    last = j
        if last is None:
            i += 1
        else:
            opened = start > covered and text[start - 1] == "(" and ")" in text[start:groups[last][1]]
            out.append((start - opened, groups[last][1]))
            i = last + 1
    return out


def nodes(text: str, spans: list[Span]) -> list[Node]:
    """What the rules have found, its mentions in digit groups, and every other token with a digit or ``@``, in order."""
    known = sorted([(s.start, s.end, s.kind) for s in spans] + [(a, b, None) for a, b in grouped_mentions(text, spans)],
                   key=lambda k: k[0])
    out, i, covered = [], 0, 0
    for m in _TOKEN.finditer(text):
        token = m[0].strip(_EDGE)
        if not _MARK.search(token):
            continue
        start = m.start() + m[0].index(token)
        end = start + len(token)
        while i < len(known) and known[i][0] < end:
            out.append(_node(text, *known[i]))
            covered = max(covered, known[i][1])
            i += 1
        if start >= covered:
            out.append(_node(text, start, end, None))
    return out


def links(found: list[Node]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Links between neighbours, and from each mention to the next one of the same or a similar token.

    Neighbours that are such mentions have only the second link.
    """
    last: dict[str, int] = {}
    skips = []
    for i, node in enumerate(found):
        if len(node.same) >= 7:  # short numbers recur by chance
            if node.same in last:
                skips.append((last[node.same], i))
            last[node.same] = i
    linked = set(skips)
    return [pair for pair in pairwise(range(len(found))) if pair not in linked], skips


class Potentials(NamedTuple):
    """Learned log potentials; the last label means that a token is no personal data."""

    shapes: dict[str, list[float]]
    unseen: list[float]
    chain: list[list[float]]
    skip: list[list[float]]


def evidence(text: str) -> Counter[tuple[str, str, int]]:
    """How often the rules give a text's shapes, neighbours and linked mentions which labels: (table, row, label)."""
    found = nodes(text, rule_spans(text))
    marks = [len(KINDS) if n.label is None else n.label for n in found]
    chain, skip = links(found)
    seen = Counter(("shape", node.shape, mark) for node, mark in zip(found, marks, strict=True))
    seen.update(("chain", str(marks[a]), marks[b]) for a, b in chain)
    seen.update(("skip", str(marks[a]), marks[b]) for a, b in skip if found[a].label is not None and found[b].label is not None)
    return seen


def learn(counts: Iterable[tuple[str, str, int, int]]) -> Potentials:
    """Potentials from the evidence of sample texts (table, row, label, count), by smoothed relative frequency.

    A token that no rule covers is personal data only if the rules have missed
    it, which is taken to be rare (``MISSED``); of which kind depends on how the
    rules label its shape. So only links to other mentions can turn a label.
    """
    labels = len(KINDS) + 1
    shapes: dict[str, np.ndarray] = {}
    tables = {"chain": np.ones((labels, labels)), "skip": np.ones((labels, labels)) + SAME * np.eye(labels)}
    for table, row, label, count in counts:
        if table == "shape":
            shapes.setdefault(row, np.zeros(labels))[label] += count
        else:
            tables[table][int(row), label] += count

    def own(counts: np.ndarray) -> list[float]:
        kinds = (counts[:-1] + 1) / (counts[:-1].sum() + labels - 1)
        return np.log(np.append(MISSED * kinds, 1 - MISSED)).tolist()

    def shared(table: np.ndarray) -> list[list[float]]:
        usual = np.exp(own(np.zeros(labels)))
        lift = table / table.sum(1, keepdims=True) / usual  # of each label, given that of the other end
        return (np.log(lift * lift.T) / 2).tolist()

    return Potentials({k: own(v) for k, v in shapes.items()}, own(np.zeros(labels)), shared(tables["chain"]), shared(tables["skip"]))


def consistent_labels(found: list[Node], potentials: Potentials) -> list[int]:
    """The most probable label of each node after loopy sum-product message passing.

    It ends when the messages have settled, or have had time to cross all nodes.
    """
    labels = len(KINDS) + 1
    own = np.array([potentials.shapes.get(n.shape, potentials.unseen) for n in found])
    known = {n.same for n in found if n.label is not None}
    for i, node in enumerate(found):
        if node.label is not None or node.same not in known:  # certain: found by a rule, or no mention of what a rule has found
            own[i] = -30.0
            own[i, labels - 1 if node.label is None else node.label] = 0.0
    chain, skip = links(found)
    ends = np.array(chain + skip, np.int64).reshape(-1, 2)
    tables = np.exp(np.array([potentials.chain] * len(chain) + [potentials.skip] * len(skip)).reshape(-1, labels, labels))
    source, target = np.concatenate([ends[:, 0], ends[:, 1]]), np.concatenate([ends[:, 1], ends[:, 0]])
    tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(ends))
    messages = np.zeros((len(source), labels))
    belief = own
    for _ in range(len(found) + 20):
        out = belief[source] - messages[back]
        out = np.exp(out - out.max(1, keepdims=True))
        new = np.log(np.einsum("el,elm->em", out, tables) + 1e-300)
        new = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))  # damped, so that loops settle
        settled = np.abs(new - messages).max(initial=0) < 1e-3
        messages = new
        belief = own.copy()
        np.add.at(belief, target, messages)
        if settled:
            break
    return belief.argmax(1).tolist()


def all_spans(text: str, potentials: Potentials) -> tuple[list[Span], list[Span]]:
    """The rules' spans, and those together with what the random field adds."""
    base = rule_spans(text)
    if not base:
        return base, base
    found = nodes(text, base)
    if all(n.label is not None for n in found):
        return base, base
    marks = consistent_labels(found, potentials)
    added = [Span(n.start, m, n.end) for n, m in zip(found, marks, strict=True) if n.label is None and m < len(KINDS)]
    return base, sorted(base + added)


def written(spans: list[Span]) -> str:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def _sample_evidence(docs: DataFrame, sample: int) -> list[tuple[str, str, int, int]]:
    """The summed evidence of the drawn documents; only counts by shape and label leave the executors."""
    @F.arrow_udf("array<struct<table:string,row:string,label:int,count:bigint>>")
    def observe(column: pa.Array) -> pa.Array:
        found = [[{"table": t, "row": row, "label": label, "count": n} for (t, row, label), n in evidence(text.as_py()).items()]
                 for text in column]
        return pa.array(found, pa.list_(pa.struct(
            {"table": pa.string(), "row": pa.string(), "label": pa.int32(), "count": pa.int64()})))

    share = min(1.0, sample / max(1, docs.count()))
    drawn = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]")).where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) < F.lit(int(share * (1 << 40))))
    return [tuple(r) for r in drawn.select(F.inline(observe("text"))).groupBy("table", "row", "label").agg(F.sum("count")).collect()]


def find_personal_data(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` with counts of the rules' spans, those spans and all spans as text.

    The potentials are learned from about ``sample`` documents, drawn by a hash
    of id and text, so that they are the same on every run. One row per input row,
    whatever its id; NULL counts as an empty text. Input columns that have the
    names of the added ones are replaced.
    """
    shared = SparkSession.active().sparkContext.broadcast(learn(_sample_evidence(docs, sample))._asdict())

    @F.arrow_udf("struct<counts:array<bigint>,base:string,spans:string>")
    def find(column: pa.Array) -> pa.Array:
        potentials, counts, base_text, span_text = Potentials(**shared.value), [], [], []
        for text in column:
            base, spans = all_spans(text.as_py() or "", potentials)
            kinds = [s.kind for s in base]
            counts.append([kinds.count(k) for k in range(len(KINDS))])
            base_text.append(written(base))
            span_text.append(written(spans))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.list_(pa.int64())), pa.array(base_text, pa.string()), pa.array(span_text, pa.string())],
            ["counts", "base", "spans"])

    found: Column = find(F.col("text"))
    out = docs.withColumn("spans", found)
    return out.withColumns({f"n_{kind}": F.col("spans.counts")[i] for i, kind in enumerate(KINDS)}
                           | {"base_spans": F.col("spans.base"), "spans": F.col("spans.spans")})
