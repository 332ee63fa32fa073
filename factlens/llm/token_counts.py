"""Exact token counts of whole texts under a byte-level BPE tokenizer file.

Most words of a corpus are vocabulary entries that encode as one token. Which
entries do is proven once, before the job starts, by encoding every vocabulary
string on its own. In the job a text is cut into pre-tokens; a proven one
counts as one token and only the others go through the merges.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Unicode white space, as the tokenizers' split pattern understands it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern of byte-level BPE vocabularies.
PRETOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Words with their leading space, and runs of space: pre-tokens never cross these borders.
CHUNK = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Remembered words in each Python worker; any further ones are worked out anew.
MEMORY = 600_000


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary strings."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that encode, alone, as exactly their own token."""
    to_byte = {c: b for b, c in byte_alphabet().items()}
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    texts = {}
    for token, number in tokenizer.get_vocab().items():
        if token not in special and all(c in to_byte for c in token):
            try:
                texts[number] = bytes(to_byte[c] for c in token).decode()
            except UnicodeDecodeError:
                continue  # part of a character: never a pre-token
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return [text for (number, text), e in zip(texts.items(), encoded, strict=True) if e.ids == [number]]


class _Counter(dict):
    """Token count by chunk, whole tokens from the start; a missing chunk is counted and remembered."""

    def __init__(self, definition: str, whole: tuple[str, ...]):
        super().__init__(dict.fromkeys(whole, 1))
        tokenizer = Tokenizer.from_str(definition)
        self.merges = tokenizer.model
        self.letters = byte_alphabet()
        added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, added))) if added else None

    def __missing__(self, chunk: str) -> int:
        parts = [] if chunk.isalpha() or chunk[1:].isalpha() and chunk[0] == " " else PRETOKEN.findall(chunk)
        if len(parts) < 2:
            n = len(self.merges.tokenize(chunk.encode().decode("latin-1").translate(self.letters)))
        else:
            n = sum(map(self.__getitem__, parts))
        if len(self) < MEMORY and len(chunk) <= 64:
            self[chunk] = n
        return n

    def count(self, text: str) -> int:
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count, filter(None, parts)))
        return sum(map(self.__getitem__, CHUNK.findall(text)))


@lru_cache(maxsize=2)
def _counter(definition: str, whole: tuple[str, ...]) -> _Counter:
    """One counter, with its memory, for all batches of a Python worker."""
    return _Counter(definition, whole)


def _checked(tokenizer: Tokenizer, definition: dict) -> None:
    split = definition.get("pre_tokenizer") or {}
    plain = all(not (t.lstrip or t.rstrip or t.single_word or t.normalized)
                for t in tokenizer.get_added_tokens_decoder().values())
    if (split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)
            or definition.get("normalizer") or not plain):
        raise ValueError("only byte-level BPE tokenizers without a normalizer or prefix space are supported")


def token_count(text: Column, tokenizer_json: str) -> Column:
    """Tokens of a text column, as a ``bigint``; NULL and empty texts have none.

    ``tokenizer_json`` is the path of a ``tokenizers`` file that the driver can
    read; its content (a fixed size, a few MB) is broadcast. Special strings in
    a text count as their one token; none are added.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    _checked(tokenizer, json.loads(definition))
    shared = SparkSession.active().sparkContext.broadcast((definition, tuple(whole_tokens(tokenizer))))

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(*shared.value)
        return pa.array((counter.count(t.as_py() or "") for t in texts), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """``docs`` with n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    One row per input row, whatever its id. NULL counts as an empty text; input
    columns that have the names of the added ones are replaced.
    """
    return (docs.withColumn("n_tokens", token_count(F.col("text"), tokenizer_json))
            .withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
