"""Byte-level BPE encoding and decoding, in time linear in the text.

Bytes are mapped to Latin-1 characters, so that an Aho-Corasick automaton finds
the longest vocabulary entry at a position. The encoder takes it, or a shorter one
if it can't stand beside its left neighbour, and steps back when none can.
Two entries can stand side by side if merging their joined bytes by rank gives
the same two entries again; that answer is remembered for each pair. A sequence
whose neighbours all agree is exactly what the merges would produce.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factlens.llm.token_counts import CHUNK, PRETOKEN

#: Remembered words (some 350 bytes each) and pairs of entries in each Python worker; further ones are worked out anew.
WORDS, PAIRS = 150_000, 300_000
#: Bytes of a pre-token in which entries are looked up in one go.
BLOCK = 64
#: Stands for the rank of a merge that never happens.
NEVER = 1 << 32


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Entries and ranks of a ``.tiktoken`` file: base64 text and a number on each line."""
    return {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, content.splitlines()) if entry}


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Entries left after merging, again and again, the pair whose join has the lowest rank."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        joins = [ranks.get(a + b, len(ranks) + 256) for a, b in zip(parts, parts[1:])]
        best = min(joins)
        at = joins.index(best)
        if best >= len(ranks) + 256:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


def edges(entry: bytes, ranks: dict[bytes, int], last: bool) -> tuple:
    """The outermost part of an entry, the last or the first, while the entry is merged from its bytes.

    Each part is followed by the highest rank among the merges made while it stood
    there: a merge across the edge comes first only if its rank is lower.
    """
    parts, seen, limit = [entry[i:i + 1] for i in range(len(entry))], [], -1
    while len(parts) > 1:
        joins = [ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        best = min(joins)
        at = joins.index(best)
        limit = max(limit, best)
        if at == (len(joins) - 1 if last else 0):
            seen += [parts[-1 if last else 0], limit]
            limit = -1
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return (*seen, entry, NEVER)


class _Agreement(dict):
    """Whether two entries can stand side by side, by ``left << 32 | right``; a missing pair is worked out and remembered."""

    def __init__(self, ranks: dict[bytes, int], entries: dict[int, bytes]):
        super().__init__()
        self.ranks, self.entries = ranks, entries
        self.ends: dict[int, tuple] = {}
        self.starts: dict[int, tuple] = {}

    def _edges(self, known: dict[int, tuple], rank: int) -> tuple:
        if rank not in known:
            known[rank] = edges(self.entries[rank], self.ranks, known is self.ends)
        return known[rank]

    def __missing__(self, pair: int) -> bool:
        """Both entries are merged at once, the lowest rank first, until a merge across their border would come first."""
        left, right, ranks = self._edges(self.ends, pair >> 32), self._edges(self.starts, pair & 0xFFFFFFFF), self.ranks
        i = j = 0
        while True:
            before, after = left[i + 1], right[j + 1]
            across = ranks.get(left[i] + right[j], NEVER)
            agree = across >= before or across > after  # of equal ranks, the leftmost merge comes first
            if not agree or before == after == NEVER:
                break
            if before <= after:
                i += 2
            else:
                j += 2
        if len(self) < PAIRS:
            self[pair] = agree
        return agree


class _Shorter(dict):
    """The longest other entry that an entry begins with, as rank and length, or None; worked out when first asked for."""

    def __init__(self, entries: dict[int, bytes], found: ahocorasick.Automaton):
        super().__init__()
        self.entries, self.found = entries, found

    def __missing__(self, rank: int) -> tuple[int, int] | None:
        letters = self.entries[rank].decode("latin-1")
        starts = (letters[:n] for n in range(len(letters) - 1, 0, -1))
        self[rank] = next((self.found.get(start) for start in starts if start in self.found), None)
        return self[rank]


class _Words(dict):
    """Packed ids by word; a missing word is encoded, pre-token by pre-token, and remembered."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        parts = [] if word.isalpha() or word[1:].isalpha() and word[0] == " " else PRETOKEN.findall(word)
        if len(parts) < 2:
            ids = self.encoder.encode_piece(word.encode()).tobytes()
        else:
            ids = b"".join(map(self.__getitem__, parts))
        if len(self) < WORDS and len(word) <= 64:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts to packed token ids and back."""

    def __init__(self, content: bytes):
        self.ranks = read_ranks(content)
        self.entries = {rank: entry for entry, rank in self.ranks.items()}
        self.found = ahocorasick.Automaton()
        for entry, rank in self.ranks.items():
            if len(entry) == 1 or merged(entry, self.ranks) == [rank]:  # others never come out of the merges
                self.found.add_word(entry.decode("latin-1"), (rank, len(entry)))
        self.found.make_automaton()
        self.longest = max(map(len, self.ranks))
        self.agree = _Agreement(self.ranks, self.entries)
        self.shorter = _Shorter(self.entries, self.found)
        self.words = _Words(self)

    def encode_piece(self, piece: bytes) -> array:
        """Token ids of one pre-token.

        Only the entries taken so far are held: when one has to give way, the next
        to try is the longest entry that it begins with.
        """
        if piece in self.ranks:
            return array("I", [self.ranks[piece]])
        letters, agree, shorter, size, at = piece.decode("latin-1"), self.agree, self.shorter, len(piece), 0
        tokens, left, known = array("I"), None, 0  # the longest entries are at hand from here to before ``known``
        dead = set()  # positions from which no sequence reaches the end
        while at < size:
            if at >= known:
                known = at + BLOCK
                longest = self.found.iter_long(letters[at:known + self.longest])
            _, choice = next(longest)
            while True:
                if choice is None:
                    dead.add(at)
                    gone = tokens.pop()
                    at -= len(self.entries[gone])
                    left = tokens[-1] if tokens else None
                    choice, known = shorter[gone], 0
                elif at + choice[1] in dead or left is not None and not agree[left << 32 | choice[0]]:
                    choice, known = shorter[choice[0]], 0
                else:
                    break
            left = choice[0]
            tokens.append(left)
            at += choice[1]
        return tokens

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, CHUNK.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.entries.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> Encoder:
    """One encoder, with its memory, for all batches of a Python worker."""
    return Encoder(content)


def _broadcast(ranks_file: str):
    with open(ranks_file, "rb") as file:
        return SparkSession.active().sparkContext.broadcast(file.read())  # a fixed size, below 1 MB


def encoded(text: Column, ranks_file: str, decode: bool = False) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers.

    The result is a struct of token_ids and decoded: with ``decode``, the bytes
    that the ids stand for. ``ranks_file`` is a ``.tiktoken`` file that the driver
    can read. NULL stays NULL; no special tokens are added or recognised.
    """
    shared = _broadcast(ranks_file)

    @F.arrow_udf("struct<token_ids:binary,decoded:binary>")
    def convert(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        ids = [None if t is None else encoder.encode(t) for t in (x.as_py() for x in texts)]
        back = [encoder.decode(i) if decode and i is not None else None for i in ids]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(back, pa.binary())], ["token_ids", "decoded"])

    return convert(text)


def decoded(ids: Column, ranks_file: str) -> Column:
    """The bytes that a column of packed token ids stands for; NULL stays NULL."""
    shared = _broadcast(ranks_file)

    @F.arrow_udf("binary")
    def convert(packed: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        return pa.array((None if i is None else encoder.decode(i) for i in (x.as_py() for x in packed)), pa.binary())

    return convert(ids)


def encode_documents(docs: DataFrame, ranks_file: str, decode: bool = False) -> DataFrame:
    """``docs`` with token_ids (packed) and n_tokens in place of the text.

    With ``decode``, a column ``decoded`` has the bytes that the ids stand for, to
    verify the round trip. One row per input row, whatever its id; NULL counts as
    an empty text. Input columns that have the names of the added ones are replaced.
    """
    out = (docs.withColumn("_coded", encoded(F.coalesce(F.col("text"), F.lit("")), ranks_file, decode)).drop("text")
           .withColumns({"token_ids": F.col("_coded.token_ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")
           .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint")))
    return out if decode else out.drop("decoded")
