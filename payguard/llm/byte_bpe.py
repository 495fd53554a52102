"""Byte-level BPE encoding and decoding by a two-tier lookup.

A text is cut into pre-tokens. A minimal perfect hash over the vocabulary resolves every
pre-token that is itself a token; the others are merged pair by pair, lowest rank first, with a
heap of candidate pairs over a linked list of byte pieces.

Token ids travel as packed little-endian integers, the form in which flat token files hold them.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import struct

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from payguard.llm.memory import give_back, remembered

# How the published ranks split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"\t-\r \x85\xa0  -     　"
# Pre-tokens that a worker remembers, about 170 bytes each.
MAX_REMEMBERED = 250_000
# Characters below this, nearly all in use, are found in a class by one lookup. Those from here on,
# such as emoji, are sought range by range, and so is every character that ends a word.
BASIC_END = 0x10000


def _class(category: str, end: int) -> str:
    """Characters of a Unicode category below ``end`` as ranges, which Python's own, faster ``re`` understands."""
    every = "".join(chr(c) for c in range(end) if not 0xD800 <= c < 0xE000)
    return "".join(f"{re.escape(run[0][0])}-{re.escape(run[0][-1])}" for run in regex.finditer(category + "+", every))


def splitter(end: int = 0x110000) -> re.Pattern:
    """The split pattern for ``re``, for texts of characters below ``end``. Words come first, as most pre-tokens are words."""
    letter, number = _class(r"\p{L}", end), _class(r"\p{N}", end)
    return re.compile(
        rf" ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+| ?[^{_SPACE}{letter}{number}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
    )


class PerfectHash:
    """Minimal perfect hash from the tokens of a vocabulary to their ids.

    Keys fall into small groups; each group gets the first seed that sends all its keys to free
    slots, and a lone key gets a free slot outright. A lookup hashes at most twice and compares the
    one token in that slot.
    """

    def __init__(self, tokens: list[bytes]):
        self.size = len(tokens)
        groups: list[list[int]] = [[] for _ in range(self.size // 2 + 1)]
        for i, t in enumerate(tokens):
            groups[xxhash.xxh3_64_intdigest(t) % len(groups)].append(i)
        self.seeds, self.slots = [0] * len(groups), [-1] * self.size
        order = sorted((g for g in range(len(groups)) if groups[g]), key=lambda g: -len(groups[g]))
        for g in (g for g in order if len(groups[g]) > 1):
            seed = 1
            while True:
                at = {xxhash.xxh3_64_intdigest(tokens[i], seed) % self.size for i in groups[g]}
                if len(at) == len(groups[g]) and all(self.slots[s] < 0 for s in at):
                    break
                seed += 1
            self.seeds[g] = seed
            for i in groups[g]:
                self.slots[xxhash.xxh3_64_intdigest(tokens[i], seed) % self.size] = i
        free = (s for s in range(self.size) if self.slots[s] < 0)
        for g, s in zip((g for g in order if len(groups[g]) == 1), free):
            self.seeds[g], self.slots[s] = -1 - s, groups[g][0]
        self.tokens = tokens

    def get(self, piece: bytes) -> int:
        """Position of ``piece`` among the tokens, or -1."""
        seed = self.seeds[xxhash.xxh3_64_intdigest(piece) % len(self.seeds)]
        i = self.slots[-1 - seed if seed < 0 else xxhash.xxh3_64_intdigest(piece, seed) % self.size]
        return i if self.tokens[i] == piece else -1


class Tokenizer:
    """Encodes texts to packed ids and back, for one table of merge ranks."""

    def __init__(self, ranks: dict[bytes, int], id_bytes: int, remember: int = MAX_REMEMBERED):
        self.ranks, self.kind, self.code = ranks, f"<u{id_bytes}", {2: "<%dH", 4: "<%dI"}[id_bytes]
        tokens = list(ranks)
        self.hash = PerfectHash(tokens)
        self.packed = [np.array(ranks[t], self.kind).tobytes() for t in tokens]
        self.text_of = {i: t for t, i in ranks.items()}
        self.split_any, self.split_basic = splitter().findall, splitter(BASIC_END).findall
        self.beyond_basic = re.compile(f"[{chr(BASIC_END)}-{chr(0x10FFFF)}]").search
        self.pieces = _Remembered(self._piece, remember)

    def split(self, text: str) -> list[str]:
        return self.split_any(text) if self.beyond_basic(text) else self.split_basic(text)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.text_of.__getitem__, np.frombuffer(ids, self.kind).tolist()))

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        at = self.hash.get(data)
        if at >= 0:
            return self.packed[at]
        ids = self.merge(data)
        return struct.pack(self.code % len(ids), *ids)

    def merge(self, data: bytes) -> list[int]:
        """Merge neighbouring pieces of ``data``, lowest rank first and leftmost among equals."""
        n, ranks = len(data), self.ranks
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(data[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            mid = ends[i]
            # The pair is stale once either piece has grown or gone.
            if not mid or mid >= n or ends[mid] != end:
                continue
            ends[i], ends[mid] = end, 0
            if end < n:
                before[end] = i
                if (r := ranks.get(data[i : ends[end]])) is not None:
                    heapq.heappush(heap, (r, i, ends[end]))
            if (p := before[i]) >= 0 and (r := ranks.get(data[p:end])) is not None:
                heapq.heappush(heap, (r, p, end))
        out, i = [], 0
        while i < n:
            out.append(ranks[data[i : ends[i]]])
            i = ends[i]
        return out


class _Remembered(dict):
    """Results of ``make`` for the keys met early; later ones are made anew each time."""

    def __init__(self, make, limit: int):
        self.make, self.limit = make, limit

    def __missing__(self, key):
        value = self.make(key)
        if len(self) < self.limit:
            self[key] = value
        return value


def _tokenizer(content: bytes, id_bytes: int, remember: int = MAX_REMEMBERED) -> Tokenizer:
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines())}
    return Tokenizer(ranks, id_bytes, remember)


class ByteBpe:
    """Column functions that encode and decode with the ranks in ``ranks_path``.

    The file (one base64 token and its rank per line) is read once by the driver and broadcast.
    ``id_bytes`` is the width of a packed id: 4, or 2 for vocabularies below 65,536 tokens. Each worker
    remembers the ids of ``remember`` pre-tokens; more of them take memory and save merging.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | None = None, id_bytes: int = 4, remember: int = MAX_REMEMBERED):
        path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        with open(path, "rb") as f:
            self._content = spark.sparkContext.broadcast(f.read())
        self.id_bytes, self.remember = id_bytes, remember

    def encode(self, text: Column | str) -> Column:
        """Packed token ids of a text (binary); null and empty texts give no ids."""
        content, width, limit = self._content, self.id_bytes, self.remember

        def run(texts: pa.Array) -> pa.Array:
            t = remembered(("byte bpe", width, limit, content.value), lambda: _tokenizer(content.value, width, limit))
            give_back()
            return pa.array([t.encode(x.as_py() or "") for x in texts], pa.binary())

        return F.arrow_udf(run, "binary")(text)

    def decode(self, ids: Column | str) -> Column:
        """UTF-8 bytes of packed token ids (binary); null gives no bytes."""
        content, width, limit = self._content, self.id_bytes, self.remember

        def run(packed: pa.Array) -> pa.Array:
            t = remembered(("byte bpe", width, limit, content.value), lambda: _tokenizer(content.value, width, limit))
            return pa.array([t.decode(x.as_py() or b"") for x in packed], pa.binary())

        return F.arrow_udf(run, "binary")(ids)
