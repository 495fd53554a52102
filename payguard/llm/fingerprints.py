"""Fingerprints that add up: a document's is the sum of its paragraphs'.

Each paragraph (the text between line breaks) is hashed to a wide vector; a document's fingerprint
is their sum, lane by lane, modulo 2^64 or 2^32. The order of paragraphs does not matter, and a
paragraph is inserted or deleted by adding or subtracting its own fingerprint.

The vector has two parts. Eight 64-bit lanes hashed from the whole paragraph tell whether two
documents hold the same paragraphs. 256 32-bit lanes hold the paragraph's three-word sequences, each
adding one or minus one to a lane; the angle between two such parts estimates how much of their
wording two documents share, with a standard error of about 0.06.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from payguard.llm.words import mix, word_hashes

EXACT_LANES, LIKENESS_LANES = 8, 256
EXACT_BYTES = 8 * EXACT_LANES

_STEPS = mix(np.arange(1, EXACT_LANES + 1, dtype=np.uint64))


def fingerprint_bytes(text: bytes) -> bytes:
    """Fingerprint of one UTF-8 text."""
    paragraphs = text.split(b"\n")
    whole = np.fromiter(map(xxhash.xxh3_64_intdigest, paragraphs), np.uint64, len(paragraphs))
    exact = np.add.reduce(mix(whole[:, None] ^ _STEPS), axis=0)

    words = [p.split() for p in paragraphs]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    h = word_hashes([w for p in words for w in p])
    place = np.arange(len(h)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    one, two = np.zeros_like(h), np.zeros_like(h)
    one[1:], two[2:] = h[:-1], h[:-2]
    one[place < 1], two[place < 2] = 0, 0
    g = mix(h + one * np.uint64(0x9E3779B97F4A7C15) + two * np.uint64(0xC2B2AE3D27D4EB4F))
    both = np.bincount((g % np.uint64(2 * LIKENESS_LANES)).astype(np.int64), minlength=2 * LIKENESS_LANES)
    return exact.tobytes() + (both[:LIKENESS_LANES] - both[LIKENESS_LANES:]).astype(np.int32).tobytes()


def _lanes(prints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(prints.to_pylist()), np.uint8).reshape(len(prints), -1)
    exact, rest = np.ascontiguousarray(data[:, :EXACT_BYTES]), np.ascontiguousarray(data[:, EXACT_BYTES:])
    return exact.view(np.uint64), rest.view(np.int32)


def _packed(exact: np.ndarray, rest: np.ndarray) -> pa.Array:
    return pa.array([a.tobytes() + b.tobytes() for a, b in zip(exact, rest)], pa.binary())


def fingerprint(text: Column | str) -> Column:
    """Fingerprint (binary) of a text column; null counts as empty."""
    run = lambda texts: pa.array([fingerprint_bytes((t.as_py() or "").encode()) for t in texts], pa.binary())
    return F.arrow_udf(_typed(run, 1), "binary")(text)


def insert(whole: Column | str, part: Column | str) -> Column:
    """Fingerprint after adding the paragraphs that ``part`` stands for. Neither may be null."""
    return F.arrow_udf(_typed(lambda a, b: _packed(*(x + y for x, y in zip(_lanes(a), _lanes(b)))), 2), "binary")(whole, part)


def delete(whole: Column | str, part: Column | str) -> Column:
    """Fingerprint after taking away the paragraphs that ``part`` stands for. Neither may be null."""
    return F.arrow_udf(_typed(lambda a, b: _packed(*(x - y for x, y in zip(_lanes(a), _lanes(b)))), 2), "binary")(whole, part)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated share of wording (0 to 1) that two fingerprints have in common; 1 for equal ones."""

    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        (xa, x), (ya, y) = _lanes(a), _lanes(b)
        x, y = x.astype(np.float64), y.astype(np.float64)
        sizes = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
        cosine = np.clip((x * y).sum(axis=1) / np.where(sizes > 0, sizes, 1), 0, 1)
        return pa.array(np.where((xa == ya).all(axis=1), 1.0, cosine))

    return F.arrow_udf(_typed(run, 2), "double")(left, right)


def _typed(run, n: int):
    """Spark reads a function's kind from its annotations."""
    if n == 1:

        def typed(a: pa.Array) -> pa.Array:
            return run(a)
    else:

        def typed(a: pa.Array, b: pa.Array) -> pa.Array:
            return run(a, b)

    return typed
