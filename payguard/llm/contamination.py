"""Training documents that contain passages of test items, found by winnowing.

A text's word sequence is cut into overlapping k-grams. Of every ``span`` neighbouring k-grams the one with
the smallest hash (the last one, among equals) is kept as a fingerprint. Two texts that share
``k + span - 1`` words in a row share a fingerprint at the same place of that passage, so joining
the fingerprints of documents and items misses no shared passage of that length. Each hit is then
extended to all windows of words around it, and these are looked up among the items' windows.

A window is ten words long. An item of fewer words is one window of its own length; documents are
winnowed once more for each such length that occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.llm.storage import stored
from payguard.llm.words import mix, plain_words, word_hashes

WINDOW_WORDS = 10
# Texts are winnowed together until they hold this many words.
WORDS_PER_PASS = 500_000


def gram_words(window: int) -> int:
    """Words in the k-grams that stand for shared windows of ``window`` words."""
    return (window + 1) // 2


def winnow(hashes: np.ndarray, left: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the k-grams kept as fingerprints, and their hashes.

    ``hashes`` holds the words of one or more texts, ``left`` how many words of its text each has
    from its place on. Texts shorter than a window keep nothing.
    """
    k = gram_words(window)
    span, n = window - k + 1, len(hashes)
    padded = np.concatenate([hashes, np.zeros(window, np.uint64)])
    grams = np.full(n + span, window, np.uint64)
    for i in range(k):
        grams = mix(grams) + padded[i : i + len(grams)]
    grams = mix(grams)
    least = grams[:n]
    for i in range(1, span):
        least = np.minimum(least, grams[i : i + n])
    last = np.zeros(n, np.int64)
    for i in range(1, span):
        last[grams[i : i + n] == least] = i
    whole = np.flatnonzero(left >= window)
    kept = np.zeros(n, bool)
    kept[whole + last[whole]] = True
    at = np.flatnonzero(kept)
    return at, grams[at]


def _runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of some texts at a time, and the number of words of each."""
    held, words = [], 0
    for text in texts:
        held.append(word_hashes(plain_words(text.as_py())))
        words += len(held[-1])
        if words >= WORDS_PER_PASS:
            yield np.concatenate(held), np.fromiter(map(len, held), np.int64, len(held))
            held, words = [], 0
    if held:
        yield np.concatenate(held), np.fromiter(map(len, held), np.int64, len(held))


def fingerprints(text: Column | str, windows: list[int]) -> Column:
    """Array of (print, window, at): a text's fingerprints for shared windows of each of the given lengths.

    ``at`` is the number of words before the k-gram. Null counts as empty.
    """

    def run(texts: pa.Array) -> pa.Array:
        parts, counts = [], []
        for hashes, sizes in _runs(texts):
            start = np.repeat(np.cumsum(sizes) - sizes, sizes)
            place = np.arange(len(hashes)) - start
            left = np.repeat(sizes, sizes) - place
            owner = np.repeat(np.arange(len(sizes)), sizes)
            found = [(window, *winnow(hashes, left, window)) for window in windows]
            at = np.concatenate([a for _, a, _ in found] or [np.empty(0, np.int64)])
            prints = np.concatenate([g for _, _, g in found] or [np.empty(0, np.uint64)])
            length = np.repeat([w for w, _, _ in found], [len(a) for _, a, _ in found]).astype(np.int8)
            order = np.argsort(owner[at], kind="stable") if len(found) > 1 else slice(None)
            parts.append((prints.view(np.int64)[order], length[order], place[at][order].astype(np.int32)))
            counts.append(np.bincount(owner[at], minlength=len(sizes)))
        columns = [np.concatenate(c) for c in zip(*parts)] or [np.empty(0, t) for t in (np.int64, np.int8, np.int32)]
        rows = pa.StructArray.from_arrays(columns, ["print", "window", "at"])
        ends = np.cumsum(np.concatenate([[0], *counts])).astype(np.int32)
        return pa.ListArray.from_arrays(ends, rows)

    return F.arrow_udf(_of_one(run), "array<struct<print: long, window: tinyint, at: int>>")(F.col(text).cast("binary"))


def _window_key(words: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words))


def _item_windows(text: Column | str) -> Column:
    """(window, keys): the length of an item's windows, 0 without words, and a key of each."""

    def run(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = plain_words(text.as_py())
            window = min(len(words), WINDOW_WORDS)
            keys = {_window_key(words[i : i + window]) for i in range(len(words) - window + 1)} if words else ()
            out.append({"window": window, "keys": sorted(keys)})
        return pa.array(out, pa.struct([("window", pa.int32()), ("keys", pa.list_(pa.binary()))]))

    return F.arrow_udf(_of_one(run), "struct<window: int, keys: array<binary>>")(F.col(text).cast("binary"))


def _extended(text: Column | str, hits: Column | str) -> Column:
    """(n_words, windows): a text's word count, and the start, end and key of each window around its hits."""
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("key", pa.binary())])

    def run(texts: pa.Array, hits: pa.Array) -> pa.Array:
        counts, found = [], []
        for text, near in zip(texts, hits):
            words = plain_words(text.as_py())
            counts.append(len(words))
            spans = {
                (i, i + h["window"])
                for h in near.as_py() or ()
                for i in range(max(0, h["at"] + gram_words(h["window"]) - h["window"]), h["at"] + 1)
                if i + h["window"] <= len(words)
            }
            found.append([{"start": i, "end": j, "key": _window_key(words[i:j])} for i, j in sorted(spans)])
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, pa.list_(kind))], ["n_words", "windows"])

    def typed(a: pa.Array, b: pa.Array) -> pa.Array:
        return run(a, b)

    return F.arrow_udf(typed, "struct<n_words: long, windows: array<struct<start: int, end: int, key: binary>>>")(
        F.col(text).cast("binary"), hits
    )


def _of_one(run):
    """Spark reads a function's kind from its annotations."""

    def typed(a: pa.Array) -> pa.Array:
        return run(a)

    return typed


def find_contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: (id, n_words, n_hit, items, contaminated).

    A document word is hit when it lies in a window of words that an item has too. ``n_hit`` counts
    such words, ``items`` lists the ids of the items concerned, as sorted texts, and ``contaminated``
    tells whether there are any. Null and empty texts have no words and are never hit. Items with
    the same id count as one, and a null id as an empty one. Other columns are ignored.
    """
    windows = stored(items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"), _item_windows(item_text_col).alias("w")), "test-items")
    windows = windows.where("w.window > 0")
    # At most as many numbers as a window has words.
    lengths = sorted(r[0] for r in windows.select("w.window").distinct().collect())
    known = stored(windows.select(F.explode(fingerprints("text", lengths)).alias("f"), "w.window").where("f.window = window").select("f.print").distinct(), "test-fingerprints")

    # Rows equal in id and text give equal results; the text's hash tells rows of one id apart.
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("row")
    prints = docs.select(row, F.explode(fingerprints(text_col, lengths)).alias("f")).select("row", "f.*")
    hits = prints.join(known, "print").groupBy("row").agg(F.collect_set(F.struct("window", "at")).alias("hits"))
    hits = stored(hits, "fingerprint-hits")
    texts = docs.select(row, F.col(text_col).alias("text")).join(hits, "row", "left").select("row", _extended("text", "hits").alias("w"))
    texts = stored(texts.select("row", "w.*"), "hit-windows")

    # One row per window however many items share it, so a passage that all items hold is no hot key.
    owners = windows.select(F.coalesce("item", F.lit("")).alias("item"), F.explode("w.keys").alias("key"))
    owners = owners.groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    found = texts.where(F.size("windows") > 0).select("row", F.explode("windows").alias("w")).select("row", "w.*")
    found = found.join(owners, "key").groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    # Spans come in order, so each adds the words beyond the end of those before it.
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate(
        "spans", zero,
        lambda a, s: F.struct((a.n + F.greatest(s.end - F.greatest(s.start, a.end), F.lit(0))).alias("n"), F.greatest(a.end, s.end).alias("end")),
        lambda a: a.n.cast("long"),
    )
    return texts.join(found.select("row", covered.alias("n_hit"), "items"), "row", "left").select(
        F.col("row.id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"),
    )
