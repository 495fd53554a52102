"""Packing tokenized documents into training sequences of balanced attention cost.

Attention over a document costs a linear part per token and a part that grows with the square of
its length. Documents are dealt in descending length, each to the sequence that costs least so far
and still has room; a document that fits nowhere whole is cut.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.memory import give_back, remembered

SEQUENCE_TOKENS = 2048
# Documents are packed in groups of about this many tokens, so a task holds a few dozen MB.
GROUP_TOKENS = 2_000_000
END_ID = 1
# Words, and as many parts of words, that a worker remembers unless told otherwise.
MAX_REMEMBERED = 100_000
# Texts whose words are looked up at a time unless told otherwise; each word is an object of its own meanwhile.
TEXTS_PER_LOOKUP = 256
TEXTS_PER_PASS = 2048
# A group may end after every so many texts.
GROUP_STEP = 512

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class _Repeated(dict):
    """Values of the keys that came up in two calls at least; most words of a corpus come up only once."""

    def __init__(self, limit: int):
        self.limit = limit
        # Hashes of the keys met so far. Two keys that share a place only let one of them in early.
        self.met = np.zeros(1 << 22, bool)

    def settle(self, new: dict) -> None:
        """Drop those of the ``new`` entries that are not worth their memory."""
        again = [False] * len(new)
        if len(self) - len(new) < self.limit:
            places = np.fromiter(map(hash, new), np.int64, len(new)) % len(self.met)
            again = self.met[places].tolist()
            self.met[places] = True
        for key, keep in zip(new, again):
            if not keep:
                del self[key]


class _WordIds:
    """Packed ids of white-space separated words, remembered for words that come up again.

    The tokenizer drops white space and never joins across it, so a text's ids are those of its
    words in order. It also ignores case and parts letters from the punctuation after them, so a word
    not seen yet can often be put together from its letters and its punctuation.
    """

    # Letters whose lower case is the same wherever they stand, then punctuation; or any other word.
    _word = re.compile("^(?:([A-Za-zÀ-ÖØ-Þß-öø-ÿ]+)([!-/:-@\\[-`{-~]*)|(.*))$", re.MULTILINE)

    def __init__(self, content: str, remember: int = MAX_REMEMBERED):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.words, self.parts = Tokenizer.from_str(content), _Repeated(remember), _Repeated(remember)
        # Which ids end a word, if the vocabulary tells.
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True

    def encode(self, texts: list[str], end: bytes) -> list[bytes]:
        words, known = [t.encode().split() for t in texts], self.words
        missing = [w for w in set().union(*words) if w not in known]
        new = dict(zip(missing, self._new(missing)))
        known.update(new)
        ids = [b"".join(map(known.__getitem__, w)) + end for w in words]
        known.settle(new)
        return ids

    def _new(self, words: list[bytes]) -> list[bytes]:
        if not words:
            return []
        letters, marks, others = zip(*self._word.findall(b"\n".join(words).decode()))
        letters, parts = "\n".join(letters).lower().split("\n"), self.parts
        new = self._plain([p for p in set(letters) if p and p not in parts])
        new |= self._each([p for p in {"", *marks, *others} if p not in parts])
        parts.update(new)
        ids = [parts[a] + parts[b] + parts[c] for a, b, c in zip(letters, marks, others)]
        parts.settle(new)
        return ids

    def _plain(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of letters only, encoded as one text and parted where words end."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        stops = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
        if len(stops) != len(words):
            return self._each(words)
        data = ids.tobytes()
        return {w: data[a:b] for w, a, b in zip(words, [0, *stops], stops)}

    def _each(self, parts: list[str]) -> dict[str, bytes]:
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return {p: struct.pack(f"<{len(e.ids)}I", *e.ids) for p, e in zip(parts, found)}


def word_encoder(
    spark: SparkSession, tokenizer_path: str | None = None, remember: int = MAX_REMEMBERED, at_once: int = TEXTS_PER_LOOKUP
) -> Callable[[pa.Array], list[bytes]]:
    """Function from texts to token ids, packed as little-endian unsigned 32-bit integers.

    Every text's ids are followed by the end id; null and empty texts give just that.
    ``tokenizer_path`` names a tokenizer file whose words never join across white space; the
    driver reads and broadcasts it. Each worker remembers the ids of ``remember`` words and looks up the
    words of ``at_once`` texts together; more of either take memory and save encoding words again.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        content = spark.sparkContext.broadcast(f.read())

    def encode(texts: pa.Array) -> list[bytes]:
        t = remembered(("word ids", remember, content.value), lambda: _WordIds(content.value, remember))
        end, out = np.array([END_ID], "<u4").tobytes(), []
        for at in range(0, len(texts), at_once):
            out += t.encode([x or "" for x in texts.slice(at, at_once).to_pylist()], end)
        return out

    return encode


def _capacities(tokens: int, size: int) -> list[int]:
    """Sequences that together hold exactly ``tokens``: full ones, then ever smaller powers of two.

    A sequence whose length is a power of two is trained unpadded, so nothing is padded at all.
    """
    full, rest = divmod(tokens, size)
    return [size] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def assign(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Deal documents of these lengths: (document, start, length, sequence, offset) of each piece.

    A document that is too long for the room in the cheapest sequence goes where it leaves the least
    room, and is cut only if no sequence can take it whole.
    """
    capacity = _capacities(sum(lengths), size)
    room, costs, pieces = capacity.copy(), [0.0] * len(capacity), []
    heap = [(0.0, s) for s in range(len(room))]
    # Sequences by their free room, and a number whose bits tell which rooms occur.
    by_room: list[set[int]] = [set() for _ in range(size + 1)]
    for s, free in enumerate(room):
        by_room[free].add(s)
    rooms = sum(1 << r for r in range(1, size + 1) if by_room[r])

    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        start, left = 0, lengths[doc]
        while left:
            # An entry is stale once its sequence has taken more or is full.
            while heap[0][0] != costs[heap[0][1]] or not room[heap[0][1]]:
                heapq.heappop(heap)
            s, whole = heap[0][1], min(left, size)
            if room[s] < whole:
                fitting = rooms >> whole
                at = whole + (fitting & -fitting).bit_length() - 1 if fitting else rooms.bit_length() - 1
                s = next(iter(by_room[at]))
            n, free = min(left, room[s]), room[s]
            pieces.append((doc, start, n, s, capacity[s] - free))
            by_room[free].remove(s)
            if not by_room[free]:
                rooms ^= 1 << free
            room[s] -= n
            costs[s] += n + n * n / size
            if room[s]:
                if not by_room[room[s]]:
                    rooms |= 1 << room[s]
                by_room[room[s]].add(s)
                heapq.heappush(heap, (costs[s], s))
            start, left = start + n, left - n
    return pieces


def pack(
    docs: DataFrame,
    encode: Callable[[pa.Array], list[bytes]] = pa.Array.to_pylist,
    id_col: str = "doc_id",
    content_col: str = "text",
    size: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack documents into sequences of at most ``size`` tokens.

    ``encode`` turns the content column into packed 32-bit ids, in the tasks that pack them; without
    it, the column holds such ids already.

    One row per piece: (doc_id, start, length, ids, doc_tokens, sequence_id, offset), where ``start``
    counts the document's tokens before the piece and ``offset`` those before it in its sequence.
    Every token lies in exactly one piece. Documents without ids (null or empty) give no piece;
    a null id is carried along. Each task packs its own rows, without a shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held, tokens = TaskContext.get().partitionId() << 33, [], 0

        def packed() -> pa.RecordBatch:
            nonlocal first
            pieces = assign([len(ids) // 4 for _, ids in held], size)
            doc, start, length, seq, offset = zip(*pieces)
            columns = [
                pa.array([held[d][0] for d in doc], pa.int64()),
                pa.array(start, pa.int64()),
                pa.array(length, pa.int64()),
                pa.array([held[d][1][4 * a : 4 * (a + n)] for d, a, n in zip(doc, start, length)], pa.binary()),
                pa.array([len(held[d][1]) // 4 for d in doc], pa.int64()),
                pa.array([first + s for s in seq], pa.int64()),
                pa.array(offset, pa.int64()),
            ]
            first += max(seq) + 1
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for at in range(0, len(batch), TEXTS_PER_PASS):
                part = batch.slice(at, TEXTS_PER_PASS)
                encoded = list(zip(part.column(0).to_pylist(), encode(part.column(1))))
                for step in range(0, len(encoded), GROUP_STEP):
                    new = [(doc_id, ids) for doc_id, ids in encoded[step : step + GROUP_STEP] if ids]
                    held += new
                    tokens += sum(len(ids) // 4 for _, ids in new)
                    if tokens >= GROUP_TOKENS:
                        yield packed()
                        held, tokens = [], 0
                        give_back()
        if held:
            yield packed()
            held = []
        give_back()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(content_col).alias("content"))
    return rows.mapInArrow(run, _PIECES)
