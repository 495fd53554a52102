"""Ranked word search: best-first descent through document intervals, bounded by range-maximum tables.

``index_documents`` stores posting lists: for each term, the documents of one segment that hold it.
``search`` joins them with the terms of the queries, so the lists of other terms are never loaded,
and deals them into parts of bounded size. Inside a part, each list gets a sparse table that tells at
once which document of an interval scores highest for the term. The sum of these maxima over a
query's terms bounds every document of the interval. The intervals with the highest bounds are split
at their strongest document, which is scored in full, until no interval left can beat the documents
found. Documents are placed by length within a part, which makes the bounds tight.

With N documents that have words, L words in all of them, and df documents that hold a term, a document
of n words that holds the term tf times scores ``weight * (1e9 * tf div (1000 * tf + 8 * m))`` for it, where
``weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m = 10 + 90 * n * N div L``, in 64-bit integers.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.llm.storage import stored
from payguard.llm.words import plain_words
from payguard.operators.ordering import top_k_per_group

# Words of the documents in one segment of the index, and in one part of a search.
SEGMENT_WORDS = 1_000_000
PART_WORDS = 6_000_000
# Queries that are answered together in one task.
QUERIES_PER_BLOCK = 1_000
# Intervals split at a time.
WIDTH = 64

_INDEX = pa.schema(
    [("segment", pa.int64()), ("term", pa.string()), ("size", pa.int64()), ("docs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32()))]
)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(values))


def _segment(number: int, ids: list[int], texts: list[tuple], words: dict) -> Iterator[pa.RecordBatch]:
    """A segment's directory and posting lists; ``texts`` holds each document's term numbers and counts."""
    lengths = np.array([c.sum() for _, c in texts], np.int32)
    directory = [[number], pa.array([None], pa.string()), [len(ids)], _lists(np.array(ids, np.int64), np.array([0, len(ids)])), _lists(lengths, np.array([0, len(ids)]))]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in directory], schema=_INDEX)
    terms, counts = (np.concatenate(c) for c in zip(*texts))
    place = np.repeat(np.arange(len(ids)), [len(t) for t, _ in texts])
    order = np.argsort(terms, kind="stable")
    sizes = np.bincount(terms, minlength=len(words))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    names = pa.array([w.decode() for w in words], pa.string())
    lists = [pa.array(np.full(len(words), number)), names, pa.array(sizes), _lists(place[order], ends), _lists(counts[order].astype(np.int32), ends)]
    yield pa.RecordBatch.from_arrays(lists, schema=_INDEX)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    ids, texts, size, words = [], [], 0, defaultdict(count().__next__)
    for batch in batches:
        for doc, text in zip(batch["id"], batch["text"]):
            found = plain_words(text.as_py())
            if found:
                texts.append(np.unique(np.fromiter(map(words.__getitem__, found), np.int64, len(found)), return_counts=True))
                ids.append(doc.as_py())
                size += len(found)
            if size >= SEGMENT_WORDS:
                yield from _segment(number, ids, texts, words)
                number, ids, texts, size, words = number + 1, [], [], 0, defaultdict(count().__next__)
    if ids:
        yield from _segment(number, ids, texts, words)


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store an index of all words of all documents: (segment, term, size, docs, counts).

    The row of a segment without a term is its directory: the ids of its documents and their numbers of
    words. The other rows hold, for one term, the places in that directory of the documents with the
    term, and how often each has it. Texts that are null or hold no word, and rows with a null id, are
    left out; rows that repeat an id are documents of their own. Other columns are ignored.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return stored(rows.mapInArrow(_segments, "segment long, term string, size long, docs array<long>, counts array<int>"), "postings")


def terms(text: Column | str) -> Column:
    """Distinct words of a text: runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([[w.decode() for w in set(plain_words(t.as_py()))] for t in texts], pa.list_(pa.string()))

    return F.arrow_udf(run, "array<string>")(F.col(text).cast("binary"))


class Postings:
    """Posting lists of one part, and their range-maximum tables.

    List ``t`` lies at ``start[t]`` to ``end[t]`` of ``docs`` and ``scores``, in ascending order of documents.
    ``scores`` are above 0.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, scores: np.ndarray, n_terms: int, ids: np.ndarray):
        sizes = np.bincount(term, minlength=n_terms)
        # The longest lists come first, so that each further level of the table covers fewer of them.
        by_size = np.argsort(-sizes, kind="stable")
        self.number = np.empty(n_terms, np.int64)
        self.number[by_size] = np.arange(n_terms)
        sizes = sizes[by_size]
        self.end = np.cumsum(sizes)
        self.start = self.end - sizes
        self.ids = ids
        key = self.number[term] * len(ids) + doc
        order = np.argsort(key)
        self.key, self.docs, self.scores = key[order], doc[order], scores[order]
        # Level j holds the place of the highest score among the 2^j from each place on.
        levels, reach = [np.arange(len(key), dtype=np.int32)], 1
        while 2 * reach <= sizes.max(initial=0):
            n = self.end[np.count_nonzero(sizes >= 2 * reach) - 1] - 2 * reach + 1
            left, right = levels[-1][:n], levels[-1][reach : reach + n]
            levels.append(np.where(self.scores[right] > self.scores[left], right, left))
            reach *= 2
        self.level_start = np.cumsum([0] + [len(x) for x in levels[:-1]])
        self.table = np.concatenate(levels)

    def strongest(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals given by their range in each list: the highest possible score, and the document
        with the highest score for any one term."""
        size = high - low
        filled = size > 0
        level = np.where(filled, np.frexp(size)[1] - 1, 0)
        at = self.level_start[level]
        first = self.table[np.where(filled, at + low, 0)]
        second = self.table[np.where(filled, at + high - (1 << level), 0)]
        top = np.where(self.scores[second] > self.scores[first], second, first)
        score = np.where(filled, self.scores[top], 0)
        return score.sum(axis=1), self.docs[top[np.arange(len(top)), score.argmax(axis=1)]]

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` documents that score highest for a query's terms; equal scores by id."""
        t = self.number[terms]
        base = t * len(self.ids)
        ids, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
        low, high = self.start[t][None], self.end[t][None]
        bound, doc = self.strongest(low, high)
        while len(bound):
            pick = np.argpartition(-bound, WIDTH)[:WIDTH] if len(bound) > WIDTH else np.arange(len(bound))
            split = doc[pick]
            at = np.searchsorted(self.key, base + split[:, None])
            there = np.minimum(at, len(self.key) - 1)
            held = self.key[there] == base + split[:, None]
            ids = np.concatenate([ids, self.ids[split]])
            scores = np.concatenate([scores, np.where(held, self.scores[there], 0).sum(axis=1)])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
            if len(ids) == k:
                least = scores[-1]
            # What is left of each interval lies before and after its split; equal bounds may still win by id.
            new_low, new_high = np.concatenate([low[pick], at + held]), np.concatenate([at, high[pick]])
            new_bound, new_doc = self.strongest(new_low, new_high)
            keep, new = bound >= least, new_bound >= least
            keep[pick] = False
            low, high = np.concatenate([low[keep], new_low[new]]), np.concatenate([high[keep], new_high[new]])
            bound, doc = np.concatenate([bound[keep], new_bound[new]]), np.concatenate([doc[keep], new_doc[new]])
        return ids, scores


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of an array column, and how many each row has."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()


def _answer(n_docs: int, n_words: int, k: int) -> Callable[[pa.Table], pa.Table]:
    """What finds the best documents of one part for the queries of one block."""

    def run(part: pa.Table) -> pa.Table:
        directory = part.filter(pc.is_null(part["term"])).sort_by("segment")
        ids, sizes = _flat(directory["docs"])
        lengths = _flat(directory["counts"])[0].astype(np.int64)
        by_length = np.lexsort((ids, lengths))
        place = np.empty_like(by_length)
        place[by_length] = np.arange(len(ids))

        lists = part.filter(pc.is_valid(part["term"]))
        if not len(lists):
            return pa.table({"query": pa.array([], part["queries"].type.value_type), "doc_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        names = lists["term"].combine_chunks().dictionary_encode()
        docs, held = _flat(lists["docs"])
        tf = _flat(lists["counts"])[0].astype(np.int64)
        before = (np.cumsum(sizes) - sizes)[np.searchsorted(directory["segment"].to_numpy(), lists["segment"].to_numpy())]
        docs = docs + np.repeat(before, held)
        m = 10 + 90 * lengths[docs] * n_docs // n_words
        scores = np.repeat(lists["weight"].to_numpy(), held) * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        term = np.repeat(names.indices.to_numpy().astype(np.int64), held)
        some = scores > 0
        postings = Postings(term[some], place[docs[some]], scores[some], len(names.dictionary), ids[by_length])

        # A term's queries stand in each of its rows; one is enough.
        first = np.unique(names.indices.to_numpy(), return_index=True)[1]
        asked = lists["queries"].combine_chunks().take(pa.array(first))
        queries = asked.flatten().dictionary_encode("encode")
        number = queries.indices.to_numpy()
        term = np.repeat(np.arange(len(first)), pc.list_value_length(asked).to_numpy())[np.argsort(number, kind="stable")]
        found = [postings.best(t, k) for t in np.split(term, np.cumsum(np.bincount(number))[:-1])]
        who = np.repeat(np.arange(len(found)), [len(i) for i, _ in found])
        ids, scores = (np.concatenate(c) for c in zip(*found))
        return pa.table({"query": queries.dictionary.take(pa.array(who)), "doc_id": ids, "score": scores})

    return run


def search(index: DataFrame, queries: DataFrame, k: int = 10, query_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each query: (query id, rank, doc_id, score).

    All documents with a score above 0 compete; equal scores are ranked by document id. A query's terms
    count once each, and rows with the same query id are one query with the terms of all their texts.
    A query without words, or whose words no document holds, has no row.
    """
    totals = index.where("term is null").agg(F.sum("size").alias("docs"), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)).alias("words")).first()
    n_docs, n_words = totals.docs or 0, totals.words or 1
    blocks = math.ceil(queries.select(query_col).distinct().count() / QUERIES_PER_BLOCK) or 1
    asked = queries.select(F.col(query_col).alias("query"), F.explode(terms(text_col)).alias("term")).distinct()
    asked = asked.groupBy("term", F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")).agg(F.collect_list("query").alias("queries"))
    asked = stored(asked, "query-terms")

    held = index.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("size").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(float(2 * n_docs + 2)) / (2 * F.col("df") + 1)))
    asked = stored(asked.join(held, "term").select("term", "block", "queries", weight.alias("weight")), "weighted-terms")

    directories = index.where("term is null").select("*", F.expr(f"explode(sequence(0L, {blocks - 1}L))").alias("block"))
    lists = index.join(asked, "term").unionByName(directories, allowMissingColumns=True)
    part = F.pmod(F.xxhash64("segment"), F.lit(math.ceil(n_words / PART_WORDS)))
    result = queries.select(F.col(query_col).alias("query")).schema.add("doc_id", "long").add("score", "long")
    found = lists.withColumn("part", part).groupBy("part", "block").applyInArrow(_answer(n_docs, n_words, k), result)
    best = top_k_per_group(found, ["query"], [F.col("score").desc(), F.col("doc_id")], k)
    return best.select(F.col("query").alias(query_col), "rank", "doc_id", "score")
