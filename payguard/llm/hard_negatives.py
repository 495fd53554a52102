"""Hard negatives for contrastive training: other-label vectors that score nearly as high as a positive.

All anchors are scored exactly against all vectors, in blocks, by the method of the Four Russians.
Components are turned into integers. For every eight dimensions, an anchor has a table of the sums of
all 256 subsets of its components. Vectors are cut into bit planes: one byte holds the same bit of
eight dimensions, and it is the index of the subset whose sum this plane adds to the inner product.
So a score is a few table lookups, shifted and added, instead of one product per dimension.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from payguard.llm.storage import stored
from payguard.operators.ordering import top_k_per_group

# Components are multiplied by this and rounded down.
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative scores between these hundredths of its positive's score.
LEAST_PERCENT, MOST_PERCENT = 50, 95
# Vectors and anchors that one task compares with each other, and anchors whose tables it holds at a time.
BLOCK_ROWS, TABLE_ANCHORS = 4096, 64

# Which of eight dimensions each of the 256 subsets holds.
_SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Bytes (plane, vector, eight dimensions), highest plane first, of integers less their minimum, and that minimum."""
    low = int(values.min(initial=0))
    raised = values - low
    bits = int(raised.max(initial=0)).bit_length()
    return np.array([np.packbits((raised >> b & 1).astype(np.uint8), axis=1) for b in reversed(range(bits))]), low


def inner_products(planes: np.ndarray, low: int, anchors: np.ndarray, n: int) -> np.ndarray:
    """Exact inner products (anchor, vector) of ``n`` vectors given as bit planes with some anchors."""
    groups = anchors.reshape(len(anchors), -1, 8)
    tables = [_SUBSETS @ groups[:, g].T for g in range(groups.shape[1])]
    scores = np.zeros((n, len(anchors)), np.int64)
    for plane in planes:
        scores <<= 1
        for g, table in enumerate(tables):
            scores += table[plane[:, g]]
    return (scores + low * anchors.sum(axis=1)).T


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers, filled up with zeros to ``width``."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _scored(anchors: pa.Table, rows: pa.Table):
    """Each anchor's number, with its scores against all rows."""
    if not len(anchors) or not len(rows):
        return
    width = -(-max(_longest(anchors), _longest(rows), 1) // 8) * 8
    planes, low = bit_planes(_matrix(rows["vector"], width))
    own = _matrix(anchors["vector"], width)
    for start in range(0, len(own), TABLE_ANCHORS):
        yield from enumerate(inner_products(planes, low, own[start : start + TABLE_ANCHORS], len(rows)), start)


def _longest(table: pa.Table) -> int:
    return int(np.diff(table["vector"].combine_chunks().offsets.to_numpy()).max(initial=0))


def _split(block: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The anchors of a block, and its other rows by id."""
    return block.filter(block["anchor"]), block.filter(pc.invert(block["anchor"])).sort_by("id")


def _nearest(block: pa.Table) -> pa.Table:
    """The first positives of each anchor among rows of its label."""
    anchors, rows = _split(block)
    ids, found = rows["id"].to_numpy(), []
    for i, scores in _scored(anchors, rows):
        anchor = anchors["id"][i].as_py()
        order = np.argsort(-scores, kind="stable")[: POSITIVES + 1]
        found += [(anchor, int(ids[j]), int(scores[j])) for j in order if ids[j] != anchor]
    return pa.table({n: pa.array([r[c] for r in found], pa.int64()) for c, n in enumerate(("anchor_id", "positive_id", "positive_score"))})


def _negatives(block: pa.Table) -> pa.Table:
    """For each anchor and positive, the first rows of other labels in the positive's range of scores."""
    anchors, rows = _split(block)
    ids, found = rows["id"].to_numpy(), []
    labels = pa.chunked_array([*anchors["label"].chunks, *rows["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
    own, labels = labels[: len(anchors)], labels[len(anchors) :]
    for i, scores in _scored(anchors, rows):
        other = np.flatnonzero(labels != own[i])
        order = other[np.argsort(-scores[other], kind="stable")]
        falling = -scores[order]
        for positive in anchors["positives"][i].as_py():
            score = positive["positive_score"]
            least, most = -(-LEAST_PERCENT * score // 100), MOST_PERCENT * score // 100
            start, end = np.searchsorted(falling, -most, "left"), np.searchsorted(falling, -least, "right")
            for j in order[start : min(end, start + NEGATIVES)]:
                found.append((anchors["id"][i].as_py(), positive["positive_id"], int(ids[j]), score, int(scores[j])))
    names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
    return pa.table({n: pa.array([r[c] for r in found], pa.int64()) for c, n in enumerate(names)})


def _in_blocks(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], by: list[str]) -> GroupedData:
    """Groups that pair every block of anchors with every block of rows, within equal values of ``by``."""
    a, b = sizes
    one = anchors.withColumns({"anchor": F.lit(True), "a": F.pmod(F.xxhash64("id"), F.lit(a)), "b": F.expr(f"explode(sequence(0L, {b - 1}L))")})
    two = rows.withColumns({"anchor": F.lit(False), "b": F.pmod(F.xxhash64("id"), F.lit(b)), "a": F.expr(f"explode(sequence(0L, {a - 1}L))")})
    return one.unionByName(two, allowMissingColumns=True).groupBy(*by, "a", "b")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row where ``is_anchor`` holds.

    A score is the inner product with the anchor, after components became floor(256 * x); it is exact
    while it fits into 64 bits. An anchor's positives are the five other rows of its label that score
    highest. Each positive gets the three highest-scoring rows of other labels whose score is 50 to 95 %
    of its own, ranked from 1; fewer if there are fewer. Equal scores are ranked by id.

    Rows take no part if their id, label or vector is null, or a component is null or not finite. Of
    rows with equal ids, the one with the smallest label and vector counts. Shorter vectors are
    filled up with zeros. Other columns are ignored.
    """
    x = F.col("x")
    usable = x.isNotNull() & F.col("label").isNotNull() & F.col("id").isNotNull()
    finite = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("x"), is_anchor.alias("anchor"))
    rows = rows.where(usable & finite).select("id", F.struct("label", F.transform("x", lambda v: F.floor(v * SCALE)).alias("vector"), "anchor").alias("row"))
    rows = stored(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "integer-vectors")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    sizes = tuple(math.ceil(t.count() / BLOCK_ROWS) or 1 for t in (anchors, rows))

    near = _in_blocks(anchors, rows, sizes, ["label"]).applyInArrow(_nearest, "anchor_id long, positive_id long, positive_score long")
    near = top_k_per_group(near, ["anchor_id"], [F.col("positive_score").desc(), F.col("positive_id")], POSITIVES)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = stored(anchors.join(near, anchors.id == near.anchor_id).drop("anchor_id"), "anchor-positives")

    result = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = _in_blocks(anchors, rows, sizes, []).applyInArrow(_negatives, result)
    best = top_k_per_group(found, ["anchor_id", "positive_id"], [F.col("negative_score").desc(), F.col("negative_id")], NEGATIVES)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
