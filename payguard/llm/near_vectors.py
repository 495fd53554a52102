"""Near-duplicate embedding vectors by Euclidean (p-stable) hashing and exact cosine checks.

Vectors are scaled to unit length, projected on random directions, and the projections cut into
steps; vectors that share all steps of one table land in one bucket. Buckets chain into candidate
groups, inside which every pair is compared by exact cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.llm.links import Labels, bucket_links, comparison_blocks
from payguard.llm.storage import stored
from payguard.llm.words import mix
from payguard.operators.graph import connected_components

MIN_COSINE = 0.98
# Width of a projection's steps, for unit vectors.
STEP = 1.6
# Chance that no table joins a pair of exactly the minimum cosine.
MISS_CHANCE = 1e-4
BLOCK_VECTORS = 2048


def _collision(distance: float) -> float:
    """Chance that two points at this distance fall into the same step of one projection."""
    r = STEP / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def _tables(vectors: int) -> tuple[int, int]:
    """(projections per table, tables): unrelated vectors should hardly ever meet among so many."""
    near, far = _collision(math.sqrt(2 - 2 * MIN_COSINE)), _collision(math.sqrt(2))
    projections = math.ceil(math.log(1000 * max(vectors, 1)) / -math.log(far))
    return projections, math.ceil(math.log(MISS_CHANCE) / math.log(1 - near**projections))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _bucket_keys(dimensions: int, projections: int, tables: int):
    def keys(vectors: pa.Array, salts: pa.Array) -> pa.Array:
        rng = np.random.default_rng(7)
        directions = rng.standard_normal((dimensions, projections * tables))
        offsets = rng.uniform(0, STEP, projections * tables)
        x = _matrix(vectors)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        steps = np.floor((x @ directions + offsets) / STEP).astype(np.int64).view(np.uint64)
        steps = mix(steps + mix(np.arange(projections * tables, dtype=np.uint64) + np.uint64(1)))
        h = np.add.reduce(steps.reshape(len(x), tables, projections), axis=2)
        h = mix(h ^ salts.to_numpy(zero_copy_only=False).view(np.uint64)[:, None])
        return pa.ListArray.from_arrays(np.arange(0, h.size + 1, tables, dtype=np.int32), h.view(np.int64).ravel())

    return F.arrow_udf(keys, "array<long>")


def _compare(group: pa.Table) -> pa.Table:
    """Compare the vectors of one task: each gets its number of links here and its smallest reach."""
    group = group.sort_by("node")
    nodes, side, copies = (group[c].to_numpy() for c in ("node", "side", "copies"))
    x = _matrix(group["vector"].combine_chunks())
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels, links = Labels(np, len(nodes)), np.zeros(len(nodes), np.int64)
    for i in range(len(nodes)):
        linked = (x @ x[i] >= MIN_COSINE) & ((side != side[i]) | (side[i] == 2))
        linked[i] = False
        links[i] = copies[linked].sum()
        others = np.flatnonzero(linked & (labels.of != labels.of[i]))
        if len(others):
            labels.merge(i, others)
    return pa.table({"node": nodes, "links": links, "reach": nodes[labels.of]})


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per row of ``vectors``: (id, n_links, component_id, kept).

    Vectors of equal, non-null label are linked from a cosine of 0.98 on, in double precision.
    ``n_links`` counts a vector's direct links, ``component_id`` is the smallest id that links
    reach, and ``kept`` marks that vector. Vectors that are null, empty, all zero, or hold a null,
    NaN or infinite part link with nothing, and neither do rows with a null id. All usable vectors
    must have one length. Other columns are ignored, whatever their names.
    """
    part = F.col("vector")
    usable = (
        F.col("label").isNotNull() & F.col("node").isNotNull() & (F.size(part) > 0)
        & ~F.exists(part, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & F.exists(part, lambda v: v != 0)
    )
    rows = vectors.select(
        F.col(id_col).cast("long").alias("node"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label")
    ).withColumn("usable", F.coalesce(usable, F.lit(False)))
    # Equal vectors count as one with copies; two 64-bit hashes stand for the vector.
    same = [F.xxhash64(F.lit(i), F.col("label"), F.col("vector")).alias(f"key{i}") for i in (1, 2)]
    keyed = rows.where("usable").select("node", "vector", F.xxhash64("label").alias("salt"), *same)
    keys = ["key1", "key2"]
    classes = stored(keyed.groupBy(*keys).agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    heads = keyed.dropDuplicates(["node", *keys]).join(classes, ["node", *keys])

    size = heads.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    bucket = _bucket_keys(size[1] or 1, *_tables(size[0]))
    candidates = connected_components(bucket_links(heads.withColumn("keys", bucket("vector", "salt")), "node", "keys"))
    tasks = comparison_blocks(candidates, BLOCK_VECTORS).join(heads.select("node", "vector", "copies"), "node")
    compared = stored(tasks.groupBy("component", "block").applyInArrow(_compare, "node long, links long, reach long"), "vector-links")
    groups = connected_components(compared.select(F.col("node").alias("a"), F.col("reach").alias("b")))
    counts = compared.groupBy("node").agg(F.sum("links").alias("links"))

    found = (
        classes.join(counts, "node", "left").join(groups, "node", "left")
        .select(*keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    placed = keyed.select("node", *keys).join(found, keys).select("node", "n_links", "component")
    alone = rows.where("not usable").select("node", F.lit(0).cast("long").alias("n_links"), F.col("node").alias("component"))
    return placed.union(alone).select(
        F.col("node").alias(id_col), "n_links", F.col("component").alias("component_id"), F.col("node").eqNullSafe(F.col("component")).alias("kept")
    )
