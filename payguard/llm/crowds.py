"""Large candidate groups of texts, split by the rarest shingles of their members.

Pages under one site template share buckets and chain into one group, though few of them are near
copies. Two sets that reach the link limit must share one of the rarest shingles of each, whatever
order "rare" follows, as long as both follow the same one. Grouping anew by these shingles therefore
loses no link, and a template's shingles, which most members hold, no longer tie the group together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.llm.links import bucket_links
from payguard.llm.memory import give_back
from payguard.llm.storage import stored
from payguard.llm.words import mix
from payguard.operators.graph import connected_components

# Shingles that a smaller share of a group's members hold all count as equally rare. The share bounds
# the list of common ones, and changes only how well groups are split, never which links are found.
COMMON_SHARE = 0.02


def prefix_size(n_shingles: int, link_percent: int) -> int:
    """How many of its rarest shingles a set needs to share one with every set that reaches the limit."""
    return n_shingles + link_percent * -n_shingles // 100 + 1


def _common(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that at least the common share of these sets hold, at least two, with their counts."""
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    often = counts >= max(2, COMMON_SHARE * len(sets))
    return values[often], counts[often]


def _rarest(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray, link_percent: int) -> np.ndarray:
    """The rarest shingles of a set; ``common`` is sorted, and shingles outside it come first."""
    held = np.zeros(len(shingles), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        held = np.where(common[at] == shingles, counts[at], 0)
    return shingles[np.lexsort((shingles, held))[: prefix_size(len(shingles), link_percent)]]


def split_crowds(groups: DataFrame, texts: DataFrame, shingle_set: Callable, link_percent: int, most: int) -> DataFrame:
    """Split the groups of more than ``most`` members; the others stay as they are.

    ``groups`` has (node, component), ``texts`` has (node, __text). Members that share no rare shingle
    with another one have no partner, and no row in the result. A task reads at most about ``most`` texts.
    Both tables are read several times, so they should be stored ones.
    """
    crowds = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > most)
    if crowds.isEmpty():
        return groups
    crowds = crowds.withColumn("parts", F.ceil(F.col("members") / most).cast("int"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part")
    members = groups.join(crowds, "component").select("node", "component", "members", "parts", part).join(texts, "node")

    def sets(group: pa.Table) -> list[np.ndarray]:
        return [shingle_set((t.as_py() or "").encode()) for t in group["__text"]]

    def count(group: pa.Table) -> pa.Table:
        values, counts = _common(sets(group))
        same = {c: pa.repeat(group[c][0], len(values)) for c in ("component", "members", "parts")}
        give_back()
        return pa.table({**same, "shingle": values.view(np.int64), "n": counts})

    def keys(group: pa.Table, common: pa.Table) -> pa.Table:
        values = common["shingle"].to_numpy().view(np.uint64)
        order, salt = np.argsort(values), mix(group["component"].to_numpy()[:1].view(np.uint64))
        values, counts = values[order], common["n"].to_numpy()[order]
        found = [mix(_rarest(s, values, counts, link_percent) ^ salt).view(np.int64) for s in sets(group)]
        give_back()
        return pa.table({"node": group["node"], "keys": pa.array(found, pa.list_(pa.int64()))})

    counted = members.groupBy("component", "part").applyInArrow(count, "component long, members long, parts int, shingle long, n long")
    common = counted.groupBy("component", "members", "parts", "shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_SHARE * F.col("members"))
    common = common.select("component", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "shingle", "n")
    place = ["component", "part"]
    keyed = members.select("node", "__text", *place).groupBy(*place).cogroup(common.groupBy(*place)).applyInArrow(keys, "node long, keys array<long>")
    split = connected_components(bucket_links(stored(keyed, "rare-shingles"), "node", "keys"))
    return groups.join(crowds, "component", "left_anti").select("node", "component").unionByName(split)
