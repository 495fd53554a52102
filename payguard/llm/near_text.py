"""Near-duplicate documents by MinHash, odd sketches and exact word-shingle overlap.

1. Every document gets the set of its distinct five-word shingles, MinHash samples of that set,
   and an odd sketch: a bitmap that keeps, per bit, the parity of the samples hashed to it.
2. Documents with equal sets become one class. Bands of samples put classes into buckets, and
   buckets chain into candidate groups.
3. Large candidate groups are split by the rarest shingles of their members.
4. Inside a candidate group the set bits of two XORed sketches estimate the overlap; pairs that
   may reach the limit are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payguard.llm.crowds import split_crowds
from payguard.llm.links import Labels, bucket_links, comparison_blocks
from payguard.llm.memory import give_back
from payguard.llm.storage import stored
from payguard.llm.words import mix, word_hashes
from payguard.operators.graph import connected_components

SHINGLE_WORDS = 5
# Unless told otherwise, documents are linked from this overlap on, in hundredths of the union of their shingle sets.
LINK_PERCENT = 85
# Samples in a band. At an overlap of 0.85 a band meets with chance 0.85^6 = 0.38.
BAND_ROWS = 6
# There are enough bands for all of them to miss a pair at the limit with at most this chance.
BAND_MISS = 1.2e-5
SKETCH_BITS = 512
# Sketches that differ by this many standard errors more than at the limit still go to the exact check.
SKETCH_MARGIN = 4.5
BLOCK_DOCS = 512
WORDS_PER_PASS = 200_000

_SIGNATURE = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_hi", T.LongType()),
        T.StructField("set_lo", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
        T.StructField("sketch", T.BinaryType()),
    ]
)


@lru_cache(1)
def _word_factors() -> np.ndarray:
    rng = np.random.default_rng(20240301)
    return rng.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(1)
def _sample_factors(samples: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20240302)
    mul = rng.integers(0, 1 << 31, samples, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return mul, rng.integers(0, 1 << 32, samples, dtype=np.uint32)


def band_count(link_percent: int) -> int:
    """Bands that a pair at the link limit needs to meet in one of them, but for a chance of ``BAND_MISS``."""
    meets = (link_percent / 100) ** BAND_ROWS
    return math.ceil(math.log(BAND_MISS) / math.log1p(-meets)) if meets < 1 else 1


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of a text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text with fewer
    than five words has its whole word sequence as the one shingle; a text without words has none.
    """
    words = text.lower().split()
    n = len(words)
    if not n:
        return np.empty(0, np.uint64)
    odd = _word_factors()
    h = word_hashes(words)
    k = min(n, SHINGLE_WORDS)
    s = h[: n - k + 1] * odd[0]
    for i in range(1, k):
        s = s + h[i : n - k + 1 + i] * odd[i]
    return np.unique(mix(s + np.uint64(k)))


def _signatures(sets: list[np.ndarray], n_bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches of non-empty shingle sets."""
    n_samples = n_bands * BAND_ROWS
    mul, add = _sample_factors(n_samples)
    flat = np.concatenate(sets)
    low = (flat ^ (flat >> np.uint64(32))).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    samples = np.empty((len(sets), n_samples), np.uint32)
    for i in range(n_samples):
        samples[:, i] = np.minimum.reduceat(low * mul[i] + add[i], starts)
    tagged = mix(samples.astype(np.uint64) + (np.arange(1, n_samples + 1, dtype=np.uint64) << np.uint64(32)))
    bands = mix(np.add.reduce(tagged.reshape(len(sets), n_bands, BAND_ROWS), axis=2)).view(np.int64)
    at = (tagged % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(len(sets))[:, None] * SKETCH_BITS
    parity = np.bincount(at.ravel(), minlength=len(sets) * SKETCH_BITS) & 1
    return bands, np.packbits(parity.astype(np.uint8).reshape(len(sets), SKETCH_BITS), axis=1)


def _sign_texts(texts: pa.Array, n_bands: int) -> pa.Array:
    n, his, los, bands, sketches = [], [], [], [], []
    held, size = [], 0

    def flush():
        nonlocal held, size
        full = [s for s in held if len(s)]
        keys, bits = _signatures(full, n_bands) if full else (None, None)
        at = 0
        for s in held:
            n.append(len(s))
            if not len(s):
                his.append(None), los.append(None), bands.append(None), sketches.append(None)
                continue
            digest = xxhash.xxh3_128_intdigest(s.tobytes())
            his.append((digest >> 64) - (1 << 63)), los.append((digest & ((1 << 64) - 1)) - (1 << 63))
            bands.append(keys[at]), sketches.append(bits[at].tobytes())
            at += 1
        held, size = [], 0

    for t in texts:
        held.append(shingle_set((t.as_py() or "").encode()))
        size += len(held[-1])
        if size > WORDS_PER_PASS:
            flush()
    flush()
    give_back()
    return pa.StructArray.from_arrays(
        [
            pa.array(n, pa.int64()),
            pa.array(his, pa.int64()),
            pa.array(los, pa.int64()),
            pa.array(bands, pa.list_(pa.int64())),
            pa.array(sketches, pa.binary()),
        ],
        names=_SIGNATURE.names,
    )


def _most_differing_bits(link_percent: int) -> float:
    """Differing sketch bits that a pair at the link limit may show, with the margin."""
    j, samples, bits = link_percent / 100, band_count(link_percent) * BAND_ROWS, SKETCH_BITS
    # Each sample that differs flips two bits at random places, which may cancel out.
    flips = 2 * samples * (1 - j)
    one, two = (1 - 2 / bits) ** flips, (1 - 4 / bits) ** flips
    placing = bits / 4 * (1 - one**2) + bits * (bits - 1) / 4 * (two - one**2)
    sampling = 4 * samples * j * (1 - j) * one**2
    return bits / 2 * (1 - one) + SKETCH_MARGIN * math.sqrt(placing + sampling)


def _confirm(group: pa.Table, link_percent: int) -> pa.Table:
    """Compare the documents of one task; each row names the smallest document its own links reach."""
    order = np.argsort(group["node"].to_numpy(), kind="stable")
    nodes = group["node"].to_numpy()[order]
    side = group["side"].to_numpy()[order]
    texts = group["__text"]
    sets = [shingle_set((texts[int(i)].as_py() or "").encode()) for i in order]
    sizes = np.array([len(s) for s in sets])
    sketch = np.frombuffer(b"".join(group["sketch"][int(i)].as_py() for i in order), np.uint64).reshape(len(nodes), -1)
    labels, most = Labels(np, len(nodes)), _most_differing_bits(link_percent)
    for x in range(len(nodes) - 1):
        rest = slice(x + 1, None)
        near = np.bitwise_count(sketch[rest] ^ sketch[x]).sum(axis=1) <= most
        # Only pairs of the two parts, or all pairs of a part that meets itself.
        near &= ((side[rest] != side[x]) | (side[x] == 2)) & (labels.of[rest] != labels.of[x])
        near &= 100 * np.minimum(sizes[rest], sizes[x]) >= link_percent * np.maximum(sizes[rest], sizes[x])
        others = np.flatnonzero(near) + x + 1
        if not len(others):
            continue
        flat = np.concatenate([sets[y] for y in others])
        at = np.minimum(np.searchsorted(sets[x], flat), sizes[x] - 1)
        common = np.add.reduceat(sets[x][at] == flat, np.cumsum([0, *sizes[others[:-1]]]))
        linked = others[100 * common >= link_percent * (sizes[others] + sizes[x] - common)]
        if len(linked):
            labels.merge(x, linked)
    give_back()
    return pa.table({"a": nodes, "b": nodes[labels.of]})


def near_duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", link_percent: int = LINK_PERCENT) -> DataFrame:
    """One row per row of ``docs``: (id, n_shingles, component_id, kept).

    Documents are linked when their shingle sets share at least ``link_percent`` % of their union;
    ``component_id`` is the smallest id that links reach, and ``kept`` marks that document.
    Texts that are null, empty or blank have no shingles and link with nothing. Rows with a null
    id are returned with a null component and are kept. Repeated rows are returned as often as they
    come. Other columns of ``docs`` are ignored, whatever their names.
    """
    n_bands = band_count(link_percent)

    def sign(texts: pa.Array) -> pa.Array:
        return _sign_texts(texts, n_bands)

    def confirm(group: pa.Table) -> pa.Table:
        return _confirm(group, link_percent)

    rows = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("__text"))
    signed = stored(rows.withColumn("s", F.arrow_udf(sign, _SIGNATURE)("__text")).select("node", "s.*"), "signatures")

    sets = ["set_hi", "set_lo"]
    full = signed.where("node is not null and n_shingles > 0")
    classes = stored(full.groupBy(*sets).agg(F.min("node").alias("node")), "shingle-classes")
    heads = full.join(classes, ["node", *sets], "left_semi").dropDuplicates(["node", *sets])

    candidates = stored(connected_components(bucket_links(heads, "node", "bands")), "candidates")
    # Splitting and comparing read the candidates' texts only, not those of all documents again.
    texts = stored(candidates.select("node").join(rows, "node"), "candidate-texts")
    candidates = split_crowds(candidates, texts, shingle_set, link_percent, BLOCK_DOCS)
    tasks = comparison_blocks(candidates, BLOCK_DOCS)
    compared = tasks.join(heads.select("node", "sketch").dropDuplicates(["node"]), "node").join(texts, "node")
    links = compared.groupBy("component", "block").applyInArrow(confirm, "a long, b long")
    groups = connected_components(links)

    class_groups = classes.join(groups, "node", "left").select(
        *[F.col(c).alias(f"c_{c}") for c in sets], F.coalesce("component", "node").alias("component")
    )
    same = (signed.set_hi == class_groups.c_set_hi) & (signed.set_lo == class_groups.c_set_lo) & signed.node.isNotNull()
    out = signed.join(class_groups, same, "left").select(
        F.col("node").alias(id_col), "n_shingles", F.coalesce("component", "node").alias("component_id")
    )
    return out.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
