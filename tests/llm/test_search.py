"""Searches over the corpus (contamination, ranked words, hard negatives) against brute force, on rows made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payguard.llm import contamination, hard_negatives, lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Documents and test items over few words, so that equal words, passages and scores are common."""
    rng = random.Random(11)
    some = lambda n: " ".join(rng.choice(["a", "B", "cc", "é", "d1", "漢字", "e", "f"]) for _ in range(n))
    items = [(i, some(rng.choice([1, 3, 9, 10, 11, 30]))) for i in range(14)] + [(90, None), (91, " . "), (92, "a " * 40), (93, "zz yy"), (94, "only here"), (94, "cc")]
    docs = [None, "", "\n.-", "a", "A a,a" * 7, "a " * 5_000, "ZZ\tyy", "zz-yy zz", "x" * 20_000]
    for _ in range(120):
        item = rng.choice(items)[1] or ""
        docs.append(some(rng.choice([0, 5, 40])) + rng.choice([" ", "! ", "x"]) + item[rng.choice([0, 0, 3]) :] + " " + some(rng.choice([0, 8])))
    docs = [(i, t, "clash") for i, t in enumerate(docs)]
    return docs + docs[-3:], items


def frames(spark, texts):
    docs, items = texts
    return spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(4), spark.createDataFrame(items, "item_id long, text string")


def test_contamination_matches_brute_force(spark, texts):
    windows = {}
    for item, text in texts[1]:
        w = words(text)
        k = min(len(w), contamination.WINDOW_WORDS)
        for i in range(len(w) - k + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + k]), set()).add(str(item))
    want = []
    for doc, text, _ in texts[0]:
        w, hit, items = words(text), set(), set()
        for k in {len(x) for x in windows}:
            for i in range(len(w) - k + 1):
                if tuple(w[i : i + k]) in windows:
                    hit |= set(range(i, i + k))
                    items |= windows[tuple(w[i : i + k])]
        want.append((doc, len(w), len(hit), sorted(items), bool(hit)))
    got = contamination.find_contamination(*frames(spark, texts)).collect()
    assert sorted(map(tuple, got)) == sorted(want) and any(r[4] for r in want) and not all(r[4] for r in want)


def test_shared_windows_share_a_fingerprint_in_the_same_place():
    rng = np.random.default_rng(4)
    for window in range(1, 11):
        for _ in range(40):
            shared = rng.integers(0, 3, window).astype(np.uint64)
            places = []
            for before, after in rng.integers(0, 12, (2, 2)):
                text = np.concatenate([rng.integers(0, 3, before).astype(np.uint64), shared, rng.integers(0, 3, after).astype(np.uint64)])
                at, prints = contamination.winnow(text, np.arange(len(text), 0, -1), window)
                places.append({(a - before, p) for a, p in zip(at, prints) if before <= a <= before + window - contamination.gram_words(window)})
            assert places[0] & places[1]


@pytest.mark.parametrize("part_words, queries_per_block", [(10**6, 1000), (900, 4)])
def test_search_matches_brute_force(spark, texts, monkeypatch, part_words, queries_per_block):
    monkeypatch.setattr(lexical_search, "PART_WORDS", part_words)
    monkeypatch.setattr(lexical_search, "QUERIES_PER_BLOCK", queries_per_block)
    docs = [(i, Counter(words(t))) for i, t, _ in texts[0] if words(t)]
    n, total = len(docs), sum(c.total() for _, c in docs)
    df = Counter(w for _, c in docs for w in c)
    queries, want = {}, []
    for item, text in texts[1]:
        queries.setdefault(item, set()).update(words(text))
    for item, query in queries.items():
        scores = []
        for i, c in docs:
            m = 10 + 90 * c.total() * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in query if w in c), i))
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1) if s < 0]
    frame, items = frames(spark, texts)
    index = lexical_search.index_documents(frame)
    assert sorted(map(tuple, lexical_search.search(index, items).collect())) == sorted(want)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(4, 11))
    rows = [(i, [float(x) for x in np.round(base[i % 4] + rng.normal(size=11) * 0.6, 1)], int(rng.integers(0, 4)), "clash") for i in range(160)]
    odd = [(200, None, 1), (205, [1.0, None], 1), (210, [math.nan] * 11, 1), (215, [math.inf] * 11, 1), (220, [1.0] * 11, None), (None, [1.0] * 11, 1), (225, [], 1), (230, [2.5, -1.0], 2)]
    rows += [(*r, "clash") for r in odd] + rows[:5]
    used = {i: (label, [math.floor(256 * x) for x in v] + [0] * (11 - len(v))) for i, v, label, _ in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for a in (i for i in used if i % 5 == 0):
        scored = sorted((-sum(x * y for x, y in zip(v, used[a][1])), i, label) for i, (label, v) in used.items() if i != a)
        for p, positive, _ in [r for r in scored if r[2] == used[a][0]][:5]:
            fit = [(s, i) for s, i, label in scored if label != used[a][0] and 50 * -p <= 100 * -s <= 95 * -p][:3]
            want += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fit, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, anchor string")
    for block in (4096, 30):
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
        got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()
        assert sorted(map(tuple, got)) == sorted(want) and want


def test_empty_tables(spark, texts):
    docs, items = frames(spark, texts)
    none, no_items = docs.where("false"), items.where("false")
    assert contamination.find_contamination(none, items).count() == 0
    assert not any(r.contaminated for r in contamination.find_contamination(docs, no_items).collect())
    assert lexical_search.search(lexical_search.index_documents(none), items).count() == 0
    assert lexical_search.search(lexical_search.index_documents(docs), no_items).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(True)).count() == 0
