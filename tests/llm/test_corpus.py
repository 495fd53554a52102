"""Corpus operators against brute force, round trips and held-out labels, on rows made up here."""

import base64
import ctypes
import hashlib
import os
import random
import re
import time
import timeit
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

import corpus_pipeline
from payguard.llm import boilerplate, chat, crowds, fingerprints, links, memory, near_text, near_vectors, packing, quality, token_files
from payguard.llm.byte_bpe import BASIC_END, SPLIT_PATTERN, ByteBpe, Tokenizer
from payguard.llm.page_text import extract_text, main_text
from payguard.operators.graph import connected_components
from payguard.session import work_dir

DOCS = "doc_id long, text string, source string, component string"
ODD_TEXTS = [None, "", " \n\t ", "one two", "One  TWO", "x" * 30_000, "a b c d e " * 3_000, "é漢字 \x00 ’s 12!", "it's\r\n\r\n  ok 　."]


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def edited(rng, text, share):
    return " ".join(words(rng, 1) if rng.random() < share else w for w in text.split())


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for family in range(6):
        base = words(rng, rng.randint(40, 300))
        texts += [base, base.upper()] + [edited(rng, base, rng.choice([0.005, 0.01, 0.02, 0.05])) for _ in range(12)]
    texts += [words(rng, 80) for _ in range(40)]
    rows = [(i, t, f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5), {r[0]: r[1] for r in rows}


def components(ids, linked):
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_near_duplicates_match_brute_force(spark, corpus):
    docs, texts = corpus
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    near = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    want = components(list(texts), near)
    got = near_text.near_duplicate_texts(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), want[i], want[i] == i) for i in texts}


def test_pipeline_drops_copies_from_80_percent_on(spark):
    rng = random.Random(8)
    rows = []
    for pair, changed in enumerate([18, 20, 22, 24] * 5):
        # Of 204 words, 200 shingles; other words at the end take as many shingles from the union's common part.
        base = words(rng, 204).split()
        other = base[:-changed] + words(rng, changed).split()
        rows += [(2 * pair, " ".join(base), "s", ""), (2 * pair + 1, " ".join(other), "s", "")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()}
    copies = {2 * p + 1 for p, changed in enumerate([18, 20, 22, 24] * 5) if 100 * (200 - changed) >= 80 * (200 + changed)}
    assert len(copies) == 15 and kept == set(range(40)) - copies
    assert (near_text.band_count(85), near_text.band_count(80)) == (24, 38)


def test_near_duplicates_of_few_and_odd_rows(spark):
    rows = [(None, "a b c d e f", "s", ""), (3, "a b c d e f", None, ""), (3, "a b c d e f", None, ""), (1, "A b c d e f", "s", "")]
    got = near_text.near_duplicate_texts(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in got) == [(-1, -1, True), (1, 1, True), (3, 1, False), (3, 1, False)]
    assert near_text.near_duplicate_texts(spark.createDataFrame([], DOCS)).count() == 0


def test_pages_of_one_template_are_not_compared_with_each_other(spark):
    rng = random.Random(12)
    template = words(rng, 100)
    pages = [f"{template} {words(rng, 100)}" for _ in range(300)]
    # Near copies of some pages: a word changed at the end, or within the template.
    pages += [p.rsplit(" ", 1)[0] + " changed" for p in pages[:20]] + [p.replace(" ", " changed ", 1) for p in pages[10:30]]
    rows = [(i, p) for i, p in enumerate(pages)] + [(1000, ""), (1001, None), (1002, template)]
    texts = spark.createDataFrame(rows, "node long, __text string")
    one_group = texts.select("node", F.lit(0).cast("long").alias("component"))
    for most in (64, 2000):
        split = crowds.split_crowds(one_group, texts, near_text.shingle_set, 85, most).collect()
        group = {r.node: r.component for r in split}
        if most == 2000:
            assert group == {i: 0 for i, _ in rows}
            continue
        copies = {300 + i: i for i in range(20)} | {320 + i: 10 + i for i in range(20)}
        assert all(group[a] == group[b] for a, b in copies.items())
        sizes = Counter(group.values())
        assert sum(n * n for n in sizes.values()) < 20 * len(rows)


def test_sets_at_the_limit_share_a_rare_shingle():
    rng = np.random.default_rng(4)
    for percent in (80, 85, 100):
        for _ in range(300):
            n = int(rng.integers(1, 60))
            pool = rng.permutation(90).astype(np.uint64)
            a, b = np.sort(pool[:n]), np.sort(pool[int(rng.integers(0, 1 + n // 8)) : n + int(rng.integers(0, 1 + n // 8))])
            if 100 * len(np.intersect1d(a, b)) < percent * len(np.union1d(a, b)):
                continue
            common = np.sort(rng.permutation(90)[:30]).astype(np.uint64)
            rare = [set(crowds._rarest(s, common, common.astype(np.int64) % 7, percent).tolist()) for s in (a, b)]
            assert rare[0] & rare[1]


def test_large_groups_are_compared_in_blocks(spark):
    pairs = spark.range(50).select(F.col("id").alias("node"), F.lit(0).cast("long").alias("component"))
    rows = links.comparison_blocks(pairs, 8).collect()
    met = {}
    for a in rows:
        for b in rows:
            if a.block == b.block and a.node < b.node and (a.side != b.side or a.side == 2):
                met[a.node, b.node] = met.get((a.node, b.node), 0) + 1
    assert len(met) == 50 * 49 // 2 and set(met.values()) == {1}


def test_components_of_a_long_path(spark):
    path = spark.range(60).select((F.col("id") * 37 % 61).alias("a"), ((F.col("id") + 1) * 37 % 61).alias("b"))
    assert {r.component for r in connected_components(path).collect()} == {0}


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [c + rng.normal(size=16) * rng.choice([0.0, 0.05, 0.15]) for c in centres for _ in range(8)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], 0)]
    got = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    usable = {i: (np.array(v) / np.linalg.norm(v), k) for i, v, k in rows if (i < 1000 or i == 2001)}
    near = lambda a, b: a in usable and b in usable and usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.98
    ids = [r[0] for r in rows]
    want, degree = components(ids, near), {a: sum(near(a, b) for b in ids if b != a) for a in ids}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (degree[i], want[i]) for i in ids}


def test_bpe_equals_the_public_encoder_and_decodes(spark, corpus):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    public = tiktoken.Encoding("public", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs, texts = corpus
    bpe = ByteBpe(spark)
    got = docs.select("doc_id", bpe.encode("text").alias("ids")).withColumn("back", bpe.decode("ids")).collect()
    for r in got:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == public.encode_ordinary(text) and bytes(r.back) == text.encode()


def test_bpe_splits_like_the_published_pattern_and_faster_without_rare_characters():
    # Texts are made up for the test.
    plain = "It's  12 more words,\n\n \tÜber 'll ⅷ٣ 日本語 naïve\u3000 x\x85 end  "
    rare = plain + "\U0001f600\U0001f600 \U0001d400b\U0001d7ce1 \U00020000! 's" + plain
    every = " ".join(f"{chr(c)}a{chr(c)}1" for c in range(BASIC_END) if not 0xD800 <= c < 0xE000)
    t = Tokenizer({bytes([b]): b for b in range(256)}, 2)
    for text in ("", plain, rare, every):
        assert t.split(text) == regex.findall(SPLIT_PATTERN, text)
    words = "some words of a text " * 5000
    fast, slow = (min(timeit.repeat(lambda: t.split(x), number=1, repeat=5)) for x in (words, words + "\U0001f600"))
    assert fast < 0.7 * slow


def test_token_files_count_every_document(spark, corpus):
    docs, texts = corpus
    bpe, path = ByteBpe(spark, id_bytes=2), work_dir(spark, "token-file-test")
    ids = docs.select("doc_id", bpe.encode("text").alias("ids"))
    token_files.write_token_files(ids, path, 50256)
    want = {r.doc_id: r.n for r in ids.select("doc_id", (F.octet_length("ids") / 2).alias("n")).collect()}
    assert {r.doc_id: r.n_tokens for r in token_files.document_tokens(spark, path, 50256).collect()} == want
    token_files.write_token_files(ids.where("false"), path + "-empty", 50256)
    assert token_files.document_tokens(spark, path + "-empty", 50256).count() == 0
    place = lambda n: sorted(map(tuple, token_files.scan_token_files(spark, path + "/kind=tokens", 50256, block_tokens=n).collect()))
    assert place(7) == place(1 << 20)


def test_packing_keeps_every_token_without_padding(spark, corpus):
    from tokenizers import Tokenizer

    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs, texts = corpus
    pieces = packing.pack(docs, packing.word_encoder(spark)).collect()
    found, used = {i: b"" for i in texts}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found[p.doc_id]) // 4 and len(p.ids) == 4 * p.length
        found[p.doc_id] += bytes(p.ids)
        used.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, t in texts.items():
        assert np.frombuffer(found[i], "<u4").tolist() == public.encode(t or "", add_special_tokens=False).ids + [1]
    for spans in used.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [a for a, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0


def test_word_ids_remember_only_words_that_come_up_again():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        ids = packing._WordIds(f.read())
    rng = random.Random(8)
    common = words(rng, 50)
    # Made up for this test, with a marker, accents and punctuation that tokenizers treat in special ways.
    texts = [f"{common} {words(rng, 200)} É{i}x, it's <|endoftext|> ΑΣ. e\u0301 a..b" for i in range(40)]
    got = [t for text in texts for t in ids.encode([text], b"")]
    assert [np.frombuffer(t, "<u4").tolist() for t in got] == [e.ids for e in ids.tokenizer.encode_batch(texts, add_special_tokens=False)]
    every = Counter(w for t in texts for w in set(t.encode().split()))
    assert {w for w, n in every.items() if n > 2} <= set(ids.words)
    assert len(ids.words) < sum(n > 1 for n in every.values()) + 50 < len(every) / 2


@pytest.mark.skipif(not hasattr(ctypes.CDLL(None), "malloc_trim"), reason="needs the GNU C library")
def test_memory_between_objects_in_use_is_given_back():
    used = lambda: int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE")
    blocks = [np.ones(20_000, np.uint8) for _ in range(10_000)]
    full, blocks = used(), blocks[::100]
    memory.give_back()
    assert full - used() > 100_000_000 and len(blocks) == 100


def test_fingerprints_add_up(spark):
    rows = [("b one\nb two", "extra line"), ("", ""), ("x", "x\ny")]
    df = spark.createDataFrame(rows, "a string, b string")
    f, whole = fingerprints.fingerprint, F.concat_ws("\n", "b", "a")
    got = df.select(
        f(whole).alias("whole"), fingerprints.insert(f("a"), f("b")).alias("sum"), f("a").alias("a"),
        fingerprints.delete(f(whole), f("b")).alias("rest"), fingerprints.likeness(f("a"), f("a")).alias("same"),
    ).collect()
    assert all(r.whole == r["sum"] and r.a == r.rest and r.same == 1.0 for r in got)
    assert fingerprints.fingerprint_bytes(b"a\nb") == fingerprints.fingerprint_bytes(b"b\na") != fingerprints.fingerprint_bytes(b"a\nc")


def test_fingerprints_of_long_repetitive_texts_stay_alike(spark):
    f = fingerprints.fingerprint
    texts = spark.createDataFrame([("a " * 40_000, "a " * 20_000)], "a string, b string")
    assert texts.select(fingerprints.likeness(f("a"), f("b"))).first()[0] > 0.99


def test_boilerplate_is_judged_by_site(spark):
    menu = "Home | About"
    rows = [(i, f"{menu}\n\nstory {i} of s\nend {i}", "s", "c") for i in range(20)]
    rows += [(100 + i, menu if i == 0 else f"tale {i}", "t", "c") for i in range(20)]
    rows += [(200 + i, "the same copy\nof a page", "u", "c") for i in range(20)] + [(300, None, None, "c"), (301, "", None, "c")]
    got = {r.doc_id: r for r in boilerplate.drop_boilerplate_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[3].text == "\nstory 3 of s\nend 3" and got[3].n_dropped == 1 and got[3].component == "c"
    assert got[100].text == menu and got[205].n_dropped == 0 and got[300].text is None and got[301].text == ""
    assert boilerplate.drop_boilerplate_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_boilerplate_matches_brute_force_whatever_its_share_of_a_page(spark):
    rng = random.Random(12)
    rows = []
    for site, (pages, template) in enumerate((n, t) for n in (30, 300, 3000) for t in (1, 2, 3, 4, 9)):
        menu = [words(rng, 5) for _ in range(template)]
        for _ in range(pages):
            # A line of a section that a tenth of the pages share, and one that hardly any do.
            some = [f"section {site}"] * (rng.random() < 0.1) + [f"rare {rng.randrange(pages)}"]
            rows.append((len(rows), "\n".join([*menu, *some, words(rng, 5)]), f"s{site}", "c"))
    pages, carried = {}, {}
    for _, text, site, _ in rows:
        pages[site] = pages.get(site, 0) + 1
        for line in set(text.split("\n")):
            carried[site, line] = carried.get((site, line), 0) + 1
    many = lambda site, line: carried[site, line] >= boilerplate.MIN_PAGES and carried[site, line] > boilerplate.MAX_PAGE_SHARE * pages[site]
    got = {r.doc_id: r.text for r in boilerplate.drop_boilerplate_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: "\n".join(x for x in text.split("\n") if not many(site, x)) for i, text, site, _ in rows}


def test_near_copies_of_an_article_are_not_boilerplate(spark):
    rng = random.Random(6)
    article, menu = [words(rng, 12) for _ in range(12)], "Home | About"
    rows = []
    for i in range(90):
        # Every third page is the article with one line of its own.
        lines = [*article[: i % 12], words(rng, 12), *article[i % 12 + 1 :]] if i % 3 == 0 else [words(rng, 12) for _ in range(12)]
        rows.append((i, "\n".join([menu, *lines]), "s", "c"))
    got = {r.doc_id: r for r in boilerplate.drop_boilerplate_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i].text == text.removeprefix(menu + "\n") and got[i].n_dropped == 1 for i, text, _, _ in rows)


def test_quality_rules_hold_on_unseen_texts(spark):
    rng = random.Random(2)
    make = lambda good: words(rng, 60) + "." if good else " ".join(w.upper() + "!!" for w in words(rng, 60).split())
    rows = [(i, make(i % 4 > 0), "s", int(i % 4 > 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, quality int")
    seen = df.where("doc_id < 300")
    model = quality.fit_quality(seen.drop("quality"), seen.select("doc_id", "quality"))
    unseen = df.where("doc_id >= 300").withColumn("s", quality.statistics("text")).select("quality", model.score("s").alias("p")).collect()
    assert model.rules and np.mean([(r.p >= 0.5) == r.quality for r in unseen]) > 0.95
    none = quality.fit_quality(seen, seen.select("doc_id", "quality").where("false"))
    blank = spark.createDataFrame([(None,), ("",)], "text string").withColumn("s", quality.statistics("text"))
    assert [r.p for r in blank.select(none.score("s").alias("p")).collect()] == [0.5, 0.5]
    assert all(0 <= r.p <= 1 for r in blank.select(model.score("s").alias("p")).collect())


PAGE = """<html><head><title>no</title><script>var a = "</p>";</script></head><body><nav><a href="/">menu</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>ly
 said,<br>then a good deal more text that makes up the story.<p>Short.</p></article>
<section id="comments"><p>A reader says that this is a very long comment about the story.</p></section><footer>&copy; no</footer>"""


def test_page_text(spark):
    want = "Title & more First boldly said, then a good deal more text that makes up the story. Short."
    rows = spark.createDataFrame([(PAGE,), (None,), ("",), ("<p>open <a href='",)], "html string")
    assert [r.t for r in rows.select(extract_text("html").alias("t")).collect()] == [want, "", "", "open"]
    assert main_text("plain <i>te</i>xt") == "plain text"


def test_page_text_inside_wrappers_named_after_side_parts():
    story = "<p>A good deal of text that makes up the story.</p><p>Then there is some more of it to read.</p>"
    side = '<div class="sidebar"><p>Other stories</p><article><p>A teaser of another story.</p></article></div>'
    want = "A good deal of text that makes up the story. Then there is some more of it to read."
    assert main_text(f'<div class="content-sidebar-wrap"><main>{story}</main>{side}</div>') == want
    assert main_text(f'<body><div class="has-sidebar"><article>{story}</article>{side}</div></body>') == want
    assert main_text(f'<body><p>Home</p><div class="has-sidebar"><div>{story}</div></div></body>') == want
    comments = '<div id="comments">' + "<p>A reader has a very long opinion about this story.</p>" * 9 + "</div>"
    assert main_text(f"<body><div>{story}</div>{comments}</body>") == want
    assert main_text(f'<div class="ad">{story}</div><article><h1>Short</h1></article>') == "Short"
    assert main_text(f'<main><div class="has-sidebar"><div>{story}</div></div></main>') == want


def test_names_inside_an_article_do_not_remove_its_prose():
    long = "a good deal of text that makes up the story of the day"
    page = f"""<body><main><h1>Title</h1><p>{long}</p><h2 id="related-work">Related work</h2><p class="notice">Note {long}</p>
    <section id="social-impact"><p>Social {long}</p></section><div class="share-buttons"><p>Share this</p></div>
    <h2 id="menu-prices">Menu prices</h2><p>{long}</p><section id="comments"><p>A reader says {long}</p></section></main></body>"""
    assert main_text(page) == f"Title {long} Related work Note {long} Social {long} Menu prices {long}"


def test_long_tables_with_open_cells_are_read_quickly():
    cells = [f"cell {i} of a long table" for i in range(50_000)]
    began = time.process_time()
    assert main_text("<article><table><tr>" + "".join(f"<td>{c}" for c in cells) + "</table></article>") == " ".join(cells)
    assert time.process_time() - began < 10


def test_chat_windows_read_back(spark):
    # Made-up turns; some say what looks like the template's own marks.
    marks = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\| <\\\\|x <|n|>", None, "", "plain " * 30, "é漢\n"]
    rng, rows = random.Random(4), []
    for conv in [None, *range(12)]:
        for turn in range(rng.randint(1, 9)):
            role = "system" if turn == 0 and rng.random() < 0.5 else ["user", "assistant"][turn % 2]
            rows.append((conv, turn, role, rng.choice(marks), "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, window string")
    windows = chat.format_conversations(turns, F.length, 120, 60)
    assert windows.where("repeated_turns > 0").count() > 0
    got = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for conv in {r[0] for r in rows}:
        said = [(r[2], r[3] or "") for r in rows if r[0] == conv]
        learnt = "".join(t for role, t in said if role == "assistant")
        r = got[conv]
        assert r.n_turns == len(said) and r.loss_chars == len(learnt)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{t}\n" for a, t in said).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_chat_windows_of_short_turns_stay_within_the_budget(spark):
    # Made-up turns: one conversation of short ones, one of empty ones.
    rows = [(c, t, ["user", "assistant"][t % 2], "ok <|" if c else "") for c in range(2) for t in range(60)]
    encode = ByteBpe(spark).encode
    count = lambda text: F.octet_length(encode(text)) / 4
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.format_conversations(turns, count, 256, 64).withColumn("again", count(F.col("text"))).collect()
    assert {w.conv_id for w in windows if w.window > 2} == {0, 1}
    assert all(w.again == w.n_tokens <= 256 for w in windows)
