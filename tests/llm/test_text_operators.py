"""The text-corpus operators against brute force, the tokenizer library and made-up odd rows."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kpiforge.llm import decontamination, embedding_links, mixing, ngram_join, page_text, perspectives, repeats, token_counts, token_files, toxicity
from kpiforge.llm.graphs import connected_components
from kpiforge.llm.pieces import default_tokenizer

SCHEMA = "doc_id long, text string, source string, n int, score double"
WORDS = [f"w{i}" for i in range(400)]


def _docs(spark, texts, sources=None):
    """Documents with columns that operators might use themselves."""
    rows = [(i, t, sources[i] if sources else "s", 1, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _corpus(seed=3, n=60):
    """Made-up texts: random ones, copies, near copies, shared passages and odd cases."""
    rng = random.Random(seed)
    passage = " ".join(rng.choices(WORDS, k=40))
    texts = [None, "", " \t\n", "one two", "One  TWO", "naïve 漢字 😀 it's", "<|endoftext|> x", "ab" * 3000, " ".join(rng.choices(WORDS, k=6000))]
    while len(texts) < n:
        base = rng.choices(WORDS, k=rng.randint(30, 200))
        texts += [" ".join(base), " ".join(base), " ".join(base[:10] + [passage] + base[10:])]
        for _ in range(3):
            copy = list(base)
            for _ in range(rng.randint(1, 4)):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.random())
            texts.append(" ".join(copy))
    return texts


def _groups(n, links):
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(200, i) for i in range(201, 260)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame([*links, (None, 3), (4, 4)], "a long, b long")).collect()}
    want = _groups(260, links)
    assert all(got.get(i, i) == want[i] for i in range(260))
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    # Made-up short texts, each followed by itself with a word appended: the longer one's front holds more.
    short = [[f"p{n}x{k}" for k in range(n)] for n in range(9, 49)]
    texts = _corpus() + [" ".join(words + more) for words in short for more in ([], ["more"])]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = _groups(len(texts), links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(_docs(spark, texts), 4, 85).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in range(len(texts))}
    kept = ngram_join.one_of_each(_docs(spark, texts).union(_docs(spark, texts[:6])), 4, 85)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want)) and kept.columns == _docs(spark, texts).columns


def test_group_of_copies_around_the_threshold(spark):
    """Copies of one text with one to five changed words: some pairs are similar enough, most aren't."""
    rng = random.Random(11)
    first = [f"w{k}" for k in range(120)]
    texts = []
    for _ in range(150):
        words = list(first)
        for at in rng.sample(range(120), rng.randint(1, 5)):
            words[at] = f"x{rng.randrange(40)}"
        texts.append(words)
    sets = [{tuple(w[k : k + 4]) for k in range(len(w) - 3)} for w in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(docs, ngram=4, percent=85).collect()}
    assert 1 < len(set(root)) < len(root)
    assert got == dict(enumerate(root))


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 2**63, 3000).astype(np.uint64)
    for size in (0, 1, 30, 400, 2500):
        a, b = (np.unique(rng.choice(pool, size)) for _ in range(2))
        bits = sum(int(x).bit_count() for x in (ngram_join.parity_sketch(a) ^ ngram_join.parity_sketch(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))


def test_repeats_match_brute_force(spark):
    texts, seen, want = _corpus(), set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = True
            seen.add(data[s : s + 100])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        want[i] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: tuple(r)[1:] for r in repeats.without_repeats(_docs(spark, texts)).collect()}
    assert got == want


def test_token_counts_and_files_match_the_library(spark, tmp_path):
    rng = random.Random(5)
    signs = ["a", " ", "  ", "\n", "'", "s", "re", "ll", "1", "!", "é", "漢", "😀", "the", "\r", "<|endoftext|>", "ing", " ", "\x1c"]
    texts = _corpus() + ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(400)]
    library = Tokenizer.from_file(default_tokenizer())
    ids = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    docs = _docs(spark, texts)
    counted = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, default_tokenizer()).collect()}
    assert counted == {i: (len((t or "").encode()), len(x)) for i, (t, x) in enumerate(zip(texts, ids))}
    token_files.write_token_files(docs.repartition(5), default_tokenizer(), str(tmp_path / "files"), length=64)
    got = sorted(tuple(r) for r in token_files.read_token_files(spark, str(tmp_path / "files")).collect())
    start, want = 0, []
    for i, x in enumerate(ids):
        x = np.array([*x, 2], "<u4")
        want.append((i, start, len(x), zlib.crc32(x.tobytes())))
        start += len(x)
    assert got == want


def test_mix_reaches_targets(spark):
    assert mixing.capped_shares(15, [5, 2, 1], [4, 100, 100]) == pytest.approx([4, 22 / 3, 11 / 3])
    rng = random.Random(2)
    texts = [" ".join(["w"] * rng.randint(0, 60)) for _ in range(900)] + [None]
    sources = [rng.choice(["a", "a", "a", "B", "é", None]) for _ in texts]
    rows = mixing.mix_sources(_docs(spark, texts, sources)).collect()
    assert len(rows) == len(texts) and all(r.taken <= 2 * r.size for r in rows)
    for source in {*sources}:
        own = [r for r in rows if sources[r.doc_id] == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size
    assert mixing.mixed_documents(_docs(spark, texts, sources)).count() == sum(r.copies for r in rows)


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = np.concatenate([c + rng.normal(size=(25, 16)) * s for c, s in zip(centres, np.linspace(0.05, 0.5, 12))])
    rows = [v.tolist() for v in vectors] + [vectors[0].tolist()] * 3 + [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0], [1.0, 2.0]]
    unit = np.concatenate([vectors, vectors[:1], vectors[:1], vectors[:1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want = _groups(len(rows), zip(*np.nonzero(np.triu(near, 1))))
    links = [int(near[i].sum()) - 1 if i < len(unit) else 0 for i in range(len(rows))]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_links.linked_vectors(frame).collect()}
    assert got == {i: (links[i], want[i], want[i] == i) for i in range(len(rows))}


def test_benchmark_items_in_long_documents(spark):
    rng = random.Random(6)
    items = [" ".join(rng.choices(WORDS, k=k)) for k in (8, 15, 20, 33, 59)] + [None, "", "two words"]
    noise = lambda k: " ".join(rng.choices(WORDS, k=k))
    texts = [noise(5000) + " " + items[i] + ", " + noise(3000) for i in range(5)] + [items[1].upper(), noise(300), None, "", "Two words!"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in decontamination.benchmark_matches(_docs(spark, texts), benchmark).collect())
    assert got == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 1), (9, 7)]
    clean = decontamination.without_benchmark(_docs(spark, texts), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [6, 7, 8]


def test_edited_benchmark_items_match_all_pairs(spark):
    """Made-up items of 5 to 120 words in long documents, whole or with words changed, some below the wanted share."""
    rng = random.Random(21)
    items = [[f"q{i}n{k}" for k in range(rng.choice([5, 7, 12, 30, 60, 120]))] for i in range(60)]
    texts = []
    for i in range(240):
        item = list(items[i % 60])
        for at in rng.sample(range(len(item)), min(len(item), rng.choice([0, 1, 1, 2, 4]))):
            item[at] = "edited"
        cut = rng.randrange(len(item))
        filler = [rng.choices(WORDS, k=rng.randint(0, 700)) for _ in range(3)]
        texts.append(" ".join(filler[0] + item[:cut] + (filler[1] if i % 5 == 0 else []) + item[cut:] + filler[2]))
    shingles = lambda words: {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
    held, wanted = [shingles(t.split()) for t in texts], [shingles(w) for w in items]
    want = {(d, i): (len(h & w), len(w)) for d, h in enumerate(held) for i, w in enumerate(wanted) if len(h & w) >= 0.8 * len(w)}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.n_shared, r.n_item) for r in decontamination.benchmark_matches(_docs(spark, texts), benchmark).collect()}
    assert got == want and any(a < b for a, b in want.values()) and len(want) < 240


def test_short_benchmark_items_are_never_missed():
    rng = np.random.default_rng(9)
    texts = [" ".join(f"i{k}w{n}" for n in range(5 + k % 3)) for k in range(2000)]
    for more in ([], ["a b c d e f g h i j k l m n"]):
        items = decontamination.Items(list(range(2000 + len(more))), pa.array(texts + more), 5)
        for k in range(2000):
            noise = rng.integers(0, 2**63, 100).astype(np.uint64)
            document = np.concatenate([noise[:43], items.sets[k], noise[43:]])
            assert [*items.inside(document, 0.8)] == [(k, 1 + k % 3, 1 + k % 3)]


def test_toxicity_learns_pairs_and_ranks_held_out_texts(spark):
    rng = random.Random(8)
    # Made-up rule: only an insult together with a group is toxic.
    texts, toxic = [], []
    for _ in range(1600):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        texts.append(" ".join(rng.choices(WORDS, k=20) + ["awful"] * insult + ["outsiders"] * group))
        toxic.append(int(insult and group))
    docs = _docs(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 1200] + [(3, None), (None, 1)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.fit_on_labels(docs, labels), "score")
    got = {r.doc_id: r.score for r in scored.collect()}
    assert scored.columns.count("score") == 1 and len(got) == len(texts) + 2 and all(0 <= s <= 1 for s in got.values())
    right = sum((got[i] >= 0.5) == toxic[i] for i in range(1200, 1600))
    assert right >= 390
    nothing = toxicity.fit_on_labels(docs, labels.where("false"))
    assert {r.score for r in toxicity.with_toxicity(docs.limit(3), nothing, "score").collect()} == {0.5}


PAGE = """<!DOCTYPE html><html><head><title>t{i}</title><script>var x="</p>";</script></head><body>
<div id="header"><h2>Site</h2><ul class="menu"><li><a href="/">Home</a></li></ul></div><div class="cookie-notice">We use cookies</div>
<{tag}><h1>Head {i}</h1><p>One &amp; <b>two</b>
 {i}<br>three</p><p>Last {i}</{tag}><aside>More {i}</aside><section id="comments"><p>First! {i}</p></section><form>Sign up</form></body></html>"""


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_page_text(spark, tag):
    # Made-up pages of one template; odd rows follow.
    rows = [(i, f"http://Site.example/{i}", PAGE.format(i=i, tag=tag)) for i in range(8)]
    rows += [(8, None, None), (9, "x", ""), (10, "http://other.example", "just text < 3"), (11, "http://deep.example", "<div>" * 5000 + "deep")]
    got = {r.page_id: r.text for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {i: f"Head {i}\n\nOne & two {i} three\n\nLast {i}" for i in range(8)}
    assert got == want | {8: "", 9: "", 10: "just text < 3", 11: "deep"}


def test_page_text_of_a_host_with_several_templates(spark):
    # Made-up pages without a host in their URL, most of them with an <article>.
    tags = ["article"] * 6 + ["main", 'div class="post"', "div"] * 3
    rows = [(i, None, PAGE.format(i=i, tag=tag).replace(f"</{tag}>", f"</{tag.split()[0]}>")) for i, tag in enumerate(tags)]
    got = {r.page_id: r.text for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head {i}\n\nOne & two {i} three\n\nLast {i}" for i in range(len(tags))}


def _blocks(node):
    return [node[1]] if node[0].startswith("#") else [text for child in node[1] for text in _blocks(child)]


@pytest.mark.parametrize("icon", ['<svg class="i"/>', "<svg>", "<button>", "<script src='x' />", "<svg><title/><svg>no</svg>no</svg>", "<object><p>no</object>"])
def test_elements_without_an_end_tag_hide_nothing_else(icon):
    page = f"<article><p>One</p>{icon}<p>Two</p></article><p>Three</p><svg>no</svg><button>no</button><p>Four<script>no"
    assert _blocks(page_text.parse(page)) == ["One", "Two", "Three", "Four"]


def test_page_text_around_deeply_nested_parts():
    deep = "<div>" * 80 + "<nav><p>Menu</p></nav><p>Deep</p>" + "</div>" * 80
    page = page_text.parse(f"<article><p>One</p>{deep}<p>Two</p></article><aside>More</aside>")
    wrapper = page_text.choose_slots(page_text.wrapper_of(page))
    assert list(page_text.extract(page, wrapper)) == ["One", "Deep", "Two"]


def test_perspectives(spark):
    # A made-up conversation of three parties with a repeated row, and one of a system message only.
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, None, "Yo"), (1, 1, "ann", "Hi"), (2, 0, "system", "x")]
    got = {r.assistant: r for r in perspectives.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {"ann", "bob", "unknown"} and {r.n_turns for r in got.values()} == {4}
    ann = got["ann"]
    assert ann.text.startswith("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bob\n")
    assert [ann.text[s.start : s.stop] for s in ann.learn] == ["Hi<|im_end|>"]
    assert [got["bob"].text[s.start : s.stop] for s in got["bob"].learn] == ["<|im_end|>"]


def test_perspectives_of_a_long_conversation(spark):
    # A made-up conversation in which bob speaks only at the start and the rules change once.
    rows = [(5, 0, "system", "Be kind"), (5, 1, "bob", "Hi"), (5, 450, "system", "Be brief")]
    rows += [(5, k, "ann" if k % 2 else "eve", f"t{k}") for k in range(2, 600) if k != 450]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = {r.assistant: r for r in perspectives.rotate_perspectives(turns).collect()}
    assert set(whole) == {"ann", "bob", "eve"} and {(r.part, r.n_turns) for r in whole.values()} == {(0, 600)}
    assert [whole["bob"].text[s.start : s.stop] for s in whole["bob"].learn] == ["Hi<|im_end|>"] and len(whole["ann"].learn) == 299
    found = perspectives.rotate_perspectives(turns, part_turns=200).collect()
    got = {(r.assistant, r.part): r for r in found}
    assert set(got) == {("bob", 0), *((name, part) for name in ("ann", "eve") for part in range(3))} and len(found) == len(got)
    for (_, part), r in got.items():
        assert r.text.startswith("<|im_start|>system\nBe kind<|im_end|>\n") and r.text.count("Be kind") == 1
        assert r.text.count("Be brief") == (part == 2) and r.n_turns == 200 + (part > 0)
    assert got["ann", 1].text.split("\n")[3] == "t200<|im_end|>" and len(got["ann", 1].learn) == 100


def test_empty_tables(spark):
    none = _docs(spark, ["x"]).where("false")
    benchmark = none.select(F.col("doc_id").alias("item_id"), "text")
    assert ngram_join.near_duplicates(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert token_counts.token_counts(none, default_tokenizer()).count() == 0
    assert decontamination.benchmark_matches(none, benchmark).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert embedding_links.linked_vectors(none.select(F.col("doc_id").alias("vec_id"), F.array("score").alias("embedding"))).count() == 0
    assert page_text.main_texts(none.select(F.col("doc_id").alias("page_id"), F.col("source").alias("url"), F.col("text").alias("html"))).count() == 0


def test_shingle_profiles_take_little_memory():
    """The memory that a worker needs besides the sets of a batch does not grow with the batch."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=400)) for _ in range(1500)]  # made-up texts of 2.8 MB
    texts += texts[:3]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text_hash": range(len(texts)), "text": texts})
    sets = list(ngram_join.shingle_sets(batch["text"], 5))
    tracemalloc.start()
    try:
        documents, often = ngram_join._profile(5)(iter([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 3 * sum(s.nbytes for s in sets) + (20 << 20)
    names, counts = np.unique(np.concatenate(sets), return_counts=True)
    assert documents["n"].to_pylist() == [len(s) for s in sets]
    assert often["shingle"].to_pylist() == names[counts > 1].view(np.int64).tolist()
    assert often["held"].to_pylist() == counts[counts > 1].tolist()
