"""Mixes and token files of odd rows, and how near a mix comes to its targets."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kpiforge.llm.mixing import _small_table, mix_sources, mixed_documents
from kpiforge.llm.pieces import default_tokenizer
from kpiforge.llm.token_files import read_token_files, write_token_files


def test_mix_of_rows_with_clashing_columns(spark):
    # Made-up rows; ids repeat across sources, and columns have names that the mix uses itself.
    rows = [(i % 300, "w " * (i % 300 % 40), "abc"[i // 300], i, i, "k") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, _copy int, key string")
    planned = {}
    for r in mix_sources(docs).collect():
        planned[r.source_size, r.doc_id, r.target] = r.copies
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert len(found) == sum(r.copies for r in mix_sources(docs).collect())
    assert all(tuple(r) == rows[r.copies] for r in found)


def test_mix_matches_the_tilted_rates(spark):
    """Newton's method on one source at a time, in NumPy, gives the rates; copies follow them size by size."""
    rng = random.Random(4)
    sizes = [min(20_000, int(rng.lognormvariate(4, 1.5))) for _ in range(6000)]
    sources = [rng.choice("aaabc") for _ in sizes]
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (n, s) in enumerate(zip(sizes, sources))], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in mix_sources(docs).collect()}
    own_size = {s: sum(n for n, x in zip(sizes, sources) if x == s) for s in "abc"}
    total, weights, targets = 1.5 * sum(sizes), dict(a=5, b=2, c=1), {}
    while free := [s for s in "abc" if s not in targets]:  # weights in code point order, none above twice its size
        left, weight = total - sum(targets.values()), sum(weights[s] for s in free)
        full = {s: 2.0 * own_size[s] for s in free if left * weights[s] / weight >= 2 * own_size[s]}
        targets |= full or {s: left * weights[s] / weight for s in free}
    for source in "abc":
        own = [i for i, s in enumerate(sources) if s == source]
        size = np.array([sizes[i] for i in own], float)
        assert got[own[0]].target == pytest.approx(targets[source])
        assert sum(got[i].taken for i in own) == pytest.approx(targets[source], rel=1e-4)
        if targets[source] == 2 * own_size[source]:
            continue
        low, high = -1.0, 1.0
        for _ in range(200):
            tilt = (low + high) / 2
            rate = 2 / (1 + np.exp(-tilt * size))
            low, high = (tilt, high) if size @ rate < targets[source] else (low, tilt)
        copies = np.array([got[i].copies for i in own])
        for least, most in ((1, 30), (30, 100), (100, 400)):
            part = (size >= least) & (size < most)
            assert copies[part].mean() == pytest.approx(rate[part].mean(), abs=0.1)


def test_token_files_of_repeated_and_missing_ids(spark, tmp_path):
    # Made-up rows: half share one id, some have none.
    ids = [7] * 1500 + [None] * 40 + list(range(-700, 760))
    texts = [f"text {i}" if i % 9 else None for i in range(len(ids))]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(5)
    manifest = write_token_files(docs, default_tokenizer(), str(tmp_path / "files"), length=64)
    assert manifest.count() > 4
    found = sorted((tuple(r) for r in read_token_files(spark, str(tmp_path / "files")).collect()), key=lambda r: r[1])
    library = Tokenizer.from_file(default_tokenizer())
    sums = lambda t: zlib.crc32(np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes())
    order = lambda i: -(1 << 63) if i is None else i
    assert [r[0] for r in found] == sorted(ids, key=order)
    assert sorted((order(r[0]), r[3]) for r in found) == sorted((order(i), sums(t)) for i, t in zip(ids, texts))
    assert [r[1] for r in found] == [0, *np.cumsum([r[2] for r in found])[:-1]]


def test_token_files_of_no_documents(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(none, default_tokenizer(), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_small_tables_are_part_of_the_plan(spark):
    made = _small_table(spark, [("a", 1.5), ("b", None)], key=pa.string(), tilt=pa.float64())
    assert [tuple(r) for r in made.collect()] == [("a", 1.5), ("b", None)]
    assert made._jdf.queryExecution().optimizedPlan().nodeName() == "LocalRelation"
    assert _small_table(spark, [], key=pa.string()).count() == 0
