"""Each stage of the corpus pipeline against a plain computation over the stage's own input."""

from __future__ import annotations

import re
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from kpiforge.llm.pieces import default_tokenizer
from kpiforge.sources.sinks import new_run_dir, write_table
from kpiforge.sources.tables import read_table, table_path


def _shingles(words):
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _first_of_each(texts):
    sets = {d: _shingles([w.lower() for w in _words(t)]) for d, t in texts.items()}
    group = {d: d for d in texts}
    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return set(group.values())


def test_stages_match_plain_computations(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = read_table(spark, tables, "documents")
    kept = {"": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = write_table(stage(spark, docs, tables), new_run_dir(spark, "stage"))
        kept[name] = docs.collect()
        assert docs.columns == columns or name == "token_files"
    before, calm, apart, clean, mixed, filed = kept.values()
    text = {r.doc_id: r.text for r in before}
    ids = lambda rows: {r.doc_id for r in rows}

    labels = {r.doc_id: r.toxic for r in spark.read.parquet(table_path(tables, "labels")).collect()}
    fine = {d for d in text if labels.get(d) == 0}
    assert ids(calm) <= ids(before) and len(fine & ids(calm)) >= 0.95 * len(fine)

    assert ids(apart) == _first_of_each({d: text[d] for d in ids(calm)}) and len(apart) == len(ids(apart))

    items = [s for r in spark.read.parquet(table_path(tables, "benchmark")).collect() if (s := _shingles(_terms(r.text)))]
    holds = {d for d in ids(apart) if any(len(s & _shingles(_terms(text[d]))) >= 0.8 * len(s) for s in items)}
    assert ids(clean) == ids(apart) - holds

    copies = Counter(r.doc_id for r in mixed)
    assert set(copies) <= ids(clean) and max(copies.values()) <= 2 and all(r.text == text[r.doc_id] for r in mixed)
    size = sum(len(_words(r.text)) for r in clean)
    assert abs(sum(len(_words(r.text)) for r in mixed) - 1.5 * size) <= 0.1 * size

    library = Tokenizer.from_file(default_tokenizer())
    length = {d: len(library.encode(text[d] or "", add_special_tokens=False).ids) + 1 for d in copies}
    assert sorted((r.doc_id, r.n_tokens) for r in filed) == sorted((d, length[d]) for d in copies.elements())
