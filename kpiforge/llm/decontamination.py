"""Find benchmark items inside documents by MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity with it, which
MinHash can't see. The search therefore divides the items by size: for items of
up to ``u`` shingles, a document is looked at through overlapping windows of
``2 u`` shingles, so that an item fills a fair part of the window it lies in. A
window that shares one of the item's minimum hashes makes the document a
candidate, and the exact share of the item's shingles that the whole document
holds decides. Items of a few shingles are looked up by each of them instead.

Benchmarks are small next to a corpus: the items travel to the documents, block
by block, and no document is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.text_hashing import TERM_VALUES, mix, shingle_hashes, text_slices, word_hashes
from kpiforge.sources.tables import read_table, table_path

#: With an item's share of its window at 1/5 or more, the chance to miss it is below 1e-6.
HASHES = 64
#: Items of up to so many shingles would fill too little of the smallest window: each of their shingles makes a candidate.
FEW = 3
#: So many items are searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000
_FILTER_BITS = 22

_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))


def _shingles(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's shingle hashes in text order; punctuation and case are ignored."""
    for _, data, offsets in text_slices(column):
        hashes, first = shingle_hashes(*word_hashes(data, offsets, TERM_VALUES), size)
        for low, high in zip(first[:-1], first[1:]):
            yield hashes[low:high]


def _hashed(shingles: np.ndarray, seed: np.uint64) -> np.ndarray:
    x = (shingles ^ seed) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


class Items:
    """Signatures of benchmark items, by size class."""

    def __init__(self, ids: list[int | None], texts: pa.Array, size: int):
        self.ids, self.sets = [], []
        for name, shingles in zip(ids, _shingles(texts, size)):
            if len(shingles):
                self.ids.append(name)
                self.sets.append(np.unique(shingles))
        exponents = [max(3, int(np.ceil(np.log2(len(s))))) if len(s) > FEW else 0 for s in self.sets]
        self.sizes = sorted({*exponents} - {0})
        # The shingles of the shortest items in order, and whose they are.
        short = [i for i, e in enumerate(exponents) if not e]
        values = np.concatenate([np.empty(0, np.uint64), *(self.sets[i] for i in short)])
        order = np.argsort(values)
        self.short = values[order], np.repeat(np.array(short, int), [len(self.sets[i]) for i in short])[order]
        # For every size class and hash function: the items' minimum hashes in order, and whose they are.
        self.minima = {}
        telling = [values]
        for exponent in self.sizes:
            own = [i for i, e in enumerate(exponents) if e == exponent]
            for k, seed in enumerate(_SEEDS):
                hashed = [_hashed(self.sets[i], seed) for i in own]
                minima = np.array([h.min() for h in hashed])
                telling.append(np.array([self.sets[i][h.argmin()] for i, h in zip(own, hashed)]))
                order = np.argsort(minima)
                self.minima[exponent, k] = minima[order], np.array(own)[order]
        # A document without any of these shingles can't have a candidate.
        self.telling = np.unique(np.concatenate(telling))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.telling >> np.uint64(64 - _FILTER_BITS)] = True

    def candidates(self, shingles: np.ndarray) -> set[int]:
        """Items that share a minimum hash with a window of a document's shingles, and short ones that share a shingle."""
        found: set[int] = set()
        possible = shingles[self.filter[shingles >> np.uint64(64 - _FILTER_BITS)]]
        if not len(possible) or not (self.telling[np.searchsorted(self.telling, possible) % len(self.telling)] == possible).any():
            return found
        values, owners = self.short
        low, high = (np.searchsorted(values, np.unique(possible), side=side) for side in ("left", "right"))
        for a, b in zip(low[low < high], high[low < high]):
            found.update(owners[a:b].tolist())
        for k, seed in enumerate(_SEEDS if self.sizes else ()):
            blocks, width = np.minimum.reduceat(_hashed(shingles, seed), np.arange(0, len(shingles), 1 << self.sizes[0])), self.sizes[0]
            for exponent in self.sizes:
                for _ in range(exponent - width):
                    blocks = np.minimum.reduceat(blocks, np.arange(0, len(blocks), 2))
                width = exponent
                windows = np.minimum(blocks[:-1], blocks[1:]) if len(blocks) > 1 else blocks
                values, owners = self.minima[exponent, k]
                low, high = np.searchsorted(values, windows), np.searchsorted(values, windows, side="right")
                for a, b in zip(low[low < high], high[low < high]):
                    found.update(owners[a:b].tolist())
        return found


    def inside(self, shingles: np.ndarray, least: float) -> Iterator[tuple[int | None, int, int]]:
        """Items of which a document holds the share ``least``: id, shared and own number of shingles."""
        for i in sorted(self.candidates(shingles)) if len(shingles) else ():
            shared = int(np.isin(self.sets[i], shingles).sum())
            if shared >= least * len(self.sets[i]):
                yield self.ids[i], shared, len(self.sets[i])


def _search(items, size: int, least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(batch.column("doc_id").to_pylist(), _shingles(batch.column("text"), size))
            rows = [(name, *item) for name, shingles in found for item in items.value.inside(shingles, least)]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "n_shared", "n_item"])

    return run


def _clean(items, size: int, least: float, place: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [next(items.value.inside(s, least), None) is None for s in _shingles(batch.column(place), size)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return run


def _blocks(benchmark: DataFrame, size: int) -> Iterator:
    """The benchmark's items in broadcast blocks of about ``ITEMS_PER_PASS``."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        texts = rows["text"].combine_chunks()
        yield benchmark.sparkSession.sparkContext.broadcast(Items(rows["item_id"].to_pylist(), texts, size))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, ngram: int = 5, least: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item (see :func:`benchmark_matches`), with all their columns."""
    for block in _blocks(benchmark, ngram):
        docs = docs.mapInArrow(_clean(block, ngram, least, docs.columns.index("text")), docs.schema)
    return docs


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, ngram: int = 5, least: float = 0.8) -> DataFrame:
    """Pairs of documents and benchmark items where the document holds the item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Returns ``doc_id``, ``item_id``,
    ``n_shared`` and ``n_item`` (the item's distinct shingles of ``ngram``
    words, and how many the document has) and ``containment``, their ratio, of
    ``least`` or more. Texts that are null or have no word match nothing. A
    text with fewer words than ``ngram`` is one shingle, so such an item is
    found only in documents that consist of it. Repeated rows give repeated
    pairs.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = [
        texts.mapInArrow(_search(block, ngram, least), "doc_id long, item_id long, n_shared long, n_item long")
        for block in _blocks(benchmark, ngram)
    ]
    return reduce(DataFrame.union, found).withColumn("containment", F.col("n_shared") / F.col("n_item"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds at least 80% of a benchmark item's 5-word shingles, with the item."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), spark.read.parquet(table_path(tables_dir, "benchmark")))
