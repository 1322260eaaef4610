"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up one weight per term. A factorization machine (Rendle,
2010) also gives each term a short vector and adds the products of all pairs of
vectors, so two terms that are harmless apart can count together. The sum over
pairs costs no more than the sum over terms.

The model is fitted on a bounded sample of labelled documents; every document
is then scored from its whole text, in place, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.llm.text_hashing import TERM_VALUES, text_slices, word_hashes
from kpiforge.sources.sinks import write_report
from kpiforge.sources.tables import read_table, table_path

#: At most so many labelled documents are used to fit the model, chosen by a hash of their id.
MOST_EXAMPLES = 20_000
#: Terms are hashed into so many slots.
SLOTS = 1 << 20
#: Besides whole words, their first bytes are terms, so that inflected and compound forms share a weight.
BEGINNINGS = (4, 6)
#: A term gets a weight when it occurs in so many of the examples, and when its share of toxic ones
#: lies so many standard deviations from that of all examples.
LEAST_DOCUMENTS = 4
LEAST_DEVIATION = 4.0
#: Of the commonest terms, so many are also looked at in pairs, and kept if a pair's share of toxic
#: examples lies so many standard deviations from that of either term.
PAIRED_TERMS = 1000
LEAST_PAIR_DEVIATION = 6.0
FACTORS = 4
EPOCHS = 12
#: A document with this score or more counts as toxic.
TOXIC_FROM = 0.3


class Model(NamedTuple):
    """Weights by slot; ``row`` maps a slot to its place in ``linear`` and ``factors``, where place 0 is empty."""

    row: np.ndarray
    linear: np.ndarray
    factors: np.ndarray
    bias: float


def term_slots(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct slots of each text's words and word beginnings, in row order."""
    for _, data, offsets in text_slices(column):
        slots = []
        for longest in (None, *BEGINNINGS):
            words, first = word_hashes(data, offsets, TERM_VALUES, longest)
            slots.append((words % np.uint64(SLOTS)).astype(np.int32))
        for low, high in zip(first[:-1], first[1:]):
            yield np.unique(np.concatenate([s[low:high] for s in slots]))


def _margin(model: Model, terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each document and the sums of its terms' vectors. Every document has a term, if only place 0."""
    vectors = model.factors[terms]
    sums = np.add.reduceat(vectors, starts)
    pairs = (sums**2 - np.add.reduceat(vectors**2, starts)).sum(axis=1) / 2
    return model.bias + np.add.reduceat(model.linear[terms], starts) + pairs, sums


def _packed(documents: list[np.ndarray], row: np.ndarray) -> list[np.ndarray]:
    """Each document's places in the model, led by the empty place 0."""
    return [np.concatenate([[0], places[places > 0]]) for places in (row[d] for d in documents)]


def _telling(documents: list[np.ndarray], toxic: np.ndarray, share: float) -> np.ndarray:
    """The slots whose terms say something about the label."""
    if not documents:
        return np.empty(0, np.int64)
    terms = np.concatenate(documents)
    held = np.bincount(terms, minlength=SLOTS)
    marked = np.bincount(terms, np.repeat(toxic, [len(d) for d in documents]), minlength=SLOTS)
    deviation = np.abs(marked - held * share) / np.sqrt(np.maximum(held, 1) * share * (1 - share))
    return np.flatnonzero((held >= LEAST_DOCUMENTS) & (deviation >= LEAST_DEVIATION))


def _telling_together(documents: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The slots of common terms that say something about the label in pairs, even if nothing alone."""
    if not documents:
        return np.empty(0, np.int64)
    held = np.bincount(np.concatenate(documents), minlength=SLOTS)
    spread = held * (len(documents) - held)  # a term of all documents or none can't matter
    common = np.argsort(-spread, kind="stable")[:PAIRED_TERMS]
    common = np.sort(common[spread[common] > 0])
    both, marked = np.zeros((2, len(common), len(common)))
    for low in range(0, len(documents), 1000):
        holds = np.stack([np.isin(common, d, assume_unique=True) for d in documents[low : low + 1000]]).astype(np.float32)
        both += holds.T @ holds
        marked += holds.T @ (holds * toxic[low : low + 1000, None].astype(np.float32))
    alone = (marked.diagonal() + 0.5) / (both.diagonal() + 1)
    deviation = np.abs(marked - both * alone) / np.sqrt(np.maximum(both, 1) * alone * (1 - alone))
    return common[(np.minimum(deviation, deviation.T) >= LEAST_PAIR_DEVIATION).any(axis=1)]


def fit(documents: list[np.ndarray], toxic: np.ndarray, seed: int = 7) -> Model:
    """Fit the model with AdaGrad on the logistic loss. Without examples of both labels it is their share."""
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(share / (1 - share)))
    kept = np.union1d(_telling(documents, toxic, share), _telling_together(documents, toxic))
    row = np.zeros(SLOTS, np.int32)
    row[kept] = np.arange(1, len(kept) + 1)
    rng = np.random.default_rng(seed)
    linear = np.zeros(len(kept) + 1)
    factors = rng.normal(0, 0.01, (len(kept) + 1, FACTORS))
    factors[0] = 0
    if toxic.sum() in (0, len(toxic)) or not len(kept):
        return Model(row, linear, np.zeros_like(factors), bias)
    packed = _packed(documents, row)
    seen_linear, seen_factors, seen_bias = np.full(len(linear), 1e-3), np.full(factors.shape, 1e-3), 1e-3
    for epoch in range(EPOCHS):
        order = rng.permutation(len(packed))
        for low in range(0, len(order), 128):
            batch = order[low : low + 128]
            lengths = np.array([len(packed[i]) for i in batch])
            terms = np.concatenate([packed[i] for i in batch])
            starts = np.cumsum(lengths) - lengths
            margin, sums = _margin(Model(row, linear, factors, bias), terms, starts)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[batch]) / len(batch)
            each = np.repeat(error, lengths)
            places, back = np.unique(terms, return_inverse=True)
            step = np.bincount(back, each) + 1e-5 * linear[places]
            seen_linear[places] += step**2
            linear[places] -= 0.1 * step / np.sqrt(seen_linear[places])
            slope = each[:, None] * (np.repeat(sums, lengths, axis=0) - factors[terms])
            step = np.stack([np.bincount(back, slope[:, f]) for f in range(FACTORS)], axis=1) + 1e-4 * factors[places]
            seen_factors[places] += step**2
            factors[places] -= 0.02 * step / np.sqrt(seen_factors[places])
            linear[0], factors[0] = 0, 0
            seen_bias += error.sum() ** 2
            bias -= 0.05 * error.sum() / np.sqrt(seen_bias)
    return Model(row, linear, factors, float(bias))


def score(model: Model, documents: list[np.ndarray]) -> np.ndarray:
    """Probability of being toxic for each document's term slots."""
    if not documents:
        return np.empty(0)
    packed = _packed(documents, model.row)
    lengths = np.array([len(p) for p in packed])
    margin, _ = _margin(model, np.concatenate(packed), np.cumsum(lengths) - lengths)
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = pa.array([s.tobytes() for s in term_slots(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), slots], ["doc_id", "toxic", "slots"])


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the model on documents (``doc_id``, ``text``) that ``labels`` marks with ``toxic`` 0 or 1.

    At most ``MOST_EXAMPLES`` labels are used, picked by a hash of the id, so
    that reruns fit the same model. Labels that are null or name no document
    are ignored; with no label left every score is one half.
    """
    spark = docs.sparkSession
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
        .where("doc_id is not null and toxic in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MOST_EXAMPLES)
    )
    chosen = write_report(spark, chosen, "toxicity-labels")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.join(chosen, "doc_id").mapInArrow(_examples, "doc_id long, toxic int, slots binary").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("slots", "ascending"), ("toxic", "ascending")])
    return fit([np.frombuffer(s.as_py(), np.int32) for s in rows["slots"]], rows["toxic"].to_numpy().astype(float))


def with_toxicity(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """Add the probability that a document's whole ``text`` is toxic, from 0 to 1.

    A null or empty text gets the score of a text without telling terms. All
    columns are kept; one that is already called ``column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    docs = docs.drop(column)
    names = docs.columns
    place = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Model(*shared.value)
        for batch in batches:
            scores = []
            for low in range(0, len(batch), 500):
                scores.append(score(known, list(term_slots(batch.column(place).slice(low, 500)))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate([np.empty(0), *scores]))], [*names, column]
            )

    return docs.mapInArrow(run, _with_double(docs, column))


def _with_double(docs: DataFrame, column: str) -> T.StructType:
    return T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())])


def held_out(doc_id) -> F.Column:
    """Whether a document is kept for testing: a quarter of all, by the CRC-32 of the id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw the held-out quarter's labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out("doc_id"))
    scored = with_toxicity(docs, fit_on_labels(docs, labels), "score")
    return scored.select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
        F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0).alias("predicted"),
    )
