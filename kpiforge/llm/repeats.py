"""Remove long byte strings that occurred earlier in the corpus.

The method follows prefix-free parsing, which makes suffix sorting affordable for
repetitive text. Rolling hashes of short substrings serve as triggers: every
100-byte string is assigned to the trigger with the smallest hash inside it, so
equal strings always meet at equal triggers. Neighbouring starts with the same
trigger form a phrase, about one per 39 bytes, which covers all their strings.

The distinct phrases are the dictionary, and the order in which documents hold
them is the parse. A phrase that came earlier is repeated as a whole, which
settles most of a repetitive corpus without looking at its bytes. What remains
are first occurrences of phrases that share a trigger, at the edges of repeated
passages. Only for these the suffixes are compared: they are brought together by
their first 100 bytes and ordered by their place in the corpus, as in a suffix
array with ties in corpus order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.llm.text_hashing import mix, powers, text_slices
from kpiforge.sources.sinks import write_report
from kpiforge.sources.tables import read_table

TRIGGER = 24
_BYTES = mix(np.arange(2001, 2257, dtype=np.uint64))
_POSITION = np.uint64(0xFFFFFFFF)


class _Rolling:
    """Hashes of any substring of a run of texts."""

    def __init__(self, data: np.ndarray):
        self.power, self.inverse = powers(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self.power[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.inverse[starts] + (stops - starts).astype(np.uint64))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The phrases of a run of texts: text number, first start within it, further starts, trigger hash, phrase hash."""
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    rolling = _Rolling(data)
    places = np.arange(len(data) - TRIGGER + 1)
    triggers = rolling(places, places + TRIGGER)
    chosen = (_least((triggers & ~_POSITION) | places.astype(np.uint64), length - TRIGGER + 1) & _POSITION).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(chosen)]
    within = places[: len(chosen)] + length <= offsets[1:][owner]
    starts = np.flatnonzero(within)
    if not len(starts):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    chosen, owner = chosen[starts], owner[starts]
    new = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])]))
    more = np.diff(np.append(new, len(starts))) - 1
    first, owner = starts[new], owner[new]
    return owner, first - offsets[owner], more, triggers[chosen[new]], rolling(first, first + more + length)


def _first_or_known(name: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Mark the earliest row of each name, by document and start."""
    order = np.lexsort((start, doc, name))
    first = np.zeros(len(name), bool)
    first[order] = np.concatenate([[True], name[order][1:] != name[order][:-1]]) if len(name) else False
    return first


def _rows(trigger, name, doc, start, more, length: int) -> Iterator[pa.RecordBatch]:
    """First occurrences within a batch as they are; the others as merged spans without a name."""
    first = _first_or_known(name, doc, start)
    yield _batch(trigger[first].view(np.int64), name[first].view(np.int64), doc[first], start[first], more[first])
    doc, start, stop = doc[~first], start[~first], (start + more + length)[~first]
    if len(doc):
        order = np.lexsort((start, doc))
        doc, start, stop = doc[order], start[order], stop[order]
        # Within a document, phrases with equal context are alike in length, so stops ascend with starts up to small overlaps.
        reach = np.maximum.accumulate(stop + (np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) << 40)) & ((1 << 40) - 1)
        new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > reach[:-1])]))
        last = np.append(new[1:], len(doc)) - 1
        spread = mix(doc[new].view(np.uint64)).view(np.int64)
        yield _batch(spread, None, doc[new], start[new], reach[last] - start[new] - length)


def _batch(trigger, name, doc, start, more) -> pa.RecordBatch:
    names = pa.nulls(len(doc), pa.int64()) if name is None else pa.array(name)
    return pa.RecordBatch.from_arrays(
        [pa.array(trigger), names, pa.array(doc), pa.array(start, pa.int64()).cast(pa.int32()), pa.array(more, pa.int64()).cast(pa.int32())],
        ["trigger", "name", "doc_id", "start", "more"],
    )


def _parse(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            found = []
            for row, data, offsets in text_slices(batch.column("text")):
                owner, start, more, trigger, name = phrases(data, offsets, length)
                found.append((trigger, name, ids[row + owner], start, more))
            if found:
                yield from _rows(*[np.concatenate(c) for c in zip(*found)], length)

    return run


def _suffixes(length: int) -> Callable:
    """The strings at the given starts, named by their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = batch.column("doc_id").to_numpy(), batch.column("runs")
            found = []
            for row, data, offsets in text_slices(batch.column("text")):
                own = runs.slice(row, len(offsets) - 1)
                first, more = (own.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
                owner = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                spread = np.repeat(np.arange(len(first)), more + 1)
                start = first[spread] + np.arange(len(spread)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
                owner = owner[spread]
                fits = start + length <= np.diff(offsets)[owner]  # always, unless rows share a doc_id
                start, owner = start[fits], owner[fits]
                at = start + offsets[owner]
                name = _Rolling(data)(at, at + length)
                found.append((name, name, ids[row + owner], start, np.zeros(len(start), np.int64)))
            if found:
                yield from _rows(*[np.concatenate(c) for c in zip(*found)], length)

    return run


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            text = text.as_buffer() if text.is_valid else b""
            size, digest, at, removed, runs = len(text), hashlib.sha256(), 0, 0, 0
            stop = -1
            for span in sorted((s["start"], s["stop"]) for s in spans or ()):
                low, high = min(span[0], size), min(span[1], size)
                if low > stop:
                    digest.update(text[at:low])
                    runs += low < high
                removed += max(0, high - max(low, at))
                stop = at = max(at, high)
            digest.update(text[at:])
            rows.append((size, removed, runs, digest.hexdigest()))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))] if rows else []
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Byte spans covered by strings of ``length`` bytes that also start earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one. Returns ``doc_id``, ``start``, ``stop``; spans may overlap. ``docs``
    needs a filled ``doc_id`` and ``text``.
    """
    spark = docs.sparkSession
    schema = "trigger long, name long, doc_id long, start int, more int"
    parsed = docs.mapInArrow(_parse(length), schema)
    alike, phrase = Window.partitionBy("trigger"), Window.partitionBy("trigger", "name").orderBy("doc_id", "start")
    placed = (
        parsed.withColumn("varied", F.min("name").over(alike) != F.max("name").over(alike))
        .withColumn("repeated", F.col("name").isNull() | (F.row_number().over(phrase) > 1))
        .where("repeated or varied").select("doc_id", "start", "more", "repeated")
    )
    placed = write_report(spark, placed, "phrases")
    runs = placed.where("not repeated").groupBy("doc_id").agg(F.collect_list(F.struct("start", "more")).alias("runs"))
    suffixes = docs.join(runs, "doc_id").select("doc_id", "text", "runs").mapInArrow(_suffixes(length), schema)
    string = Window.partitionBy("trigger", "name").orderBy("doc_id", "start")
    edges = suffixes.withColumn("place", F.row_number().over(string)).where("name is null or place > 1")
    edges = write_report(spark, edges.select("doc_id", "start", "more"), "repeated-edges")
    return placed.where("repeated").select("doc_id", "start", "more").union(edges).select(
        "doc_id", "start", (F.col("start") + F.col("more") + length).alias("stop")
    )


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Measure each document's repeated bytes and digest what is left of it.

    Returns per input row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal runs of removed bytes) and ``kept_sha256`` of the remaining bytes.
    A null text counts as empty; a text shorter than ``length`` keeps all. Rows
    that share a ``doc_id`` count as one document: what is found in one of them
    is removed from each. Rows with a null ``doc_id`` are left whole and are
    not compared.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = repeated_spans(texts.where("doc_id is not null"), length)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that repeat 100-byte strings from earlier in the corpus."""
    return without_repeats(read_table(spark, tables_dir, "documents"))
