"""Write token ids of documents as Arrow files of equal-length sequences, and read them back.

Every file is in Arrow's random-access file format. Its rows are sequences of
the same length, held as fixed-size lists, so a memory-mapped file gives any
sequence and its masks without copying or decoding. Documents follow each other
without gaps; a document may run on into the next sequence, never into the next
file. Columns:

* ``ids``: the token ids (16 bits where the vocabulary allows it),
* ``used``: false for the padding at the end of a file,
* ``ends``: true where a document's last token is,
* ``doc_ids``: the documents that end in the sequence, in order.

Tasks write straight to the given folder, under a new name for every attempt.
The manifest, which Spark commits as a whole, names the files that count, so
what a lost executor left behind is never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kpiforge.llm.pieces import byte_characters, character_classes, default_tokenizer, piece_hashes, special_texts, split
from kpiforge.llm.text_hashing import text_slices
from kpiforge.sources.sinks import full_address, new_run_dir, write_table
from kpiforge.sources.tables import read_table

#: Sequences in one batch of a file.
BATCH_ROWS = 256
#: Pieces whose ids a Python worker remembers, from one task to the next; beyond that it starts afresh.
REMEMBERED = 1_000_000
#: A file holds at least about so many documents, if there are as many.
PART_ROWS = 500
#: Where documents without an id stand in the order.
NO_ID = -(1 << 63)


class Encoder:
    """Encodes texts piece by piece, each distinct piece once."""

    def __init__(self, tokenizer: str, classes: np.ndarray, kind: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.tokenizer, self.classes, self.kind = Tokenizer.from_str(tokenizer), classes, np.dtype(kind)
        self.model, self.specials = self.tokenizer.model, special_texts(self.tokenizer)
        self.letters = {byte: letter for letter, byte in byte_characters().items()}
        self.known: dict[int, bytes] = {}

    def piece(self, piece: bytes) -> bytes:
        """The ids of one piece. The model alone gives them, at half the cost of a call that cuts texts into pieces first."""
        if piece in self.specials:
            ids = [self.tokenizer.token_to_id(piece.decode())]
        else:
            ids = [token.id for token in self.model.tokenize(piece.decode("latin-1").translate(self.letters))]
        return np.array(ids, self.kind).tobytes()

    def texts(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(first row, ids, first id of each text and the end)`` for runs of rows."""
        for row, data, offsets in text_slices(column):
            if not len(data):
                yield row, np.empty(0, self.kind), np.zeros(len(offsets), np.int64)
                continue
            cuts, first = split(data, offsets, self.classes, self.specials)
            names, at, back = np.unique(piece_hashes(data, cuts), return_index=True, return_inverse=True)
            if len(self.known) > REMEMBERED:
                self.known.clear()
            names = names.tolist()
            each = [*map(self.known.get, names)]
            for i, ids in enumerate(each):
                if ids is None:
                    each[i] = self.known[names[i]] = self.piece(data[cuts[at[i]] : cuts[at[i] + 1]].tobytes())
            ids = np.frombuffer(b"".join(each), self.kind)
            lengths = np.fromiter(map(len, each), np.int64, len(each)) // self.kind.itemsize
            begins, lengths = (np.cumsum(lengths) - lengths)[back], lengths[back]
            places = np.concatenate([[0], np.cumsum(lengths)])
            yield row, ids[np.repeat(begins - places[:-1], lengths) + np.arange(places[-1])], places[first]


_encoders: dict[tuple[str, str], Encoder] = {}


def _encoder(tokenizer: str, classes: np.ndarray, kind: str) -> Encoder:
    """The worker's encoder for a tokenizer; it keeps only the last one."""
    if (tokenizer, kind) not in _encoders:
        _encoders.clear()
        _encoders[tokenizer, kind] = Encoder(tokenizer, classes, kind)
    return _encoders[tokenizer, kind]


class _Sequences:
    """Gathers documents' ids and writes them as batches of sequences."""

    def __init__(self, sink, length: int, kind: np.dtype):
        self.length, self.kind = length, kind
        boolean = pa.list_(pa.bool_(), length)
        self.schema = pa.schema(
            {"ids": pa.list_(pa.from_numpy_dtype(kind), length), "used": boolean, "ends": boolean, "doc_ids": pa.list_(pa.int64())}
        )
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.ids: list[np.ndarray] = []
        self.waiting, self.rows, self.total = 0, 0, 0
        self.ends: list[int] = []  # positions within what waits
        self.names: list[int | None] = []

    def add(self, name: int | None, ids: np.ndarray, end_id: int) -> None:
        self.ids += [ids, np.array([end_id], self.kind)]
        self.waiting += len(ids) + 1
        self.total += len(ids) + 1
        self.ends.append(self.waiting - 1)
        self.names.append(name)
        if self.waiting >= BATCH_ROWS * self.length:
            self.flush(self.waiting // self.length)

    def flush(self, rows: int) -> None:
        ids = np.concatenate([*self.ids, np.zeros(max(0, rows * self.length - self.waiting), self.kind)])
        size = rows * self.length
        ends = np.array(self.ends, np.int64)
        done = int(np.searchsorted(ends, size))
        marks = np.zeros(size, bool)
        marks[ends[:done]] = True
        boolean = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x), self.length)
        for low in range(0, rows, BATCH_ROWS):
            part = slice(low * self.length, min(rows, low + BATCH_ROWS) * self.length)
            first, last = np.searchsorted(ends[:done], [part.start, part.stop])
            per_row = np.searchsorted(ends[first:last], np.arange(part.start, part.stop + 1, self.length))
            self.writer.write_batch(pa.RecordBatch.from_arrays([
                boolean(ids[part]), boolean(np.arange(part.start, part.stop) < self.waiting), boolean(marks[part]),
                pa.ListArray.from_arrays(pa.array(per_row, pa.int32()), pa.array(self.names[first:last], pa.int64())),
            ], schema=self.schema))
        self.ids, self.waiting = [ids[size:]], max(0, self.waiting - size)
        self.ends, self.names = (ends[done:] - size).tolist(), self.names[done:]
        self.rows += rows

    def close(self) -> None:
        if self.waiting:
            self.flush(-(-self.waiting // self.length))
        self.writer.close()


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for an address, and the path there. Arrow has one name for what Spark calls s3a."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _encode(shared, cuts: np.ndarray) -> Callable:
    """Rows of ``part``, ``doc_id`` and the ids' bytes. Rows whose id is a cut may lie on either side of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*shared.value)
        for batch in batches:
            for row, ids, first in encoder.texts(batch.column("text")):
                names = batch.column("doc_id").slice(row, len(first) - 1)
                offsets = (first * encoder.kind.itemsize).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(names), [None, pa.py_buffer(offsets), pa.py_buffer(ids.tobytes())])
                keys = names.fill_null(NO_ID).to_numpy()
                part, last = np.searchsorted(cuts, keys), np.searchsorted(cuts, keys, "right")
                for i in np.flatnonzero(last > part):  # an id that fills several parts is dealt out over them
                    part[i] += zlib.crc32(packed[i].as_buffer()) % (last[i] - part[i] + 1)
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), names, packed], ["part", "doc_id", "ids"])

    return run


def _write(kind: str, folder: str, length: int, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, sink = None, None
        part = TaskContext.get().partitionId()
        store, base = _store(folder)
        path = f"{base}/{part:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            if sequences is None:
                store.create_dir(base, recursive=True)
                sink = store.open_output_stream(path)
                sequences = _Sequences(sink, length, np.dtype(kind))
            for name, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                sequences.add(name, np.frombuffer(ids.as_buffer(), kind), end_id)
        if sequences is not None:
            sequences.close()
            sink.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "file": [path.rpartition("/")[2]], "n_sequences": [sequences.rows], "n_tokens": [sequences.total]}
            )

    return run


def _cuts(docs: DataFrame) -> np.ndarray:
    """Ids that cut the documents into about equally many, one part less than shuffle partitions at most. Reads no texts."""
    most = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    found = docs.agg(F.count("*").alias("n"), F.percentile_approx(key, [i / most for i in range(1, most)] or [0.5], 100 * most).alias("at")).first()
    parts = min(most, -(-found.n // PART_ROWS))
    return np.array([found.at[i * most // parts - 1] for i in range(1, parts)], np.int64)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, length: int = 2048, end_id: int = 2) -> DataFrame:
    """Encode whole texts and write them below ``folder`` in ascending ``doc_id`` order.

    ``folder`` is a place that all executors share; without a scheme it lies on the cluster's default file system. Every
    document is followed by ``end_id``; a null text counts as empty. Rows that
    repeat a ``doc_id`` are all written, next to each other; a null ``doc_id``
    comes first. Texts are encoded where they lie, and only their ids are shuffled. Returns the manifest: one row per file with
    ``part`` (the files' order), ``file``, ``n_sequences`` and ``n_tokens``.
    """
    folder = full_address(docs.sparkSession, folder)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    kind = "uint16" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "uint32"
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer.to_str(), character_classes(tokenizer), kind))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cuts = _cuts(docs)
    encoded = texts.mapInArrow(_encode(shared, cuts), "part int, doc_id long, ids binary")
    ordered = encoded.repartitionById(len(cuts) + 1, "part").sortWithinPartitions("doc_id", "ids").select("doc_id", "ids")
    manifest = ordered.mapInArrow(_write(kind, f"{folder}/sequences", length, end_id), "part long, file string, n_sequences long, n_tokens long")
    return write_table(manifest, f"{folder}/manifest")


def _read(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        for rows in batches:
            for name, start in zip(rows.column("file").to_pylist(), rows.column("start").to_pylist()):
                path = f"{base}/{name}"
                source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
                with source, pa.ipc.open_file(source) as file:
                    open_crc, open_tokens = 0, 0  # of the document that goes on
                    for k in range(file.num_record_batches):
                        batch = file.get_batch(k)
                        ids = batch.column("ids").values.to_numpy().astype("<u4")
                        ends = np.flatnonzero(batch.column("ends").values.to_numpy(zero_copy_only=False)) + 1
                        made = []
                        for low, high in zip([0, *ends], ends):
                            n = open_tokens + int(high - low)
                            made.append((start, n, zlib.crc32(ids[low:high].tobytes(), open_crc)))
                            start, open_crc, open_tokens = start + n, 0, 0
                        rest = ids[ends[-1] if len(ends) else 0 :][: int(batch.column("used").values.true_count) - (ends[-1] if len(ends) else 0)]
                        open_crc, open_tokens = zlib.crc32(rest.tobytes(), open_crc), open_tokens + len(rest)
                        columns = list(zip(*made)) or [[]] * 3
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("doc_ids").flatten(), *[pa.array(c, pa.int64()) for c in columns]],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )

    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files below ``folder``: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``.

    The checksum is the CRC-32 of the ids as little-endian 32-bit integers.
    """
    folder = full_address(spark, folder)
    manifest = spark.read.schema("part long, file string, n_sequences long, n_tokens long").parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    spread = files.repartition(max(1, manifest.count()))
    return spread.mapInArrow(_read(f"{folder}/sequences"), "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(
    spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, folder: str | None = None
) -> DataFrame:
    """Write all documents' token ids to ``folder`` (a new one if None) and describe what the files hold."""
    folder = folder or new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file or default_tokenizer(), folder)
    return read_token_files(spark, folder)
