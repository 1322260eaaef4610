"""Count the tokens of byte-level BPE without producing them.

The tokenizer is compiled into deterministic transducers. The first cuts texts
into pieces (see :mod:`kpiforge.llm.pieces`). The second reads a piece byte by
byte, and each of its transitions says by how many the number of tokens changes.

A BPE encoding ends in exactly one token that fits the encoding of what precedes
it. So the machine's state is what later bytes can still change: the longest
ending that is the beginning of a longer token, and for each position in it the
last token of the encoding up to there with the number of tokens since. States
and transitions are made when they are first needed and kept for later pieces.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kpiforge.llm.pieces import byte_characters, character_classes, default_tokenizer, piece_hashes, special_texts, split
from kpiforge.llm.text_hashing import text_slices
from kpiforge.sources.tables import read_table

#: Pieces whose counts a Python worker remembers, from one task to the next; beyond that it starts afresh.
REMEMBERED = 800_000


class Transducer:
    """Counts the BPE tokens of single pieces. ``model`` is the ``model`` part of a tokenizer file."""

    def __init__(self, model: dict):
        letters = byte_characters()
        plain = lambda token: bytes(letters[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(plain(a), plain(b)): rank for rank, (a, b) in reversed(list(enumerate(pairs)))}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.ranks}
        self.beginnings = {t[:k] for t in self.tokens for k in range(1, len(t))}
        # A state is (ending, ((last token, tokens since), ...) for each position of the ending, the current one last).
        self.states = [(b"", ((b"", 0),))]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, int]] = {}
        self.fits = lru_cache(1 << 18)(self._fits)

    def _encode(self, text: bytes) -> list[bytes]:
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 40), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, before: bytes, token: bytes) -> bool:
        """Whether ``token`` may follow ``before`` in an encoding; nothing precedes the first token."""
        return self._encode(before + token) == ([before, token] if before else [token])

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """Make a transition: the next state, and by how many the tokens change."""
        ending, history = self.states[state]
        text = ending + bytes([byte])
        for length in range(len(text), 0, -1):
            token = text[-length:]
            before, since = history[-length]
            if token in self.tokens and self.fits(before, token):
                break
        more = 1 - since
        after = [(last, gone + more) for last, gone in history] + [(token, 0)]
        while text and text not in self.beginnings:
            text = text[1:]
        following = (text, tuple(after[-len(text) - 1 :]))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        return number, more

    def count(self, piece: bytes) -> int:
        """Number of tokens of a piece."""
        state = total = 0
        steps = self.steps
        for byte in piece:
            at = state << 8 | byte
            if at not in steps:
                steps[at] = self._step(state, byte)
            state, more = steps[at]
            total += more
        return total


_machines: dict[str, tuple[Transducer, dict[int, int]]] = {}


def _machine(model: str) -> tuple[Transducer, dict[int, int]]:
    """The worker's transducer for a tokenizer and the counts it knows; only the last one is kept."""
    if model not in _machines or len(_machines[model][1]) > REMEMBERED:
        _machines.clear()
        _machines[model] = Transducer(json.loads(model)), {}
    return _machines[model]


def _count(compiled) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, classes, specials = compiled.value
        for batch in batches:
            n_bytes, n_tokens = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for row, data, offsets in text_slices(batch.column("text")):
                if not len(data):
                    continue
                machine, known = _machine(model)
                cuts, first = split(data, offsets, classes, specials)
                names, at, back = np.unique(piece_hashes(data, cuts), return_index=True, return_inverse=True)
                counts = np.empty(len(names), np.int64)
                for i, name in enumerate(names.tolist()):
                    if (count := known.get(name)) is None:
                        piece = data[cuts[at[i]] : cuts[at[i] + 1]].tobytes()
                        count = known[name] = 1 if piece in specials else machine.count(piece)
                    counts[i] = count
                sums = np.concatenate([[0], np.cumsum(counts[back])])
                n_tokens[row : row + len(offsets) - 1] = np.diff(sums[first])
                n_bytes[row : row + len(offsets) - 1] = np.diff(offsets)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_bytes), pa.array(n_tokens)], ["doc_id", "n_bytes", "n_tokens"])

    return run


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Bytes and tokens of every whole text, as the byte-level BPE in ``tokenizer_file`` encodes it.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``n_bytes`` and
    ``n_tokens``, one row per input row; a null text counts as empty. No tokens
    are added around a text; the tokenizer's own special texts inside a text
    count as one token.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    model = json.loads(tokenizer.to_str())["model"]
    compiled = docs.sparkSession.sparkContext.broadcast(
        (json.dumps({"merges": model["merges"]}), character_classes(tokenizer), special_texts(tokenizer))
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_count(compiled), "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of all documents, with those above 1,024 tokens marked."""
    counts = token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file or default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
