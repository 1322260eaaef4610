"""Spellings of one word, found among all words of a corpus.

Two words are near if one inserted, deleted or replaced code point turns one into
the other. The words are written into two tries, one from the front and one from
the back, whose nodes are numbered. A word without its i-th code point is then the
pair of the node before the gap and the node behind it, and a whole word is cut at
every place into such pairs too. Near words, and no others, meet in a pair: two with
a gap differ in that code point, and a whole one with one that has a gap lacks it.
A pair never has more members than there are different code points, plus one.

No task holds a trie. Nodes are numbered during a sweep over sorted words, where a
word shares the nodes of the prefix that it has in common with the word before it.
Nodes that reach into other ranges start a range bound, which numbers them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.sorted_ranges import BOUND_LENGTH, bounds, deal, first_bound_with, range_of
from kpiforge.sources.sinks import write_report

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
_HELD_WORDS = 200_000  # different words that a task counts before it passes them on
_RANGE_BITS = 40  # a number has its range above these bits
_EMITTED = 100_000


def word_counts(documents: DataFrame, text: str = "text", shortest: int = 5, rarest: int = 3) -> DataFrame:
    """Count the runs of Latin letters in all texts, with A to Z read as a to z.

    Returns word and n for words of at least ``shortest`` code points that occur
    ``rarest`` times or more. A null text has no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def taken() -> pa.RecordBatch:
            words = [word.translate(_LOWER) for word in seen]
            batch = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return batch

        for batch in batches:
            for value in batch.column(0):
                seen.update(run for run in LETTERS.findall(value.as_py() or "") if len(run) >= shortest)
                if len(seen) > _HELD_WORDS:
                    yield taken()
        yield taken()

    counted = documents.select(text).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


def _common(a: str, b: str) -> int:
    """Length of the longest common prefix."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    return next(i for i in range(size) if a[i] != b[i])


class _Nodes:
    """Numbers the trie nodes along each of a range's words, which come in order."""

    def __init__(self, cuts: list[str]) -> None:
        self.cuts, self.range = cuts, -1

    def path(self, word: str, number: int) -> list[int]:
        """Numbers of the nodes from the root to the end of ``word``, the next word of range ``number``."""
        if number != self.range:
            self.range, self.last, self.made, self.nodes = number, "", number << _RANGE_BITS, []
            self.beside = [self.cuts[i] for i in (number - 1, number) if 0 <= i < len(self.cuts)]
        del self.nodes[_common(self.last, word) + 1 :]
        shared = max((_common(cut, word) for cut in self.beside), default=-1)
        for depth in range(len(self.nodes), len(word) + 1):
            if depth <= shared:  # also in other ranges
                self.nodes.append(-1 - first_bound_with(word[:depth], self.cuts) * (BOUND_LENGTH + 1) - depth)
            else:
                self.nodes.append(self.made)
                self.made += 1
        self.last = word
        return self.nodes


def _with_prefixes(words: DataFrame) -> DataFrame:
    """Add each word's place in code-point order and the nodes of its prefixes, from none to all of it."""
    cuts = bounds(words, "word")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, place, last = _Nodes(cuts), 0, -1
        for batch in batches:
            places, paths = [], []
            for word, number in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                place = place + 1 if number == last else number << _RANGE_BITS
                last = number
                places.append(place)
                paths.append(list(nodes.path(word, number)))
            columns = [batch.column(0), batch.column(1), pa.array(places, pa.int64()), pa.array(paths, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "place", "prefixes"])

    ranged = deal(words.select("word", "n", range_of("word", cuts).alias("range")), cuts, "word")
    return ranged.mapInArrow(number, "word string, n long, place long, prefixes array<long>")


def _pairs(words: DataFrame) -> DataFrame:
    """Every pair of nodes before and behind a gap or a cut in a word.

    ``gap`` says that a code point is left out. Leaving out any of several equal
    neighbours gives the same text; ``lead`` marks the first of them.
    """
    backward = words.select(F.reverse("word").alias("word"), "n", "place", "prefixes")
    cuts = bounds(backward, "word")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, held, size = _Nodes(cuts), [], 0

        def taken() -> pa.RecordBatch:
            front, back, gap, lead, place, n = (np.concatenate(part) for part in zip(*held))
            return pa.RecordBatch.from_arrays(
                [pa.array(part) for part in (front, back, gap, lead, place, n)], ["front", "back", "gap", "lead", "place", "n"])

        for batch in batches:
            for word, n, place, prefixes, number in zip(*(column.to_pylist() for column in batch.columns)):
                front, back = np.array(prefixes), np.array(nodes.path(word, number))[::-1]
                length = len(word)
                points = np.frombuffer(word[::-1].encode("utf-32-le"), np.uint32)
                lead = np.zeros(2 * length + 1, bool)
                lead[0] = True
                lead[1:length] = points[1:] != points[:-1]
                gap = np.arange(2 * length + 1) < length
                held.append((
                    np.concatenate([front[:-1], front]), np.concatenate([back[1:], back]), gap, lead,
                    np.full(len(gap), place), np.full(len(gap), n),
                ))
                size += len(gap)
                if size > _EMITTED:
                    yield taken()
                    held, size = [], 0
        if held:
            yield taken()

    ranged = deal(backward.withColumn("range", range_of("word", cuts)), cuts, "word")
    return ranged.mapInArrow(cut, "front long, back long, gap boolean, lead boolean, place long, n long")


def _neighbours(words: DataFrame) -> DataFrame:
    """For each word with near words: place, their number and the weightiest of them."""
    weight = F.struct("n", (-F.col("place")).alias("before"))
    pair = Window.partitionBy("front", "back").orderBy(F.desc("gap"), F.desc("n"), "place").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    members = _pairs(words).select(
        "place", "gap", "lead", weight.alias("own"),
        F.count(F.when(F.col("gap"), 1)).over(pair).alias("gaps"),
        F.count(F.when(F.col("gap") & F.col("lead"), 1)).over(pair).alias("leads"),
        F.first(weight).over(pair).alias("first"),
        F.nth_value(weight, 2).over(pair).alias("second"),
        F.max(F.when(F.col("gap") & F.col("lead"), weight)).over(pair).alias("top_lead"),
        F.max(F.when(~F.col("gap"), weight)).over(pair).alias("whole"),
    )
    # Words with the same gap differ in it; the whole word of the pair lacks what stands there.
    replaced = F.when(F.col("gaps") > 1, F.when(F.col("own") == F.col("first"), F.col("second")).otherwise(F.col("first")))
    shorter = F.when(F.col("lead"), F.col("whole"))
    near = members.select(
        "place",
        F.when(F.col("gap"), F.col("gaps") - 1 + shorter.isNotNull().cast("long")).otherwise(F.col("leads")).alias("n_near"),
        F.when(F.col("gap"), F.greatest(replaced, shorter)).otherwise(F.col("top_lead")).alias("best"),
    )
    return near.where("n_near > 0").groupBy("place").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow (place, form) to the last form, twice as far in each round.

    A form is at least twice as frequent as its word, so no way is longer than 63 steps.
    """
    spark = forms.sparkSession
    while True:
        further = forms.select(F.col("place").alias("form"), F.col("form").alias("next"))
        moved = forms.join(further, "form", "left").select(
            "place", F.coalesce("next", "form").alias("form"), F.col("next").isNotNull().alias("moved"))
        moved = write_report(spark, moved, "spelling-forms")
        forms = moved.select("place", "form")
        if moved.where("moved").isEmpty():
            return forms


def spelling_forms(counts: DataFrame, times: int = 2) -> DataFrame:
    """Group the spellings in ``counts`` (word, n) under their usual form.

    A word's form is its most frequent near word, the first in code-point order if
    several are, provided that it is at least ``times`` (2 or more) as frequent as
    the word. Returns word, form, root (the last form on the way from the word, or
    the word itself), n, n_near (its near words) and form_n, one row per word. Rows
    with a null word are left out, repeated words are added up.
    """
    if times < 2:
        raise ValueError("forms that are less than twice as frequent could lead in a circle")
    spark = counts.sparkSession
    words = counts.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = write_report(spark, _with_prefixes(write_report(spark, words, "spelling-words")), "spelling-prefixes")
    found = _neighbours(words)
    known = write_report(spark, words.select("place", "word", "n").join(found, "place", "left").select(
        "place", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("best.n") >= times * F.col("n"), -F.col("best.before")).alias("form")), "spelling-neighbours")
    roots = _last_forms(known.where("form is not null").select("place", "form"))
    formed = known.where("form is not null").select("place", F.col("form").alias("at")).join(
        roots.select("place", F.col("form").alias("root_at")), "place")
    names = known.select(F.col("place").alias("at"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    last = known.select(F.col("place").alias("root_at"), F.col("word").alias("root"))
    named = formed.join(names, "at").join(last, "root_at").select("place", "form", "form_n", "root")
    return known.drop("form").join(named, "place", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
