"""Near-duplicate documents by Jaccard similarity of their word shingles.

The join follows adaptive prefix filtering. All documents order their shingles
alike, rare ones first. Two similar documents must share at least ``m`` of the
shingles at the front of that order when both prefixes are ``m - 1`` longer
than the shortest possible one, so a document whose prefix holds frequent
shingles takes a longer prefix and asks for more shared shingles before a pair
is verified. The order comes from counts over all documents.

Copies are joined once: documents with equal shingle sets form a class, and only
classes are compared. The comparison runs twice. First each class meets only
the smallest class that shares a prefix shingle with it, which connects large
groups of near copies at linear cost; so do rounds in which each class meets
the closest of its neighbours in the index. Then all remaining pairs between
different components are compared, so that no link between groups is missed.

Whether a pair can be similar is first asked of two short parity sketches
(Mitzenmacher et al., 2014). Sets that differ in d shingles have sketches that
differ in at most d bits, so a pair with more differing bits than similar sets
may have is left out for certain, before its texts are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.llm.graphs import connected_components
from kpiforge.llm.text_hashing import mix, shingle_hashes, text_slices, word_hashes
from kpiforge.sources.sinks import ScratchTables, write_report
from kpiforge.sources.tables import read_table

#: A shingle is frequent when it makes up this share of all shingles, so there are at most 1 / share of them.
FREQUENT_SHARE = 2.0**-22
#: How many other documents an ordinary shingle is expected to be in.
ORDINARY = 0.25
#: Cost of verifying a candidate pair against that of an entry in the prefix index.
VERIFY_COST = 16.0
LONGEST_EXTENSION = 32
#: Entries of the index travel with one number for a set's size, times this, plus the shingles that a partner must share.
SIZE_STEP = 64
#: How often shingles that no similar pair can share are taken out of the index, which makes others lose their use.
PRUNINGS = 2
#: 64-bit words in the parity sketch of a set.
SKETCH_WORDS = 8
#: How often classes are linked with a close one beside them in the index before all remaining pairs are compared.
NEIGHBOUR_ROUNDS = 2
#: Rows of 64 marks in the map of wanted documents, which is broadcast: it never has more, however many are wanted.
MAP_ROWS = 1 << 18


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in row order."""
    for _, data, offsets in text_slices(column):
        hashes, first = shingle_hashes(*word_hashes(data, offsets), size)
        for low, high in zip(first[:-1], first[1:]):
            yield np.unique(hashes[low:high])


def class_of(shingles: np.ndarray) -> int | None:
    """A 64-bit name of a shingle set: equal sets have equal names. None for the empty set."""
    if not len(shingles):
        return None
    places = mix(shingles + np.uint64(0xD6E8FEB86659FD93))
    total = np.array([places.sum(dtype=np.uint64) + np.uint64(len(shingles))])
    return int(mix(total ^ np.bitwise_xor.reduce(shingles)).view(np.int64)[0])


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per bucket of a shingle set: whether it holds an odd number of them."""
    buckets = (shingles >> np.uint64(40)) % np.uint64(64 * SKETCH_WORDS)
    odd = np.bincount(buckets.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _often(shingles: np.ndarray) -> dict[str, pa.Array]:
    """The shingles of a block that repeat often in it, and how often. Sorts ``shingles`` where they lie."""
    shingles.sort()
    again, more = np.unique(shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True)
    often = more + 1 > FREQUENT_SHARE * len(shingles)
    return {"shingle": pa.array(again[often].view(np.int64)), "held": pa.array(more[often] + 1)}


def _profile(size: int) -> Callable:
    """Per document its class and set size; per block of shingles those that repeat often in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), size))
            yield _rows(
                doc_id=batch.column("doc_id"), text_hash=batch.column("text_hash"), n=pa.array([len(s) for s in sets], pa.int64()),
                class_id=pa.array([class_of(s) for s in sets], pa.int64()),
                sketch=pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64())),
            )
            shingles = np.concatenate([np.empty(0, np.uint64), *sets])
            sets = None  # one copy of a batch's shingles is enough
            yield _rows(**_often(shingles))

    return run


_PROFILE = {"doc_id": pa.int64(), "text_hash": pa.int64(), "n": pa.int64(), "class_id": pa.int64(), "sketch": pa.list_(pa.int64()),
            "shingle": pa.int64(), "held": pa.int64()}


def _rows(**columns: pa.Array) -> pa.RecordBatch:
    length = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns.get(k, pa.nulls(length, t)) for k, t in _PROFILE.items()], list(_PROFILE))


def prefix(shingles: np.ndarray, percent: int, frequent: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, int]:
    """The front of a document's ordered shingles and how many of them a partner must share.

    ``frequent`` is sorted and ``held`` has the number of documents of each.
    """
    n = len(shingles)
    cost = np.full(n, ORDINARY)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        cost = np.where(frequent[at] == shingles, held[at], ORDINARY)
        order = np.argsort(cost, kind="stable")
        shingles, cost = shingles[order], cost[order]
    overlap = -(-percent * n // 100)
    longest = min(LONGEST_EXTENSION, overlap)
    reach = np.cumsum(cost)[n - overlap : n - overlap + longest]
    needed = np.arange(1, longest + 1)
    best = int(np.argmin(reach + needed + VERIFY_COST * reach / needed))
    return shingles[: n - overlap + best + 1], best + 1


def _prefixes(size: int, percent: int, frequent) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = frequent.value
        for batch in batches:
            seen, parts = set(), []
            for shingles in shingle_sets(batch.column("text"), size):
                name = class_of(shingles)
                if name is None or name in seen:
                    continue
                seen.add(name)
                front, needed = prefix(shingles, percent, known, held)
                parts.append((front, name, len(shingles), needed))
            if parts:
                lengths = [len(p[0]) for p in parts]
                spread = lambda k, kind: pa.array(np.repeat(np.array([p[k] for p in parts], kind), lengths))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([p[0] for p in parts]).view(np.int64)), spread(1, np.int64),
                        pa.array(np.repeat([p[2] * SIZE_STEP + p[3] for p in parts], lengths)),
                    ],
                    ["shingle", "class_id", "sizes"],
                )

    return run


def _similar(size: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(shingle_sets(batch.column("text_a"), size), shingle_sets(batch.column("text_b"), size)):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(docs: DataFrame, ngram: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable through similar documents), ``class_id``
    (equal for documents with equal shingle sets) and ``text_hash``. A null, empty or blank text
    has no shingles, a null ``class_id`` and links with nothing. A text with
    fewer words than ``ngram`` counts as one shingle. Rows that repeat a
    ``doc_id`` are treated as documents of their own with the same name.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profile = texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _profile(ngram), "doc_id long, text_hash long, n long, class_id long, sketch array<long>, shingle long, held long"
    )
    profile = write_report(spark, profile, "shingle-profile")
    members = profile.where("n is not null").select("doc_id", "text_hash", "n", "class_id")
    total = members.agg(F.sum("n")).first()[0] or 0
    often = (
        profile.where("shingle is not null").groupBy("shingle").agg(F.sum("held").alias("held"))
        .where(F.col("held") > max(8.0, total * FREQUENT_SHARE)).toArrow()  # at most 1 / FREQUENT_SHARE rows
    )
    known, held = often["shingle"].to_numpy().view(np.uint64), often["held"].to_numpy()
    order = np.argsort(known)
    frequent = spark.sparkContext.broadcast((known[order], held[order]))

    index = texts.mapInArrow(_prefixes(ngram, percent, frequent), "shingle long, class_id long, sizes long")
    index = _shared(index.repartition("shingle").dropDuplicates(["shingle", "class_id"]))
    # The shingles behind a front are as many as similar sets have in common at least, less those that a partner must share.
    behind = F.expr(f"cast((cast({percent} as long) * n + 99) div 100 - needed as int)")
    index = index.selectExpr("shingle", "class_id", f"cast(sizes div {SIZE_STEP} as int) as n", f"cast(sizes % {SIZE_STEP} as int) as needed")
    for _ in range(PRUNINGS):
        # Of two fronts one ends first in the common order. What its shingles have in common with the other set is at the
        # other's front too, so its class can share its reach at most. The other class may share more than its own reach.
        index = index.withColumn("reach", behind + F.count("*").over(Window.partitionBy("class_id")).cast("int"))
        index = _shared(index, f"100 * reach >= {percent} * n")
    same = Window.partitionBy("shingle")
    index = index.withColumn("low", F.min(F.struct("class_id", "n", "needed", "reach")).over(same))
    index = write_report(spark, index, "shared-prefixes")
    names = profile.where("class_id is not null").groupBy("class_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("n").alias("n"), F.min("sketch").alias("sketch")
    )
    names = write_report(spark, names, "document-classes")

    # Similar sets have percent / (100 + percent) of their summed sizes in common.
    fits = f"{100 + percent} * greatest(reach_a, reach_b) >= {percent} * (n_a + n_b) and 100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    stars = (
        index.where("class_id <> low.class_id")
        .groupBy(F.col("low.class_id").alias("a"), F.col("class_id").alias("b"))
        .agg(F.count("*").alias("shared"), F.min("n").alias("n_a"), F.min("low.n").alias("n_b"), F.min("reach").alias("reach_a"),
             F.min("low.reach").alias("reach_b"), F.min(F.least("needed", "low.needed")).alias("least"))
        .where(f"shared >= least and {fits}").select("a", "b")
    )
    links = _verified(spark, texts, names, stars, ngram, percent)
    groups = connected_components(links)

    sketches = names.select("class_id", "sketch")
    apart = " + ".join(f"bit_count(sketch_a[{k}] ^ sketch_b[{k}])" for k in range(SKETCH_WORDS))
    close = f"{100 + percent} * ({apart}) <= {100 - percent} * (n_a + n_b)"
    mixed = write_report(spark, _mixed(index, groups), "mixed-prefixes")
    for turn in range(NEIGHBOUR_ROUNDS):
        # Each entry meets the next one of its shingle in an order that differs from shingle to shingle.
        shuffled = Window.partitionBy("shingle").orderBy(F.xxhash64("class_id", "shingle", F.lit(turn)), "class_id")
        entry = F.struct("class_id", "n", "reach", "component")
        beside = (
            mixed.select(entry.alias("x"), F.lead(entry).over(shuffled).alias("y"))
            .select(*[F.col(f"{side}.{c}").alias(f"{c}_{end}") for side, end in (("x", "a"), ("y", "b")) for c in ("class_id", "n", "reach", "component")])
            .where(f"component_a <> component_b and {fits}")
            .select(F.least("class_id_a", "class_id_b").alias("a"), F.greatest("class_id_a", "class_id_b").alias("b"), "n_a", "n_b")
            .dropDuplicates(["a", "b"])
            .join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b").where(close)
            .selectExpr("a", "b", f"({apart}) / (n_a + n_b) as apart")
        )
        links = links.union(_verified(spark, texts, names, _nearest(beside), ngram, percent))
        groups = connected_components(links)
        mixed = write_report(spark, _mixed(index, groups), "mixed-prefixes")

    # What remains: all pairs that share a prefix shingle but still lie in different components.
    columns = ("class_id", "n", "needed", "reach", "component", "sketch")
    mixed = mixed.join(sketches, "class_id")
    left = mixed.select("shingle", *[F.col(c).alias(f"{c}_a") for c in columns])
    right = mixed.select("shingle", *[F.col(c).alias(f"{c}_b") for c in columns])
    together = F.expr(f"class_id_a < class_id_b and component_a <> component_b and {fits} and {close}")
    rest = (
        left.join(right, (left["shingle"] == right["shingle"]) & together)
        .groupBy(F.col("class_id_a").alias("a"), F.col("class_id_b").alias("b"))
        .agg(F.count("*").alias("shared"), F.min(F.least("needed_a", "needed_b")).alias("least"),
             F.min(F.expr(f"({apart}) / (n_a + n_b)")).alias("apart"))
        .where("shared >= least").select("a", "b", "apart")
    )
    rest = write_report(spark, rest, "remaining-pairs")
    links = links.union(_verified(spark, texts, names, _nearest(rest), ngram, percent))
    groups = connected_components(links)
    of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"component_{end}"))
    rest = (
        rest.join(of("a"), "a", "left").join(of("b"), "b", "left")
        .where("coalesce(component_a, a) <> coalesce(component_b, b)").select("a", "b")
    )
    more = _verified(spark, texts, names, rest, ngram, percent)
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    labelled = names.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn(
        "component", F.coalesce("component", "class_id")
    )
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = labelled.join(smallest, "component").select("class_id", "component_id")
    return members.join(labels, "class_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "class_id", "text_hash"
    )


def _mixed(index: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of shingles whose classes lie in more than one component, with the component of each."""
    same = Window.partitionBy("shingle")
    sides = index.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "shingle", "class_id", "n", "needed", "reach", F.coalesce("component", "class_id").alias("component")
    )
    ends = sides.withColumn("one", F.min("component").over(same)).withColumn("other", F.max("component").over(same))
    return ends.where("one <> other").drop("one", "other")


def _nearest(pairs: DataFrame) -> DataFrame:
    """For each class the pair whose sketches lie least apart, so at most one pair a class."""
    ends = pairs.select("a", "b", "apart", F.explode(F.array("a", "b")).alias("end"))
    return ends.groupBy("end").agg(F.min(F.struct("apart", "a", "b")).alias("pair")).select("pair.a", "pair.b").distinct()


def _shared(index: DataFrame, able: str = "true") -> DataFrame:
    """The entries of shingles that more than one class has, at least one of them ``able``."""
    same = Window.partitionBy("shingle")
    held = index.withColumn("first", F.min("class_id").over(same)).withColumn("last", F.max("class_id").over(same))
    return held.withColumn("able", F.max(F.expr(able)).over(same)).where("first <> last and able").drop("first", "last", "able")


def one_of_each(docs: DataFrame, ngram: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest ``doc_id``.

    All columns are kept. Rows that repeat both ``doc_id`` and ``text`` count as one.
    """
    found = near_duplicates(docs, ngram, percent)
    extra = found.where("doc_id <> component_id").select("doc_id", "text_hash").distinct()
    extra = write_report(docs.sparkSession, extra, "near-duplicates")
    again = found.groupBy("doc_id", "text_hash").count().where("count > 1").select("doc_id", "text_hash")
    again = write_report(docs.sparkSession, again, "repeated-rows")
    key = lambda other: (docs["doc_id"].eqNullSafe(other["doc_id"])) & (F.xxhash64(docs["text"]) == other["text_hash"])
    kept = docs.join(extra, key(extra), "left_anti")
    if again.isEmpty():
        return kept
    return kept.join(again, key(again), "left_anti").union(kept.join(again, key(again), "left_semi").dropDuplicates(["doc_id", "text"]))


def _verified(spark: SparkSession, texts: DataFrame, names: DataFrame, pairs: DataFrame, ngram: int, percent: int) -> DataFrame:
    """The pairs of classes whose texts are similar enough, checked on whole shingle sets."""
    with ScratchTables(spark) as scratch:
        pairs = scratch.write(pairs, "candidate-pairs")
        wanted = pairs.select(F.col("a").alias("class_id")).union(pairs.select("b")).distinct()
        wanted = scratch.write(names.join(wanted, "class_id", "left_semi").select("doc_id", "class_id", "n"), "candidate-documents")
        found = _likely(texts, wanted).join(wanted, "doc_id")
        # A doc_id may name several texts: take the one that belongs to the class.
        found = scratch.write(found.mapInArrow(_own_text(ngram), "class_id long, text string"), "candidate-texts").dropDuplicates(["class_id"])
        a = found.select(F.col("class_id").alias("a"), F.col("text").alias("text_a"))
        b = found.select(F.col("class_id").alias("b"), F.col("text").alias("text_b"))
        checked = pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(_similar(ngram, percent), "a long, b long")
        return write_report(spark, checked, "verified-pairs")


def _likely(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of all wanted documents and of few others, found without moving any text.

    Each wanted ``doc_id`` sets one mark of a map of fixed size, so the join that follows shuffles only what is marked.
    """
    row = "pmod(xxhash64(doc_id), {}) as row".format(MAP_ROWS)
    mark = "cast(pmod(shiftrightunsigned(xxhash64(doc_id), 32), 64) as int) as mark"
    marks = wanted.selectExpr(row, mark).groupBy("row").agg(F.expr("bit_or(shiftleft(1L, mark)) as marks"))
    return texts.selectExpr("*", row, mark).join(F.broadcast(marks), "row").where("bit_get(marks, mark) = 1").select("doc_id", "text")


def _own_text(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [class_of(s) for s in shingle_sets(batch.column("text"), size)]
            keep = pa.array([x == y for x, y in zip(own, batch.column("class_id").to_pylist())], pa.bool_())
            yield batch.select(["class_id", "text"]).filter(keep)

    return run


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of 4-word shingles are 85% alike, with set sizes."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), ngram=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")
