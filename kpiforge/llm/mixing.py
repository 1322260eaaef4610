"""Mix document sources to target sizes by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix,
between 0 and ``MOST_COPIES``. Among all rates that bring each source to its
target, the least surprising ones (by entropy, starting from one copy each)
have odds that grow exponentially with the document's size:
``rate / (MOST_COPIES - rate) = exp(tilt * size)``. The tilts are the minimum of
a convex function, found by Newton steps whose sums Spark takes over all
documents.

Every document is rounded where it stands: up if a hash of it lies below the
fraction of its rate, shifted by a correction for its source and size. The
corrections come from one aggregate and pass the words that large documents miss
on to smaller ones. Texts are never shuffled; what reaches the driver is one row
per source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.sources.sinks import write_report
from kpiforge.sources.tables import read_table

MOST_COPIES = 2
#: Corrections of the rounding are multiples of one part in so many.
STEPS = 1024
#: Tilts of up to so many sources are broadcast; more are joined by a shuffle.
MOST_BROADCAST = 100_000
#: The rates' sum may miss a source's target by this share of it.
TOLERANCE = 1e-7
_MOST_STEPS = 80


def capped_shares(total: float, weights: Sequence[float], caps: Sequence[float]) -> list[float]:
    """Divide ``total`` by weight; what exceeds a cap goes to the others by weight, until none is above."""
    shares = [0.0] * len(weights)
    free = set(range(len(weights)))
    left = total
    while free and left > 0:
        per_weight = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * per_weight >= caps[i]}
        if not full:
            for i in free:
                shares[i] = weights[i] * per_weight
            break
        for i in full:
            shares[i] = float(caps[i])
            left -= caps[i]
        free -= full
    return shares


def _small_table(spark: SparkSession, rows: list[tuple], **types: pa.DataType) -> DataFrame:
    """A table of the driver's rows. As an Arrow table it is part of the plan; a list of rows would start Python workers of its own."""
    columns = zip(*rows) if rows else [[]] * len(types)
    return spark.createDataFrame(pa.table({name: pa.array(c, kind) for (name, kind), c in zip(types.items(), columns)}))


def _tilts(sized: DataFrame, sources: list, targets: dict) -> dict[str, float]:
    """The tilt of every source whose target lies between nothing and all copies."""
    spark = sized.sparkSession
    low = {s.key: -math.inf for s in sources if 0 < targets[s.key] < MOST_COPIES * s.source_size}
    high = dict.fromkeys(low, math.inf)
    tilt = dict.fromkeys(low, 0.0)
    open_ = set(low)
    # Documents of equal source and size have equal rates.
    alike = write_report(spark, sized.where("size > 0").groupBy("key", "size").count(), "mix-sizes") if low else None
    mean = {s.key: s.source_size / s.n_docs for s in sources}
    for _ in range(_MOST_STEPS):
        if not open_:
            break
        now = _small_table(spark, [(k, tilt[k], mean[k]) for k in sorted(open_)], key=pa.string(), tilt=pa.float64(), mean=pa.float64())
        x, rate = F.col("size") / F.col("mean"), MOST_COPIES / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean")))
        sums = (
            alike.join(F.broadcast(now) if len(open_) <= MOST_BROADCAST else now, "key").groupBy("key")
            .agg(F.sum(F.col("count") * F.col("size") * rate).alias("taken"),
                 F.sum(F.col("count") * F.col("size") * x * rate * (1 - rate / MOST_COPIES)).alias("slope"))
        )
        for row in sums.collect():
            k, miss = row.key, row.taken - targets[row.key]
            if abs(miss) <= TOLERANCE * targets[k]:
                open_.discard(k)
                continue
            (high if miss > 0 else low)[k] = tilt[k]
            step = tilt[k] - miss / row.slope if row.slope > 0 else math.nan
            if not low[k] < step < high[k]:  # outside of what is known: halve or double instead
                bounds = [b for b in (low[k], high[k]) if math.isfinite(b)]
                step = sum(bounds) / 2 if len(bounds) == 2 else 2 * bounds[0] + (1 if miss < 0 else -1)
            tilt[k] = step
    return {k: t / mean[k] for k, t in tilt.items()}


def _measures() -> list[Column]:
    """A document's source as a key, its words, the class of its size, and a number from 0 to 1 that its hash gives."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return [
        F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("")).alias("key"), size.alias("size"),
        (F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("long"), "text"), 11) / float(1 << 53)).alias("draw"),
    ]


def _size_class() -> Column:
    """0 for documents without words, else the binary digits of their size."""
    return F.when(F.col("size") == 0, 0).otherwise(F.length(F.bin("size")))


def _rate() -> Column:
    return (
        F.when(F.col("size") == 0, 1.0).when(F.col("tilt").isNotNull(), MOST_COPIES / (1 + F.exp(-F.col("tilt") * F.col("size"))))
        .when(F.col("target") > 0, float(MOST_COPIES)).otherwise(0.0)
    )


def _place() -> Column:
    """The least correction, in steps, beyond which a document is rounded up; below 0 if it is without one."""
    return F.floor((F.col("draw") - (_rate() - F.floor(_rate()))) * STEPS)


def _corrections(source: pd.DataFrame) -> pd.DataFrame:
    """For each size class of a source, the correction that brings its words nearest to what is due, large ones first."""
    missed = source["target"].iloc[0] - source["due"].sum()
    found = []
    for size_class, rows in sorted(source.groupby("size_class"), reverse=True):
        rows = rows.sort_values("place")
        missed += rows["due"].sum() - rows["least"].sum()
        gained = np.concatenate([[0], np.cumsum(rows["more"].to_numpy())])
        best = int(np.abs(gained - missed).argmin())
        missed -= gained[best]
        places = rows["place"].tolist()
        found.append((source["key"].iloc[0], size_class, places[0] if best == 0 else places[best - 1] + 1))
    return pd.DataFrame(found, columns=["key", "size_class", "correction"])


def _plan(measured: DataFrame, share: float, weights: Sequence[float]) -> DataFrame:
    """What decides a document's copies, by source and size class. ``measured`` has the columns of :func:`_measures`."""
    spark = measured.sparkSession
    totals = measured.groupBy("key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")).collect()  # one row per source
    totals.sort(key=lambda s: (not s.key, s.key))
    caps = [MOST_COPIES * s.source_size for s in totals]
    shares = capped_shares(share * sum(s.source_size for s in totals), [weights[i % len(weights)] for i in range(len(totals))], caps)
    targets = {s.key: t for s, t in zip(totals, shares)}
    tilts = _tilts(measured, totals, targets)
    sources = write_report(spark, _small_table(
        spark, [(s.key, s.source_size, targets[s.key], tilts.get(s.key)) for s in totals],
        key=pa.string(), source_size=pa.int64(), target=pa.float64(), tilt=pa.float64(),
    ), "mix-sources")
    least, words = F.floor(_rate()), F.col("size")
    steps = measured.join(sources, "key").groupBy("key", "target", _size_class().alias("size_class"), _place().alias("place")).agg(
        F.sum(words * _rate()).alias("due"), F.sum(words * least).alias("least"),
        F.sum(words * (F.least(least + 1, F.lit(MOST_COPIES)) - least)).alias("more"),
    )
    corrections = steps.groupBy("key").applyInPandas(_corrections, "key string, size_class int, correction long")
    return write_report(spark, corrections.join(sources, "key"), "mix-plan")


def _with_copies(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``. The plan is a written table, so Spark knows its size and broadcasts it only if it is small."""
    up = (F.col("size") > 0) & (_place() < F.col("correction"))
    copies = F.least(F.floor(_rate()) + up.cast("int"), F.lit(MOST_COPIES))
    return measured.withColumn("size_class", _size_class()).join(plan, ["key", "size_class"]).withColumn("copies", copies.cast("long"))


def mix_sources(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Choose how many copies of each document a mix of ``share`` times all words takes.

    Sources in code point order, a null source last, weigh ``weights`` in turn;
    none may exceed ``MOST_COPIES`` times its own words. ``docs`` needs
    ``doc_id``, ``text`` and ``source``. Returns one row per input row:
    ``doc_id``, ``size`` (words of the text; 0 for a null text),
    ``source_size``, ``target``, ``taken`` (``copies`` times ``size``) and
    ``copies``. Documents without words count as one copy. Rows equal in
    ``doc_id``, ``text`` and ``source`` get equally many copies each. An empty
    table gives an empty result.
    """
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *_measures())
    measured = write_report(docs.sparkSession, measured, "document-sizes")
    mixed = _with_copies(measured, _plan(measured, share, weights))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mixed_documents(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """The mix itself: every row as many times as :func:`mix_sources` takes it, with all its columns, whatever their names."""
    plan = _plan(write_report(docs.sparkSession, docs.select(*_measures()), "document-sizes"), share, weights)
    whole = docs.select(F.struct("*").alias("document"), *_measures())
    taken = _with_copies(whole, plan).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150% of all words takes of every document, with sources weighted 5, 2, 1 in turn."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
