"""From raw documents to token files for training, in five stages.

Toxic documents go, one of each group of near duplicates stays, documents with
benchmark items go, sources are mixed to their target weights, and the token ids
are written. Each stage is a function of the session, the documents and the
folder of tables; :func:`run` writes what a stage returns as Parquet and reads it
again for the next, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiforge.llm.decontamination import without_benchmark
from kpiforge.llm.mixing import mixed_documents
from kpiforge.llm.ngram_join import one_of_each
from kpiforge.llm.pieces import default_tokenizer
from kpiforge.llm.token_files import read_token_files, write_token_files
from kpiforge.llm.toxicity import TOXIC_FROM, fit_on_labels, held_out, with_toxicity
from kpiforge.sources.sinks import new_run_dir, write_table
from kpiforge.sources.tables import read_table, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out("doc_id"))
    scored = with_toxicity(docs, fit_on_labels(docs, labels), "_toxicity")
    return scored.where(f"_toxicity < {TOXIC_FROM}").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose 5-word shingles are 80% alike."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its source's target weight asks for."""
    return mixed_documents(docs)


def to_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids below a new folder and return where each document lies in them."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(docs, default_tokenizer(), folder)
    return read_token_files(spark, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("token_files", to_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_run_dir(spark, f"corpus-{name}"))
    return docs
