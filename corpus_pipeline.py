"""From raw documents to token files: drop toxic documents and near copies, cut out
benchmark passages, weigh the sources, and encode.

Each stage works on all documents that the one before it kept.  Its result is
written as Parquet and read again, so a stage never runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.decontamination import without_passages
from shoplake.llm.mixing import reweighted
from shoplake.llm.near_duplicates import without_near_duplicates
from shoplake.llm.tables import read_table, stored
from shoplake.llm.token_files import encoded
from shoplake.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from all labels, accepts."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark."""
    return without_passages(docs, read_table(spark, sf_dir, "benchmark"))


def weigh_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mixed to the target weights of forms, languages and sources; some come twice."""
    return reweighted(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents; place, size and checksum of each."""
    return encoded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("mixing", weigh_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
