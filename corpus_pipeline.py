"""Clean and mix a corpus of documents for training a language model.

``run`` applies the stages in order. Each reads the Parquet table that the one before wrote,
so a stage that fails can be run again from there. A stage takes (spark, docs, tables_dir) and
returns the documents that it keeps, with their columns as they were; the last one returns the
mixed corpus, in which a document can occur twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.llm.decontamination import contamination
from stockrecon.llm.exact_duplicates import exact_duplicates
from stockrecon.llm.mixture import mixture, take
from stockrecon.llm.near_duplicates import near_duplicates
from stockrecon.llm.staging import staged
from stockrecon.llm.toxicity import learn_lexicon, training_sample, without_toxic


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
OWN_ID = "own_doc_id"


def _row_by_row(stage: Stage) -> Stage:
    """Let a stage that decides by doc_id decide on every row by itself.

    If rows lack a doc_id or share one, the stage sees row numbers in its place. They are written
    down first, so they stay the same, and follow the order of the doc_ids, missing ones last.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
            return stage(spark, docs, tables_dir)
        numbered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")).withColumns(
            {OWN_ID: F.col("doc_id"), "doc_id": F.monotonically_increasing_id()}
        )
        kept = stage(spark, staged(numbered, "numbered"), tables_dir)
        return kept.withColumn("doc_id", F.col(OWN_ID)).select(*docs.columns)

    return run


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the doc_ids of ``dropped``."""
    ids = dropped.select(F.col("doc_id").alias("dropped_id"))
    return docs.join(ids, docs["doc_id"] == F.col("dropped_id"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a lexicon learned from the labels finds toxic."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return without_toxic(docs, learn_lexicon(training_sample(docs, labels)))


@_row_by_row
def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return _without(docs, exact_duplicates(docs).where("not kept"))


@_row_by_row
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return _without(docs, near_duplicates(docs).where("not kept"))


@_row_by_row
def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return _without(docs, contamination(docs, benchmark).where("contaminated"))


@_row_by_row
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    return take(docs, mixture(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the mixed corpus."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
