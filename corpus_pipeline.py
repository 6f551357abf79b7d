"""Prepares a text corpus: drop what has no language, duplicates and benchmark leaks, then mix and shard.

Each stage takes the documents that the stage before it wrote (doc_id, text,
lang, source, n_chars) and returns a DataFrame; ``run`` writes each result as
Parquet and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bozor.llm.decontamination import documents_without_leaks
from bozor.llm.language_id import UNDETERMINED, identify_languages, train_language_codes
from bozor.llm.near_duplicates import one_of_each_group
from bozor.llm.scratch import Scratch
from bozor.llm.shard_assignment import sharded_documents
from bozor.llm.source_mix import mixed_documents
from bozor.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_SURE = 0.5  # a text whose best language isn't likelier than all others together has none


_workspaces: list[Scratch] = []


def _workspace(spark: SparkSession, stage: str) -> Scratch:
    """Where a stage keeps its own tables. Those of the stage before go: a stage starts when that one's result is stored."""
    while _workspaces:
        _workspaces.pop().clear()
    _workspaces.append(Scratch(spark, stage))
    return _workspaces[-1]


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language. A missing ``lang`` is filled in; texts without letters go."""
    _workspace(spark, "language")
    docs = docs.select(COLUMNS)
    named = identify_languages(docs, train_language_codes(docs))
    known = named.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SURE))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity of 0.8 or more."""
    return one_of_each_group(docs.select(COLUMNS), scratch=_workspace(spark, "near-duplicates"))


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return documents_without_leaks(docs.select(COLUMNS), benchmark, scratch=_workspace(spark, "benchmark-leaks"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The words that a mix of the sources takes. A document read twice gives two rows."""
    mixed = mixed_documents(docs.select(COLUMNS), _workspace(spark, "source-mix"))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the shard and slot that each is to be stored in."""
    return sharded_documents(docs.select(COLUMNS), scratch=_workspace(spark, "shards"))


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark leaks", without_benchmark_leaks),
    ("source mix", mixed_to_weights),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        done = scratch.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        scratch.drop(docs)
        docs = done
    return docs
