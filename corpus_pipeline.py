"""From raw documents to training shards.

Each stage takes the documents that the one before kept, as a table in the
shared folder: low quality goes, one document of each group of near copies
stays, documents with benchmark passages go, sources are mixed to equal shares,
and the result is dealt to shards.

Null and empty texts count as empty documents. They pass or fail by their
quality score and are never near copies or leaks. Rows with a null ``doc_id``
are kept by the stages that drop documents by id. Rows that repeat a ``doc_id``
go or stay together there. Other columns are passed on up to the last stage.
An empty table of documents gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, mixing, ngram_join, quality, sharding
from marketlens.llm.tables import store, without


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~quality.held_out())
    return quality.keep_good(docs, labels)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = ngram_join.similar_documents(docs)
    return without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without(docs, decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that all sources have the same share."""
    return mixing.mix_sources(docs).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the mixture to shards of equal size; a row for every copy of a document."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
