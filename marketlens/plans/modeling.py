"""Shared model-fitting helpers: feature vectors, probability scores, parallel fits."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from marketlens.session import ensure_checkpoint_dir

# Spark's deepest tree; deep enough that trees grow until their leaves are pure.
UNLIMITED_DEPTH = 30
SEED = 42
# Deep trees: cache each row's node id instead of re-walking trees, and let
# one pass over the data grow more nodes at once.
TREE_OPTIONS = {"cacheNodeIds": True, "maxMemoryInMB": 1024, "checkpointInterval": 10}
# Most rows that a tree model is fitted to. Trees grow with their rows and are gathered on the driver.
FIT_ROWS = 1_000_000
# Rows per partition of a small and of a large model input.
FEW_ROWS, MANY_ROWS = 5_000, 500_000
FEW_PARTITIONS = 64


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def fit_rows(df: DataFrame, key: str, most: int = FIT_ROWS) -> DataFrame:
    """The rows to fit a model to: all of them, or about ``most``, chosen by a hash of ``key``."""
    rows = df.count()
    if rows <= most:
        return df
    parts = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.lit(SEED), F.lit("fit"), F.col(key)), F.lit(parts)) < parts * most // rows)


def with_scores(predictions: DataFrame, label: str, keep: list[str]) -> DataFrame:
    """Keep ``keep`` columns, the class-1 probability as ``score`` and a 0.5-threshold ``prediction``.

    The scored rows are checkpointed: a large forest is costly to ship and
    apply, and every metric reads the same scores. A model that never saw
    class 1 gives it the score 0.
    """
    score = F.coalesce(F.get(vector_to_array(F.col("probability")), F.lit(1)), F.lit(0.0))
    scored = predictions.select(
        *keep, score.alias("score"),
    ).withColumn("prediction", F.when(F.col("score") > 0.5, 1).otherwise(0).cast("int"))
    ensure_checkpoint_dir(scored.sparkSession)
    return scored.checkpoint(eager=True)


def run_parallel(tasks: dict, workers: int = 4) -> dict:
    """Run independent fit tasks (name -> zero-argument callable) on concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a model input so repeated fits and scorings do not recompute its joins.

    Rows are dealt by hash to a number of partitions that follows from their
    count alone, and sorted there. Tree training samples by partition, so the
    same input gives the same model on any number of cores.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    rows = stored.count()
    parts = max(1, min(-(-rows // FEW_ROWS), FEW_PARTITIONS), -(-rows // MANY_ROWS))
    return stored.repartition(parts, *df.columns).sortWithinPartitions(*df.columns).checkpoint(eager=True)
