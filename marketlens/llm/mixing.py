"""Mix sources to target weights by Poisson replication.

Every document is repeated a random number of times. The count inverts the
Poisson distribution at a uniform value hashed from a seed and the document,
so a rerun, or a retried task, draws the same counts. The mean is the rate that
brings the document's source to its target share of the text bytes. The copies
are then dealt to partitions and ordered by a hash of their own, which shuffles
the whole corpus.

A null source is a source of its own, null texts weigh one byte, and repeated
rows draw the same count. Sources without a target weight are left out. Columns
named ``copy`` or ``place`` are replaced; all others are passed on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import store

FEW_SOURCES = 10_000
"""Most sources whose rates are sent to every task. Rates of more sources are joined by shuffling."""


def poisson_steps(rate: float) -> tuple[int, np.ndarray]:
    """Cumulative Poisson probabilities from a first count on; what lies outside has a chance below 1e-15."""
    if not rate:
        return 0, np.ones(1)
    spread = 10 * math.sqrt(rate) + 20
    first = max(0, int(rate - spread))
    counts = np.arange(first, int(rate + spread) + 1)
    logs = counts * math.log(rate) - rate - np.array([math.lgamma(k + 1) for k in counts])
    return first, np.cumsum(np.exp(logs))


def _with_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rates in batches:
        steps = [poisson_steps(rate) for rate in rates["rate"]]
        yield rates.assign(first=[s[0] for s in steps], steps=[s[1] for s in steps])


def source_rates(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0) -> DataFrame:
    """Per source, how often its documents repeat on average.

    ``weights`` has columns source and weight (every source the same when
    absent); ``size`` is the mixture's bytes relative to the input's.
    """
    length = F.greatest(F.octet_length(F.coalesce("text", F.lit(""))), F.lit(1))
    sizes = docs.groupBy("source").agg(F.sum(length).cast("double").alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        named = weights.select(F.col("source").alias("name"), F.col("weight").cast("double").alias("weight"))
        weighted = sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    totals = sizes.agg(F.sum("size").alias("all_bytes")).crossJoin(weighted.agg(F.sum("weight").alias("all_weight")))
    share = F.col("weight") / F.col("all_weight")
    return weighted.crossJoin(F.broadcast(totals)).select(
        "source", (F.lit(size) * share * F.col("all_bytes") / F.col("size")).alias("rate")
    )


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat, drop and shuffle documents so that sources reach their target share of the bytes.

    Returns the columns of ``docs``, copy (0, 1, ... for each document) and
    place, by which the mixture is ordered.
    """
    source_type = docs.schema["source"].dataType.simpleString()
    rates = store(source_rates(docs, weights, size).mapInPandas(
        _with_steps, f"source {source_type}, rate double, first int, steps array<double>"
    ).select(F.struct("*").alias("_mix")), "rates")
    if rates.count() <= FEW_SOURCES:
        rates = F.broadcast(rates)  # so that documents move once, when they are shuffled
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    below = F.size(F.filter("_mix.steps", lambda step: step < draw))
    count = (F.col("_mix.first") + below).cast("int")
    repeated = docs.join(rates, docs["source"].eqNullSafe(F.col("_mix.source"))).withColumn("_mix", count).where("_mix > 0")
    copies = repeated.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_mix") - 1))).drop("_mix")
    placed = copies.withColumn("place", F.xxhash64(F.lit(seed + 1), "copy", "doc_id", "text"))
    return placed.repartition("place").sortWithinPartitions("place")


def balanced_mixture(spark, sf_dir: str) -> DataFrame:
    """The corpus with every source at the same share of the bytes, in random order."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
