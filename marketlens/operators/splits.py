"""Seeded, class-stratified train/test splits and stratified folds.

Class sizes are collected (one row per class); everything else stays
distributed. Members are chosen by ranking rows within their class on a
seeded 64-bit hash of the key, so the same input and seed give the same
split regardless of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.operators.ranking import row_numbers


def class_sizes(df: DataFrame, label: str) -> dict:
    return {r[label]: r["count"] for r in df.groupBy(label).count().collect()}


def test_quotas(sizes: dict, test_fraction_num: int = 1, test_fraction_den: int = 5) -> dict:
    """Per-class test counts: total ceil(f * n), each within 1 of f times the class size."""
    n = sum(sizes.values())
    total = -(-n * test_fraction_num // test_fraction_den)
    base = {c: s * test_fraction_num // test_fraction_den for c, s in sizes.items()}
    left = total - sum(base.values())
    # Give the remaining places to the classes with the largest fractional share.
    order = sorted(sizes, key=lambda c: (-(sizes[c] * test_fraction_num % test_fraction_den), str(c)))
    for c in order[:left]:
        base[c] += 1
    return base


def _quota_lookup(label: Column, quotas: dict) -> Column:
    expr = F.lit(0)
    for c, q in quotas.items():
        expr = F.when(label == F.lit(c), F.lit(q)).otherwise(expr)
    return expr


def stratified_split(df: DataFrame, label: str, key: str, seed: int = 42,
                     test_fraction: tuple[int, int] = (1, 5)) -> DataFrame:
    """Add ``split`` ('train'/'test'): a seeded random test set of ceil(f * n) rows, stratified by ``label``."""
    sizes = class_sizes(df, label)
    quotas = test_quotas(sizes, *test_fraction)
    h = F.xxhash64(F.lit(seed), F.col(key))
    ranked = row_numbers(
        df.withColumn("_h", h), "_r",
        order_by=[F.col("_h").asc(), F.col(key).asc()],
        partition_by=[label],
    )
    split = F.when(F.col("_r") <= _quota_lookup(F.col(label), quotas), F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_h", "_r")


def fold_sizes(sizes: dict, k: int) -> dict:
    """Per class, the k run lengths: classes in label order are laid end to end and dealt round-robin."""
    out, start = {}, 0
    for c in sorted(sizes):
        n = sizes[c]
        out[c] = [len(range((f - start) % k, n, k)) for f in range(k)]
        start += n
    return out


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5) -> DataFrame:
    """Add ``fold`` (0..k-1): within each class, rows in ``key`` order cut into k contiguous runs."""
    sizes = class_sizes(df, label)
    runs = fold_sizes(sizes, k)
    ranked = row_numbers(df, "_r", order_by=[F.col(key).asc()], partition_by=[label])
    fold = F.lit(k - 1)
    for c, lengths in runs.items():
        bounds, acc = [], 0
        for length in lengths:
            acc += length
            bounds.append(acc)
        in_class = F.lit(k - 1)
        for f in reversed(range(k - 1)):
            in_class = F.when(F.col("_r") <= bounds[f], F.lit(f)).otherwise(in_class)
        fold = F.when(F.col(label) == F.lit(c), in_class).otherwise(fold)
    return ranked.withColumn("fold", fold.cast("int")).drop("_r")
