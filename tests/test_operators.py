"""Distributed operators agree with their single-task forms and with brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import Window, functions as F

from marketlens.operators import dedup
from marketlens.operators.quantiles import exact_percentiles, quantile_name
from marketlens.operators.ranking import row_numbers, running_totals
from marketlens.operators.splits import stratified_folds, stratified_split


@pytest.fixture(params=["true", "false"], ids=["one range", "many ranges"])
def ranges(spark, request):
    """Small tables in a single range, and cut into as many as there are shuffle partitions."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_quantiles_match_numpy(spark, ranges):
    rng = random.Random(7)
    vals = [round(rng.lognormvariate(4, 1), 2) for _ in range(3000)] + [50.0] * 1000  # a hot value
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    probs = [0.01, 0.2, 0.25, 0.5, 0.75, 0.99]
    row = exact_percentiles(df, ["v"], probs).first()
    for p in probs:
        assert abs(row[quantile_name("v", p)] - float(np.quantile(vals, p))) < 1e-9


@pytest.mark.parametrize("prefix", ["", "customer-"])
def test_row_numbers_match_a_plain_window(spark, ranges, prefix):
    rng = random.Random(3)
    rows = [(f"{prefix}{rng.getrandbits(32):08x}", rng.randint(1, 4)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "id string, f int").dropDuplicates(["id"])
    order = [F.col("f").asc(), F.col("id").asc()]
    a = row_numbers(df, "r", order)
    b = df.withColumn("r", F.row_number().over(Window.orderBy(*order)))
    assert sorted(a.collect()) == sorted(b.collect())
    n = df.count()
    assert sorted(r.r for r in a.collect()) == list(range(1, n + 1))


def test_descending_running_totals(spark, ranges):
    df = spark.createDataFrame([(0.1, 1), (0.5, 2), (0.5, 3), (0.9, 4)], "s double, v long").groupBy("s").agg(F.sum("v").alias("v"))
    got = running_totals(df, [F.col("s").desc()], {"c": F.col("v")})
    assert sorted((r.s, r.c) for r in got.collect()) == [(0.1, 10), (0.5, 9), (0.9, 4)]


def test_stratified_split_sizes_and_stability(spark):
    rows = [(f"k{i:05d}", 1 if i % 3 == 0 else 0) for i in range(1001)]
    df = spark.createDataFrame(rows, "key string, y int")
    a = stratified_split(df, "y", "key")
    b = stratified_split(df.repartition(7), "y", "key")
    assert sorted(a.collect()) == sorted(b.collect())
    test = a.where("split = 'test'")
    assert test.count() == 201
    for cls, size in ((0, 667), (1, 334)):
        assert abs(test.where(F.col("y") == cls).count() - 0.2 * size) <= 1


def test_folds_are_contiguous_runs(spark):
    rows = [(f"k{i:03d}", 1 if i < 13 else 0) for i in range(40)]
    df = spark.createDataFrame(rows, "key string, y int")
    got = stratified_folds(df, "y", "key", 5).orderBy("y", "key").collect()
    for cls in (0, 1):
        folds = [r.fold for r in got if r.y == cls]
        assert folds == sorted(folds) and set(folds) == set(range(5))
        sizes = [folds.count(f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("most_sent", [0, 100])
@pytest.mark.parametrize("key", ["k", None])
def test_few_repeats_are_dropped_like_many(spark, monkeypatch, key, most_sent):
    monkeypatch.setattr(dedup, "MOST_SENT", most_sent)
    rows = [("a", 0.0, 2), ("a", -0.0, 2), ("a", 1.0, 1), (None, None, 4), (None, None, 4), (None, 2.0, 3), ("b", None, None), ("c", 3.0, 5)]
    df = spark.createDataFrame(rows, "k string, v double, line_no int")
    assert sorted(dedup.drop_few_repeats(df, key).collect(), key=str) == sorted(dedup.drop_repeats(df, key).collect(), key=str)


def test_rows_without_repeats_are_not_shuffled(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.col("id").alias("line_no"))
    kept = dedup.drop_few_repeats(df, "k")
    assert kept.count() == 1000
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "broadcast" in plan
