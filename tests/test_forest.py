"""Forests grown in branches: whole trees, the same on any partitions, and right with few rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.forest import Forest, count_bins, packed, unpacked


@pytest.fixture(scope="module")
def squares(spark):
    """Label 1 on the dark squares of a board: no single split helps, so trees must go on without a gain."""
    board = spark.range(2000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 8).alias("a"), (F.floor(F.col("id") / 8) % 8).alias("b"))
    return board.withColumn("dark", ((F.col("a") + F.col("b")) % 2).cast("int")).cache()


def _scores(model, rows):
    return {r["k"]: (r["dark"], r["probability"][1]) for r in model.transform(rows).collect()}


@pytest.mark.parametrize("branch_rows", [100, 100_000])
def test_trees_grow_until_their_leaves_are_pure(squares, branch_rows):
    model = Forest(["a", "b"], "dark", "k", trees=5, branch_rows=branch_rows).fit(squares)
    assert all(score == dark for dark, score in _scores(model, squares).values())
    assert sum(model.featureImportances) == pytest.approx(1)
    branches = model.branches.where("node >= 0").count()
    assert branches == 5 if branch_rows == 100_000 else branches > 20


def test_partitions_do_not_change_the_forest(squares):
    noisy = squares.withColumn("dark", (F.xxhash64("k") % 3 == 0).cast("int"))
    one, other = (Forest(["a", "b"], "dark", "k", trees=5, branch_rows=300).fit(noisy.repartition(n)) for n in (1, 7))
    assert _scores(one, noisy) == _scores(other, noisy)


def test_empty_samples_have_no_say(squares):
    row = squares.where("dark = 1").limit(1)
    assert [s for _, s in _scores(Forest(["a", "b"], "dark", "k", trees=40).fit(row), row).values()] == [1.0]


def test_rows_travel_to_their_branch_packed():
    node, cell, drawn, one = np.array([4, 2, 4, 4]), np.array([7, 1 << 35, 7, 9]), np.array([1, 3, 12, 2]), np.array([1, 1, 0, 1])
    rows = {n: unpacked([cells], [draws]) for n, cells, draws in packed(node, cell, drawn, one)}
    assert {n: [x.tolist() for x in r] for n, r in rows.items()} == {2: [[1 << 35], [3], [3]], 4: [[7, 9], [13, 2], [1, 2]]}


def test_features_are_counted_in_as_many_bins_as_they_have():
    bins = np.array([[0, 3], [1, 0], [1, 3]], np.uint8)
    a, b = count_bins(np.array([0, 0, 1]), bins, np.array([1, 2, 1]), np.array([1, 0, 1]), 2, [2, 4])
    assert a.tolist() == [[[1, 2], [0, 1]], [[1, 0], [0, 1]]]
    assert b.tolist() == [[[2, 0, 0, 1], [0, 0, 0, 1]], [[0, 0, 0, 1], [0, 0, 0, 1]]]
