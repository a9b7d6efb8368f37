"""Random forests for labels 0 and 1 whose trees grow until nothing is left to split.

Noisy labels make such trees about as large as their input, so no step holds
whole histograms of a level. Values are dealt to at most 64 bins a feature.
The first splits of every tree are chosen from counts that all tasks add up;
once a node has few enough rows, they are shuffled, packed, to one task, which
grows the rest of that branch. Nodes take six bytes each, stored by branch.

Each tree has its own bootstrap sample: a hash of row key and tree gives how
often a row counts. The same rows and seed give the same forest, however the
rows are partitioned.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.session import ensure_checkpoint_dir

BINS = 64
LEAF = 255
# Rows of a tree's sample that one task grows alone, and nodes whose counts are held at once.
BRANCH_ROWS = 400_000
NODES_AT_ONCE = 512
# How often a row is drawn, by the share of rows drawn at most that often (Poisson with mean 1).
DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


@dataclass
class Nodes:
    """A tree or branch, root first: (feature, cut) send bins above ``cut`` to node ``to + 1``, others to ``to``.

    A leaf has the feature ``LEAF`` and, in the bits of ``to``, its share of label 1.
    """

    feature: np.ndarray
    cut: np.ndarray
    to: np.ndarray

    def find(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        at = np.zeros(len(bins), np.int64)
        moving = np.flatnonzero(self.feature[at] != LEAF)
        while moving.size:
            node = at[moving]
            node = self.to[node] + (bins[moving, self.feature[node]] > self.cut[node])
            at[moving] = node
            moving = moving[self.feature[node] != LEAF]
        return at


def leaf_bits(share) -> np.ndarray:
    return np.asarray(share, np.float32).view(np.int32)


def times_drawn(row_hash: np.ndarray, tree: int) -> np.ndarray:
    """How often each row is in the tree's bootstrap sample."""
    z = row_hash.astype(np.int64).view(np.uint64) + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(DRAWN, (z >> np.uint64(11)) / 2.0**53, side="right")


def to_bins(columns: list, cuts: list[list[float]]) -> np.ndarray:
    return np.stack([np.searchsorted(c, np.asarray(v, float)) for v, c in zip(columns, cuts)], axis=1).astype(np.uint8)


def unpack(cell: np.ndarray, features: int) -> np.ndarray:
    """The bins of each row from its cell number."""
    return np.stack([cell // BINS**f % BINS for f in range(features)], axis=1).astype(np.uint8)


def count_bins(node: np.ndarray, bins: np.ndarray, drawn: np.ndarray, ones: np.ndarray, nodes: int, widths) -> list[np.ndarray]:
    """For each feature, rows and rows of label 1 by node and bin; ``widths`` has the number of bins of each feature."""
    counts = []
    for f, width in enumerate(widths):
        place = node * width + bins[:, f]
        counts.append(np.stack([np.bincount(place, w, nodes * width).reshape(nodes, width) for w in (drawn, ones)]))
    return counts


def best_splits(counts: list[np.ndarray], tried: int, rng: np.random.Generator):
    """Per node the feature (``LEAF``: none), cut and Gini decrease, and the rows and label-1 rows on its left.

    Each node looks at ``tried`` random features of those that tell its rows apart.
    """
    n, n1 = counts[0].sum(axis=2)
    node = np.arange(len(n))
    best = []
    for of_feature in counts:
        left, left1 = np.cumsum(of_feature, axis=2)[..., :-1]
        right, right1 = n[:, None] - left, n1[:, None] - left1
        with np.errstate(divide="ignore", invalid="ignore"):
            # The sum of n * (p^2 + q^2) over both sides; the more, the purer.
            purity = (left1**2 + (left - left1)**2) / left + (right1**2 + (right - right1)**2) / right
        purity[(left == 0) | (right == 0)] = -1.0
        cut = purity.argmax(axis=1)
        best.append((purity[node, cut], cut, left[node, cut], left1[node, cut]))
    purest, cut, left, left1 = (np.stack(x, axis=1) for x in zip(*best))
    order = np.where(purest >= 0, rng.random(purest.shape), 2.0)
    last = np.partition(order, tried - 1, axis=1)[:, tried - 1:tried]
    by_feature = np.where((order <= last) & (order < 2), purest, -1.0)
    feature = by_feature.argmax(axis=1)
    splits = (by_feature[node, feature] >= 0) & (n1 > 0) & (n1 < n)
    gain = np.where(splits, by_feature[node, feature] - (n1**2 + (n - n1)**2) / np.maximum(n, 1), 0.0)
    return np.where(splits, feature, LEAF), cut[node, feature], np.maximum(gain, 0.0), left[node, feature], left1[node, feature]


def grow(bins: np.ndarray, drawn: np.ndarray, ones: np.ndarray, tried: int, rng: np.random.Generator, depth: float):
    """Grow a branch level by level; returns its nodes and the Gini decrease by feature."""
    levels, gains, made = [], np.zeros(bins.shape[1]), 1
    node, nodes = np.zeros(len(bins), np.int64), 1
    widths = [max(int(b), 1) + 1 for b in bins.max(axis=0)]
    while nodes:
        n, n1 = np.bincount(node, drawn, nodes), np.bincount(node, ones, nodes)
        feature, cut, to = np.full(nodes, LEAF), np.zeros(nodes, np.int64), leaf_bits(n1 / n).astype(np.int64)
        mixed = np.flatnonzero((n1 > 0) & (n1 < n)) if len(levels) < depth else np.zeros(0, np.int64)
        ends = np.searchsorted(node, [mixed, mixed + 1])
        for i in range(0, len(mixed), NODES_AT_ONCE):
            some = mixed[i:i + NODES_AT_ONCE]
            rows = slice(ends[0, i], ends[1, i + len(some) - 1])
            place = np.full(some[-1] - some[0] + 1, -1)
            place[some - some[0]] = np.arange(len(some))
            at = place[node[rows] - some[0]]
            of = np.flatnonzero(at >= 0)
            counts = count_bins(at[of], bins[rows].take(of, axis=0), drawn[rows][of], ones[rows][of], len(some), widths)
            feature[some], cut[some], gain, _, _ = best_splits(counts, tried, rng)
            np.add.at(gains, feature[some][feature[some] != LEAF], gain[feature[some] != LEAF])
        inner = np.flatnonzero(feature != LEAF)
        child = np.full(nodes, -1)
        child[inner] = 2 * np.arange(len(inner))
        to[inner] = made + child[inner]
        levels.append((feature.astype(np.uint8), cut.astype(np.uint8), to.astype(np.int32)))
        on = np.flatnonzero(child[node] >= 0)
        node = node[on]
        node = child[node] + (bins[on, feature[node]] > cut[node])
        order = np.argsort(node, kind="stable")
        on, node = on[order], node[order]
        bins, drawn, ones = bins.take(on, axis=0), drawn[on], ones[on]
        nodes = 2 * len(inner)
        made += nodes
    return Nodes(*map(np.concatenate, zip(*levels))), gains


def packed(node: np.ndarray, cell: np.ndarray, drawn: np.ndarray, one: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Each node with all its rows in two strings of bytes: their cells, and twice the times drawn plus the label."""
    order = np.argsort(node, kind="stable")
    nodes, starts = np.unique(node[order], return_index=True)
    for n, rows in zip(nodes, np.split(order, starts[1:])):
        yield int(n), cell[rows].tobytes(), (2 * drawn[rows] + one[rows]).astype(np.uint8).tobytes()


def unpacked(cells, draws) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct cells of packed rows with the times drawn, in all and with label 1."""
    cell, place = np.unique(np.frombuffer(b"".join(cells), np.int64), return_inverse=True)
    drawn, one = np.divmod(np.frombuffer(b"".join(draws), np.uint8), 2)
    return cell, np.bincount(place, drawn), np.bincount(place, drawn * one)


BRANCH = "tree int, node int, feature binary, cut binary, to binary, gains array<double>"


def _branch_row(tree: int, node: int, nodes: Nodes, gains) -> tuple:
    return tree, node, nodes.feature.tobytes(), nodes.cut.tobytes(), nodes.to.tobytes(), [float(g) for g in gains]


class ForestModel:
    """A fitted forest, used like a model of ``pyspark.ml``: ``branches`` has its nodes, the first ones as node -1."""

    def __init__(self, branches: DataFrame, features: list[str], cuts: list[list[float]]):
        self.branches, self.features, self.cuts = branches, features, cuts

    @property
    def featureImportances(self) -> DenseVector:
        """Gini decrease by feature as a share of each tree's, averaged over the trees; sums to 1 if any tree splits."""
        by_tree: dict[int, np.ndarray] = {}
        for r in self.branches.select("tree", "gains").orderBy("tree", "node").collect():
            by_tree[r["tree"]] = by_tree.get(r["tree"], 0) + np.array(r["gains"])
        total = sum(g / g.sum() for g in by_tree.values() if g.sum() > 0) + np.zeros(len(self.features))
        return Vectors.dense(total / (total.sum() or 1.0))

    def _trees(self) -> list[Nodes]:
        """All trees but those whose sample was empty, as can happen with a handful of rows."""
        parts: dict[int, list] = {}
        for r in self.branches.drop("gains").orderBy("tree", "node").collect():
            part = Nodes(np.frombuffer(r["feature"], np.uint8), np.frombuffer(r["cut"], np.uint8), np.frombuffer(r["to"], np.int32))
            parts.setdefault(r["tree"], []).append((r["node"], part))
        trees = [_joined(p) for p in parts.values()]
        return [t for t in trees if t.feature[0] != LEAF or not np.isnan(t.to[:1].view(np.float32)[0])]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` of both labels and ``prediction``; the forest is sent to every executor."""
        cuts, shared = self.cuts, df.sparkSession.sparkContext.broadcast(self._trees())

        def share(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for columns in batches:
                bins, total = to_bins(columns, cuts), np.zeros(len(columns[0]))
                for tree in shared.value:
                    total += tree.to[tree.find(bins)].view(np.float32)
                yield pd.Series(total / len(shared.value))

        score = F.pandas_udf(share, "double")(*[F.col(c).cast("double") for c in self.features])
        return df.withColumn("_share", score).withColumns({
            "probability": array_to_vector(F.array(1 - F.col("_share"), F.col("_share"))),
            "prediction": F.when(F.col("_share") > 0.5, 1.0).otherwise(0.0),
        }).drop("_share")

    def write(self) -> ForestWriter:
        return ForestWriter(self)

    @staticmethod
    def load(path: str) -> ForestModel:
        spark = SparkSession.active()
        about = json.loads(spark.read.text(f"{path}/about").first()[0])
        return ForestModel(spark.read.schema(BRANCH).parquet(f"{path}/branches"), about["features"], about["cuts"])


class ForestWriter:
    def __init__(self, model: ForestModel, mode: str = "error"):
        self.model, self.mode = model, mode

    def overwrite(self) -> ForestWriter:
        return ForestWriter(self.model, "overwrite")

    def save(self, path: str) -> None:
        m = self.model
        m.branches.write.mode(self.mode).parquet(f"{path}/branches")
        about = json.dumps({"features": m.features, "cuts": m.cuts})
        m.branches.sparkSession.createDataFrame([(about,)], "value string").coalesce(1).write.mode(self.mode).text(f"{path}/about")


def _joined(parts: list[tuple[int, Nodes]]) -> Nodes:
    """One tree from its first nodes and the branches that take the place of some of them."""
    feature, cut, to = (np.concatenate([getattr(p, a) for _, p in parts]) for a in ("feature", "cut", "to"))
    start = len(parts[0][1].feature)
    for node, part in parts[1:]:
        own = slice(start, start + len(part.feature))
        to[own] += np.where(part.feature != LEAF, start, 0).astype(np.int32)
        feature[node], cut[node], to[node] = feature[start], cut[start], to[start]
        start = own.stop
    return Nodes(feature, cut, to)


@dataclass
class Forest:
    """``trees`` trees on bootstrap samples, a random square root of the features tried at each split.

    ``key`` tells rows apart. There can be ten features at most.
    """

    features: list[str]
    label: str
    key: str
    trees: int = 100
    seed: int = 42
    max_depth: float = math.inf
    branch_rows: int = BRANCH_ROWS

    def _cuts(self, df: DataFrame) -> list[list[float]]:
        """Upper ends of all bins but the last: each value its own bin if they are few, else bins of like size."""
        values = df.select(*[F.col(c).cast("double").alias(c) for c in self.features])
        ends = values.approxQuantile(self.features, [i / BINS for i in range(1, BINS)], 0.001)
        few = [sorted(r[0] for r in values.select(c).distinct().limit(BINS + 1).collect()) for c in self.features]
        return [f[:-1] if len(f) <= BINS else sorted(set(e)) for f, e in zip(few, ends)]

    def fit(self, df: DataFrame) -> ForestModel:
        ensure_checkpoint_dir(df.sparkSession)
        features, seed, depth = len(self.features), self.seed, self.max_depth
        tried = math.ceil(math.sqrt(features))
        cuts = self._cuts(df)

        def pack(batches):
            for b in batches:
                bins = to_bins([b[c] for c in self.features], cuts).astype(np.int64)
                yield pd.DataFrame({"h": b["h"], "cell": bins @ BINS ** np.arange(features), "one": b["one"]})

        row_hash = F.xxhash64(F.lit(seed), F.lit("trees"), F.col(self.key)).alias("h")
        rows = df.select(row_hash, *[F.col(c).cast("double") for c in self.features], F.col(self.label).cast("int").alias("one"))
        rows = rows.mapInPandas(pack, "h long, cell long, one int").checkpoint(eager=True)
        tops, open_nodes, gains = self._first_splits(rows, rows.count(), tried)

        def deal(batches):
            for b in batches:
                bins, h, cell, one = unpack(b["cell"].to_numpy(), features), b["h"].to_numpy(), b["cell"].to_numpy(), b["one"].to_numpy()
                dealt = []
                for tree, top in enumerate(tops):
                    drawn, node = times_drawn(h, tree), top.find(bins)
                    on = np.flatnonzero((drawn > 0) & np.isin(node, open_nodes[tree]))
                    dealt += [(tree, *rows) for rows in packed(node[on], cell[on], drawn[on], one[on])]
                yield pd.DataFrame(dealt, columns=["tree", "node", "cells", "draws"])

        def finish(key, b):
            tree, node = map(int, key)
            cell, drawn, ones = unpacked(b["cells"], b["draws"])
            level = _depth(tops[tree], node)
            grown = grow(unpack(cell, features), drawn, ones, tried, np.random.default_rng([seed, tree, node]), depth - level)
            return pd.DataFrame([_branch_row(tree, node, *grown)], columns=["tree", "node", "feature", "cut", "to", "gains"])

        dealt = rows.mapInPandas(deal, "tree int, node int, cells binary, draws binary").repartition(self.trees, "tree", "node")
        branches = dealt.groupBy("tree", "node").applyInPandas(finish, BRANCH)
        first = df.sparkSession.createDataFrame([_branch_row(t, -1, top, gains[t]) for t, top in enumerate(tops)], BRANCH)
        return ForestModel(first.unionByName(branches).checkpoint(eager=True), self.features, cuts)

    def _first_splits(self, rows: DataFrame, n: int, tried: int):
        """Split nodes with more than ``branch_rows`` rows by counts over all tasks.

        Returns each tree's nodes so far, those of them to grow further, and the Gini decrease by feature.
        """
        features, seed = len(self.features), self.seed
        tops = [Nodes(np.array([LEAF], np.uint8), np.zeros(1, np.uint8), leaf_bits([np.nan])) for _ in range(self.trees)]
        open_nodes = [[0] for _ in tops]
        gains = np.zeros((self.trees, features))
        large = {t: [0] for t in range(self.trees)} if n > self.branch_rows else {}
        level = 0
        while large and level < self.max_depth:
            def count(batches):
                sums = {t: np.zeros((2, len(nodes), features, BINS)) for t, nodes in large.items()}
                for b in batches:
                    bins, h, one = unpack(b["cell"].to_numpy(), features), b["h"].to_numpy(), b["one"].to_numpy()
                    for t, nodes in large.items():
                        place = np.full(len(tops[t].feature), -1)
                        place[nodes] = np.arange(len(nodes))
                        drawn, at = times_drawn(h, t), place[tops[t].find(bins)]
                        on = (drawn > 0) & (at >= 0)
                        counts = count_bins(at[on], bins[on], drawn[on], (drawn * one)[on], len(nodes), [BINS] * features)
                        sums[t] += np.stack(counts, axis=2)
                for t, s in sums.items():
                    yield pd.DataFrame({"tree": [t], "counts": [s.astype(np.int32).tobytes()]})

            def choose(key, b):
                t = int(key[0])
                counts = sum(np.frombuffer(c, np.int32).astype(float) for c in b["counts"]).reshape(2, len(large[t]), features, BINS)
                chosen = best_splits(list(np.moveaxis(counts, 2, 0)), tried, np.random.default_rng([seed, t, level, 1]))
                total = counts[:, :, 0].sum(axis=2)
                return pd.DataFrame(dict(zip("node feature cut gain n n1 all all1".split(), (large[t], *chosen, *total)))).assign(tree=t)

            schema = "tree int, node int, feature int, cut int, gain double, n double, n1 double, all double, all1 double"
            found = rows.mapInPandas(count, "tree int, counts binary").groupBy("tree").applyInPandas(choose, schema)
            next_large: dict[int, list[int]] = {}
            for s in found.orderBy("tree", "node").collect():
                t, top = s["tree"], tops[s["tree"]]
                open_nodes[t].remove(s["node"])
                if s["feature"] == LEAF:
                    top.to[s["node"]] = leaf_bits(s["all1"] / max(s["all"], 1))
                    continue
                made = len(top.feature)
                top.feature[s["node"]], top.cut[s["node"]], top.to[s["node"]] = s["feature"], s["cut"], made
                gains[t, s["feature"]] += s["gain"]
                sides = ((s["n"], s["n1"]), (s["all"] - s["n"], s["all1"] - s["n1"]))
                tops[t] = Nodes(np.append(top.feature, [LEAF, LEAF]).astype(np.uint8), np.append(top.cut, [0, 0]).astype(np.uint8),
                                np.append(top.to, [leaf_bits(n1 / n) for n, n1 in sides]).astype(np.int32))
                for node, (n, n1) in enumerate(sides, made):
                    if 0 < n1 < n:
                        open_nodes[t].append(node)
                        if n > self.branch_rows:
                            next_large.setdefault(t, []).append(node)
            large, level = next_large, level + 1
        return tops, open_nodes, gains


def _depth(top: Nodes, node: int) -> int:
    """How many splits lie above a node."""
    above = 0
    while node:
        node = int(np.flatnonzero((top.feature != LEAF) & ((top.to == node) | (top.to == node - 1)))[0])
        above += 1
    return above
