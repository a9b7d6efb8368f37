"""Classify documents by quality from random-indexing word vectors.

Every word has a sparse random index vector. Its word vector is the sum of the
index vectors of the words next to it, over the whole corpus, so words with
like neighbours get like vectors. A document is described by the mean and the
spread of its words' vectors. A two-layer network turns this into a score, and
a temperature fitted on rows left out of training calibrates it.

Words are runs of small letters, of capitals, of digits or of other signs.
They share a table of fixed size by hash, so nothing grows with the vocabulary.
Null and empty texts have a description of zeros and are scored as well.
Repeated rows are scored each. Without labels of both kinds every document gets
the share of label 1 (0.5 without any label). Columns other than ``doc_id`` and
``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import tokens
from marketlens.llm.tables import store

WORDS = 1 << 14
DIMENSIONS = 32
NONZERO = 2
BLOCKS = 16
TEXT_BYTES = 4 << 20
"""Text that a task looks at once, which bounds its memory."""
TRAINING_ROWS = 20_000
"""Most labelled documents used to fit the network."""

CLASSES = np.full(256, 4, np.uint8)
"""Small letters and all non-ASCII bytes, capitals, digits, other signs."""
CLASSES[list(tokens.WHITESPACE)] = 0
CLASSES[[*range(97, 123), *range(128, 256)]] = 1
CLASSES[65:91] = 2
CLASSES[48:58] = 3

_RANDOM = np.random.default_rng(7)
_PLACES = _RANDOM.integers(0, DIMENSIONS, (NONZERO, WORDS))
_SIGNS = _RANDOM.choice([-1.0, 1.0], (NONZERO, WORDS))


def _rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's row in the table of vectors, and where each text's words begin."""
    words = tokens.hash_words(column, CLASSES)
    return (words.hashes % np.uint64(WORDS)).astype(np.int64), words.bounds


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all words, from every text of the corpus (a table of 2 MB)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORDS * DIMENSIONS)
        for batch in tokens.text_blocks(batches, limit=TEXT_BYTES):
            rows, bounds = _rows(batch.column("text"))
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            for distance in (1, 2):
                near = text[distance:] == text[:-distance]
                a, b = rows[:-distance][near], rows[distance:][near]
                for word, other in ((a, b), (b, a)):
                    for places, signs in zip(_PLACES, _SIGNS, strict=True):
                        total += np.bincount(word * DIMENSIONS + places[other], signs[other], len(total))
        parts = [part.tobytes() for part in np.split(total, BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(parts, pa.binary())], names=["block", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column("block").to_pylist(), batch.column("sums"), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(part.as_buffer(), np.float64)
        parts = [s.tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array(parts, pa.binary())], names=["block", "sums"])

    schema = "block int, sums binary"
    summed = docs.select("text").mapInArrow(count, schema).repartition(BLOCKS, "block").mapInArrow(add, schema)
    blocks = {r["block"]: np.frombuffer(r["sums"]) for r in summed.collect()}
    vectors = np.concatenate([blocks.get(k, np.zeros(WORDS * DIMENSIONS // BLOCKS)) for k in range(BLOCKS)]).reshape(WORDS, DIMENSIONS)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(lengths == 0, 1, lengths)).astype(np.float32)


def _pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of each text's word vectors."""
    rows, bounds = _rows(column)
    features = np.zeros((len(column), 2 * DIMENSIONS), np.float32)
    for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
        if b > a:
            found = vectors[rows[a:b]]
            features[i] = np.concatenate([found.mean(axis=0), found.std(axis=0)])
    return features


def describe(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """doc_id and features of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.text_blocks(batches, limit=TEXT_BYTES):
            features = pa.array(_pooled(batch.column("text"), shared.value).ravel())
            values = pa.FixedSizeListArray.from_arrays(features, 2 * DIMENSIONS).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], names=["doc_id", "features"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pool, f"doc_id {id_type}, features array<float>")


class Network:
    """Standardised inputs, one hidden layer, and a logit divided by a temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 0):
        self.share = float(y.mean()) if len(y) else 0.5
        self.weights: list[np.ndarray] = []
        if len(np.unique(y)) < 2:
            return
        random = np.random.default_rng(seed)
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        order = random.permutation(len(x))
        held, used = order[: len(x) // 5], order[len(x) // 5 :]
        self.weights = [
            random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1),
        ]
        self._fit((x - self.mean) / self.spread, y, used, epochs, random)
        logits = self._logits(x[held])
        losses = {t: np.logaddexp(0, np.where(y[held] == 1, -1, 1) * logits / t).mean() for t in np.geomspace(0.25, 8, 41)}
        self.temperature = min(losses, key=losses.get) if len(held) else 1.0

    def _fit(self, x: np.ndarray, y: np.ndarray, used: np.ndarray, epochs: int, random: np.random.Generator) -> None:
        """Adam on the cross-entropy, with some weight decay."""
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        step = 0
        for _ in range(epochs):
            random.shuffle(used)
            for at in range(0, len(used), 128):
                rows, step = used[at : at + 128], step + 1
                w, b, v, c = self.weights
                h = np.tanh(x[rows] @ w + b)
                error = (1 / (1 + np.exp(-np.clip(h @ v + c, -30, 30))) - y[rows]) / len(rows)
                back = np.outer(error, v) * (1 - h * h)
                for k, slope in enumerate((x[rows].T @ back, back.sum(axis=0), h.T @ error, error.sum(keepdims=True))):
                    slope = slope + 1e-4 * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope * slope
                    scale = np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8
                    self.weights[k] = self.weights[k] - 0.003 * first[k] / (1 - 0.9**step) / scale

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.weights
        return np.tanh((x - self.mean) / self.spread @ w + b) @ v + c

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        if not self.weights:
            return np.full(len(x), self.share)
        return 1 / (1 + np.exp(-np.clip(self._logits(x) / self.temperature, -30, 30)))


def train(features: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Fit a network on at most ``rows`` labelled documents, drawn by hash (``labels``: doc_id, quality)."""
    known = features.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    drawn = known.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(rows).select("features", "quality").toPandas()
    x = np.stack(drawn["features"]) if len(drawn) else np.zeros((0, 2 * DIMENSIONS))
    return Network(x.astype(np.float64), drawn["quality"].to_numpy(np.float64))


def score(features: DataFrame, network: Network) -> DataFrame:
    """doc_id, score (probability of label 1) and predicted (1 from 0.5 on)."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            scores = network.scores(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"]
            )

    id_type = features.schema["doc_id"].dataType.simpleString()
    return features.mapInArrow(of, f"doc_id {id_type}, score double, predicted int")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents that score ``least`` or more, with all their columns."""
    vectors = word_vectors(docs)
    known = labels.where("quality is not null").select("doc_id", "quality")
    # No more labels than the network is fitted to, so they can go to all tasks and no text has to move.
    drawn = store(known.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(TRAINING_ROWS), "labels")
    labelled = docs.join(F.broadcast(drawn.select("doc_id")), "doc_id", "left_semi")
    network = train(describe(labelled, vectors), drawn)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.text_blocks(batches, limit=TEXT_BYTES):
            yield batch.filter(pa.array(network.scores(_pooled(batch.column("text"), vectors)) >= least))

    return docs.mapInArrow(good, docs.schema)


def held_out() -> Column:
    """True for the third of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    features = store(describe(docs, word_vectors(docs)), "features")
    return score(features, train(features, labels)).select("doc_id", held_out().alias("held_out"), "score", "predicted")
