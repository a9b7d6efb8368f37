"""Substring deduplication: remove long word passages that occur more than once.

A passage of ``window`` words is repeated when the same words start anywhere
else in the corpus, in another text or in the same one. Every word that such a
passage covers is removed.

Anchors find the candidates. Word positions are taken modulo a period, and
only positions in a difference cover of that period start an anchor. For any
two equal passages some offset below the period falls on a cover position in
both, so they share an anchor. Windows around shared anchors are then compared
in full, by two independent hashes of 95 bits together.

Null texts count as empty and lose nothing. Repeated rows are documents of
their own, so their passages count as repeated. Columns other than ``doc_id``
and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm import tokens
from marketlens.llm.tables import KeyBits, store

COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
"""Perfect difference sets: every distance modulo the period lies between two members."""

_SECOND_BASE = np.uint64(0xA0761D6478BD642F)
_PLACES = "gram bigint, check int, text_key bigint, start int, known array<int>"


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves an anchor at least two fifths of the window's words."""
    period = max(p for p in COVERS if p == 1 or 5 * p <= 3 * window)
    return period, COVERS[period]


def _places(grams: np.ndarray, checks: np.ndarray, keys: np.ndarray, starts: np.ndarray, twice: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows for a global count of grams.

    A gram that occurs at two places of the batch, or in a text that does
    (``twice``), is known to be repeated. Its places need no count: they go out
    in one row a text. One more row stands for the gram, so a frequent gram
    sends one row a batch.
    """
    if not len(grams):
        return
    order = np.lexsort((checks, grams))
    same = (grams[order][1:] == grams[order][:-1]) & (checks[order][1:] == checks[order][:-1])
    ask = np.sort(order[np.concatenate([[True], ~same])])
    known = twice.copy()
    known[order[1:][same]] = known[order[:-1][same]] = True
    tell = np.flatnonzero(known)
    tell = tell[np.argsort(keys[tell], kind="stable")]
    texts, first = np.unique(keys[tell], return_index=True)
    offsets = np.concatenate([np.zeros(len(ask), np.int32), first, [len(tell)]]).astype(np.int32)
    single = np.arange(len(offsets)) < len(ask)
    lists = pa.ListArray.from_arrays(pa.array(offsets, mask=single), pa.array(starts[tell].astype(np.int32)))
    none = np.zeros(len(texts), np.int64)
    columns = [
        np.concatenate([grams[ask].view(np.int64), tokens.mix(texts).view(np.int64)]), np.concatenate([checks[ask], none]).astype(np.int32),
        np.concatenate([keys[ask], texts]).view(np.int64), np.concatenate([starts[ask], none - 1]).astype(np.int32),
    ]
    yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in columns), lists], names=["gram", "check", "text_key", "start", "known"])


def _repeated_starts(places: DataFrame) -> DataFrame:
    """Per text, the starts whose gram occurs at two places or more."""
    count = F.count(F.lit(1)).over(Window.partitionBy("gram", "check"))
    found = places.withColumn("n", count).where("known is not null or n > 1")
    starts = F.coalesce("known", F.array("start"))
    return found.groupBy("text_key").agg(F.array_distinct(F.flatten(F.collect_set(starts))).alias("starts"))


def _spread(starts: list[int], before: int, after: int, size: int) -> np.ndarray:
    """Mask of the positions from ``start - before`` up to ``start + after`` (exclusive)."""
    at = np.asarray(starts, np.int64)
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, np.clip(at - before, 0, size), 1)
    np.add.at(steps, np.clip(at + after, 0, size), -1)
    return np.cumsum(steps[:-1]) > 0


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove all words covered by a repeated passage of ``window`` words.

    Returns doc_id, n_words, n_removed, kept_text (kept words joined by one
    space; null where nothing was removed) and kept_sha256 of the kept text.
    """
    period, cover = cover_for(window)
    anchor = window - period + 1
    in_cover = np.isin(np.arange(period), cover)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.text_blocks(batches):
            words = tokens.hash_words(batch.column("text"))
            counts = np.maximum(np.diff(words.bounds) - anchor + 1, 0)
            counts[np.diff(words.bounds) < window] = 0
            starts = tokens.ranges(np.zeros(len(counts), np.int64), counts)
            chosen = in_cover[starts % period]
            owner = np.repeat(np.arange(len(counts)), counts)[chosen]
            starts = starts[chosen]
            grams = tokens.hash_ngrams(words.hashes, words.bounds[owner] + starts, anchor)
            keys = batch.column("text_key").to_numpy().view(np.uint64)
            nothing = np.zeros(len(grams), np.int64)
            yield from _places(grams, nothing, keys[owner], starts, nothing > 0)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.text_blocks(batches):
            keys, rows, copies = np.unique(batch.column("text_key").to_numpy().view(np.uint64), return_index=True, return_counts=True)
            batch = batch.take(pa.array(rows))
            words = tokens.hash_words(batch.column("text"))
            found = [
                np.flatnonzero(_spread(marks.as_py(), period - 1, 1, int(words.bounds[i + 1] - words.bounds[i]) - window + 1))
                for i, marks in enumerate(batch.column("starts"))
            ]
            owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
            starts = np.concatenate(found)
            at = words.bounds[owner] + starts
            checks = (tokens.hash_ngrams(words.hashes, at, window, _SECOND_BASE) >> np.uint64(33)).astype(np.int64)
            yield from _places(tokens.hash_ngrams(words.hashes, at, window), checks, keys[owner], starts, copies[owner] > 1)

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish texts that share no anchor; pass on the others with their text."""
        for batch in batches:
            opened = marked.value.may_hold(batch.column("text_key").to_numpy().view(np.uint64))
            n_words, digests, texts = [], [], []
            for text, shared in zip(batch.column("text").to_pylist(), opened.tolist(), strict=True):
                words = text.encode().split()
                n_words.append(len(words))
                digests.append(None if shared else _digest(words))
                texts.append(text if shared else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(digests, pa.string())],
                names=["doc_id", "text_key", "text", "n_words", "kept_sha256"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept_texts, digests = [], [], []
            for text, marks in zip(batch.column("text"), batch.column("repeated"), strict=True):
                words = text.as_py().encode().split()
                gone = _spread(marks.as_py() or [], 0, window, len(words))
                kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                removed.append(len(words) - len(kept))
                kept_texts.append(b" ".join(kept).decode() if removed[-1] else None)
                digests.append(_digest(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(removed, pa.int64()), pa.array(kept_texts, pa.string()), pa.array(digests, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    shared = store(_repeated_starts(texts.select("text_key", "text").mapInArrow(anchors, _PLACES)), "anchors")
    marked = docs.sparkSession.sparkContext.broadcast(KeyBits.of(shared, "text_key"))
    first = store(
        texts.mapInArrow(untouched, f"doc_id {id_type}, text_key bigint, text string, n_words bigint, kept_sha256 string"), "repeats"
    )
    open_texts = first.where("text is not null").select("doc_id", "text_key", "text", "n_words")
    repeated = _repeated_starts(open_texts.join(shared, "text_key").select("text_key", "text", "starts").mapInArrow(windows, _PLACES))
    rest = open_texts.join(repeated.withColumnRenamed("starts", "repeated"), "text_key", "left")
    schema = f"doc_id {id_type}, n_words bigint, n_removed bigint, kept_text string, kept_sha256 string"
    whole = first.where("text is null").select(
        "doc_id", "n_words", F.lit(0).cast("bigint").alias("n_removed"), F.lit(None).cast("string").alias("kept_text"), "kept_sha256"
    )
    return whole.unionByName(rest.mapInArrow(cut, schema))


def repeated_passage_removal(spark, sf_dir: str) -> DataFrame:
    """Digest per document of what is left after removing repeated passages of 35 words."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_passages(docs).drop("kept_text")
