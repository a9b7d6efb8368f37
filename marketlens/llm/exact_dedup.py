"""Exact deduplication of a growing corpus, batch by batch.

Each batch that is in becomes an immutable snapshot with a static binary-fuse
filter for every bucket of its text digests. A new batch is first grouped by
digest on its own. Its digests then pass the filters of earlier snapshots.
Almost all new texts stop there. The rest are looked up in the snapshot's exact
rows and compared byte for byte.

Texts are equal when they are identical after every run of whitespace is
replaced by one space. Null counts as empty. Repeated rows are copies. The
smallest ``doc_id`` of equal texts stays (a null one only if there is no
other); rows that repeat this ``doc_id`` are marked kept as well. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import KeyBits, store
from marketlens.llm.tokens import mix

BUCKET_ROWS = 500_000
"""About how many digests share one filter."""


def plain_text() -> Column:
    """The text with each run of whitespace replaced by one space."""
    return F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")


class FuseFilter:
    """A static set of 64-bit keys with 8-bit fingerprints: no false negatives, about 0.4% false positives.

    A key's three cells lie in neighbouring segments. Their exclusive-or is its fingerprint.
    """

    def __init__(self, seed: int, segment: int, cells: np.ndarray):
        self.seed, self.segment, self.cells = seed, segment, cells

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        n = max(len(keys), 2)
        segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25))
        factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        size = segment * max(3, math.ceil(n * factor / segment) + 2)
        for seed in range(1000):
            built = cls(seed, segment, np.zeros(size, np.uint8))
            if built._fill(keys):
                return built
        raise RuntimeError("no seed separates the keys")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cells (one row a key) and fingerprints."""
        h = mix(keys + np.uint64(self.seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        first = ((h >> np.uint64(32)) * np.uint64(len(self.cells) - 2 * self.segment)) >> np.uint64(32)
        mask, segment = np.uint64(self.segment - 1), np.uint64(self.segment)
        cells = [first, (first + segment) ^ (h >> np.uint64(16) & mask), (first + segment + segment) ^ (h & mask)]
        return np.stack(cells, axis=1).astype(np.int64), (mix(h) & np.uint64(255)).astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys that are alone in a cell, then set the cells in reverse order."""
        cells, prints = self._places(keys)
        users = np.bincount(cells.ravel(), minlength=len(self.cells))
        owner = np.zeros(len(self.cells), np.int64)
        np.bitwise_xor.at(owner, cells.ravel(), np.repeat(np.arange(len(keys)), 3))
        layers, left, alone = [], len(keys), np.flatnonzero(users == 1)
        while len(alone):
            peeled, index = np.unique(owner[alone], return_index=True)
            layers.append((peeled, alone[index]))
            left -= len(peeled)
            touched = cells[peeled].ravel()
            np.subtract.at(users, touched, 1)
            np.bitwise_xor.at(owner, touched, np.repeat(peeled, 3))
            alone = np.unique(touched[users[touched] == 1])
        if left:
            return False
        for peeled, cell in reversed(layers):
            self.cells[cell] = prints[peeled] ^ np.bitwise_xor.reduce(self.cells[cells[peeled]], axis=1)
        return True

    def contains(self, keys: np.ndarray) -> np.ndarray:
        cells, prints = self._places(keys)
        return np.bitwise_xor.reduce(self.cells[cells], axis=1) == prints


def digests(docs: DataFrame) -> DataFrame:
    """Per text: its digest, a 64-bit key of that, the smallest doc_id and the number of rows."""
    return (
        docs.groupBy("text_sha256").agg(F.min("doc_id").alias("low"), F.count(F.lit(1)).alias("n"))
        .withColumn("key", F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("bigint"))
    )


def build_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """One fuse filter for every bucket of a snapshot's digests."""

    def build(table: pa.Table) -> pa.Table:
        made = FuseFilter.build(table.column("key").to_numpy().view(np.uint64))
        return pa.table({
            "bucket": table.column("bucket").slice(0, 1), "seed": pa.array([made.seed], pa.int32()),
            "segment": pa.array([made.segment], pa.int32()), "cells": pa.array([made.cells.tobytes()], pa.binary()),
        })

    keyed = snapshot.select("key", F.pmod("key", F.lit(buckets)).cast("int").alias("bucket"))
    return keyed.groupBy("bucket").applyInArrow(build, "bucket int, seed int, segment int, cells binary")


def screen(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """Digests of ``incoming`` that may be in the snapshot behind ``filters``."""

    def probe(rows: pa.Table, found: pa.Table) -> pa.Table:
        if not found.num_rows or not rows.num_rows:
            return rows.select(["text_sha256"]).slice(0, 0)
        f = found.to_pylist()[0]
        known = FuseFilter(f["seed"], f["segment"], np.frombuffer(f["cells"], np.uint8))
        hit = known.contains(rows.column("key").to_numpy().view(np.uint64))
        return rows.select(["text_sha256"]).filter(pa.array(hit))

    keyed = incoming.select("text_sha256", "key", F.pmod("key", F.lit(buckets)).cast("int").alias("bucket"))
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(probe, "text_sha256 string")


def _texts(docs: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """The plain text behind each wanted digest, taken from the document that stands for it (``low``).

    A bitmap of these documents goes to every task, so that other texts never leave their file's task.
    """
    wanted = wanted.withColumn("id_key", F.xxhash64("low"))
    chosen = KeyBits.of(wanted, "id_key", KeyBits.size_for(wanted.count()))
    texts = chosen.screen(docs.select("text", F.xxhash64("doc_id").alias("id_key")), "id_key")
    texts = texts.select(plain_text().alias(name)).withColumn("text_sha256", F.sha2(F.col(name).cast("binary"), 256))
    return texts.join(wanted.select("text_sha256"), "text_sha256").groupBy("text_sha256").agg(F.first(name).alias(name))


def _confirmed(docs: DataFrame, new: DataFrame, earlier: Snapshot) -> DataFrame:
    """New digests whose text is in an earlier snapshot, byte for byte."""
    maybe = screen(new, earlier.filters, earlier.buckets).join(earlier.digests.select("text_sha256", F.col("low").alias("old_low")), "text_sha256")
    maybe = store(maybe.join(new.select("text_sha256", "low"), "text_sha256"), "positives")
    new_texts = _texts(docs, maybe.select("text_sha256", "low"), "new_text")
    old_texts = _texts(earlier.docs, maybe.select("text_sha256", F.col("old_low").alias("low")), "old_text")
    return new_texts.join(old_texts, "text_sha256").where("new_text = old_text").select("text_sha256")


class Snapshot(NamedTuple):
    """A batch that is in: its documents, their digests, and a filter for each bucket of these."""

    docs: DataFrame
    digests: DataFrame
    filters: DataFrame
    buckets: int


def remove_copies(batches: list[DataFrame]) -> DataFrame:
    """Keep the smallest doc_id of equal texts over batches that arrive one after another.

    Returns a row for every document, dropped ones too: doc_id, keep_id,
    group_size, kept and text_sha256 (of the plain text).
    """
    snapshots: list[Snapshot] = []
    rows, groups = [], None
    for docs in batches:
        sha = F.sha2(plain_text().cast("binary"), 256).alias("text_sha256")
        rows.append(store(docs.select("doc_id", sha), "digests"))
        new = store(digests(rows[-1]), "digest-groups")
        if groups is not None:
            known = store(reduce(DataFrame.union, [_confirmed(docs, new, snapshot) for snapshot in snapshots]), "known")
            again = new.join(known, "text_sha256").select("text_sha256", F.col("low").alias("new_low"), F.col("n").alias("new_n"))
            groups = groups.join(again, "text_sha256", "left").select(
                "text_sha256", F.least("low", "new_low").alias("low"), (F.col("n") + F.coalesce("new_n", F.lit(0))).alias("n")
            )
            new = store(new.join(known, "text_sha256", "left_anti"), "digest-groups")
        fresh = new.select("text_sha256", "low", "n")
        groups = store(fresh if groups is None else groups.union(fresh), "groups")
        buckets = 1 + new.count() // BUCKET_ROWS
        snapshots.append(Snapshot(docs, new, store(build_filters(new, buckets), "filters"), buckets))
    return reduce(DataFrame.union, rows).join(groups, "text_sha256").select(
        "doc_id", F.col("low").alias("keep_id"), F.col("n").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("low")).alias("kept"), "text_sha256",
    )


def copy_groups(spark, sf_dir: str) -> DataFrame:
    """Which document stays of equal texts; the later half of the ids arrives as a new batch."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    stored = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    return remove_copies([docs.where(stored), docs.where(~stored)])
