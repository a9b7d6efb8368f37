"""Intermediate tables in the shared folder, and Arrow helpers for sorted partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import run_folder


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and read it back.

    Later steps then start from the files: a lost executor costs its own tasks only.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SMALL_TABLE = 1_000_000
"""Most ids that are sent to every executor; longer lists are joined by shuffling."""


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose doc_id is not in ``dropped`` (column doc_id); rows with a null doc_id stay."""
    dropped = store(dropped.select("doc_id").distinct(), "dropped")
    small = dropped.count() <= SMALL_TABLE
    return docs.join(F.broadcast(dropped) if small else dropped, "doc_id", "left_anti").select(docs.columns)


class KeyBits:
    """A bitmap that screens 64-bit keys before a join.

    It never misses a key of its table. However large the table, it takes 2 MB
    unless a larger size is asked for; a fuller bitmap only lets more other keys
    pass to the join.
    """

    SIZE, LARGEST = 1 << 24, 1 << 28

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def size_for(cls, keys: int) -> int:
        """Bits that hold so many keys with few errors, 32 MB at most."""
        return min(max(1 << (16 * keys).bit_length(), cls.SIZE), cls.LARGEST)

    @classmethod
    def of(cls, table: DataFrame, column: str, size: int = SIZE) -> KeyBits:
        places = F.array(F.col(column), F.shiftright(column, 24)).alias("places")
        place = table.select(F.explode(places).alias("place")).select(F.pmod("place", F.lit(size)).alias("place"))
        rows = (
            place.groupBy(F.floor(F.col("place") / 64).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toArrow()
        )
        words = np.zeros(size // 64, np.int64)
        words[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
        return cls(words.view(np.uint64))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        hit = self._bit(keys)
        hit[hit] = self._bit(keys[hit] >> np.uint64(24))
        return hit

    def screen(self, table: DataFrame, column: str) -> DataFrame:
        """The rows of ``table`` that may have a key in the bitmap; its other columns come along."""

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(self.may_hold(batch.column(column).to_numpy().view(np.uint64))))

        return table.mapInArrow(keep, table.schema)

    def _bit(self, places: np.ndarray) -> np.ndarray:
        at = places & np.uint64(len(self.words) * 64 - 1)
        return (self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


RUN_ROWS, RUN_BYTES = 20_000, 16 << 20


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup the batches of a partition sorted by ``keys`` so that no run of equal keys is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < RUN_ROWS and sum(b.nbytes for b in held) < RUN_BYTES:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        changes = run_starts(table, keys)
        if len(changes) > 1:
            yield table.slice(0, int(changes[-1]))
            held = table.slice(int(changes[-1])).combine_chunks().to_batches()
        else:
            held = table.to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def run_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of every run of equal keys."""
    changed = np.zeros(table.num_rows, bool)
    changed[:1] = True
    for key in keys:
        values = table.column(key).to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)
