"""How quality filters interact: what each one removes in every order, part by part.

Every filter keeps sorted lists of the documents that fail it, one list for
each part of the corpus and range of documents. What a filter removes after
others is the difference between its list and the union of theirs. These sizes
are found by merging the lists of one range at a time and then added up, so no
order of filters has to read the corpus again.

Documents are numbered in ``doc_id`` order; the lists hold these numbers. A row
counts as a document of its own, also if its ``doc_id`` is null or repeats. Null
text counts as empty and a null part as an empty name. A table without rows has
no parts and gives no rows. Columns other than those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import store
from marketlens.operators.ranking import row_numbers

RANGE = 1 << 16
"""Documents in one range: the longest list that is held at once."""

WHITESPACE = r"[\x20\x09-\x0D]+"


def heuristic_filters(text: Column) -> dict[str, Column]:
    """Failure conditions that need one text alone: too short, repetitive, shouting, or with stray symbols."""
    words = F.array_remove(F.split(text, WHITESPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": capitals * 100 > F.length(text) * 5,
        "D": text.rlike("[#$%&*|]"),
    }


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its part, which filters it fails, and whether it is labelled good or toxic.

    Filter E fails every document whose text a smaller ``doc_id`` has as well.
    """
    text = F.coalesce("text", F.lit(""))
    rows = store(
        docs.select(
            "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text.cast("binary"), 256).alias("digest"),
            *[F.coalesce(failed, F.lit(False)).alias(name) for name, failed in heuristic_filters(text).items()],
        ),
        "judged",
    )
    copied = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    known = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    return rows.join(copied, "digest", "left").join(known, "doc_id", "left").select(
        "doc_id", "part", "A", "B", "C", "D", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("E"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )


def posting_lists(judged: DataFrame, marks: list[str]) -> DataFrame:
    """For each part and range of documents, the sorted numbers of those with each mark."""
    numbered = row_numbers(judged, "number", [F.col("doc_id").asc()])
    listed = [F.sort_array(F.collect_list(F.when(F.col(mark), F.col("number")))).alias(mark) for mark in marks]
    return numbered.groupBy("part", F.floor(F.col("number") / RANGE).alias("range")).agg(F.count(F.lit(1)).alias("documents"), *listed)


def gallop(wanted: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each of the sorted ``wanted`` numbers belongs in the sorted list ``among``.

    A search starts where the last one of every 32 numbers ended, and doubles its
    step until it has passed the number. Stretches without a match are skipped.
    """
    low = np.repeat(np.searchsorted(among, wanted[::32]), 32)[: len(wanted)]
    step = np.ones(len(wanted), np.int64)
    behind = np.flatnonzero(low < len(among))
    while len(behind):
        ahead = np.minimum(low[behind] + step[behind], len(among))
        passed = among[ahead - 1] < wanted[behind]
        low[behind[passed]] = ahead[passed]
        step[behind] = np.where(passed, step[behind] * 2, step[behind] // 2)
        behind = behind[(step[behind] > 0) & (low[behind] < len(among))]
    return low


def shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which numbers of the list ``a`` are in the list ``b``."""
    if not len(b):
        return np.zeros(len(a), bool)
    at = gallop(a, b)
    return (at < len(b)) & (b[np.minimum(at, len(b) - 1)] == a)


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The union of two sorted lists."""
    new = b[~shared(b, a)]
    return np.insert(a, gallop(new, a), new)


def _overlaps(filters: list[str], watched: list[str]):
    """Sizes of every filter's list without the lists of every set of other filters, range by range."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lists = {m: batch.column(m)[row].values.to_numpy() for m in (*filters, *watched)}
                unions = {0: np.zeros(0, np.int64)}
                for before in range(1, 1 << len(filters)):
                    last = before.bit_length() - 1
                    unions[before] = merged(unions[before ^ 1 << last], lists[filters[last]])
                out = []
                for k, name in enumerate(filters):
                    for before, gone in unions.items():
                        if not before >> k & 1:
                            left = lists[name][~shared(lists[name], gone)]
                            lost = [int(shared(left, lists[w]).sum()) for w in watched]
                            out.append((name, before, len(gone), len(left), len(lists[name]) - len(left), *lost))
                columns = [pa.array(c) for c in zip(*out, strict=True)]
                part = pa.array([batch.column("part")[row].as_py()] * len(out), pa.string())
                total = pa.array([batch.column("documents")[row].as_py()] * len(out), pa.int64())
                yield pa.RecordBatch.from_arrays([part, total, *columns], ["part", "documents", "filter", "before", "gone", "removed", "redundant", *watched])

    return sizes


def filter_orders(postings: DataFrame, filters: list[str], watched: list[str]) -> DataFrame:
    """What every filter does at every step of every order of the filters, for each part.

    Returns part, filter_order, step, kept, removed, redundant, unique_fails,
    a count ``<mark>_lost`` for each watched mark, and shapley: all that the
    filter removes, summed over all orders.
    """
    watched_columns = "".join(f", {w} bigint" for w in watched)
    found = postings.mapInArrow(
        _overlaps(filters, watched), f"part string, documents bigint, filter string, before bigint, gone bigint, removed bigint, redundant bigint{watched_columns}"
    )
    sums = ["documents", "gone", "removed", "redundant", *watched]
    counts = found.groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in sums])
    others = (1 << len(filters)) - 1
    orders_with = F.lit(0)  # orders in which exactly the filters of ``before`` come first
    for n in range(len(filters)):
        orders_with = F.when(F.bit_count("before") == n, factorial(n) * factorial(len(filters) - 1 - n)).otherwise(orders_with)
    all_sets = Window.partitionBy("part", "filter")
    counts = counts.withColumns({
        "unique_fails": F.max(F.when(F.bit_count("before") == len(filters) - 1, F.col("removed"))).over(all_sets),
        "shapley": F.sum(F.col("removed") * orders_with).over(all_sets),
    })
    steps = [
        ("".join(order), step + 1, name, sum(1 << filters.index(x) for x in order[:step]) & others)
        for order in permutations(filters) for step, name in enumerate(order)
    ]
    orders = postings.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, before bigint")
    return counts.join(F.broadcast(orders), ["filter", "before"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.col("gone") - F.col("removed")).alias("kept"),
        "removed", "redundant", "unique_fails", *[F.col(w).alias(f"{w}_lost") for w in watched], "shapley",
    )


def audit_filters(spark, sf_dir: str) -> DataFrame:
    """How five quality filters interact within each source, in all 120 orders."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    filters, watched = ["A", "B", "C", "D", "E"], ["good", "toxic"]
    return filter_orders(store(posting_lists(judge(docs, labels), filters + watched), "posting-lists"), filters, watched)
