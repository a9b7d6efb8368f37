"""Compare a table kept current by a stream with the batch result over the same source."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def stream_audit(source: str, stored: DataFrame, raw: DataFrame, cleaned: DataFrame, key: str) -> DataFrame:
    """One row for ``source``: keys expected, rows stored, and lost keys, doubled keys and wrong rows.

    ``raw`` are the rows that went into the stream and ``cleaned`` is what a
    batch makes of them. A stored row is wrong when no cleaned row equals it in
    all columns; nulls are equal.
    """
    expected = raw.groupBy(key).agg(F.lit(1).alias("expected"))
    kept = stored.groupBy(key).agg(F.count(F.lit(1)).alias("times"))
    same_key = expected[key].eqNullSafe(kept[key])
    keys = expected.join(kept, same_key, "full").agg(
        F.count("expected").alias("expected_keys"),
        F.coalesce(F.sum("times"), F.lit(0)).alias("stored_rows"),
        F.count_if(F.col("times").isNull()).alias("lost_keys"),
        F.count_if(F.col("times") > 1).alias("doubled_keys"),
    )
    columns = stored.columns
    marked = cleaned.select(*columns, F.lit(0).alias("_n")).unionByName(stored.select(*columns, F.lit(1).alias("_n")))
    wrong = marked.groupBy(*columns).agg(F.sum("_n").alias("n"), F.count_if(F.col("_n") == 0).alias("right"))
    wrong = wrong.where("right = 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("wrong_rows"))
    return keys.crossJoin(wrong).select(F.lit(source).alias("source"), "*")
