"""Deduplication.

``first_by_order`` keeps the earliest row per key. Spark plans the
``row_number() == 1`` filter with a partial group limit before the
shuffle, so a key repeated on many rows sends at most one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlens.session import ensure_checkpoint_dir

MOST_SENT = 4_000_000
"""Most hashes that are sent to every executor, at eight bytes each; longer lists are not used."""


def first_by_order(df: DataFrame, keys, order_by="line_no") -> DataFrame:
    """The row with the smallest ``order_by`` per key; the result does not depend on partitioning."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (nulls equal) kept once."""
    return df.dropDuplicates()


def drop_repeats(df: DataFrame, key: str | None = None) -> DataFrame:
    """The first row of each ``key``, or each different row where there is no key."""
    return distinct_rows(df) if key is None else first_by_order(df, key)


def row_digest(columns: list[str]) -> list[Column]:
    """128 bits, as _digest0 and _digest1, that are equal for rows equal in all ``columns`` (nulls equal)."""
    values = [F.col(f"`{c}`") for c in columns]
    # The hash passes over nulls, so where they are is hashed as well.
    return [F.xxhash64(F.lit(seed), *[v.isNull() for v in values], *values).alias(f"_digest{seed}") for seed in (0, 1)]


def split_by_hash(df: DataFrame, columns: list[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose hash of ``columns`` is in ``hashes`` (column _hash), and the others, without a shuffle."""
    hashed, hashes = df.withColumn("_hash", F.xxhash64(*columns)), F.broadcast(hashes)
    return tuple(hashed.join(hashes, "_hash", how).select(*df.columns) for how in ("left_semi", "left_anti"))


def drop_few_repeats(df: DataFrame, key: str | None = None) -> DataFrame:
    """As ``drop_repeats``, for large tables with few repeats: hashes are counted first.

    Only rows whose hash occurs more than once are then shuffled whole; the
    others stay where they are.
    """
    ensure_checkpoint_dir(df.sparkSession)
    columns = [key] if key else df.columns
    counts = df.select(F.xxhash64(*columns).alias("_hash")).groupBy("_hash").count()
    repeated = counts.where(F.col("count") > 1).select("_hash").checkpoint(eager=True)
    if repeated.count() > MOST_SENT:
        return drop_repeats(df, key)
    several, single = split_by_hash(df, columns, repeated)
    return single.unionByName(drop_repeats(several, key))
