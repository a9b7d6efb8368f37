"""Global ranks and running totals without a single-task window.

An ordered window with no partition key puts every row in one task. These
helpers deal the rows to ranges of the order instead, as a global sort does.
Each range is totalled, the totals are prefix-summed (few rows), and a
window inside each range adds its own running total. Spark samples the order
to cut ranges of like size, so common prefixes or crowded values do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlens.session import ensure_checkpoint_dir


def running_totals(df: DataFrame, order_by: list[Column], values: dict[str, Column],
                   partition_by: list[str] = ()) -> DataFrame:
    """Add inclusive running sums of ``values`` in ``order_by`` order, per ``partition_by`` group.

    ``order_by`` must order rows totally if ties matter. The ranged rows are
    checkpointed, so that totals and sums read the same ranges.
    """
    parts = list(partition_by)
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.withColumns({f"_v_{k}": v for k, v in values.items()}).repartitionByRange(*parts, *order_by)
        .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    )
    totals = ranged.groupBy(*parts, "_range").agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    before = Window.partitionBy(*parts).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, "_range", *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in values],
    )
    within = Window.partitionBy(*parts, "_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(offsets, [*parts, "_range"])
    out = out.withColumns({k: F.col(f"_o_{k}") + F.sum(f"_v_{k}").over(within) for k in values})
    return out.select(*df.columns, *values)


def row_numbers(df: DataFrame, name: str, order_by: list[Column], partition_by: list[str] = ()) -> DataFrame:
    """1-based row number in ``order_by`` order within each ``partition_by`` group."""
    return running_totals(df, order_by, {name: F.lit(1).cast("long")}, partition_by)
