"""Monthly delivered orders and revenue, kept current while orders stream in.

The winning row of every order (smallest ``line_no``) is kept in a stored table.
For the orders of a batch, what their stored rows added to the months is taken
back and what the new winners add is put in its place, even weeks late or ahead
of the first row. These changes are stored beside the rows of the batch, and the
months are their sum. A batch costs in proportion to its own orders, and no
state is held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.functions import month_text, parse_timestamp
from marketlens.operators.dedup import first_by_order
from marketlens.plans.reports import DELIVERED, payments_per_order
from marketlens.session import ensure_checkpoint_dir
from marketlens.sources.layers import LAYER, add_layer, complete_layers, next_layer, read_layers, tidy


def _winners(batch: DataFrame) -> DataFrame:
    """Per order of the batch: its winning row's line and, if delivered, the purchase month."""
    month = month_text(parse_timestamp(F.col("order_purchase_timestamp")))
    rows = first_by_order(batch.select("order_id", "line_no", "order_status", "order_purchase_timestamp"), "order_id")
    return rows.select("order_id", "line_no", F.when(F.col("order_status") == DELIVERED, month).alias("month"))


def _changes(new: DataFrame, stored: DataFrame | None, payments: DataFrame) -> DataFrame:
    """What the new rows change in each month: orders and cents."""
    if stored is None:
        moves = new.select("order_id", "month", F.lit(1).alias("sign"))
    else:
        # Only stored rows of the batch's orders go further, so the join below is small on both sides.
        old = stored.join(new.select("order_id"), "order_id", "left_semi")
        old = old.select("order_id", F.lit(True).alias("known"), F.col("line_no").alias("old_line"), F.col("month").alias("old_month"))
        better = new.join(old, "order_id", "left").where(F.col("known").isNull() | (F.col("line_no") < F.col("old_line")))
        out, into = F.struct(F.col("old_month").alias("month"), F.lit(-1).alias("sign")), F.struct("month", F.lit(1).alias("sign"))
        moves = better.select("order_id", F.explode(F.array(out, into)).alias("move")).select("order_id", "move.*")
    return moves.where("month is not null").join(payments, "order_id").groupBy("month").agg(
        F.sum("sign").alias("orders"), F.sum(F.col("sign") * F.col("pay_cents")).alias("cents"))


def run_monthly_revenue(spark: SparkSession, orders_stream: DataFrame, clean_payments: DataFrame,
                        result_dir: str, checkpoint_dir: str, wait: bool = True):
    """Take in everything available now; the months under ``result_dir`` are current after every batch."""
    ensure_checkpoint_dir(spark)
    rows_dir, months_dir = f"{result_dir}/orders", f"{result_dir}/months"
    payments = payments_per_order(clean_payments).select("order_id", "pay_cents")

    def update(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        new = _winners(batch)
        stored = read_layers(session, rows_dir, "order_id") if complete_layers(session, rows_dir) else None
        # The changes come first and count once the rows are there under the same number.
        number = next_layer(session, rows_dir)
        _changes(new, stored, payments).coalesce(1).write.mode("overwrite").parquet(f"{months_dir}/{LAYER}={number}")
        add_layer(new, rows_dir)
        tidy(session, rows_dir, "order_id")

    query = (
        orders_stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True).start()
    )
    if wait:
        query.awaitTermination()
    return query


def read_monthly_revenue(spark: SparkSession, result_dir: str) -> DataFrame:
    finished = [layer.number for layer in complete_layers(spark, f"{result_dir}/orders")]
    changes = spark.read.parquet(f"{result_dir}/months").where(F.col(LAYER).isin(finished))
    months = changes.groupBy("month").agg(F.sum("orders").alias("total_orders"), F.sum("cents").alias("cents"))
    return months.where("total_orders > 0").select(
        "month", "total_orders", (F.col("cents").cast("double") / F.lit(100.0)).alias("monthly_revenue")
    ).orderBy("month")
