"""Customer segmentation: RFM scores and segments, lifetime value (CLV) tiers, group shares.

Quantile edges come from ``exact_percentiles`` (or ``approx_percentiles``
for the approximate variant) and are applied with a broadcast one-row
cross join. The frequency rank behind F_score is a distributed row number
bucketed by (frequency, customer id prefix), so no window holds all
customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.functions import exact_mean, floor_days, rounded_mean_money
from marketlens.operators.quantiles import (
    approx_percentiles,
    bin_by_edges,
    exact_percentiles,
    quantile_name,
)
from marketlens.operators.ranking import row_numbers
from marketlens.plans.reports import delivered, payments_per_order
from marketlens.session import ensure_checkpoint_dir

QUINTILES = (0.2, 0.4, 0.6, 0.8)
QUARTILES = (0.25, 0.5, 0.75)
CLV_TIERS = ("Bronze", "Silver", "Gold", "Platinum")
SEGMENTS = (  # (lowest RFM total, name), highest first
    (13, "Champions"), (10, "Loyal Customers"), (7, "Potential Loyalists"), (5, "At Risk"),
)
LOWEST_SEGMENT = "Lost Customers"


def _paid_delivered(clean_orders: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Delivered orders that have payments, one row per order with its payment aggregate."""
    return delivered(clean_orders).join(payments_per_order(clean_payments), "order_id")


def rfm_base(clean_orders: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Per customer: last purchase, distinct orders, spend, and days before the latest purchase in the result."""
    per_customer = _paid_delivered(clean_orders, clean_payments).groupBy("customer_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("pay_total").cast("double").alias("monetary"),
    )
    latest = per_customer.agg(F.max("last_purchase").alias("_latest"))
    return per_customer.crossJoin(F.broadcast(latest)).select(
        "customer_id", "last_purchase", "frequency", "monetary",
        floor_days(F.col("last_purchase"), F.col("_latest")).alias("recency"),
    )


def _frequency_score(scored: DataFrame) -> DataFrame:
    ranked = row_numbers(scored, "_rank", order_by=[F.col("frequency").asc(), F.col("customer_id").asc()])
    n = F.col("_n")
    score = F.when(n <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(F.lit(5.0) * (F.col("_rank") - 1) / (n - 1)))
    )
    return ranked.withColumn("F_score", score.cast("int")).drop("_rank")


def rfm_scores(base: DataFrame, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Quintile scores: R reversed (recent is 5), F from the unique frequency rank, M from spend.

    The scored customers are checkpointed once, since edges, ranks and the
    result all read them.
    """
    ensure_checkpoint_dir(base.sparkSession)
    rows = base.where(F.col("recency").isNotNull()).checkpoint(eager=True)
    n_rows = rows.count()
    if approx:
        edges = approx_percentiles(rows, ["recency", "monetary"], list(QUINTILES), accuracy)
    else:
        edges = exact_percentiles(rows, ["recency", "monetary"], list(QUINTILES))
    joined = rows.crossJoin(F.broadcast(edges)).withColumn("_n", F.lit(n_rows))
    r_edges = [F.col(quantile_name("recency", p)) for p in QUINTILES]
    m_edges = [F.col(quantile_name("monetary", p)) for p in QUINTILES]
    scored = joined.withColumns({
        "R_score": (6 - bin_by_edges(F.col("recency"), r_edges)).cast("int"),
        "M_score": bin_by_edges(F.col("monetary"), m_edges),
    })
    scored = _frequency_score(scored)
    return scored.select(
        *base.columns, "R_score", "F_score", "M_score",
        (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("int").alias("RFM_Score"),
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    total = F.col("RFM_Score")
    seg = F.lit(LOWEST_SEGMENT)
    for lowest, name in reversed(SEGMENTS):
        seg = F.when(total >= lowest, F.lit(name)).otherwise(seg)
    return scores.withColumn("Segment", seg)


def rfm_summary(segments: DataFrame) -> DataFrame:
    return segments.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("total_customers"),
        exact_mean(F.sum(F.col("monetary").cast("decimal(18,2)")), F.count("monetary")).alias("avg_monetary"),
        exact_mean(F.sum("frequency"), F.count("frequency")).alias("avg_frequency"),
        exact_mean(F.sum("recency"), F.count("recency")).alias("avg_recency"),
    ).orderBy(F.desc("avg_monetary"))


def clv_base(clean_orders: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Per customer: orders, spend, mean payment row, first and last purchase, lifespan days + 1."""
    g = _paid_delivered(clean_orders, clean_payments).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("pay_total").cast("double").alias("total_spent"),
        rounded_mean_money(F.sum("pay_cents"), F.sum("pay_rows")).alias("avg_order_value"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    return g.withColumn(
        "customer_lifespan_days", floor_days(F.col("first_purchase"), F.col("last_purchase")) + 1
    )


def clv_predict(base: DataFrame) -> DataFrame:
    """Yearly value = mean payment x orders x 365 / lifespan (at least 1); quartile tiers."""
    life = F.col("customer_lifespan_days")
    clv = F.when(
        life.isNotNull(),
        F.col("avg_order_value") * F.col("total_orders").cast("double") * F.lit(365.0) / F.greatest(life, F.lit(1)).cast("double"),
    )
    pred = base.withColumn("predicted_clv", clv)
    edges = exact_percentiles(pred, ["predicted_clv"], list(QUARTILES))
    tier = bin_by_edges(F.col("predicted_clv"), [F.col(quantile_name("predicted_clv", p)) for p in QUARTILES])
    labels = F.array(*[F.lit(t) for t in CLV_TIERS])
    return pred.crossJoin(F.broadcast(edges)).select(
        *base.columns, "predicted_clv",
        # Guarded: element_at with a null index is not reliably null.
        F.when(tier.isNotNull(), F.element_at(labels, tier)).alias("clv_segment"),
    )


def clv_segment_summary(clv: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(t) for t in CLV_TIERS]), F.col("clv_segment"))
    return clv.where(F.col("clv_segment").isNotNull()).groupBy("clv_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        exact_mean(F.sum("predicted_clv"), F.count("predicted_clv")).alias("avg_clv"),
        exact_mean(F.sum(F.col("total_spent").cast("decimal(18,2)")), F.count("total_spent")).alias("avg_spent"),
    ).orderBy(order)


def clv_overview(clv: DataFrame) -> DataFrame:
    return clv.agg(
        exact_mean(F.sum(F.col("avg_order_value").cast("decimal(18,2)")), F.count("avg_order_value")).alias("avg_value"),
        exact_mean(F.sum("total_orders"), F.count("total_orders")).alias("purchase_freq"),
        exact_mean(F.sum("customer_lifespan_days"), F.count("customer_lifespan_days")).alias("avg_lifespan"),
        exact_mean(F.sum("predicted_clv"), F.count("predicted_clv")).alias("avg_clv"),
    )


def group_shares(late_rate: DataFrame, methods: DataFrame, rfm_sum: DataFrame, clv_sum: DataFrame) -> DataFrame:
    """Each group's percentage of its breakdown, for lateness, payment type, RFM segment and CLV tier."""
    delivery = late_rate.select(
        F.explode(F.array(
            F.struct(F.lit("On Time").alias("group_value"), F.col("on_time").alias("count")),
            F.struct(F.lit("Late").alias("group_value"), F.col("late").alias("count")),
        )).alias("x")
    ).select(F.lit("delivery").alias("breakdown"), "x.group_value", "x.count")
    parts = [
        delivery,
        methods.select(F.lit("payment_type").alias("breakdown"), F.col("payment_type").alias("group_value"),
                       F.col("total_transactions").alias("count")),
        rfm_sum.select(F.lit("rfm_segment").alias("breakdown"), F.col("Segment").alias("group_value"),
                       F.col("total_customers").alias("count")),
        clv_sum.select(F.lit("clv_segment").alias("breakdown"), F.col("clv_segment").alias("group_value"),
                       F.col("customers").alias("count")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    total = rows.groupBy("breakdown").agg(F.sum("count").alias("_total"))
    return rows.join(F.broadcast(total), "breakdown").select(
        "breakdown", "group_value", F.col("count").cast("long").alias("count"),
        F.try_divide((F.col("count") * 100).cast("double"), F.col("_total").cast("double")).alias("share_pct"),
    )
