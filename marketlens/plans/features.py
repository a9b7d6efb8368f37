"""Order features, the per-order payment summary and the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.functions import floor_days, fractional_hours
from marketlens.functions.money import unrounded_sum
from marketlens.plans.cleaning import with_clean_ctes

FEATURE_COLUMNS = (
    "delivery_time_days", "is_late_delivery", "purchase_year", "purchase_month", "purchase_day",
    "purchase_hour", "purchase_dayofweek", "purchase_quarter", "approval_time_hours",
)
SHOPPER_COLUMNS = ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")


def late_flag(delivered, estimated):
    """1 when delivery is strictly after the estimate; 0 otherwise, also when either is missing."""
    return F.when(delivered > estimated, 1).otherwise(0).cast("int")


def feature_columns() -> dict:
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    return {
        "delivery_time_days": floor_days(purchase, delivered),
        "is_late_delivery": late_flag(delivered, F.col("order_estimated_delivery_date")),
        "purchase_year": F.year(purchase),
        "purchase_month": F.month(purchase),
        "purchase_day": F.dayofmonth(purchase),
        "purchase_hour": F.hour(purchase),
        "purchase_dayofweek": F.weekday(purchase),
        "purchase_quarter": F.quarter(purchase),
        "approval_time_hours": fractional_hours(purchase, F.col("order_approved_at")),
    }


def with_order_features(clean_orders: DataFrame) -> DataFrame:
    """Clean orders with the nine derived feature columns appended (no join, no shuffle)."""
    return clean_orders.withColumns(feature_columns())


def order_features(clean_orders: DataFrame) -> DataFrame:
    return with_order_features(clean_orders).select("order_id", *FEATURE_COLUMNS)


def payment_summary(clean_payments: DataFrame) -> DataFrame:
    """Per order: exact total paid, most instalments, number of distinct payment types."""
    return clean_payments.groupBy("order_id").agg(
        unrounded_sum(F.col("payment_value")).alias("total_payment"),
        F.max("payment_installments").cast("int").alias("num_installments"),
        F.count_distinct("payment_type").alias("payment_types"),
    )


def master_dataset(clean_orders: DataFrame, clean_shoppers: DataFrame, clean_payments: DataFrame,
                   clean_reviews: DataFrame) -> DataFrame:
    """Every clean order with its features, shopper, payment summary and one row per review.

    The two order-keyed joins come first so they share one partitioning by
    ``order_id``; the shopper join then shuffles by ``customer_id``. Features are
    derived last, so they are not shuffled.
    """
    order_cols = clean_orders.columns
    pay = payment_summary(clean_payments)
    reviews = clean_reviews.where(F.col("order_id").isNotNull()).select("order_id", "review_score")
    shoppers = clean_shoppers.where(F.col("customer_id").isNotNull()).select("customer_id", *SHOPPER_COLUMNS)
    joined = (
        clean_orders.join(pay, "order_id", "left")
        .join(reviews, "order_id", "left")
        .join(shoppers, "customer_id", "left")
    )
    return with_order_features(joined).select(
        *order_cols, *FEATURE_COLUMNS, *SHOPPER_COLUMNS,
        "total_payment", "num_installments", "payment_types", "review_score",
    )


# ---------------------------------------------------------------- reference SQL

_FEATURES_SQL = """
  (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) AS _dus,
  CASE WHEN _dus IS NULL THEN NULL ELSE (_dus - (((_dus % 86400000000) + 86400000000) % 86400000000)) // 86400000000 END AS delivery_time_days,
  CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END::INTEGER AS is_late_delivery,
  year(order_purchase_timestamp)::INTEGER AS purchase_year,
  month(order_purchase_timestamp)::INTEGER AS purchase_month,
  day(order_purchase_timestamp)::INTEGER AS purchase_day,
  hour(order_purchase_timestamp)::INTEGER AS purchase_hour,
  (isodow(order_purchase_timestamp) - 1)::INTEGER AS purchase_dayofweek,
  quarter(order_purchase_timestamp)::INTEGER AS purchase_quarter,
  (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp))::DOUBLE / 3600000000.0 AS approval_time_hours
"""

FEATURED_ORDERS_SQL = f"SELECT * EXCLUDE (_dus) FROM (SELECT *, {_FEATURES_SQL} FROM clean_orders)"

ORDER_FEATURES_SQL = with_clean_ctes(
    f"""SELECT order_id, delivery_time_days, is_late_delivery, purchase_year, purchase_month, purchase_day,
       purchase_hour, purchase_dayofweek, purchase_quarter, approval_time_hours
FROM ({FEATURED_ORDERS_SQL})""",
    "clean_orders",
)

_PAYMENT_SUMMARY_BODY = """
SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2)))::DOUBLE AS total_payment,
       MAX(payment_installments)::INTEGER AS num_installments,
       COUNT(DISTINCT payment_type) AS payment_types
FROM clean_payments GROUP BY order_id
"""

PAYMENT_SUMMARY_SQL = with_clean_ctes(_PAYMENT_SUMMARY_BODY, "clean_payments")

MASTER_BODY_SQL = f"""
SELECT o.*, s.customer_unique_id, s.customer_zip_code_prefix, s.customer_city, s.customer_state,
       p.total_payment, p.num_installments, p.payment_types, r.review_score
FROM ({FEATURED_ORDERS_SQL}) o
LEFT JOIN clean_shoppers s ON o.customer_id = s.customer_id
LEFT JOIN ({_PAYMENT_SUMMARY_BODY}) p ON o.order_id = p.order_id
LEFT JOIN clean_reviews r ON o.order_id = r.order_id
"""

MASTER_CTES = ("clean_orders", "clean_shoppers", "clean_payments", "clean_reviews")

MASTER_DATASET_SQL = with_clean_ctes(MASTER_BODY_SQL, *MASTER_CTES)
