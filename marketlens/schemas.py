"""Declared column types of the eight raw sources.

Raw extracts keep timestamps as text; the cleaning plans parse them. Extra
columns found in a source are kept after the declared ones.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S), ("line_no", L), ("ingested_at", TS),
    ),
    "shoppers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S), ("line_no", L),
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_photos_qty", I),
        ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
        ("product_width_cm", D), ("line_no", L),
    ),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S),
        ("seller_state", S), ("line_no", L),
    ),
    "order_lines": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S),
        ("line_no", L), ("ingested_at", TS),
    ),
    "geo_points": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
}

# Columns that describe the load rather than the record; profiling skips them.
LOAD_METADATA = ("line_no", "ingested_at")

# Raw source -> warehouse table name for the seven cleaned tables.
WAREHOUSE_NAMES: dict[str, str] = {
    "shop_orders": "dim_orders",
    "shoppers": "dim_customers",
    "products": "dim_products",
    "sellers": "dim_sellers",
    "order_lines": "fact_order_items",
    "order_payments": "fact_payments",
    "order_reviews": "fact_reviews",
}

# Key of each warehouse table that keeps one row per key; the others keep every different row.
WAREHOUSE_KEYS: dict[str, str] = {
    "dim_orders": "order_id",
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "dim_sellers": "seller_id",
    "fact_reviews": "review_id",
}

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)
