"""Cleaning plans for the seven warehouse tables.

Each function takes a raw DataFrame (as read by ``sources.read_raw``) and
returns the cleaned table; extra columns pass through. Deduplication keeps
the row with the smallest ``line_no`` (earliest in the extract), whatever
the partitioning; ``dedupe`` says how repeats are found.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables and serve as test references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.functions import parse_timestamp, title_case
from marketlens.operators.dedup import drop_repeats
from marketlens.operators.quantiles import fill_median
from marketlens.schemas import ORDER_TIMESTAMPS

PRODUCT_MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
UNKNOWN_CATEGORY = "unknown"
NO_TITLE = "No Title"
NO_COMMENT = "No Comment"


def _with_parsed(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: parse_timestamp(F.col(c)) for c in cols})


def clean_orders(orders: DataFrame, dedupe=drop_repeats) -> DataFrame:
    """First extract row per ``order_id``; the five lifecycle timestamps parsed."""
    return _with_parsed(dedupe(orders, "order_id"), ORDER_TIMESTAMPS)


def _clean_place(df: DataFrame, key: str, city: str, state: str, dedupe) -> DataFrame:
    first = dedupe(df, key)
    return first.withColumns({city: title_case(F.col(city)), state: F.upper(F.col(state))})


def clean_shoppers(shoppers: DataFrame, dedupe=drop_repeats) -> DataFrame:
    """First row per ``customer_id``; city title-cased, state upper-cased."""
    return _clean_place(shoppers, "customer_id", "customer_city", "customer_state", dedupe)


def clean_sellers(sellers: DataFrame, dedupe=drop_repeats) -> DataFrame:
    """First row per ``seller_id``; city title-cased, state upper-cased."""
    return _clean_place(sellers, "seller_id", "seller_city", "seller_state", dedupe)


def clean_products(products: DataFrame, dedupe=drop_repeats) -> DataFrame:
    """First row per product; null category 'unknown'; null measures get the exact median.

    Medians are taken after deduplication, so repeated rows do not weigh in.
    """
    first = dedupe(products, "product_id").fillna({"product_category_name": UNKNOWN_CATEGORY})
    return fill_median(first, list(PRODUCT_MEASURES))


def clean_order_lines(lines: DataFrame, dedupe=drop_repeats) -> DataFrame:
    """Exact repeated rows dropped, then the shipping limit parsed."""
    return _with_parsed(dedupe(lines), ["shipping_limit_date"])


def clean_payments(payments: DataFrame, dedupe=drop_repeats) -> DataFrame:
    """Rows with a payment value above 0 (null and NaN drop out), exact repeats dropped."""
    v = F.col("payment_value")
    return dedupe(payments.where(v.isNotNull() & ~F.isnan(v) & (v > 0)))


def clean_reviews(reviews: DataFrame, dedupe=drop_repeats) -> DataFrame:
    """First row per ``review_id``; missing title and message replaced by fixed words."""
    first = dedupe(reviews, "review_id")
    return first.fillna({"review_comment_title": NO_TITLE, "review_comment_message": NO_COMMENT})


# ---------------------------------------------------------------- reference SQL

_TS_RX = r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?"


def _ts_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_TS_RX}') THEN try_cast({c} AS TIMESTAMP) END AS {c}"


def _title_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({c}) + 1), "
        f"lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr({c}, i - 1, 1), '^\\p{{L}}$') "
        f"THEN upper(substr({c}, i, 1)) ELSE lower(substr({c}, i, 1)) END), '') END AS {c}"
    )


CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       {_ts_sql('order_purchase_timestamp')}, {_ts_sql('order_approved_at')},
       {_ts_sql('order_delivered_carrier_date')}, {_ts_sql('order_delivered_customer_date')},
       {_ts_sql('order_estimated_delivery_date')}, line_no, ingested_at
FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1
"""

CLEAN_SHOPPERS_SQL = f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       {_title_sql('customer_city')}, upper(customer_state) AS customer_state, line_no
FROM shoppers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
"""

CLEAN_SELLERS_SQL = f"""
SELECT seller_id, seller_zip_code_prefix, {_title_sql('seller_city')},
       upper(seller_state) AS seller_state, line_no
FROM sellers
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY line_no) = 1
"""

CLEAN_PRODUCTS_SQL = """
WITH first AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1
), med AS (
  SELECT quantile_cont(product_weight_g, 0.5) AS w, quantile_cont(product_length_cm, 0.5) AS l,
         quantile_cont(product_height_cm, 0.5) AS h, quantile_cont(product_width_cm, 0.5) AS d
  FROM first
)
SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
       product_photos_qty,
       coalesce(product_weight_g, med.w) AS product_weight_g,
       coalesce(product_length_cm, med.l) AS product_length_cm,
       coalesce(product_height_cm, med.h) AS product_height_cm,
       coalesce(product_width_cm, med.d) AS product_width_cm,
       line_no
FROM first, med
"""

CLEAN_ORDER_LINES_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id, {_ts_sql('shipping_limit_date')},
       price, freight_value
FROM (SELECT DISTINCT * FROM order_lines)
"""

CLEAN_PAYMENTS_SQL = """
SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM order_payments
WHERE payment_value > 0 AND NOT isnan(payment_value)
"""

CLEAN_REVIEWS_SQL = """
SELECT review_id, order_id, review_score,
       coalesce(review_comment_title, 'No Title') AS review_comment_title,
       coalesce(review_comment_message, 'No Comment') AS review_comment_message,
       review_creation_date, review_answer_timestamp, line_no, ingested_at
FROM order_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no) = 1
"""


def with_clean_ctes(body: str, *names: str) -> str:
    """Prefix a query with the named clean tables as CTEs."""
    sources = {
        "clean_orders": CLEAN_ORDERS_SQL, "clean_shoppers": CLEAN_SHOPPERS_SQL,
        "clean_sellers": CLEAN_SELLERS_SQL, "clean_products": CLEAN_PRODUCTS_SQL,
        "clean_order_lines": CLEAN_ORDER_LINES_SQL, "clean_payments": CLEAN_PAYMENTS_SQL,
        "clean_reviews": CLEAN_REVIEWS_SQL,
    }
    ctes = ",\n".join(f"{n} AS ({sources[n]})" for n in names)
    return f"WITH {ctes}\n{body}"
