"""Reference SQL (DuckDB) for the deterministic model inputs and the load's row counts.

Churn features are stated with the joins written out, so every payment
appears once per review and line of its order, as the features define.
"""

from marketlens.plans.cleaning import with_clean_ctes
from marketlens.plans.segments_sql import _floor_days

_CHURN_FEATURES = """
, joined AS (
  SELECT o.customer_id, o.order_id, o.order_purchase_timestamp, p.payment_value, r.review_score, l.product_id
  FROM clean_orders o JOIN clean_payments p ON o.order_id = p.order_id
  LEFT JOIN clean_reviews r ON o.order_id = r.order_id
  LEFT JOIN clean_order_lines l ON o.order_id = l.order_id
  WHERE o.order_status = 'delivered'),
churn_features AS (
  SELECT customer_id, MAX(order_purchase_timestamp) AS last_purchase, COUNT(DISTINCT order_id) AS frequency,
         SUM(CAST(payment_value AS DECIMAL(18,2)))::DOUBLE AS monetary,
         ((2 * SUM(CAST(ROUND(payment_value * 100) AS BIGINT)) + COUNT(*)) // (2 * COUNT(*)))::DOUBLE / 100.0
           AS avg_order_value,
         CASE WHEN COUNT(review_score) > 0 THEN
           ((200 * SUM(review_score) + COUNT(review_score)) // (2 * COUNT(review_score)))::DOUBLE / 100.0 END
           AS avg_review_score,
         COUNT(DISTINCT product_id) AS unique_products
  FROM joined GROUP BY customer_id)
"""

_CTES = ("clean_orders", "clean_payments", "clean_reviews", "clean_order_lines")

CHURN_FEATURES_SQL = with_clean_ctes(_CHURN_FEATURES + "SELECT * FROM churn_features", *_CTES)

_CHURN_LABELS = _CHURN_FEATURES + f"""
, churn_labels AS (
  SELECT customer_id,
         coalesce({_floor_days('last_purchase', '(SELECT MAX(last_purchase) FROM churn_features)')}, 0) AS recency_days,
         coalesce(frequency, 0) AS frequency, coalesce(monetary, 0) AS monetary,
         coalesce(avg_order_value, 0) AS avg_order_value, coalesce(avg_review_score, 0) AS avg_review_score,
         coalesce(unique_products, 0) AS unique_products,
         (CASE WHEN {_floor_days('last_purchase', '(SELECT MAX(last_purchase) FROM churn_features)')} > 180
               THEN 1 ELSE 0 END)::INTEGER AS is_churned
  FROM churn_features)
"""

CHURN_LABELS_SQL = with_clean_ctes(_CHURN_LABELS + "SELECT * FROM churn_labels", *_CTES)

CHURN_SUMMARY_SQL = with_clean_ctes(_CHURN_LABELS + """
SELECT COUNT(*) AS customers, COUNT(*) FILTER (WHERE is_churned = 1) AS churned,
       COUNT(*) FILTER (WHERE is_churned = 0) AS active,
       CASE WHEN COUNT(*) > 0 THEN (100 * COUNT(*) FILTER (WHERE is_churned = 1))::DOUBLE / COUNT(*) END AS churn_rate
FROM churn_labels""", *_CTES)

_MONTHLY_DEMAND = """
, by_month AS (
  SELECT year(order_purchase_timestamp)::INTEGER AS year, month(order_purchase_timestamp)::INTEGER AS month,
         COUNT(*) AS total_orders
  FROM clean_orders WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL GROUP BY 1, 2),
monthly_demand AS (
  SELECT year, month, (12 * (year - (SELECT MIN(year) FROM by_month)) + month)::INTEGER AS month_num, total_orders
  FROM by_month WHERE total_orders > 10)
"""

MONTHLY_DEMAND_SQL = with_clean_ctes(_MONTHLY_DEMAND + "SELECT * FROM monthly_demand ORDER BY month_num", "clean_orders")

_DEMAND_FEATURES = _MONTHLY_DEMAND + """
, lagged AS (
  SELECT *, (lag(total_orders, 1) OVER w)::DOUBLE AS lag_1, (lag(total_orders, 2) OVER w)::DOUBLE AS lag_2,
         (lag(total_orders, 3) OVER w)::DOUBLE AS lag_3,
         avg(total_orders) OVER (ORDER BY month_num ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_mean_3
  FROM monthly_demand WINDOW w AS (ORDER BY month_num)),
demand_features AS (SELECT * FROM lagged WHERE lag_3 IS NOT NULL)
"""

DEMAND_FEATURES_SQL = with_clean_ctes(_DEMAND_FEATURES + "SELECT * FROM demand_features ORDER BY month_num",
                                      "clean_orders")

DEMAND_TIME_HOLDOUT_SQL = with_clean_ctes(_DEMAND_FEATURES + """
SELECT month_num, CASE WHEN row_number() OVER (ORDER BY month_num DESC) <= 3 THEN 'test' ELSE 'train' END AS split
FROM demand_features""", "clean_orders")

DELAY_FEATURES_SQL = with_clean_ctes(f"""
SELECT order_id,
       (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp))::DOUBLE / 3600000000.0 AS approval_hours,
       {_floor_days('order_purchase_timestamp', 'order_estimated_delivery_date')} AS estimated_days,
       hour(order_purchase_timestamp)::INTEGER AS purchase_hour,
       month(order_purchase_timestamp)::INTEGER AS purchase_month,
       (isodow(order_purchase_timestamp) - 1)::INTEGER AS purchase_dayofweek,
       (CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END)::INTEGER AS is_late
FROM clean_orders
WHERE order_status = 'delivered' AND order_approved_at IS NOT NULL AND order_purchase_timestamp IS NOT NULL
  AND order_estimated_delivery_date IS NOT NULL""", "clean_orders")

RAW_TO_WAREHOUSE_LOAD_SQL = with_clean_ctes("""
SELECT 'dim_orders' AS table_name, COUNT(*) AS rows FROM clean_orders
UNION ALL SELECT 'dim_customers', COUNT(*) FROM clean_shoppers
UNION ALL SELECT 'dim_products', COUNT(*) FROM clean_products
UNION ALL SELECT 'dim_sellers', COUNT(*) FROM clean_sellers
UNION ALL SELECT 'fact_order_items', COUNT(*) FROM clean_order_lines
UNION ALL SELECT 'fact_payments', COUNT(*) FROM clean_payments
UNION ALL SELECT 'fact_reviews', COUNT(*) FROM clean_reviews""",
    "clean_orders", "clean_shoppers", "clean_products", "clean_sellers", "clean_order_lines",
    "clean_payments", "clean_reviews")

RAW_INGEST_CHECK_SQL = """
SELECT 'shop_orders' AS table_name, true AS loaded, COUNT(*) AS rows, NULL::VARCHAR AS error FROM shop_orders
UNION ALL SELECT 'shoppers', true, COUNT(*), NULL FROM shoppers
UNION ALL SELECT 'products', true, COUNT(*), NULL FROM products
UNION ALL SELECT 'sellers', true, COUNT(*), NULL FROM sellers
UNION ALL SELECT 'order_lines', true, COUNT(*), NULL FROM order_lines
UNION ALL SELECT 'order_payments', true, COUNT(*), NULL FROM order_payments
UNION ALL SELECT 'order_reviews', true, COUNT(*), NULL FROM order_reviews
UNION ALL SELECT 'geo_points', true, COUNT(*), NULL FROM geo_points
"""
