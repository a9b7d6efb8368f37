"""Reference SQL (DuckDB) for the business reports, over the raw tables.

Each constant states the report literally: joins are written out as the
report defines them, so rows multiply where the definition says they do.
Tests compare the DataFrame plans in ``reports`` with these results.
"""

from marketlens.plans.cleaning import with_clean_ctes
from marketlens.plans.features import MASTER_BODY_SQL, MASTER_CTES

# Half-up rounding of a non-negative exact mean to 2 places, in integer arithmetic.
_MEAN_CENTS = "((2 * SUM(CAST(ROUND({v} * 100) AS BIGINT)) + COUNT({v})) // (2 * COUNT({v})))::DOUBLE / 100.0"
_RATIO_R2 = "CASE WHEN {d} > 0 THEN ((200 * {n} + {d}) // (2 * {d}))::DOUBLE / 100.0 END"
_MONEY_SUM = "SUM(CAST({v} AS DECIMAL(18,2)))::DOUBLE"


def _mean_cents(v):
    return _MEAN_CENTS.format(v=v)


def _ratio_r2(n, d):
    return _RATIO_R2.format(n=n, d=d)


def _money_sum(v):
    return _MONEY_SUM.format(v=v)


BUSINESS_OVERVIEW_SQL = with_clean_ctes(f"""
SELECT COUNT(DISTINCT o.order_id) AS total_orders, COUNT(DISTINCT o.customer_id) AS total_customers,
       {_money_sum('p.payment_value')} AS total_revenue, {_mean_cents('p.payment_value')} AS avg_order_value,
       MAX(p.payment_value) AS max_order_value, MIN(p.payment_value) AS min_order_value
FROM clean_orders o JOIN clean_payments p ON o.order_id = p.order_id
WHERE o.order_status = 'delivered'
""", "clean_orders", "clean_payments")

MONTHLY_REVENUE_SQL = with_clean_ctes(f"""
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, COUNT(DISTINCT o.order_id) AS total_orders,
       {_money_sum('p.payment_value')} AS monthly_revenue
FROM clean_orders o JOIN clean_payments p ON o.order_id = p.order_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
GROUP BY 1 ORDER BY 1
""", "clean_orders", "clean_payments")

TOP_STATES_SQL = with_clean_ctes(f"""
SELECT s.customer_state, COUNT(DISTINCT o.order_id) AS total_orders,
       COUNT(DISTINCT o.customer_id) AS unique_customers,
       {_money_sum('p.payment_value')} AS total_revenue, {_mean_cents('p.payment_value')} AS avg_order_value
FROM clean_orders o JOIN clean_shoppers s ON o.customer_id = s.customer_id
JOIN clean_payments p ON o.order_id = p.order_id
WHERE o.order_status = 'delivered'
GROUP BY s.customer_state
ORDER BY SUM(CAST(p.payment_value AS DECIMAL(18,2))) DESC, s.customer_state ASC NULLS FIRST LIMIT 10
""", "clean_orders", "clean_shoppers", "clean_payments")

TOP_CATEGORIES_SQL = with_clean_ctes(f"""
SELECT pr.product_category_name, COUNT(DISTINCT o.order_id) AS total_orders,
       SUM(l.order_item_id)::BIGINT AS total_items_sold, {_money_sum('l.price')} AS total_revenue,
       {_mean_cents('l.price')} AS avg_price, {_money_sum('l.freight_value')} AS total_freight
FROM clean_orders o JOIN clean_order_lines l ON o.order_id = l.order_id
JOIN clean_products pr ON l.product_id = pr.product_id
WHERE o.order_status = 'delivered' AND pr.product_category_name <> 'unknown'
GROUP BY pr.product_category_name
ORDER BY SUM(CAST(l.price AS DECIMAL(18,2))) DESC, pr.product_category_name LIMIT 15
""", "clean_orders", "clean_order_lines", "clean_products")

STATUS_DISTRIBUTION_SQL = with_clean_ctes(f"""
SELECT order_status, COUNT(*) AS total_orders,
       {_ratio_r2('100 * COUNT(*)', 'SUM(COUNT(*)) OVER ()')} AS percentage
FROM clean_orders GROUP BY order_status ORDER BY total_orders DESC, order_status
""", "clean_orders")

_MASTER_DELIVERED = f"(SELECT * FROM ({MASTER_BODY_SQL}) WHERE order_status = 'delivered')"

LATE_DELIVERY_RATE_SQL = with_clean_ctes(f"""
SELECT COUNT(*) FILTER (WHERE is_late_delivery = 0) AS on_time,
       COUNT(*) FILTER (WHERE is_late_delivery = 1) AS late,
       CASE WHEN COUNT(*) > 0 THEN (100 * COUNT(*) FILTER (WHERE is_late_delivery = 1))::DOUBLE / COUNT(*) END AS late_rate
FROM {_MASTER_DELIVERED}
""", *MASTER_CTES)

DELIVERY_TIME_MEAN_SQL = with_clean_ctes(f"""
SELECT SUM(delivery_time_days)::DOUBLE / NULLIF(COUNT(delivery_time_days), 0) AS avg_delivery_days
FROM {_MASTER_DELIVERED} WHERE delivery_time_days > 0 AND delivery_time_days < 100
""", *MASTER_CTES)

DELIVERY_TIME_HISTOGRAM_SQL = with_clean_ctes(f"""
, rows AS (SELECT delivery_time_days::DOUBLE AS v FROM {_MASTER_DELIVERED}
           WHERE delivery_time_days > 0 AND delivery_time_days < 100),
st AS (SELECT CASE WHEN MIN(v) = MAX(v) THEN MIN(v) - 0.5 ELSE MIN(v) END AS lo,
              CASE WHEN MIN(v) = MAX(v) THEN MAX(v) + 0.5 ELSE MAX(v) END AS hi FROM rows HAVING COUNT(*) > 0),
g AS (SELECT b::INTEGER AS bin, lo + (b - 1)::DOUBLE * ((hi - lo) / 30.0) AS lower,
             lo + b::DOUBLE * ((hi - lo) / 30.0) AS upper FROM st, range(1, 31) t(b))
SELECT bin, lower, upper,
       (SELECT COUNT(*) FROM rows WHERE v >= g.lower AND (v < g.upper OR g.bin = 30)) AS orders
FROM g ORDER BY bin
""", *MASTER_CTES)

REVIEW_DISTRIBUTION_SQL = with_clean_ctes(f"""
SELECT r.review_score, COUNT(*) AS total_reviews,
       {_ratio_r2('100 * COUNT(*)', 'SUM(COUNT(*)) OVER ()')} AS percentage
FROM clean_reviews r JOIN clean_orders o ON r.order_id = o.order_id
WHERE o.order_status = 'delivered' GROUP BY r.review_score ORDER BY r.review_score DESC
""", "clean_reviews", "clean_orders")

REVIEW_VS_DELIVERY_SQL = with_clean_ctes("""
SELECT r.review_score,
       SUM((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) // 1000000)::DOUBLE
         / (COUNT(o.order_purchase_timestamp) * 86400.0) AS avg_delivery_days
FROM clean_reviews r JOIN clean_orders o ON r.order_id = o.order_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY r.review_score ORDER BY r.review_score
""", "clean_reviews", "clean_orders")

ORDERS_BY_HOUR_SQL = with_clean_ctes("""
SELECT hour(order_purchase_timestamp)::INTEGER AS purchase_hour, COUNT(*) AS orders
FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
""", "clean_orders")

_DAYS = "['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday']"
_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"

ORDERS_BY_WEEKDAY_SQL = with_clean_ctes(f"""
SELECT (isodow(order_purchase_timestamp) - 1)::INTEGER AS purchase_dayofweek,
       {_DAYS}[isodow(order_purchase_timestamp)] AS day_name, COUNT(*) AS orders
FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2 ORDER BY 1
""", "clean_orders")

ORDERS_BY_MONTH_SQL = with_clean_ctes(f"""
SELECT month(order_purchase_timestamp)::INTEGER AS purchase_month,
       {_MONTHS}[month(order_purchase_timestamp)] AS month_name, COUNT(*) AS orders
FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2 ORDER BY 1
""", "clean_orders")

_PEAKS_BODY = f"""
(SELECT (SELECT hour(order_purchase_timestamp)::INTEGER FROM clean_orders
         WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1) AS peak_hour,
        (SELECT {_DAYS}[isodow(order_purchase_timestamp)] FROM clean_orders
         WHERE order_purchase_timestamp IS NOT NULL GROUP BY isodow(order_purchase_timestamp)
         ORDER BY COUNT(*) DESC, isodow(order_purchase_timestamp) LIMIT 1) AS peak_day)
"""

PEAK_TIMES_SQL = with_clean_ctes(f"SELECT * FROM {_PEAKS_BODY}", "clean_orders")

TOP_SELLERS_SQL = with_clean_ctes(f"""
SELECT s.seller_id, s.seller_state, s.seller_city, COUNT(DISTINCT o.order_id) AS total_orders,
       {_money_sum('l.price')} AS total_revenue, {_mean_cents('l.price')} AS avg_price,
       {_ratio_r2('SUM(r.review_score)', 'COUNT(r.review_score)')} AS avg_review_score
FROM clean_orders o JOIN clean_order_lines l ON o.order_id = l.order_id
JOIN clean_sellers s ON l.seller_id = s.seller_id
LEFT JOIN clean_reviews r ON o.order_id = r.order_id
WHERE o.order_status = 'delivered'
GROUP BY s.seller_id, s.seller_state, s.seller_city
HAVING COUNT(DISTINCT o.order_id) >= 50
ORDER BY SUM(CAST(l.price AS DECIMAL(18,2))) DESC, s.seller_id LIMIT 20
""", "clean_orders", "clean_order_lines", "clean_sellers", "clean_reviews")

PAYMENT_METHODS_SQL = with_clean_ctes(f"""
SELECT payment_type, COUNT(*) AS total_transactions, {_money_sum('payment_value')} AS total_value,
       {_mean_cents('payment_value')} AS avg_value,
       {_ratio_r2('SUM(payment_installments)', 'COUNT(payment_installments)')} AS avg_installments
FROM clean_payments GROUP BY payment_type ORDER BY total_transactions DESC, payment_type
""", "clean_payments")

EXECUTIVE_SUMMARY_SQL = with_clean_ctes(f"""
SELECT (SELECT {_money_sum('payment_value')} FROM clean_payments) AS total_revenue,
       (SELECT COUNT(DISTINCT order_id) FROM clean_orders WHERE order_status = 'delivered') AS total_orders,
       (SELECT COUNT(DISTINCT customer_id) FROM clean_shoppers) AS total_customers,
       (SELECT COUNT(DISTINCT seller_id) FROM clean_sellers) AS total_sellers,
       (SELECT {_ratio_r2('SUM(review_score)', 'COUNT(review_score)')} FROM clean_reviews) AS avg_review,
       (SELECT CASE WHEN COUNT(*) > 0 THEN (100 * COUNT(*) FILTER (WHERE is_late_delivery = 1))::DOUBLE / COUNT(*) END
        FROM {_MASTER_DELIVERED}) AS late_rate,
       pk.peak_hour, pk.peak_day
FROM {_PEAKS_BODY} pk
""", *MASTER_CTES, "clean_sellers")

_FENCES = """
, pv AS (SELECT payment_value AS v, row_number() OVER (ORDER BY payment_value) - 1 AS rk,
                COUNT(*) OVER () AS n FROM clean_payments),
qs AS (SELECT p, p * (MAX(n) - 1)::DOUBLE AS pos FROM pv, (VALUES (0.25), (0.75)) t(p) GROUP BY p),
qv AS (SELECT qs.p, MAX(CASE WHEN rk = floor(pos) THEN v END) AS a, MAX(CASE WHEN rk = ceil(pos) THEN v END) AS b,
              MAX(pos) - floor(MAX(pos)) AS frac FROM qs, pv GROUP BY qs.p),
f AS (SELECT MAX(CASE WHEN p = 0.25 THEN CASE WHEN frac >= 0.5 THEN b - (b - a) * (1.0 - frac) ELSE a + (b - a) * frac END END) AS q1,
             MAX(CASE WHEN p = 0.75 THEN CASE WHEN frac >= 0.5 THEN b - (b - a) * (1.0 - frac) ELSE a + (b - a) * frac END END) AS q3 FROM qv),
fences AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM f)
"""

PAYMENT_OUTLIERS_SQL = with_clean_ctes(f"""{_FENCES}
SELECT p.* FROM clean_payments p, fences WHERE p.payment_value < lower_bound OR p.payment_value > upper_bound
""", "clean_payments")

PAYMENT_OUTLIER_SUMMARY_SQL = with_clean_ctes(f"""{_FENCES}
SELECT q1, q3, iqr, lower_bound, upper_bound,
       (SELECT COUNT(*) FROM clean_payments WHERE payment_value < lower_bound OR payment_value > upper_bound) AS outliers,
       (SELECT COUNT(*) FROM clean_payments WHERE payment_value < lower_bound OR payment_value > upper_bound) * 100.0
         / (SELECT COUNT(*) FROM clean_payments) AS outlier_pct
FROM fences
""", "clean_payments")
