"""Reference SQL (DuckDB) for RFM and CLV segmentation, over the raw tables."""

from marketlens.plans.cleaning import with_clean_ctes
from marketlens.plans.reports_sql import _MASTER_DELIVERED

_PAID = """
paid AS (SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, p.payment_value
         FROM clean_orders o JOIN clean_payments p ON o.order_id = p.order_id
         WHERE o.order_status = 'delivered')"""


def _floor_days(a, b):
    d = f"(epoch_us({b}) - epoch_us({a}))"
    return f"(({d} - ((({d} % 86400000000) + 86400000000) % 86400000000)) // 86400000000)"


_RFM_BASE = f"""
, {_PAID.strip()},
per AS (SELECT customer_id, MAX(order_purchase_timestamp) AS last_purchase, COUNT(DISTINCT order_id) AS frequency,
               SUM(CAST(payment_value AS DECIMAL(18,2)))::DOUBLE AS monetary FROM paid GROUP BY customer_id),
rfm_base AS (SELECT customer_id, last_purchase, frequency, monetary,
                    {_floor_days('last_purchase', '(SELECT MAX(last_purchase) FROM per)')} AS recency FROM per)
"""

RFM_BASE_SQL = with_clean_ctes(_RFM_BASE + "SELECT * FROM rfm_base", "clean_orders", "clean_payments")


def _edges(table: str, col: str, probs, prefix: str) -> str:
    """CTE pieces giving exact interpolated quantiles of ``col`` as columns ``{prefix}{i}``."""
    vals = ", ".join(f"({p})" for p in probs)
    sel = ", ".join(f"MAX(CASE WHEN p = {p} THEN CASE WHEN frac >= 0.5 THEN b - (b - a) * (1.0 - frac) ELSE a + (b - a) * frac END END) AS {prefix}{i}" for i, p in enumerate(probs))
    return f"""
, {prefix}v AS (SELECT {col} AS v, row_number() OVER (ORDER BY {col}) - 1 AS rk, COUNT(*) OVER () AS n
                FROM {table} WHERE {col} IS NOT NULL),
{prefix}q AS (SELECT p, p * (MAX(n) - 1)::DOUBLE AS pos FROM {prefix}v, (VALUES {vals}) t(p) GROUP BY p),
{prefix}ab AS (SELECT q.p, MAX(CASE WHEN rk = floor(pos) THEN v END) AS a, MAX(CASE WHEN rk = ceil(pos) THEN v END) AS b,
                      MAX(pos) - floor(MAX(pos)) AS frac FROM {prefix}q q, {prefix}v GROUP BY q.p),
{prefix}e AS (SELECT {sel} FROM {prefix}ab)
"""


def _bin(col, prefix, k):
    terms = " + ".join(f"CASE WHEN {prefix}{i} < {col} THEN 1 ELSE 0 END" for i in range(k))
    return f"(1 + {terms})"


_Q5 = (0.2, 0.4, 0.6, 0.8)

_RFM_SCORES = _RFM_BASE + ", scored_in AS (SELECT * FROM rfm_base WHERE recency IS NOT NULL)" + _edges(
    "scored_in", "recency", _Q5, "r") + _edges("scored_in", "monetary", _Q5, "m") + f"""
, ranked AS (SELECT s.*, row_number() OVER (ORDER BY frequency, customer_id) AS rk, COUNT(*) OVER () AS n
             FROM scored_in s),
rfm_scores AS (
  SELECT customer_id, last_purchase, frequency, monetary, recency,
         (6 - {_bin('recency', 'r', 4)})::INTEGER AS R_score,
         (CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(5.0 * (rk - 1) / (n - 1))) END)::INTEGER AS F_score,
         {_bin('monetary', 'm', 4)}::INTEGER AS M_score
  FROM ranked, re, me)
"""

RFM_SCORES_SQL = with_clean_ctes(
    _RFM_SCORES + "SELECT *, (R_score + F_score + M_score)::INTEGER AS RFM_Score FROM rfm_scores",
    "clean_orders", "clean_payments",
)

_SEGMENTS = _RFM_SCORES + """
, rfm_segments AS (
  SELECT *, CASE WHEN RFM_Score >= 13 THEN 'Champions' WHEN RFM_Score >= 10 THEN 'Loyal Customers'
                 WHEN RFM_Score >= 7 THEN 'Potential Loyalists' WHEN RFM_Score >= 5 THEN 'At Risk'
                 ELSE 'Lost Customers' END AS Segment
  FROM (SELECT *, (R_score + F_score + M_score)::INTEGER AS RFM_Score FROM rfm_scores))
"""

RFM_SEGMENTS_SQL = with_clean_ctes(_SEGMENTS + "SELECT * FROM rfm_segments", "clean_orders", "clean_payments")

_RFM_SUMMARY = _SEGMENTS + """
, rfm_summary AS (
  SELECT Segment, COUNT(*) AS total_customers,
         SUM(CAST(monetary AS DECIMAL(18,2)))::DOUBLE / COUNT(monetary) AS avg_monetary,
         SUM(frequency)::DOUBLE / COUNT(frequency) AS avg_frequency,
         SUM(recency)::DOUBLE / COUNT(recency) AS avg_recency
  FROM rfm_segments GROUP BY Segment)
"""

RFM_SUMMARY_SQL = with_clean_ctes(
    _RFM_SUMMARY + "SELECT * FROM rfm_summary ORDER BY avg_monetary DESC", "clean_orders", "clean_payments"
)

_CLV_BASE = f"""
, {_PAID.strip()},
clv_base AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders,
         SUM(CAST(payment_value AS DECIMAL(18,2)))::DOUBLE AS total_spent,
         ((2 * SUM(CAST(ROUND(payment_value * 100) AS BIGINT)) + COUNT(*)) // (2 * COUNT(*)))::DOUBLE / 100.0 AS avg_order_value,
         MIN(order_purchase_timestamp) AS first_purchase, MAX(order_purchase_timestamp) AS last_purchase,
         {_floor_days('MIN(order_purchase_timestamp)', 'MAX(order_purchase_timestamp)')} + 1 AS customer_lifespan_days
  FROM paid GROUP BY customer_id)
"""

CLV_BASE_SQL = with_clean_ctes(_CLV_BASE + "SELECT * FROM clv_base", "clean_orders", "clean_payments")

_CLV_PREDICT = _CLV_BASE + """
, clv_pred AS (
  SELECT *, CASE WHEN customer_lifespan_days IS NOT NULL THEN
              avg_order_value * total_orders::DOUBLE * 365.0 / greatest(customer_lifespan_days, 1)::DOUBLE END
            AS predicted_clv
  FROM clv_base)""" + _edges("clv_pred", "predicted_clv", (0.25, 0.5, 0.75), "c") + f"""
, clv_predict AS (
  SELECT clv_pred.*, CASE WHEN predicted_clv IS NOT NULL THEN
           ['Bronze', 'Silver', 'Gold', 'Platinum'][{_bin('predicted_clv', 'c', 3)}] END AS clv_segment
  FROM clv_pred, ce)
"""

CLV_PREDICT_SQL = with_clean_ctes(_CLV_PREDICT + "SELECT * FROM clv_predict", "clean_orders", "clean_payments")

_CLV_SEGMENT_SUMMARY = _CLV_PREDICT + """
, clv_segment_summary AS (
  SELECT clv_segment, COUNT(*) AS customers, SUM(predicted_clv) / COUNT(predicted_clv) AS avg_clv,
         SUM(CAST(total_spent AS DECIMAL(18,2)))::DOUBLE / COUNT(total_spent) AS avg_spent
  FROM clv_predict WHERE clv_segment IS NOT NULL GROUP BY clv_segment)
"""

CLV_SEGMENT_SUMMARY_SQL = with_clean_ctes(
    _CLV_SEGMENT_SUMMARY
    + "SELECT * FROM clv_segment_summary ORDER BY list_position(['Bronze','Silver','Gold','Platinum'], clv_segment)",
    "clean_orders", "clean_payments",
)

CLV_OVERVIEW_SQL = with_clean_ctes(_CLV_PREDICT + """
SELECT SUM(CAST(avg_order_value AS DECIMAL(18,2)))::DOUBLE / COUNT(avg_order_value) AS avg_value,
       SUM(total_orders)::DOUBLE / COUNT(total_orders) AS purchase_freq,
       SUM(customer_lifespan_days)::DOUBLE / COUNT(customer_lifespan_days) AS avg_lifespan,
       SUM(predicted_clv) / COUNT(predicted_clv) AS avg_clv
FROM clv_predict""", "clean_orders", "clean_payments")


def _group_shares_sql() -> str:
    # The CLV chain repeats the RFM chain's identical `paid` step; keep one.
    clv_chain = _CLV_SEGMENT_SUMMARY.replace(f", {_PAID.strip()},", ",", 1)
    body = _RFM_SUMMARY + clv_chain + f"""
, late AS (SELECT COUNT(*) FILTER (WHERE is_late_delivery = 0) AS on_time,
                  COUNT(*) FILTER (WHERE is_late_delivery = 1) AS late FROM {_MASTER_DELIVERED}),
methods AS (SELECT payment_type, COUNT(*) AS n FROM clean_payments GROUP BY payment_type),
share_rows AS (
  SELECT 'delivery' AS breakdown, 'On Time' AS group_value, on_time AS count FROM late
  UNION ALL SELECT 'delivery', 'Late', late FROM late
  UNION ALL SELECT 'payment_type', payment_type, n FROM methods
  UNION ALL SELECT 'rfm_segment', Segment, total_customers FROM rfm_summary
  UNION ALL SELECT 'clv_segment', clv_segment, customers FROM clv_segment_summary)
SELECT breakdown, group_value, count,
       (count * 100)::DOUBLE / SUM(count) OVER (PARTITION BY breakdown) AS share_pct
FROM share_rows"""
    return with_clean_ctes(body, "clean_orders", "clean_payments", "clean_shoppers", "clean_reviews")


GROUP_SHARES_SQL = _group_shares_sql()
