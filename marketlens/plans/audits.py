"""Audits of the data behind the reports: what cleaning changes, orders that don't balance,
who causes late deliveries, and how revenue figures grew after their month closed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marketlens.functions import exact_mean, micros_between, month_text, parse_timestamp
from marketlens.functions.timestamps import MICROS_PER_DAY
from marketlens.operators.dedup import distinct_rows, first_by_order
from marketlens.plans.cleaning import CLEAN_ORDERS_SQL, PRODUCT_MEASURES, with_clean_ctes
from marketlens.plans.features import late_flag
from marketlens.plans.reports import DELIVERED, delivered, monthly_revenue, payments_per_order
from marketlens.schemas import ORDER_TIMESTAMPS
from marketlens.sources.warehouse import read_table, write_table

EXACT = "decimal(28,10)"


def order_reconciliation(clean_orders: DataFrame, clean_lines: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """What the lines of each order cost and what was paid for it, for every order that any table names.

    The three tables are stacked and summed per order, so several lines and
    several payments never multiply. Sums are exact and rounded at the end.
    """
    none = F.lit(None)
    cost = F.coalesce(F.col("price").cast(EXACT), F.lit(0)) + F.coalesce(F.col("freight_value").cast(EXACT), F.lit(0))
    stacked = (
        clean_orders.select("order_id", "order_status", none.cast(EXACT).alias("cost"), none.cast(EXACT).alias("paid"))
        .unionByName(clean_lines.select("order_id", none.cast("string").alias("order_status"), cost.cast(EXACT).alias("cost"), none.cast(EXACT).alias("paid")))
        .unionByName(clean_payments.select(
            "order_id", none.cast("string").alias("order_status"), none.cast(EXACT).alias("cost"), F.col("payment_value").cast(EXACT).alias("paid")))
    )
    rounded = lambda amount: F.round(amount, 2).cast("double")
    sums = stacked.groupBy("order_id").agg(F.max("order_status").alias("order_status"), F.sum("cost").alias("cost"), F.sum("paid").alias("paid"))
    return sums.select(
        "order_id", "order_status", rounded(F.col("cost")).alias("lines_total"), rounded(F.col("paid")).alias("paid_total"),
        rounded(F.col("paid") - F.col("cost")).alias("difference"),
    )


def reconcile_orders(spark: SparkSession, reconciled: DataFrame, store_dir: str) -> DataFrame:
    """Store the reconciliation, and apart from it the orders that don't balance; return all orders."""
    write_table(reconciled, store_dir, "all_orders")
    orders = read_table(spark, store_dir, "all_orders")
    write_table(orders.where("difference IS NULL OR difference <> 0"), store_dir, "unbalanced_orders")
    return orders


def late_delivery_causes(clean_orders: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Per seller: late deliveries by whether the seller handed over late, and mean handling and transport days.

    An order counts once for each of its sellers. The hand-over is judged by the
    latest shipping limit of the seller's lines in that order.
    """
    limits = clean_lines.groupBy("order_id", "seller_id").agg(F.max("shipping_limit_date").alias("limit"))
    carrier, customer = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    orders = delivered(clean_orders).select(
        "order_id", (late_flag(customer, F.col("order_estimated_delivery_date")) == 1).alias("late"), carrier.alias("handed_over"),
        micros_between(F.col("order_approved_at"), carrier).alias("handling"), micros_between(carrier, customer).alias("transport"),
    )
    handover = F.col("handed_over") > F.col("limit")
    days = lambda c: exact_mean(F.sum(c), F.count(c)) / F.lit(float(MICROS_PER_DAY))
    return orders.join(limits, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("late").alias("late_orders"), F.count_if(handover).alias("late_handovers"),
        F.count_if(F.col("late") & handover).alias("late_by_seller"), F.count_if(F.col("late") & ~handover).alias("late_by_carrier"),
        F.count_if(F.col("late") & handover.isNull()).alias("late_unknown"),
        days("handling").alias("avg_handling_days"), days("transport").alias("avg_transport_days"),
    )


def revenue_as_reported(orders: DataFrame, clean_orders: DataFrame, clean_payments: DataFrame, months: int = 4) -> DataFrame:
    """Each month's revenue as known when it closed and up to ``months`` - 1 months later, beside the final figure.

    ``orders`` are the raw rows. A row speaks for its order from when it landed
    until a row with a smaller ``line_no`` lands, so every row is looked at once
    for all closing dates.
    """
    smaller = Window.partitionBy("order_id").orderBy("line_no").rangeBetween(Window.unboundedPreceding, -1)
    bought = parse_timestamp(F.col("order_purchase_timestamp"))
    rows = orders.withColumns({"replaced_at": F.min("ingested_at").over(smaller), "bought": bought}).where(
        (F.col("order_status") == DELIVERED) & F.col("bought").isNotNull())
    closing = F.add_months(F.trunc("bought", "month"), F.col("months_after") + 1).cast("timestamp_ntz")
    known = (
        rows.withColumn("months_after", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))).withColumn("closing", closing)
        .where((F.col("ingested_at") < F.col("closing")) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= F.col("closing"))))
        .select("order_id", month_text(F.col("bought")).alias("month"), "months_after").join(payments_per_order(clean_payments), "order_id")
        .groupBy("month", "months_after").agg(F.count(F.lit(1)).alias("known_orders"), F.sum("pay_total").cast("double").alias("known_revenue"))
    )
    final = monthly_revenue(clean_orders, clean_payments).select("month", F.col("monthly_revenue").alias("final_revenue"))
    grid = final.withColumn("months_after", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    revenue = F.coalesce("known_revenue", F.lit(0.0))
    return grid.join(known, ["month", "months_after"], "left").select(
        "month", "months_after", F.coalesce("known_orders", F.lit(0)).alias("known_orders"), revenue.alias("known_revenue"), "final_revenue",
        F.try_divide(revenue * 100, F.col("final_revenue")).alias("known_pct"),
    )


def _dropped_keys(rows: DataFrame, key: str) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.col("line_no").asc_nulls_last())
    return rows.withColumn("_place", F.row_number().over(order)).where("_place > 1").drop("_place")


def _dropped_copies(rows: DataFrame) -> DataFrame:
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return counted.withColumn("_n", F.explode(F.sequence(F.lit(2), F.col("_n")))).drop("_n")


def _lost_time(columns) -> Column:
    return reduce(Column.__or__, (F.col(c).isNotNull() & parse_timestamp(F.col(c)).isNull() for c in columns))


def _gap(columns) -> Column:
    return reduce(Column.__or__, (F.col(c).isNull() for c in columns))


def cleaning_effects(raw: dict[str, DataFrame]) -> dict[str, dict[str, DataFrame]]:
    """The raw rows that cleaning drops, blanks or fills, by table and effect."""
    keys = {"shop_orders": "order_id", "shoppers": "customer_id", "products": "product_id", "sellers": "seller_id", "order_reviews": "review_id"}
    effects = {name: {"repeated_key": _dropped_keys(raw[name], key)} for name, key in keys.items()}
    kept = {name: first_by_order(raw[name], keys[name]) for name in ("shop_orders", "products", "order_reviews")}
    effects["shop_orders"]["lost_time"] = kept["shop_orders"].where(_lost_time(ORDER_TIMESTAMPS))
    effects["products"]["filled_gap"] = kept["products"].where(_gap(["product_category_name", *PRODUCT_MEASURES]))
    effects["order_reviews"]["filled_gap"] = kept["order_reviews"].where(_gap(["review_comment_title", "review_comment_message"]))
    lines, payments, positive = raw["order_lines"], raw["order_payments"], F.coalesce(F.col("payment_value") > 0, F.lit(False))
    effects["order_lines"] = {"repeated_row": _dropped_copies(lines), "lost_time": distinct_rows(lines).where(_lost_time(["shipping_limit_date"]))}
    effects["order_payments"] = {"not_positive": payments.where(~positive), "repeated_row": _dropped_copies(payments.where(positive))}
    return effects


def cleaning_audit(spark: SparkSession, raw: dict[str, DataFrame], store_dir: str) -> DataFrame:
    """How many raw rows each effect of cleaning touches; the rows themselves are stored per table with their effect."""
    out = []
    for name, effects in cleaning_effects(raw).items():
        found = reduce(DataFrame.unionByName, (rows.withColumn("effect", F.lit(effect)) for effect, rows in effects.items()))
        write_table(found, store_dir, name)
        counts = read_table(spark, store_dir, name).agg(*[F.count_if(F.col("effect") == effect).alias(effect) for effect in effects])
        pairs = F.explode(F.array(*[F.struct(F.lit(effect).alias("effect"), F.col(effect).alias("rows_affected")) for effect in effects]))
        read = raw[name].agg(F.count(F.lit(1)).alias("rows_read"))
        out.append(read.crossJoin(counts.select(pairs.alias("found"))).select(F.lit(name).alias("table_name"), "found.effect", "rows_read", "found.rows_affected"))
    return reduce(DataFrame.unionByName, out)


# ---------------------------------------------------------------- reference SQL

ORDER_RECONCILIATION_SQL = with_clean_ctes("""
, lines AS (SELECT order_id, SUM(CAST(price AS DECIMAL(28,10)) + CAST(freight_value AS DECIMAL(28,10))) AS cost FROM clean_order_lines GROUP BY 1),
paid AS (SELECT order_id, SUM(CAST(payment_value AS DECIMAL(28,10))) AS paid FROM clean_payments GROUP BY 1),
ids AS (SELECT order_id FROM clean_orders UNION SELECT order_id FROM lines UNION SELECT order_id FROM paid)
SELECT i.order_id, o.order_status, round(cost, 2)::DOUBLE AS lines_total, round(paid, 2)::DOUBLE AS paid_total, round(paid - cost, 2)::DOUBLE AS difference
FROM ids i LEFT JOIN clean_orders o USING (order_id) LEFT JOIN lines USING (order_id) LEFT JOIN paid USING (order_id)
""", "clean_orders", "clean_order_lines", "clean_payments")

LATE_DELIVERY_CAUSES_SQL = with_clean_ctes("""
, limits AS (SELECT order_id, seller_id, max(shipping_limit_date) AS latest FROM clean_order_lines GROUP BY ALL),
hand AS (
  SELECT l.seller_id, o.order_id, coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS late,
         o.order_delivered_carrier_date > l.latest AS tardy,
         (epoch_us(o.order_delivered_carrier_date) - epoch_us(o.order_approved_at)) / 86400000000.0::DOUBLE AS handling,
         (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_delivered_carrier_date)) / 86400000000.0::DOUBLE AS transport
  FROM clean_orders o JOIN limits l USING (order_id) WHERE o.order_status = 'delivered')
SELECT seller_id, COUNT(*) AS orders, COUNT(*) FILTER (late) AS late_orders, COUNT(*) FILTER (tardy) AS late_handovers,
       COUNT(*) FILTER (late AND tardy) AS late_by_seller, COUNT(*) FILTER (late AND NOT tardy) AS late_by_carrier,
       COUNT(*) FILTER (late AND tardy IS NULL) AS late_unknown, AVG(handling) AS avg_handling_days, AVG(transport) AS avg_transport_days
FROM hand GROUP BY seller_id
""", "clean_orders", "clean_order_lines")

_KNOWN_ORDERS_SQL = CLEAN_ORDERS_SQL.replace("FROM shop_orders", "FROM shop_orders, closings WHERE ingested_at < closing").replace(
    "SELECT order_id", "SELECT closing, order_id").replace("PARTITION BY order_id", "PARTITION BY closing, order_id")

REVENUE_AS_REPORTED_SQL = with_clean_ctes(f"""
, pay AS (SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM clean_payments GROUP BY 1),
final AS (SELECT date_trunc('month', order_purchase_timestamp) AS start, SUM(paid)::DOUBLE AS final_revenue FROM clean_orders JOIN pay USING (order_id)
          WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL GROUP BY 1),
grid AS (SELECT *, (start + to_months(CAST(k + 1 AS INTEGER)))::TIMESTAMP AS closing FROM final, range(4) AS r(k)),
closings AS (SELECT DISTINCT closing FROM grid),
known AS (SELECT closing, date_trunc('month', order_purchase_timestamp) AS start, COUNT(*) AS n, SUM(paid)::DOUBLE AS revenue
          FROM ({_KNOWN_ORDERS_SQL}) JOIN pay USING (order_id) WHERE order_status = 'delivered' GROUP BY ALL)
SELECT strftime(g.start, '%Y-%m') AS month, k::INTEGER AS months_after, coalesce(n, 0) AS known_orders, coalesce(revenue, 0)::DOUBLE AS known_revenue,
       final_revenue, CASE WHEN final_revenue <> 0 THEN 100 * coalesce(revenue, 0) / final_revenue END AS known_pct
FROM grid g LEFT JOIN known USING (closing, start)
""", "clean_orders", "clean_payments")


def _lost_sql(columns, clean: str, raw: str) -> str:
    return " OR ".join(f"({raw}.{c} IS NOT NULL AND {clean}.{c} IS NULL)" for c in columns)


def _audit_sql(table: str, effect: str, affected: str) -> str:
    return f"SELECT '{table}' AS table_name, '{effect}' AS effect, (SELECT COUNT(*) FROM {table}) AS rows_read, ({affected})::BIGINT AS rows_affected"


_POSITIVE_SQL = "order_payments WHERE payment_value > 0 AND NOT isnan(payment_value)"
CLEANING_AUDIT_SQL = with_clean_ctes("\nUNION ALL\n".join([
    *(_audit_sql(raw, "repeated_key", f"(SELECT COUNT(*) FROM {raw}) - (SELECT COUNT(*) FROM {clean})") for raw, clean in (
        ("shop_orders", "clean_orders"), ("shoppers", "clean_shoppers"), ("products", "clean_products"),
        ("sellers", "clean_sellers"), ("order_reviews", "clean_reviews"))),
    _audit_sql("order_payments", "not_positive", f"(SELECT COUNT(*) FROM order_payments) - (SELECT COUNT(*) FROM {_POSITIVE_SQL})"),
    _audit_sql("order_payments", "repeated_row", f"(SELECT COUNT(*) FROM {_POSITIVE_SQL}) - (SELECT COUNT(*) FROM clean_payments)"),
    _audit_sql("order_lines", "repeated_row", "(SELECT COUNT(*) FROM order_lines) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_lines))"),
    _audit_sql("order_lines", "lost_time", "SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_lines) WHERE shipping_limit_date IS NOT NULL AND "
               "(NOT regexp_full_match(shipping_limit_date, '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2})?') OR try_cast(shipping_limit_date AS TIMESTAMP) IS NULL)"),
    _audit_sql("shop_orders", "lost_time", f"SELECT COUNT(*) FROM clean_orders c JOIN shop_orders r USING (order_id, line_no) WHERE {_lost_sql(ORDER_TIMESTAMPS, 'c', 'r')}"),
    _audit_sql("products", "filled_gap", "SELECT COUNT(*) FROM clean_products c JOIN products r USING (product_id, line_no) WHERE r.product_category_name IS NULL OR "
               + " OR ".join(f"r.{c} IS NULL" for c in PRODUCT_MEASURES)),
    _audit_sql("order_reviews", "filled_gap", "SELECT COUNT(*) FROM clean_reviews c JOIN order_reviews r USING (review_id, line_no) "
               "WHERE r.review_comment_title IS NULL OR r.review_comment_message IS NULL"),
]), "clean_orders", "clean_shoppers", "clean_products", "clean_sellers", "clean_reviews", "clean_payments")
