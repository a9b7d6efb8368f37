"""Business reports over the cleaned tables.

Order-level questions join each fact table *after* reducing it to one row
per order (sum, count, extremes), so a join never multiplies fact rows and
a heavily repeated order key is collapsed by partial aggregation before any
shuffle. Where a report is defined over joined rows (a line repeated once
per review of its order), the repeat count is carried as a weight.

Money is summed as decimals; rounded means are computed in integer cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marketlens.functions import (
    day_name,
    exact_mean,
    floor_days,
    micros_between,
    money,
    money_sum,
    month_name,
    month_text,
    percent_r2,
    ratio_r2,
    rounded_mean_money,
)
from marketlens.functions.money import cents
from marketlens.operators.quantiles import approx_percentiles, exact_percentiles, quantile_name
from marketlens.plans.features import late_flag

DELIVERED = "delivered"


def delivered(clean_orders: DataFrame) -> DataFrame:
    """Orders whose cleaned status is exactly 'delivered' (case and spaces count)."""
    return clean_orders.where(F.col("order_status") == DELIVERED)


def payments_per_order(clean_payments: DataFrame) -> DataFrame:
    """One row per order: exact total, total in cents, payment row count, largest and smallest value."""
    return clean_payments.groupBy("order_id").agg(
        money_sum(F.col("payment_value")).alias("pay_total"),
        F.sum(cents(F.col("payment_value"))).alias("pay_cents"),
        F.count(F.lit(1)).alias("pay_rows"),
        F.max(money(F.col("payment_value"))).alias("pay_max"),
        F.min(money(F.col("payment_value"))).alias("pay_min"),
    )


def reviews_per_order(clean_reviews: DataFrame) -> DataFrame:
    """One row per order: review rows, and the sum and count of non-null scores."""
    return clean_reviews.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rev_rows"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_cnt"),
    )


def business_overview(clean_orders: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Delivered, paid orders: orders, customers, revenue and per-payment-row value statistics."""
    paid = delivered(clean_orders).join(payments_per_order(clean_payments), "order_id")
    return paid.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("pay_total").cast("double").alias("total_revenue"),
        rounded_mean_money(F.sum("pay_cents"), F.sum("pay_rows")).alias("avg_order_value"),
        F.max("pay_max").cast("double").alias("max_order_value"),
        F.min("pay_min").cast("double").alias("min_order_value"),
    )


def monthly_revenue(clean_orders: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Delivered, paid orders with a purchase time, per 'YYYY-MM' month: orders and revenue."""
    orders = delivered(clean_orders).where(F.col("order_purchase_timestamp").isNotNull())
    paid = orders.join(payments_per_order(clean_payments), "order_id")
    return (
        paid.groupBy(month_text(F.col("order_purchase_timestamp")).alias("month"))
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("pay_total").cast("double").alias("monthly_revenue"))
        .orderBy("month")
    )


def monthly_revenue_approx(clean_orders: DataFrame, clean_payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``monthly_revenue``, with order counts from a HyperLogLog++ sketch per month.

    Payments are not reduced per order first, so no shuffle by order key is
    needed; revenue stays exact.
    """
    orders = delivered(clean_orders).where(F.col("order_purchase_timestamp").isNotNull())
    paid = orders.select("order_id", "order_purchase_timestamp").join(
        clean_payments.select("order_id", "payment_value"), "order_id"
    )
    return (
        paid.groupBy(month_text(F.col("order_purchase_timestamp")).alias("month"))
        .agg(
            F.approx_count_distinct("order_id", rsd).alias("total_orders"),
            money_sum(F.col("payment_value")).cast("double").alias("monthly_revenue"),
        )
        .orderBy("month")
    )


def top_states(clean_orders: DataFrame, clean_shoppers: DataFrame, clean_payments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` shopper states with the most delivered revenue."""
    paid = (
        delivered(clean_orders).join(payments_per_order(clean_payments), "order_id")
        .join(clean_shoppers.select("customer_id", "customer_state"), "customer_id")
    )
    g = paid.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("pay_total").alias("_rev"),
        rounded_mean_money(F.sum("pay_cents"), F.sum("pay_rows")).alias("avg_order_value"),
    )
    return g.orderBy(F.desc("_rev"), F.asc_nulls_first("customer_state")).limit(n).select(
        "customer_state", "total_orders", "unique_customers",
        F.col("_rev").cast("double").alias("total_revenue"), "avg_order_value",
    )


def top_categories(clean_orders: DataFrame, clean_lines: DataFrame, clean_products: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` product categories with the most delivered item revenue (category 'unknown' left out)."""
    lines = clean_lines.join(delivered(clean_orders).select("order_id"), "order_id", "left_semi")
    cats = clean_products.where(F.col("product_category_name") != "unknown").select(
        "product_id", "product_category_name"
    )
    joined = lines.join(cats, "product_id")
    g = joined.groupBy("product_category_name").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("order_item_id").cast("long").alias("total_items_sold"),
        money_sum(F.col("price")).alias("_rev"),
        rounded_mean_money(F.sum(cents(F.col("price"))), F.count(F.lit(1))).alias("avg_price"),
        money_sum(F.col("freight_value")).cast("double").alias("total_freight"),
    )
    return g.orderBy(F.desc("_rev"), F.asc("product_category_name")).limit(n).select(
        "product_category_name", "total_orders", "total_items_sold",
        F.col("_rev").cast("double").alias("total_revenue"), "avg_price", "total_freight",
    )


def status_distribution(clean_orders: DataFrame) -> DataFrame:
    """Order count and rounded share per stored status value; null is its own group."""
    g = clean_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("total_orders"))
    whole = Window.partitionBy()
    return g.withColumn("percentage", percent_r2(F.col("total_orders"), F.sum("total_orders").over(whole))).orderBy(
        F.desc("total_orders"), F.asc_nulls_first("order_status")
    )


def _delivered_master_rows(clean_orders: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """Delivered orders with the number of master rows each yields (one per review, at least one)."""
    rev = reviews_per_order(clean_reviews).select("order_id", "rev_rows")
    return (
        delivered(clean_orders).join(rev, "order_id", "left")
        .withColumn("weight", F.greatest(F.coalesce(F.col("rev_rows"), F.lit(0)), F.lit(1)).cast("long"))
        .withColumn("is_late_delivery", late_flag(F.col("order_delivered_customer_date"),
                                                  F.col("order_estimated_delivery_date")))
        .withColumn("delivery_time_days", floor_days(F.col("order_purchase_timestamp"),
                                                     F.col("order_delivered_customer_date")))
    )


def late_delivery_rate(clean_orders: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """On-time and late delivered master rows (order x review) and the late percentage."""
    rows = _delivered_master_rows(clean_orders, clean_reviews)
    late = F.sum(F.col("weight") * F.col("is_late_delivery"))
    total = F.sum("weight")
    return rows.agg(
        F.coalesce(total - late, F.lit(0)).cast("long").alias("on_time"),
        F.coalesce(late, F.lit(0)).cast("long").alias("late"),
        F.try_divide((late * 100).cast("double"), total.cast("double")).alias("late_rate"),
    )


def _timely_rows(clean_orders, clean_reviews, lo: int, hi: int) -> DataFrame:
    rows = _delivered_master_rows(clean_orders, clean_reviews)
    d = F.col("delivery_time_days")
    return rows.where((d > lo) & (d < hi)).select("delivery_time_days", "weight")


def delivery_time_mean(clean_orders: DataFrame, clean_reviews: DataFrame, lo: int = 0, hi: int = 100) -> DataFrame:
    """Mean whole-day delivery time of delivered master rows with ``lo < days < hi``."""
    rows = _timely_rows(clean_orders, clean_reviews, lo, hi)
    return rows.agg(
        exact_mean(F.sum(F.col("delivery_time_days") * F.col("weight")), F.sum("weight")).alias("avg_delivery_days")
    )


def delivery_time_histogram(spark: SparkSession, clean_orders: DataFrame, clean_reviews: DataFrame,
                            bins: int = 30, lo: int = 0, hi: int = 100) -> DataFrame:
    """Equal-width bins of the rows ``delivery_time_mean`` averages; empty bins are 0."""
    rows = _timely_rows(clean_orders, clean_reviews, lo, hi)
    stats = rows.agg(F.min("delivery_time_days").alias("mn"), F.max("delivery_time_days").alias("mx"))
    stats = stats.where(F.col("mn").isNotNull()).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn").cast("double")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx").cast("double")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    v = F.col("delivery_time_days").cast("double")
    b = F.lit(1)
    for k in range(2, bins + 1):
        b = b + F.when(F.col("lo") + F.lit(float(k - 1)) * F.col("w") <= v, 1).otherwise(0)
    counted = rows.crossJoin(F.broadcast(stats)).groupBy(b.alias("bin")).agg(F.sum("weight").alias("orders"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    return (
        grid.join(counted, "bin", "left")
        .select(
            "bin",
            (F.col("lo") + (F.col("bin") - 1).cast("double") * F.col("w")).alias("lower"),
            (F.col("lo") + F.col("bin").cast("double") * F.col("w")).alias("upper"),
            F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        )
        .orderBy("bin")
    )


def review_distribution(clean_reviews: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Reviews of delivered orders: count and rounded share per score."""
    rev = clean_reviews.join(delivered(clean_orders).select("order_id"), "order_id", "left_semi")
    g = rev.groupBy("review_score").agg(F.count(F.lit(1)).alias("total_reviews"))
    whole = Window.partitionBy()
    return g.withColumn("percentage", percent_r2(F.col("total_reviews"), F.sum("total_reviews").over(whole))).orderBy(
        F.desc_nulls_last("review_score")
    )


def review_vs_delivery(clean_reviews: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Mean fractional delivery days per review score for delivered orders with a delivery time."""
    orders = delivered(clean_orders).where(F.col("order_delivered_customer_date").isNotNull())
    us = micros_between(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    secs = ((us - F.pmod(us, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
    per_order = orders.select("order_id", secs.alias("secs"))
    joined = clean_reviews.select("order_id", "review_score").join(per_order, "order_id")
    return joined.groupBy("review_score").agg(
        F.try_divide(F.sum("secs").cast("double"), F.count("secs").cast("double") * F.lit(86400.0)).alias(
            "avg_delivery_days"
        )
    ).orderBy(F.asc_nulls_first("review_score"))


def _timed(clean_orders: DataFrame) -> DataFrame:
    return clean_orders.where(F.col("order_purchase_timestamp").isNotNull())


def orders_by_hour(clean_orders: DataFrame) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    return _timed(clean_orders).groupBy(F.hour(ts).alias("purchase_hour")).agg(
        F.count(F.lit(1)).alias("orders")
    ).orderBy("purchase_hour")


def orders_by_weekday(clean_orders: DataFrame) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    g = _timed(clean_orders).groupBy(F.weekday(ts).alias("purchase_dayofweek")).agg(F.count(F.lit(1)).alias("orders"))
    return g.select("purchase_dayofweek", day_name(F.col("purchase_dayofweek")).alias("day_name"), "orders").orderBy(
        "purchase_dayofweek"
    )


def orders_by_month(clean_orders: DataFrame) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    g = _timed(clean_orders).groupBy(F.month(ts).alias("purchase_month")).agg(F.count(F.lit(1)).alias("orders"))
    return g.select("purchase_month", month_name(F.col("purchase_month")).alias("month_name"), "orders").orderBy(
        "purchase_month"
    )


def peak_times(clean_orders: DataFrame) -> DataFrame:
    """Busiest hour and weekday; ties go to the lowest number. Null without timed orders."""
    hours = orders_by_hour(clean_orders).agg(
        F.max(F.struct(F.col("orders"), (-F.col("purchase_hour")).alias("neg"))).alias("best")
    ).select((-F.col("best.neg")).cast("int").alias("peak_hour"))
    days = orders_by_weekday(clean_orders).agg(
        F.max(F.struct(F.col("orders"), (-F.col("purchase_dayofweek")).alias("neg"))).alias("best")
    ).select(day_name(-F.col("best.neg")).alias("peak_day"))
    return hours.crossJoin(days)


def top_sellers(clean_orders: DataFrame, clean_lines: DataFrame, clean_sellers: DataFrame,
                clean_reviews: DataFrame, min_orders: int = 50, n: int = 20) -> DataFrame:
    """Sellers with at least ``min_orders`` delivered orders, top ``n`` by item revenue.

    Lines are left-joined to their order's reviews, so each line counts once
    per review; the review aggregate per order carries that multiplicity.
    """
    lines = clean_lines.join(delivered(clean_orders).select("order_id"), "order_id", "left_semi")
    rev = reviews_per_order(clean_reviews)
    weighted = lines.join(rev, "order_id", "left").withColumn(
        "w", F.greatest(F.coalesce(F.col("rev_rows"), F.lit(0)), F.lit(1)).cast("long")
    )
    sellers = clean_sellers.select("seller_id", "seller_state", "seller_city")
    joined = weighted.join(sellers, "seller_id")
    g = joined.groupBy("seller_id", "seller_state", "seller_city").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(money(F.col("price")) * F.col("w")).alias("_rev"),
        rounded_mean_money(F.sum(cents(F.col("price")) * F.col("w")), F.sum("w")).alias("avg_price"),
        ratio_r2(F.sum("score_sum"), F.sum("score_cnt")).alias("avg_review_score"),
    )
    return g.where(F.col("total_orders") >= min_orders).orderBy(F.desc("_rev"), F.asc("seller_id")).limit(n).select(
        "seller_id", "seller_state", "seller_city", "total_orders",
        F.col("_rev").cast("double").alias("total_revenue"), "avg_price", "avg_review_score",
    )


def payment_methods(clean_payments: DataFrame) -> DataFrame:
    """Use, value and instalments per payment type over all cleaned payments."""
    return clean_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        money_sum(F.col("payment_value")).cast("double").alias("total_value"),
        rounded_mean_money(F.sum(cents(F.col("payment_value"))), F.count(F.lit(1))).alias("avg_value"),
        ratio_r2(F.sum("payment_installments"), F.count("payment_installments")).alias("avg_installments"),
    ).orderBy(F.desc("total_transactions"), F.asc_nulls_first("payment_type"))


def executive_summary(clean_payments: DataFrame, clean_orders: DataFrame, clean_shoppers: DataFrame,
                      clean_sellers: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """One row of headline figures built from one-row aggregates."""
    revenue = clean_payments.agg(money_sum(F.col("payment_value")).cast("double").alias("total_revenue"))
    orders = delivered(clean_orders).agg(F.count_distinct("order_id").alias("total_orders"))
    customers = clean_shoppers.agg(F.count_distinct("customer_id").alias("total_customers"))
    sellers = clean_sellers.agg(F.count_distinct("seller_id").alias("total_sellers"))
    review = clean_reviews.agg(ratio_r2(F.sum("review_score"), F.count("review_score")).alias("avg_review"))
    late = late_delivery_rate(clean_orders, clean_reviews).select("late_rate")
    peaks = peak_times(clean_orders)
    return (
        revenue.crossJoin(orders).crossJoin(customers).crossJoin(sellers).crossJoin(review)
        .crossJoin(late).crossJoin(peaks)
    )


# ---------------------------------------------------------------- payment outliers

OUTLIER_K = 1.5


def payment_fences(clean_payments: DataFrame, k: float = OUTLIER_K, approx: bool = False,
                   accuracy: int = 10_000) -> DataFrame:
    """One row: q1, q3, iqr and the fences of ``payment_value``."""
    if approx:
        q = approx_percentiles(clean_payments, ["payment_value"], [0.25, 0.75], accuracy)
    else:
        q = exact_percentiles(clean_payments, ["payment_value"], [0.25, 0.75])
    q1, q3 = F.col(quantile_name("payment_value", 0.25)), F.col(quantile_name("payment_value", 0.75))
    return q.select(q1.alias("q1"), q3.alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "lower_bound": F.col("q1") - F.lit(k) * F.col("iqr"),
        "upper_bound": F.col("q3") + F.lit(k) * F.col("iqr"),
    })


def payment_outliers(clean_payments: DataFrame, k: float = OUTLIER_K) -> DataFrame:
    """Clean payments strictly outside the interquartile fences."""
    fences = payment_fences(clean_payments, k).select("lower_bound", "upper_bound")
    v = F.col("payment_value")
    return (
        clean_payments.crossJoin(F.broadcast(fences))
        .where((v < F.col("lower_bound")) | (v > F.col("upper_bound")))
        .select(*clean_payments.columns)
    )


def payment_outlier_summary(clean_payments: DataFrame, k: float = OUTLIER_K, approx: bool = False) -> DataFrame:
    """Quartiles, fences, outlier count and outlier percentage of all clean payment rows."""
    fences = payment_fences(clean_payments, k, approx=approx)
    v = F.col("payment_value")
    counts = clean_payments.crossJoin(F.broadcast(fences)).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if((v < F.col("lower_bound")) | (v > F.col("upper_bound"))).alias("outliers"),
    )
    return fences.crossJoin(counts).select(
        "q1", "q3", "iqr", "lower_bound", "upper_bound", "outliers",
        F.try_divide((F.col("outliers") * 100).cast("double"), F.col("_n").cast("double")).alias("outlier_pct"),
    )
