"""How people shop: who comes back, what is bought together, and which review words go with which score.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables and serve as test references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketlens.operators.dedup import first_by_order
from marketlens.plans.cleaning import with_clean_ctes
from marketlens.plans.reports import delivered


def cohort_retention(clean_orders: DataFrame, clean_shoppers: DataFrame) -> DataFrame:
    """Share of each month's new people who order again, per later month.

    A person is a ``customer_unique_id``. Orders shrink to one row per person
    and month before the first month is looked up.
    """
    ts = F.col("order_purchase_timestamp")
    orders = delivered(clean_orders).where(ts.isNotNull()).select(
        "customer_id", (F.year(ts) * 12 + F.month(ts) - 1).alias("month")
    )
    people = clean_shoppers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    active = orders.join(people, "customer_id").select("customer_unique_id", "month").distinct()
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    counts = active.withColumn("cohort", first).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        F.col("months_since").cast("int"), "customers", "cohort_size",
        ((F.col("customers") * 100).cast("double") / F.col("cohort_size")).alias("retention_pct"),
    )


COHORT_RETENTION_SQL = with_clean_ctes("""
, bought AS (SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp) AS m
             FROM clean_orders JOIN clean_shoppers USING (customer_id)
             WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL),
firsts AS (SELECT person, MIN(m) AS cohort FROM bought GROUP BY person),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, m)::INT AS months_since,
       COUNT(*) AS customers, cohort_size, 100.0::DOUBLE * COUNT(*) / cohort_size AS retention_pct
FROM bought JOIN firsts USING (person) JOIN sizes USING (cohort) GROUP BY cohort, m, cohort_size
""", "clean_orders", "clean_shoppers")


def bought_together(clean_orders: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Pairs of products in the same delivered order, and how much more often than chance they meet (lift)."""
    baskets = clean_lines.join(delivered(clean_orders).select("order_id"), "order_id", "left_semi").select(
        "order_id", "product_id"
    ).distinct()
    orders = baskets.agg(F.count_distinct("order_id").cast("double").alias("n"))
    bought = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    first = baskets.withColumnRenamed("product_id", "product_a")
    second = baskets.withColumnRenamed("product_id", "product_b")
    pairs = first.join(second, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together")
    )
    counted = (
        pairs.join(bought.toDF("product_a", "orders_a"), "product_a").join(bought.toDF("product_b", "orders_b"), "product_b")
        .crossJoin(F.broadcast(orders))
    )
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", (F.col("orders_together") * F.col("n") / chance).alias("lift")
    )


BOUGHT_TOGETHER_SQL = with_clean_ctes("""
, baskets AS (SELECT DISTINCT l.order_id, l.product_id FROM clean_order_lines l JOIN clean_orders o ON l.order_id = o.order_id
              WHERE o.order_status = 'delivered'),
bought AS (SELECT product_id, COUNT(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
       orders_together::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM baskets) / (x.orders * y.orders) AS lift
FROM pairs JOIN bought x ON x.product_id = product_a JOIN bought y ON y.product_id = product_b
""", "clean_orders", "clean_order_lines")


def review_words(reviews: DataFrame) -> DataFrame:
    """Per word of the raw review messages: reviews that contain it, and their mean score.

    A word is a run of letters, lower-cased. It counts once a review.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_comment_message", F.lit(r"(\p{L}+)")), F.lower))
    rows = first_by_order(reviews, "review_id").select("review_score", F.explode(words).alias("word"))
    return rows.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"))


REVIEW_WORDS_SQL = r"""
WITH firsts AS (SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no) = 1),
words AS (SELECT review_score, unnest(list_distinct(list_transform(
              regexp_extract_all(review_comment_message, '\p{L}+'), lambda w: lower(w)))) AS word FROM firsts)
SELECT word, COUNT(*) AS reviews, AVG(review_score) AS avg_score FROM words GROUP BY word
"""
