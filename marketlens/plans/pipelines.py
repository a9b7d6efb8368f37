"""End-to-end jobs: raw load into the warehouse, master enrichment, the business
report, model training, and the whole chain with restart at the failed stage.

Every table write replaces its target. Paths are arguments; nothing here
names a data folder.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.operators.dedup import drop_few_repeats, first_by_order
from marketlens.operators.profile import profile_tables
from marketlens.plans import cleaning, features, reports, segments
from marketlens.plans.modeling import run_parallel
from marketlens.plans.summary import model_summary
from marketlens.schemas import WAREHOUSE_NAMES
from marketlens.sources.layers import layers
from marketlens.sources.raw import read_sound_tables
from marketlens.sources.warehouse import export_text, read_table, table_path, write_staging, write_table
from marketlens.tables import RAW_PRODUCTS, WarehouseTables, read_warehouse

CLEANERS = {
    "shop_orders": cleaning.clean_orders,
    "shoppers": cleaning.clean_shoppers,
    "products": cleaning.clean_products,
    "sellers": cleaning.clean_sellers,
    "order_lines": cleaning.clean_order_lines,
    "order_payments": cleaning.clean_payments,
    "order_reviews": cleaning.clean_reviews,
}


def inventory(spark: SparkSession, warehouse_dir: str, names=None) -> DataFrame:
    """(table_name, rows) for each stored table, by default the warehouse tables."""
    names = names or [n for n in WAREHOUSE_NAMES.values() if layers(spark, table_path(warehouse_dir, n))]
    return reduce(DataFrame.unionByName, [
        read_warehouse(spark, warehouse_dir, name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        for name in names
    ])


def store_failures(spark: SparkSession, failures: dict[str, str], folder: str) -> None:
    rows = spark.createDataFrame(list(failures.items()), "table_name string, error string")
    write_table(rows.coalesce(1), folder, "load_failures")


def raw_to_warehouse_load(spark: SparkSession, raw_dir: str, warehouse_dir: str, staging_dir: str):
    """Read, profile and clean the raw extracts; write staging copies and replace the warehouse tables.

    The quality profile is stored beside the staging copies as
    ``quality_profile``, and the errors of unreadable sources as
    ``load_failures``. Tables are written concurrently (independent Spark
    jobs). Returns (stored row counts, quality profile, unreadable sources).
    """
    tables, failures = read_sound_tables(spark, raw_dir)
    store_failures(spark, failures, staging_dir)
    profile = profile_tables(tables)
    stored = [WAREHOUSE_NAMES[s] for s in CLEANERS if s in tables]

    def load(source: str):
        name = WAREHOUSE_NAMES[source]
        write_table(CLEANERS[source](tables[source], drop_few_repeats), warehouse_dir, name)
        write_staging(read_table(spark, warehouse_dir, name), staging_dir, source)

    tasks = {s: (lambda s=s: load(s)) for s in CLEANERS if s in tables}
    tasks["quality_profile"] = lambda: write_table(profile, staging_dir, "quality_profile")
    if "products" in tables:
        # Unfilled product measures, kept so a later merge can recompute medians.
        tasks["raw_products"] = lambda: write_table(
            first_by_order(tables["products"], "product_id"), warehouse_dir, RAW_PRODUCTS)
    run_parallel(tasks, workers=4)
    return inventory(spark, warehouse_dir, stored), read_table(spark, staging_dir, "quality_profile"), failures


def master_enrichment(spark: SparkSession, warehouse_dir: str, export_dir: str):
    """Build the master table from the warehouse, store it and its text export, and report outliers.

    Returns (master rows as stored, payment outlier summary).
    """
    t = WarehouseTables(spark, warehouse_dir)
    master = features.master_dataset(t.orders, t.shoppers, t.payments, t.reviews)
    write_table(master, warehouse_dir, "master_dataset")
    stored = read_table(spark, warehouse_dir, "master_dataset")
    export_text(stored, export_dir, "master_dataset")
    write_table(reports.payment_outlier_summary(t.payments), export_dir, "payment_outlier_summary")
    return stored, read_table(spark, export_dir, "payment_outlier_summary")


@contextmanager
def dealt_by_order(t: WarehouseTables) -> Iterator[WarehouseTables]:
    """Deal the tables that reports join by order to partitions once, and keep them for the length of the block.

    Reports then need not shuffle them again. Review texts are left out.
    """
    parts = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    reviews = t.reviews.drop("review_comment_title", "review_comment_message")
    kept = [df.repartition(parts, "order_id").persist() for df in (t.orders, t.payments, t.lines, reviews)]
    t.orders, t.payments, t.lines, t.reviews = kept
    try:
        yield t
    finally:
        for df in kept:
            df.unpersist()


def business_analytics_report(spark: SparkSession, warehouse_dir: str, report_dir: str) -> DataFrame:
    """Run every business report over the warehouse and store each; return their row counts."""
    with dealt_by_order(WarehouseTables(spark, warehouse_dir)) as t:
        return _store_reports(spark, t, report_dir)


def _store_reports(spark: SparkSession, t: WarehouseTables, report_dir: str) -> DataFrame:
    rfm = segments.rfm_segments(segments.rfm_scores(segments.rfm_base(t.orders, t.payments)))
    write_table(rfm, report_dir, "rfm_segments")
    rfm = read_table(spark, report_dir, "rfm_segments")
    clv = segments.clv_predict(segments.clv_base(t.orders, t.payments))
    write_table(clv, report_dir, "clv_predict")
    clv = read_table(spark, report_dir, "clv_predict")
    rfm_sum, clv_sum = segments.rfm_summary(rfm), segments.clv_segment_summary(clv)
    late, methods = reports.late_delivery_rate(t.orders, t.reviews), reports.payment_methods(t.payments)
    outputs = {
        "business_overview": reports.business_overview(t.orders, t.payments),
        "monthly_revenue": reports.monthly_revenue(t.orders, t.payments),
        "top_states": reports.top_states(t.orders, t.shoppers, t.payments),
        "top_categories": reports.top_categories(t.orders, t.lines, t.products),
        "status_distribution": reports.status_distribution(t.orders),
        "late_delivery_rate": late,
        "delivery_time_mean": reports.delivery_time_mean(t.orders, t.reviews),
        "delivery_time_histogram": reports.delivery_time_histogram(spark, t.orders, t.reviews),
        "review_distribution": reports.review_distribution(t.reviews, t.orders),
        "review_vs_delivery": reports.review_vs_delivery(t.reviews, t.orders),
        "orders_by_hour": reports.orders_by_hour(t.orders),
        "orders_by_weekday": reports.orders_by_weekday(t.orders),
        "orders_by_month": reports.orders_by_month(t.orders),
        "peak_times": reports.peak_times(t.orders),
        "top_sellers": reports.top_sellers(t.orders, t.lines, t.sellers, t.reviews),
        "payment_methods": methods,
        "rfm_summary": rfm_sum,
        "clv_segment_summary": clv_sum,
        "clv_overview": segments.clv_overview(clv),
        "group_shares": segments.group_shares(late, methods, rfm_sum, clv_sum),
        "executive_summary": reports.executive_summary(t.payments, t.orders, t.shoppers, t.sellers, t.reviews),
    }
    run_parallel({name: (lambda df=df, name=name: write_table(df, report_dir, name)) for name, df in outputs.items()},
                 workers=4)
    names = ["rfm_segments", "clv_predict", *outputs]
    return inventory(spark, report_dir, names)


def ml_model_training(spark: SparkSession, warehouse_dir: str, model_dir: str) -> DataFrame:
    """Train and evaluate churn, demand and delay models over the warehouse; store and return the summary."""
    summary = model_summary(spark, WarehouseTables(spark, warehouse_dir))
    write_table(summary, model_dir, "model_summary")
    return read_table(spark, model_dir, "model_summary")


STAGES = ("raw_load", "master_enrichment", "business_report", "model_training")


def _load_all(spark: SparkSession, raw_dir: str, warehouse_dir: str, staging_dir: str) -> None:
    """Load the warehouse; a missing source stops the refresh, so the stage isn't marked done."""
    _, _, failures = raw_to_warehouse_load(spark, raw_dir, warehouse_dir, staging_dir)
    missing = {source: failures[source] for source in CLEANERS if source in failures}
    if missing:
        raise RuntimeError(f"sources not loaded: {missing}")


def _finished_runs(spark: SparkSession, state_dir: str) -> int:
    """How many refreshes under this folder ran to their end."""
    try:
        return spark.read.text(f"{state_dir}/finished").count()
    except AnalysisException:  # none yet
        return 0


def done_stages(spark: SparkSession, state_dir: str) -> set[str]:
    try:
        rows = spark.read.json(f"{state_dir}/stages").collect()
    except Exception:  # no state yet
        return set()
    return {r["stage"] for r in rows}


def mark_done(spark: SparkSession, state_dir: str, stage: str, seconds: float) -> None:
    record = json.dumps({"stage": stage, "seconds": seconds})
    spark.createDataFrame([(record,)], "value string").write.mode("overwrite").text(
        f"{state_dir}/stages/stage={stage}"
    )


def end_to_end_refresh(spark: SparkSession, raw_dir: str, work_dir: str) -> DataFrame:
    """Run load, enrichment, report and training in order.

    After a failure, the next call for the same ``work_dir`` resumes at the
    failed stage. After a complete run, it starts anew and reads the raw data again.

    Returns one row per stage with whether it ran in this call and the stored output's row count.
    """
    wh, states = f"{work_dir}/warehouse", f"{work_dir}/state"
    state = f"{states}/run-{_finished_runs(spark, states)}"
    done = done_stages(spark, state)
    ran = []
    steps = {
        "raw_load": lambda: _load_all(spark, raw_dir, wh, f"{work_dir}/staging"),
        "master_enrichment": lambda: master_enrichment(spark, wh, f"{work_dir}/export"),
        "business_report": lambda: business_analytics_report(spark, wh, f"{work_dir}/reports"),
        "model_training": lambda: ml_model_training(spark, wh, f"{work_dir}/models"),
    }
    for stage in STAGES:
        if stage in done:
            continue
        start = time.time()
        steps[stage]()
        mark_done(spark, state, stage, time.time() - start)
        ran.append(stage)
    spark.createDataFrame([(state,)], "value string").coalesce(1).write.mode("append").text(f"{states}/finished")
    outputs = {
        "raw_load": read_table(spark, wh, "dim_orders"),
        "master_enrichment": read_table(spark, wh, "master_dataset"),
        "business_report": read_table(spark, f"{work_dir}/reports", "executive_summary"),
        "model_training": read_table(spark, f"{work_dir}/models", "model_summary"),
    }
    parts = [df.agg(F.lit(s).alias("stage"), F.lit(s in ran).alias("ran_now"), F.count(F.lit(1)).alias("rows"))
             for s, df in outputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- SQL over the warehouse

LANES_SQL = """
SELECT s.seller_state, c.customer_state, COUNT(DISTINCT o.order_id) AS total_orders,
       SUM(i.price) AS total_revenue, AVG(i.freight_value) AS avg_freight
FROM fact_order_items i
JOIN dim_orders o ON i.order_id = o.order_id
JOIN dim_customers c ON o.customer_id = c.customer_id
JOIN dim_sellers s ON i.seller_id = s.seller_id
WHERE o.order_status = 'delivered'
GROUP BY s.seller_state, c.customer_state
"""
"""Orders, revenue and freight between seller and shopper states."""


def warehouse_sql(spark: SparkSession, warehouse_dir: str, text: str = LANES_SQL) -> DataFrame:
    """Run a SELECT over the stored warehouse tables and the master table by name.

    The names are views of a session of their own, so the caller's views stay as they are.
    """
    session = spark.newSession()
    for name in (*WAREHOUSE_NAMES.values(), "master_dataset"):
        read_warehouse(session, warehouse_dir, name).createOrReplaceTempView(name)
    return session.sql(text)
