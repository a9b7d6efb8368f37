"""Runnable queries: each takes a session and a raw-data folder and returns a DataFrame.

The folder holds one ``<source>.parquet`` (or ``.csv``) per raw source.
Jobs that store tables write under a fresh folder inside the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import metrics
from marketlens.operators.dedup import first_by_order
from marketlens.operators.profile import profile_tables
from marketlens.plans import (
    audits, churn, cleaning, delay, deliveries, demand, features, pipelines, reports, segments, shipping, shopping, summary,
)
from marketlens.plans.modeling import materialize
from marketlens.schemas import RAW_SCHEMAS
from marketlens.session import run_folder
from marketlens.sources.raw import ingest_check, read_raw, read_raw_tables
from marketlens.streaming import ingest as stream_ingest
from marketlens.streaming import revenue as stream_revenue
from marketlens.tables import CleanTables


# ---- cleaning

def clean_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CleanTables(spark, raw_dir).orders


def clean_shoppers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CleanTables(spark, raw_dir).shoppers


def clean_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CleanTables(spark, raw_dir).sellers


def clean_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CleanTables(spark, raw_dir).products


def clean_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CleanTables(spark, raw_dir).lines


def clean_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CleanTables(spark, raw_dir).payments


def clean_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CleanTables(spark, raw_dir).reviews


# ---- features

def order_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    return features.order_features(CleanTables(spark, raw_dir).orders)


def payment_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return features.payment_summary(CleanTables(spark, raw_dir).payments)


def master_dataset(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return features.master_dataset(t.orders, t.shoppers, t.payments, t.reviews)


def payment_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.payment_outliers(CleanTables(spark, raw_dir).payments)


def payment_outlier_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.payment_outlier_summary(CleanTables(spark, raw_dir).payments)


def payment_fences_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.payment_outlier_summary(CleanTables(spark, raw_dir).payments, approx=True)


# ---- reports

def business_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return reports.business_overview(t.orders, t.payments)


def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return reports.monthly_revenue(t.orders, t.payments)


def monthly_revenue_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return reports.monthly_revenue_approx(t.orders, t.payments)


def top_states(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return reports.top_states(t.orders, t.shoppers, t.payments)


def top_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    # The report needs categories alone, not the medians that fill a product's measures.
    return reports.top_categories(t.orders, t.lines, first_by_order(t.raw("products"), "product_id"))


def status_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.status_distribution(CleanTables(spark, raw_dir).orders)


def late_delivery_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return reports.late_delivery_rate(t.orders, t.reviews)


def delivery_time_mean(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return reports.delivery_time_mean(t.orders, t.reviews)


def delivery_time_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return reports.delivery_time_histogram(spark, t.orders, t.reviews)


def review_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return reports.review_distribution(t.reviews, t.orders)


def review_vs_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return reports.review_vs_delivery(t.reviews, t.orders)


def orders_by_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.orders_by_hour(CleanTables(spark, raw_dir).orders)


def orders_by_weekday(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.orders_by_weekday(CleanTables(spark, raw_dir).orders)


def orders_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.orders_by_month(CleanTables(spark, raw_dir).orders)


def peak_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.peak_times(CleanTables(spark, raw_dir).orders)


def top_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return reports.top_sellers(t.orders, t.lines, t.sellers, t.reviews)


def payment_methods(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.payment_methods(CleanTables(spark, raw_dir).payments)


def executive_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return reports.executive_summary(t.payments, t.orders, t.shoppers, t.sellers, t.reviews)


# ---- shopping and shipping

def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return shopping.cohort_retention(t.orders, t.shoppers)


def bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return shopping.bought_together(t.orders, t.lines)


def review_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    return shopping.review_words(read_raw(spark, raw_dir, "order_reviews"))


def shipping_distances(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return shipping.shipping_distances(t.orders, t.shoppers, t.sellers, t.lines, read_raw(spark, raw_dir, "geo_points"))


# ---- audits

def order_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return audits.reconcile_orders(spark, audits.order_reconciliation(t.orders, t.lines, t.payments), run_folder(spark, "reconciliation"))


def late_delivery_causes(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return audits.late_delivery_causes(t.orders, t.lines)


def revenue_as_reported(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return audits.revenue_as_reported(t.raw("shop_orders"), t.orders, t.payments)


def cleaning_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = {name: read_raw(spark, raw_dir, name) for name in pipelines.CLEANERS}
    return audits.cleaning_audit(spark, raw, run_folder(spark, "cleaning-audit"))


# ---- segments


def rfm_base(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return segments.rfm_base(t.orders, t.payments)


def rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return segments.rfm_scores(rfm_base(spark, raw_dir))


def rfm_scores_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return segments.rfm_scores(rfm_base(spark, raw_dir), approx=True)


def rfm_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return segments.rfm_segments(rfm_scores(spark, raw_dir))


def rfm_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return segments.rfm_summary(rfm_segments(spark, raw_dir))


def clv_base(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return segments.clv_base(t.orders, t.payments)


def clv_predict(spark: SparkSession, raw_dir: str) -> DataFrame:
    return segments.clv_predict(clv_base(spark, raw_dir))


def clv_segment_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return segments.clv_segment_summary(clv_predict(spark, raw_dir))


def clv_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    return segments.clv_overview(clv_predict(spark, raw_dir))


def group_shares(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    rfm_sum = segments.rfm_summary(segments.rfm_segments(segments.rfm_scores(segments.rfm_base(t.orders, t.payments))))
    clv_sum = segments.clv_segment_summary(segments.clv_predict(segments.clv_base(t.orders, t.payments)))
    return segments.group_shares(
        reports.late_delivery_rate(t.orders, t.reviews), reports.payment_methods(t.payments), rfm_sum, clv_sum
    )


# ---- churn


def _churn_labels(t: CleanTables) -> DataFrame:
    return churn.churn_labels(churn.churn_features(t.orders, t.payments, t.reviews, t.lines))


def churn_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = CleanTables(spark, raw_dir)
    return churn.churn_features(t.orders, t.payments, t.reviews, t.lines)


def churn_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _churn_labels(CleanTables(spark, raw_dir))


def churn_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn.churn_summary(_churn_labels(CleanTables(spark, raw_dir)))


def churn_train_test_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn.train_test_split(_churn_labels(CleanTables(spark, raw_dir)))


def _churn_data(spark, raw_dir) -> churn.ChurnData:
    return churn.prepare(_churn_labels(CleanTables(spark, raw_dir)))


def churn_logistic(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn.fit_model(_churn_data(spark, raw_dir), "Logistic Regression")[1]


def churn_forest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn.fit_model(_churn_data(spark, raw_dir), "Random Forest")[1]


def churn_boosting(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn.fit_model(_churn_data(spark, raw_dir), "Gradient Boosting")[1]


def churn_cross_validation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn.cross_validate(spark, _churn_data(spark, raw_dir))


def churn_model_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    data = _churn_data(spark, raw_dir)
    fitted = churn.fit_all(data)
    scored = {m: fitted[m][1] for m in churn.MODELS}
    return churn.compare(churn.test_metrics(scored), churn.cross_validate(spark, data))


def churn_roc_curves(spark: SparkSession, raw_dir: str) -> DataFrame:
    fitted = churn.fit_all(_churn_data(spark, raw_dir))
    return churn.roc_curves({m: fitted[m][1] for m in churn.MODELS})


def churn_confusion_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    fitted = churn.fit_all(_churn_data(spark, raw_dir))
    scored = {m: fitted[m][1] for m in churn.MODELS}
    best = churn.best_model_name(churn.compare(churn.test_metrics(scored), None))
    return metrics.confusion_matrix(spark, scored[best], churn.LABEL)


def churn_feature_importance(spark: SparkSession, raw_dir: str) -> DataFrame:
    model, _ = churn.fit_model(_churn_data(spark, raw_dir), "Random Forest")
    return metrics.ranked_importances(spark, churn.FEATURES, model.featureImportances.toArray())


def churn_risk_scoring(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Score every customer for the coming 180 days with a stored model of past behaviour."""
    t = CleanTables(spark, raw_dir)
    path = f"{run_folder(spark, 'churn-risk')}/forest"
    stored = churn.store_risk_model(churn.past_behaviour(t.orders, t.payments, t.reviews, t.lines), path)
    return churn.score_risk(_churn_labels(t), path if stored else None)


# ---- demand

def monthly_demand(spark: SparkSession, raw_dir: str) -> DataFrame:
    return demand.monthly_demand(CleanTables(spark, raw_dir).orders)


def demand_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    return demand.demand_features(monthly_demand(spark, raw_dir))


def demand_time_holdout(spark: SparkSession, raw_dir: str) -> DataFrame:
    return demand.time_holdout(demand_features(spark, raw_dir))


def _demand_inputs(spark, raw_dir):
    return materialize(demand_features(spark, raw_dir))


def demand_forecast_linear(spark: SparkSession, raw_dir: str) -> DataFrame:
    return demand.forecast_linear(_demand_inputs(spark, raw_dir))


def demand_forecast_forest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return demand.forecast_forest(_demand_inputs(spark, raw_dir))


def forecast_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    f = _demand_inputs(spark, raw_dir)
    return demand.forecast_metrics(demand.forecast_linear(f), demand.forecast_forest(f))


def forecast_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    f = _demand_inputs(spark, raw_dir)
    return demand.forecast_comparison(f, demand.forecast_linear(f), demand.forecast_forest(f))


def demand_outlook(spark: SparkSession, raw_dir: str) -> DataFrame:
    return demand.demand_outlook(monthly_demand(spark, raw_dir))


# ---- delivery delay

def delay_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delay.delay_features(CleanTables(spark, raw_dir).orders)


def delay_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delay.delay_model(delay_features(spark, raw_dir))[1]


def delay_model_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    scored = delay_model(spark, raw_dir)
    return metrics.accuracy(scored, delay.LABEL).crossJoin(metrics.roc_auc(scored, delay.LABEL))


def delay_classification_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.classification_report(spark, delay_model(spark, raw_dir), delay.LABEL, delay.CLASS_NAMES)


def delay_feature_importance(spark: SparkSession, raw_dir: str) -> DataFrame:
    model, _ = delay.delay_model(delay_features(spark, raw_dir))
    return metrics.ranked_importances(spark, delay.FEATURES, model.featureImportances.toArray())


def open_order_delay_scoring(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the delay forest, then score the orders still on their way with the stored copy."""
    path = f"{run_folder(spark, 'delay-model')}/forest"
    model, _ = delay.delay_model(delay_features(spark, raw_dir))
    model.write().overwrite().save(path)
    return delay.score_open_orders(CleanTables(spark, raw_dir).orders, path)


# ---- summary

def model_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return summary.model_summary(spark, CleanTables(spark, raw_dir))


# ---- quality, ingestion and whole pipelines


def data_quality_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile every raw table; one that can't be read has a row without figures."""
    tables, failures = read_raw_tables(spark, raw_dir, list(RAW_SCHEMAS))
    unread = spark.createDataFrame([(name,) for name in failures], "table_name string")
    return profile_tables(tables).unionByName(unread, allowMissingColumns=True) if failures else profile_tables(tables)


def raw_ingest_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ingest_check(spark, raw_dir)


def raw_to_warehouse_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = run_folder(spark, "load")
    stored, _, _ = pipelines.raw_to_warehouse_load(spark, raw_dir, f"{run}/warehouse", f"{run}/staging")
    return stored


def _loaded_warehouse(spark: SparkSession, raw_dir: str) -> str:
    run = run_folder(spark, "warehouse")
    pipelines.raw_to_warehouse_load(spark, raw_dir, f"{run}/warehouse", f"{run}/staging")
    return run


def master_enrichment(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = _loaded_warehouse(spark, raw_dir)
    master, _ = pipelines.master_enrichment(spark, f"{run}/warehouse", f"{run}/export")
    return master


def business_analytics_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = _loaded_warehouse(spark, raw_dir)
    return pipelines.business_analytics_report(spark, f"{run}/warehouse", f"{run}/reports")


def ml_model_training(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = _loaded_warehouse(spark, raw_dir)
    return pipelines.ml_model_training(spark, f"{run}/warehouse", f"{run}/models")


def warehouse_sql(spark: SparkSession, raw_dir: str, text: str = pipelines.LANES_SQL) -> DataFrame:
    """A SELECT over the warehouse built from ``raw_dir``; by default, trade between states."""
    run = _loaded_warehouse(spark, raw_dir)
    pipelines.master_enrichment(spark, f"{run}/warehouse", f"{run}/export")
    return pipelines.warehouse_sql(spark, f"{run}/warehouse", text)


def end_to_end_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    return pipelines.end_to_end_refresh(spark, raw_dir, run_folder(spark, "refresh"))


# ---- later deliveries

NEXT = "next_"
"""What the file names of the second delivery in a raw folder begin with."""


def delivery_refresh_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Headline figures after each of two deliveries."""
    work = run_folder(spark, "refresh-log")
    deliveries.refresh(spark, raw_dir, work, 1)
    deliveries.refresh(spark, raw_dir, work, 2, NEXT)
    return deliveries.refresh_log(spark, work)


def merge_idempotence_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What merging the second delivery changes, and whether merging it again changes anything."""
    run = _loaded_warehouse(spark, raw_dir)
    return deliveries.repeated_merge_report(spark, f"{run}/warehouse", raw_dir, f"{run}/merge", NEXT)


def warehouse_integrity_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing parents in the warehouse of both deliveries."""
    run = _loaded_warehouse(spark, raw_dir)
    deliveries.merge_batch(spark, f"{run}/warehouse", raw_dir, f"{run}/merge", NEXT)
    return deliveries.integrity_check(spark, f"{run}/warehouse", f"{run}/orphans")


# ---- streaming


def _stream_table(spark: SparkSession, raw_dir: str, source: str, key: str, clean) -> DataFrame:
    run = run_folder(spark, f"stream-{source}")
    path = f"{raw_dir.rstrip('/')}/{source}.parquet"
    stream = stream_ingest.read_stream(spark, path, source)
    stream_ingest.maintain_table(spark, stream, f"{run}/table", f"{run}/checkpoint", key, clean)
    return stream_ingest.read_maintained(spark, f"{run}/table", key)


def incremental_order_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stream_table(spark, raw_dir, "shop_orders", "order_id", cleaning.clean_orders)


def incremental_review_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stream_table(spark, raw_dir, "order_reviews", "review_id", cleaning.clean_reviews)


def streaming_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = run_folder(spark, "stream-revenue")
    stream = stream_ingest.read_stream(spark, f"{raw_dir.rstrip('/')}/shop_orders.parquet", "shop_orders")
    payments = CleanTables(spark, raw_dir).payments
    stream_revenue.run_monthly_revenue(spark, stream, payments, f"{run}/months", f"{run}/checkpoint")
    return stream_revenue.read_monthly_revenue(spark, f"{run}/months")
