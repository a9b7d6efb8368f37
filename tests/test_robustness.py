"""Damaged sources, growing streams, one-class labels, repeated refreshes and exact values."""

import os

from pyspark.sql import Row, functions as F

from marketlens import jobs
from marketlens.functions import parse_timestamp
from marketlens.plans import features, modeling, pipelines
from marketlens.plans.cleaning import clean_orders
from marketlens.streaming import ingest


def test_payment_summary_keeps_parts_of_a_cent(spark):
    rows = spark.createDataFrame([("a", 0.004, 1, "boleto")] * 2, "order_id string, payment_value double, payment_installments int, payment_type string")
    assert abs(features.payment_summary(rows).first()["total_payment"] - 0.008) < 1e-12


def test_timestamp_text_may_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("2018-01-01 10:00:00\n",), ("2018-01-01 10:00:00",)], "t string")
    assert [r[0] is None for r in df.select(parse_timestamp(F.col("t"))).collect()] == [True, False]


def test_streams_over_a_growing_folder_share_one_table(spark, tmp_path, sf_small):
    raw = spark.read.parquet(os.path.join(sf_small, "shop_orders.parquet"))
    source, table = str(tmp_path / "shop_orders.parquet"), str(tmp_path / "table")
    raw.where("line_no % 2 = 0").repartition(2).write.parquet(source)
    for run in (0, 1):  # the second stream has no progress of its own and reads all files again
        stream = ingest.read_stream(spark, source, "shop_orders")
        ingest.maintain_table(spark, stream, table, str(tmp_path / f"checkpoint-{run}"), "order_id", clean_orders)
        if run == 0:
            raw.where("line_no % 2 = 1").write.mode("append").parquet(source)
    got = ingest.read_maintained(spark, table, "order_id")
    want = jobs.clean_orders(spark, sf_small)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_a_damaged_source_leaves_the_others(spark, tmp_path, sf_small):
    raw = tmp_path / "raw"
    raw.mkdir()
    for name in ("shop_orders", "shoppers", "geo_points"):
        data = bytearray(open(os.path.join(sf_small, f"{name}.parquet"), "rb").read())
        if name == "geo_points":
            data[200:2000] = b"x" * 1800  # damage made for the test
        (raw / f"{name}.parquet").write_bytes(data)
    stored, _, failures = pipelines.raw_to_warehouse_load(spark, str(raw), str(tmp_path / "wh"), str(tmp_path / "staging"))
    assert {r["table_name"] for r in stored.collect()} == {"dim_orders", "dim_customers"}
    noted = {r["table_name"] for r in spark.read.parquet(str(tmp_path / "staging" / "load_failures")).collect()}
    assert "geo_points" in noted and "sellers" in noted and noted == set(failures)


def test_a_model_without_class_one_scores_zero(spark):
    from pyspark.ml.linalg import Vectors

    scored = modeling.with_scores(spark.createDataFrame([Row(id=1, probability=Vectors.dense([1.0]))]), "label", ["id"])
    assert scored.first()["score"] == 0.0


def test_a_second_refresh_runs_again(spark, tmp_path, monkeypatch):
    calls = []

    def stage(name, folder, table):
        def run(spark, *paths):
            calls.append(name)
            spark.range(len(calls)).write.mode("overwrite").parquet(f"{tmp_path}/{folder}/{table}")
        return run

    monkeypatch.setattr(pipelines, "_load_all", stage("load", "warehouse", "dim_orders"))
    monkeypatch.setattr(pipelines, "master_enrichment", stage("enrich", "warehouse", "master_dataset"))
    monkeypatch.setattr(pipelines, "business_analytics_report", stage("report", "reports", "executive_summary"))
    monkeypatch.setattr(pipelines, "ml_model_training", stage("train", "models", "model_summary"))
    for _ in range(2):
        assert all(r["ran_now"] for r in pipelines.end_to_end_refresh(spark, "raw", str(tmp_path)).collect())
    assert calls == ["load", "enrich", "report", "train"] * 2


def test_sql_over_the_warehouse(spark, sf_small):
    lanes = jobs.warehouse_sql(spark, sf_small)
    assert lanes.columns == ["seller_state", "customer_state", "total_orders", "total_revenue", "avg_freight"]
    assert lanes.count() > 0
