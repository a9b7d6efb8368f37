"""Sources, sinks and whole pipelines: round trips, reruns, failures and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import pipelines
from marketlens.sources import ingest_check, read_raw, read_text_export
from marketlens.sources.warehouse import read_table


def test_csv_source_with_quoted_newlines_and_null_tokens(spark, tmp_path):
    # Made-up review text with a quoted line break, doubled quotes and an NA token.
    text = ('review_id,order_id,review_score,review_comment_title,review_comment_message,'
            'review_creation_date,review_answer_timestamp,line_no,ingested_at\n'
            'r1,o1,5,NA,"first line\nsecond ""quoted"" line",2018-01-01 00:00:00,NA,1,2018-01-02 00:00:00\n')
    (tmp_path / "order_reviews.csv").write_text(text)
    rows = read_raw(spark, str(tmp_path), "order_reviews").collect()
    assert len(rows) == 1
    assert rows[0].review_comment_message == 'first line\nsecond "quoted" line'
    assert rows[0].review_comment_title is None and rows[0].review_score == 5


def test_ingest_check_isolates_a_missing_source(spark, tmp_path, sf_small):
    for name in ("shop_orders", "order_payments"):
        spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r.table_name: r for r in ingest_check(spark, str(tmp_path)).collect()}
    assert got["shop_orders"].loaded and got["shop_orders"].rows > 0
    assert not got["shoppers"].loaded and got["shoppers"].rows is None and got["shoppers"].error


def test_load_rerun_replaces_and_matches_clean_queries(spark, tmp_path, sf_small):
    wh, st = str(tmp_path / "wh"), str(tmp_path / "staging")
    first, profile, failures = pipelines.raw_to_warehouse_load(spark, sf_small, wh, st)
    counts = {r.table_name: r.rows for r in first.collect()}
    assert not failures and profile.count() == 8
    assert counts["dim_orders"] == jobs.clean_orders(spark, sf_small).count()
    assert counts["fact_payments"] == jobs.clean_payments(spark, sf_small).count()
    before = sorted(read_table(spark, wh, "fact_reviews").collect())
    again, _, _ = pipelines.raw_to_warehouse_load(spark, sf_small, wh, st)
    assert {r.table_name: r.rows for r in again.collect()} == counts
    assert sorted(read_table(spark, wh, "fact_reviews").collect()) == before
    staged = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{st}/staged_order_reviews")
    assert staged.count() == counts["fact_reviews"]


def test_master_export_round_trips(spark, tmp_path, sf_small):
    wh = str(tmp_path / "wh")
    pipelines.raw_to_warehouse_load(spark, sf_small, wh, str(tmp_path / "st"))
    master, outliers = pipelines.master_enrichment(spark, wh, str(tmp_path / "export"))
    text = read_text_export(spark, str(tmp_path / "export" / "master_dataset"), master.schema)
    assert sorted(text.collect()) == sorted(master.collect())
    assert master.count() == jobs.master_dataset(spark, sf_small).count()
    assert outliers.count() == 1
    raw_lines = spark.read.text(str(tmp_path / "export" / "master_dataset")).where(F.col("value").rlike(r"^[0-9a-f]{32},"))
    assert raw_lines.where(F.col("value").rlike(r",\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},")).count() > 0


def test_refresh_resumes_after_the_last_finished_stage(spark, tmp_path, sf_small, monkeypatch):
    work = str(tmp_path / "refresh")
    calls = []
    real = pipelines.ml_model_training

    def failing(*args, **kwargs):
        calls.append("model_training")
        raise RuntimeError("stopped")

    monkeypatch.setattr(pipelines, "ml_model_training", failing)
    with pytest.raises(RuntimeError):
        pipelines.end_to_end_refresh(spark, sf_small, work)
    monkeypatch.setattr(pipelines, "ml_model_training", real)
    monkeypatch.setattr(pipelines, "raw_to_warehouse_load", lambda *a, **k: (_ for _ in ()).throw(AssertionError("rerun")))
    out = {r.stage: r for r in pipelines.end_to_end_refresh(spark, sf_small, work).collect()}
    assert out["model_training"].ran_now and not out["raw_load"].ran_now
    assert out["model_training"].rows == 7


def _batches(spark, raw_dir, folder):
    """Two batches cut from the raw tables by line_no parity (rows without it by a row hash)."""
    out = []
    for part in (0, 1):
        path = os.path.join(folder, f"batch{part}")
        for name in pipelines.CLEANERS:
            df = read_raw(spark, raw_dir, name)
            key = F.col("line_no") if "line_no" in df.columns else F.xxhash64(*df.columns)
            df.where(F.pmod(key, F.lit(2)) == part).write.parquet(os.path.join(path, f"{name}.parquet"))
        out.append(path)
    return out
