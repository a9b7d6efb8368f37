"""Streams fed file by file, stopped and restarted, end equal to the batch results."""

import os

from pyspark.sql import Window, functions as F

from marketlens import jobs
from marketlens.plans.cleaning import clean_orders
from marketlens.streaming import ingest, revenue
from marketlens.streaming.audit import stream_audit
from marketlens.tables import CleanTables


def _land_in_files(spark, raw_dir, name, landing, parts):
    """Split a raw source into ``parts`` files in ingested_at order (earliest first)."""
    df = spark.read.parquet(os.path.join(raw_dir, f"{name}.parquet"))
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("ingested_at", "line_no")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(landing, f"part{p:02d}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_into(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.replace(os.path.join(p, f), os.path.join(folder, os.path.basename(p) + "-" + f))


def test_order_ingest_restart_loses_and_repeats_nothing(spark, tmp_path, sf_small):
    parts = _land_in_files(spark, sf_small, "shop_orders", str(tmp_path / "parts"), 4)
    inbox, table, ck = str(tmp_path / "inbox"), str(tmp_path / "table"), str(tmp_path / "ck")
    _move_into(parts[:2], inbox)
    ingest.maintain_table(spark, ingest.read_stream(spark, inbox, "shop_orders", 1), table, ck, "order_id", clean_orders)
    _move_into(parts[2:], inbox)
    ingest.maintain_table(spark, ingest.read_stream(spark, inbox, "shop_orders", 1), table, ck, "order_id", clean_orders)
    got = ingest.read_maintained(spark, table, "order_id")
    want = jobs.clean_orders(spark, sf_small)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_revenue_stream_restart_gives_batch_result(spark, tmp_path, sf_small):
    parts = _land_in_files(spark, sf_small, "shop_orders", str(tmp_path / "parts"), 3)
    inbox, out, ck = str(tmp_path / "inbox"), str(tmp_path / "months"), str(tmp_path / "ck")
    payments = CleanTables(spark, sf_small).payments
    _move_into(parts[:1], inbox)
    revenue.run_monthly_revenue(spark, ingest.read_stream(spark, inbox, "shop_orders", 1), payments, out, ck)
    _move_into(parts[1:], inbox)
    revenue.run_monthly_revenue(spark, ingest.read_stream(spark, inbox, "shop_orders", 1), payments, out, ck)
    got = sorted(revenue.read_monthly_revenue(spark, out).collect())
    want = sorted(jobs.monthly_revenue(spark, sf_small).collect())
    assert got == want


def test_a_stop_while_a_batch_is_written_is_repaired_by_the_restart(spark, tmp_path, sf_small):
    parts = _land_in_files(spark, sf_small, "shop_orders", str(tmp_path / "parts"), 4)
    inbox, table, ck = str(tmp_path / "inbox"), str(tmp_path / "table"), str(tmp_path / "ck")
    _move_into(parts[:2], inbox)
    ingest.maintain_table(spark, ingest.read_stream(spark, inbox, "shop_orders", 1), table, ck, "order_id", clean_orders)
    # What a stop in the second batch leaves behind: its rows without the mark of a finished write, and no commit.
    os.remove(f"{table}/_changes/layer=2/_SUCCESS")
    for name in ("1", ".1.crc"):
        os.remove(f"{ck}/commits/{name}")
    _move_into(parts[2:], inbox)
    ingest.maintain_table(spark, ingest.read_stream(spark, inbox, "shop_orders", 1), table, ck, "order_id", clean_orders)
    got = ingest.read_maintained(spark, table, "order_id")
    want = jobs.clean_orders(spark, sf_small)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_a_new_progress_folder_for_the_same_table_loses_nothing(spark, tmp_path, sf_small):
    parts = _land_in_files(spark, sf_small, "shop_orders", str(tmp_path / "parts"), 2)
    table = str(tmp_path / "table")
    for n, part in enumerate(parts):  # each stream numbers its batches from 0
        stream = ingest.read_stream(spark, part, "shop_orders")
        ingest.maintain_table(spark, stream, table, str(tmp_path / f"ck{n}"), "order_id", clean_orders)
    assert ingest.read_maintained(spark, table, "order_id").count() == jobs.clean_orders(spark, sf_small).count()


def test_the_audit_finds_lost_doubled_and_wrong_rows(spark):
    raw = spark.createDataFrame([("a", 1, None), ("a", 2, None), ("b", 3, "x"), ("c", 4, None)], "id string, line_no int, note string")
    clean = raw.where("line_no <> 2")
    sound = stream_audit("s", clean, raw, clean, "id").first()
    assert tuple(sound) == ("s", 3, 3, 0, 0, 0)
    stored = clean.where("id <> 'c'").union(raw.where("id = 'a'"))
    assert tuple(stream_audit("s", stored, raw, clean, "id").first()) == ("s", 3, 4, 1, 1, 1)
