"""The audits on a few made-up rows with results worked out by hand."""

import datetime as dt

from marketlens import jobs
from marketlens.plans import audits
from marketlens.sources.warehouse import read_table
from marketlens.tables import CleanTables

from .rawdata import line, order, payment, review, write_raw


def test_lines_and_payments_are_each_counted_once(spark, tmp_path):
    raw = write_raw(spark, tmp_path / "raw", {
        "shop_orders": [order("o1"), order("o2", status="shipped", line=2)],
        "order_lines": [line("o1", 1, price=50.0, freight=10.0), line("o1", 2, price=30.0, freight=5.0), line("o1", 2, price=30.0, freight=5.0), line("o3", 1, price=0.004, freight=0.0)],
        "order_payments": [payment("o1", 1, 60.0), payment("o1", 2, 30.0), payment("o3", 1, 0.004)],
    })
    t = CleanTables(spark, raw)
    got = audits.reconcile_orders(spark, audits.order_reconciliation(t.orders, t.lines, t.payments), str(tmp_path / "store"))
    assert {tuple(r) for r in got.collect()} == {("o1", "delivered", 95.0, 90.0, -5.0), ("o2", "shipped", None, None, None), ("o3", None, 0.0, 0.0, 0.0)}
    assert {r["order_id"] for r in read_table(spark, str(tmp_path / "store"), "unbalanced_orders").collect()} == {"o1", "o2"}


def test_revenue_grows_as_rows_land(spark, tmp_path):
    """o1 lands in time but its first extract row, which says 'canceled', lands in December; o2 lands in January."""
    rows = [order("o1", purchase="2017-11-05 00:00:00", line=5, ingested=dt.datetime(2017, 11, 6)),
            order("o1", purchase="2017-11-05 00:00:00", status="canceled", line=1, ingested=dt.datetime(2017, 12, 15)),
            order("o2", purchase="2017-11-30 00:00:00", line=2, ingested=dt.datetime(2018, 1, 1)),
            order("o3", purchase="2017-11-01 00:00:00", line=3, ingested=dt.datetime(2017, 11, 2))]
    raw = write_raw(spark, tmp_path / "raw", {"shop_orders": rows, "order_payments": [payment(o, 1, v) for o, v in (("o1", 10.0), ("o2", 30.0), ("o3", 50.0))]})
    got = sorted(tuple(r) for r in jobs.revenue_as_reported(spark, raw).collect())
    assert got == [("2017-11", 0, 2, 60.0, 80.0, 75.0), ("2017-11", 1, 1, 50.0, 80.0, 62.5), ("2017-11", 2, 2, 80.0, 80.0, 100.0), ("2017-11", 3, 2, 80.0, 80.0, 100.0)]


def test_rows_that_cleaning_touches_are_stored_as_they_came(spark, tmp_path):
    raw = write_raw(spark, tmp_path / "raw", {
        "shop_orders": [order("o1", approved="31/12/2017 10:00", line=1), order("o1", line=2)],
        "order_payments": [payment("o1", 1, 5.0)] * 3 + [payment("o1", 2, 0.0), payment("o1", 3, None)],
        "order_reviews": [review("r1", "o1", 5)],
    })
    tables = {name: CleanTables(spark, raw).raw(name) for name in jobs.pipelines.CLEANERS}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in audits.cleaning_audit(spark, tables, str(tmp_path / "store")).collect()}
    assert len(got) == 12
    assert {k: v for k, v in got.items() if v[1]} == {
        ("shop_orders", "repeated_key"): (2, 1), ("shop_orders", "lost_time"): (2, 1), ("order_payments", "not_positive"): (5, 2),
        ("order_payments", "repeated_row"): (5, 2), ("order_reviews", "filled_gap"): (1, 1),
    }
    stored = {(r["effect"], r["order_approved_at"]) for r in read_table(spark, str(tmp_path / "store"), "shop_orders").collect()}
    assert stored == {("lost_time", "31/12/2017 10:00"), ("repeated_key", None)}
