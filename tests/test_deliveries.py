"""Later deliveries: merges, their checks and the refresh log, on small made-up extracts."""

import os
import re

import pytest

from marketlens.plans import pipelines
from marketlens.tables import WarehouseTables

from .rawdata import line, order, payment, review, write_raw


def shopper(cid, row, city="x"):
    return {"customer_id": cid, "customer_unique_id": cid, "customer_city": city, "customer_state": "sp", "line_no": row}


FIRST = {
    "shop_orders": [order("o1", "c1", line=1), order("o2", "c9", line=2, delivered="2018-01-25 00:00:00")],
    "shoppers": [shopper("c1", 1)],
    "products": [{"product_id": "p1", "product_weight_g": 100.0, "line_no": 1}, {"product_id": "p2", "line_no": 2}],
    "sellers": [{"seller_id": "s1", "seller_city": "y", "seller_state": "SP", "line_no": 1}],
    "order_lines": [line("o1", 1), line("o1", 1), line("o7", 1, "p9", None), line("o7", 2, "p9", "s1")],
    "order_payments": [payment("o1", 1, 10.0), payment("o2", 1, 30.0)],
    "order_reviews": [review("r1", "o1", 5)],
}
SECOND = {
    "shop_orders": [order("o1", "c2", line=1), order("o2", "c1", line=0), order("o3", "c1", line=9)],
    "shoppers": [shopper("c1", 5, "late")],
    "products": [{"product_id": "p3", "product_weight_g": 300.0, "line_no": 3}],
    "order_lines": [line("o1", 1), line("o3", 1)],
    "order_payments": [payment("o1", 1, 10.0), payment("o3", 1, 60.0), payment("o3", 2, 0.0)],
    "order_reviews": [review("r1", "o2", 1, line=0)],
}


@pytest.fixture
def folders(spark, tmp_path):
    """A loaded first delivery and the raw folder of a second one."""
    raw, batch = write_raw(spark, tmp_path / "raw", FIRST), write_raw(spark, tmp_path / "batch", SECOND)
    warehouse = str(tmp_path / "warehouse")
    pipelines.raw_to_warehouse_load(spark, raw, warehouse, str(tmp_path / "staging"))
    return warehouse, batch, str(tmp_path / "out")


def test_reports_join_orders_without_another_shuffle(spark, folders):
    with pipelines.dealt_by_order(WarehouseTables(spark, folders[0])) as t:
        joined = t.orders.join(t.payments.hint("merge"), "order_id")
        assert joined.count() == 2
        assert "ENSURE_REQUIREMENTS" not in joined._jdf.queryExecution().executedPlan().toString()
        orders = t.orders
        assert orders.is_cached
    assert not orders.is_cached
