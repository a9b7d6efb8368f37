"""Models that are stored and read back, and the forecast beyond the data."""

import pytest
from pyspark.sql import functions as F
from marketlens.plans import churn, modeling
from marketlens.tables import CleanTables

from .rawdata import order, payment, write_raw


def _history(spark, folder, late_order):
    """Customer a buys before and after the cut-off, b only before it, c only after it."""
    orders = [
        order("a1", "a", purchase="2018-01-01 00:00:00", line=1), order("a2", "a", purchase=late_order, line=2),
        order("b1", "b", purchase="2018-01-02 00:00:00", line=3), order("b2", "b", purchase="2018-01-11 00:00:00", line=4),
        order("c1", "c", purchase="2018-07-10 00:00:00", line=5), order("d1", "d", status="shipped", line=6),
    ]
    raw = write_raw(spark, folder, {"shop_orders": orders, "order_payments": [payment(o["order_id"], 1, 10.0) for o in orders]})
    t = CleanTables(spark, raw)
    return {r["customer_id"]: r.asDict() for r in churn.past_behaviour(t.orders, t.payments, t.reviews, t.lines).collect()}


def test_past_behaviour_knows_nothing_of_later_orders(spark, tmp_path):
    got = _history(spark, tmp_path / "one", "2018-07-01 00:00:00")  # the cut-off is 2018-01-11
    assert {c: (r["recency_days"], r["frequency"], r["monetary"], r["is_churned"]) for c, r in got.items()} == {"a": (10, 1, 10.0, 0), "b": (0, 2, 20.0, 1)}
    assert _history(spark, tmp_path / "two", "2018-02-01 00:00:00") == got


@pytest.mark.parametrize(("label", "score"), [(0, 0.0), (1, 1.0), (None, None)])
def test_risk_scores_with_one_class_or_none(spark, tmp_path, label, score):
    schema = f"customer_id string, {', '.join(f'{c} double' for c in churn.FEATURES)}, is_churned int"
    rows = [(f"c{i}", *[float(i)] * 6, label or 0) for i in range(20)]
    customers = spark.createDataFrame(rows, schema)
    stored = churn.store_risk_model(customers.where(F.lit(label is not None)), str(tmp_path / "forest"))
    got = churn.score_risk(customers, str(tmp_path / "forest") if stored else None).collect()
    assert len(got) == 20 and {r["score"] for r in got} == {score}


def test_a_bound_on_the_fitted_rows(spark):
    rows = spark.range(20_000).withColumn("id", F.col("id").cast("string"))
    assert modeling.fit_rows(rows, "id", 20_000).count() == 20_000
    assert 4_500 < modeling.fit_rows(rows, "id", 5_000).count() < 5_500


def _months(spark, totals, first=(2017, 1)):
    rows = [(first[0] + (first[1] - 1 + i) // 12, (first[1] - 1 + i) % 12 + 1, first[1] + i, n) for i, n in enumerate(totals)]
    return spark.createDataFrame(rows, "year int, month int, month_num int, total_orders bigint")
