"""Results worked out by hand, on a few made-up rows."""

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import churn

from .rawdata import line, order, payment, write_raw


def test_warehouse_sql_between_states(spark, tmp_path):
    def person(key, name, state, row=1):
        return {key: name, key.replace("_id", "_state"): state, "line_no": row}

    raw = write_raw(spark, tmp_path / "raw", {
        "shop_orders": [order("o1", "c1", line=1), order("o2", "c1", line=2), order("o3", "c2", line=3), order("o4", "c1", "shipped", line=4)],
        "shoppers": [person("customer_id", "c1", "sp"), person("customer_id", "c2", None, 2)],
        "sellers": [person("seller_id", "s1", "RJ")],
        "order_lines": [line("o1", 1, price=10.0, freight=1.0), line("o1", 2, price=5.0, freight=2.0), line("o2", 1, price=1.0, freight=6.0),
                        line("o3", 1, price=7.0, freight=4.0), line("o4", 1, price=99.0), line("o3", 2, seller=None)],
        "order_payments": [payment("o1", 1, 18.0)],
    })
    assert {tuple(r) for r in jobs.warehouse_sql(spark, raw).collect()} == {("RJ", "SP", 2, 16.0, 3.0), ("RJ", None, 1, 7.0, 4.0)}
    text = "SELECT order_id, total_payment FROM master_dataset WHERE total_payment IS NOT NULL"
    assert [tuple(r) for r in jobs.warehouse_sql(spark, raw, text).collect()] == [("o1", 18.0)]


def _features(spark, values, labels):
    schema = f"customer_id string, {', '.join(f'{c} double' for c in churn.FEATURES)}, is_churned int"
    return spark.createDataFrame([(str(i), *v, y) for i, (v, y) in enumerate(zip(values, labels, strict=True))], schema)


def test_standardised_features_use_the_training_rows(spark):
    train = _features(spark, [(1.0, 5.0, 0.0, 0.0, 0.0, 0.0), (3.0, 5.0, 0.0, 0.0, 0.0, 4.0)], [0, 1])
    other = _features(spark, [(5.0, 7.0, 0.0, 0.0, 0.0, 2.0)], [0])
    scaled = [df.orderBy("customer_id").select(churn.FEATURES).collect() for df in churn._standardized(train, other)]
    assert [tuple(r) for r in scaled[0]] == [(-1.0, 0.0, 0.0, 0.0, 0.0, -1.0), (1.0, 0.0, 0.0, 0.0, 0.0, 1.0)]
    assert tuple(scaled[1][0]) == (3.0, 2.0, 0.0, 0.0, 0.0, 0.0)  # a constant column divides by 1


def test_logistic_regression_is_at_the_minimum_of_its_loss(spark):
    """One feature z = -1, -1, 1, 1 with labels 0, 1, 1, 1: at the minimum, w = sum z (y - p) and sum (y - p) = 0."""
    values = [(v, 0.0, 0.0, 0.0, 0.0, 0.0) for v in (2.0, 2.0, 6.0, 6.0)]
    data = _features(spark, values, [0, 1, 1, 1])
    model, predictions = churn._fit_score("Logistic Regression", data, data, scale=True)
    p = [r["probability"][1] for r in predictions.orderBy("customer_id").collect()]
    gaps = [y - q for y, q in zip((0, 1, 1, 1), p, strict=True)]
    assert sum(gaps) == pytest.approx(0, abs=1e-4)
    assert model.coefficients[0] == pytest.approx(sum(z * g for z, g in zip((-1, -1, 1, 1), gaps, strict=True)), abs=1e-4)
    assert model.coefficients[0] > 0.1
