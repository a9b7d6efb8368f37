"""Cleaning and report rules on small hand-made extracts (all rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from tests.rawdata import line, order, payment, review, write_raw


@pytest.fixture()
def raw(spark, tmp_path):
    def build(**tables):
        return write_raw(spark, tmp_path / "raw", tables)
    return build


def test_first_row_wins_whatever_the_partitioning(spark, raw):
    d = raw(shop_orders=[order("o1", status="shipped", line=7), order("o1", status="delivered", line=3),
                         order("o2", line=5)])
    got = {r.order_id: (r.order_status, r.line_no) for r in jobs.clean_orders(spark, d).collect()}
    assert got == {"o1": ("delivered", 3), "o2": ("delivered", 5)}


def test_payments_keep_positive_values_once(spark, raw):
    d = raw(order_payments=[payment("o1", 1, 0.0), payment("o1", 2, -5.0), payment("o1", 3, None),
                            payment("o1", 4, float("nan")), payment("o1", 5, 10.0), payment("o1", 5, 10.0)])
    got = [r.payment_value for r in jobs.clean_payments(spark, d).collect()]
    assert got == [10.0]


def test_products_median_fill_after_dedup(spark, raw):
    prods = [
        {"product_id": "p1", "product_weight_g": 1.0, "line_no": 1},
        {"product_id": "p2", "product_weight_g": 2.0, "line_no": 2},
        {"product_id": "p3", "product_weight_g": 3.0, "line_no": 3},
        {"product_id": "p4", "product_weight_g": 10.0, "line_no": 4},
        {"product_id": "p5", "product_weight_g": None, "line_no": 5},
        {"product_id": "p4", "product_weight_g": 10.0, "line_no": 6},  # repeat must not weigh in
    ]
    d = raw(products=prods)
    got = {r.product_id: (r.product_weight_g, r.product_category_name) for r in jobs.clean_products(spark, d).collect()}
    assert got["p5"] == (2.5, "unknown")
    assert len(got) == 5


def test_payment_fences_example(spark, raw):
    d = raw(order_payments=[payment(f"o{i}", 1, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0])])
    s = jobs.payment_outlier_summary(spark, d).first()
    assert (s.q1, s.q3, s.lower_bound, s.upper_bound, s.outliers) == (1.75, 4.75, -2.75, 9.25, 1)
    assert [r.payment_value for r in jobs.payment_outliers(spark, d).collect()] == [10.0]


@pytest.fixture()
def one_order(raw):
    # One delivered order paid 60 + 40, with two reviews and three lines.
    return raw(
        shop_orders=[order("o1", delivered="2018-01-05 10:00:00")],
        order_payments=[payment("o1", 1, 60.0), payment("o1", 2, 40.0, "voucher")],
        order_reviews=[review("r1", "o1", 5), review("r2", "o1", 3, line=2)],
        order_lines=[line("o1", 1), line("o1", 2, "p2"), line("o1", 3, "p3")],
        products=[{"product_id": p, "product_category_name": "toys", "line_no": i} for i, p in enumerate(["p1", "p2", "p3"])],
        shoppers=[{"customer_id": "c1", "customer_unique_id": "u1", "customer_state": "sp", "line_no": 1}],
    )


def test_join_multiplicity(spark, one_order):
    assert jobs.master_dataset(spark, one_order).count() == 2
    assert jobs.rfm_base(spark, one_order).first().monetary == 100.0
    churn = jobs.churn_features(spark, one_order).first()
    assert (churn.monetary, churn.avg_order_value, churn.avg_review_score, churn.unique_products) == (600.0, 50.0, 4.0, 3)
    assert jobs.business_overview(spark, one_order).first().avg_order_value == 50.0
    assert jobs.top_categories(spark, one_order).first().total_items_sold == 6
    assert jobs.late_delivery_rate(spark, one_order).first().on_time == 2


def test_clv_single_order(spark, raw):
    d = raw(shop_orders=[order("o1")], order_payments=[payment("o1", 1, 100.0)])
    r = jobs.clv_predict(spark, d).first()
    assert (r.customer_lifespan_days, r.predicted_clv, r.clv_segment) == (1, 36500.0, "Bronze")


def test_histogram_edges(spark, raw):
    days = [0, 1, 99, 100]
    orders = [order(f"o{d}", purchase="2018-01-01 00:00:00",
                    delivered=(dt.datetime(2018, 1, 1) + dt.timedelta(days=d)).strftime("%Y-%m-%d %H:%M:%S"), line=d)
              for d in days]
    d = raw(shop_orders=orders)
    bins = jobs.delivery_time_histogram(spark, d).collect()
    assert len(bins) == 30 and sum(b.orders for b in bins) == 2
    assert bins[0].orders == 1 and bins[-1].orders == 1
    assert jobs.delivery_time_mean(spark, d).first().avg_delivery_days == 50.0


def test_frequency_scores_and_segments(spark, raw):
    # Seven customers with one order each: F scores follow customer id order.
    orders = [order(f"o{i}", cust=f"c{i}", line=i) for i in range(7)]
    pays = [payment(f"o{i}", 1, 10.0 + i) for i in range(7)]
    d = raw(shop_orders=orders, order_payments=pays)
    got = [r.F_score for r in jobs.rfm_scores(spark, d).orderBy("customer_id").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_segment_names(spark):
    from marketlens.plans.segments import rfm_segments

    df = spark.createDataFrame([(t,) for t in (4, 5, 7, 10, 13)], "RFM_Score int")
    assert [r.Segment for r in rfm_segments(df).collect()] == [
        "Lost Customers", "At Risk", "Potential Loyalists", "Loyal Customers", "Champions"]


def test_quantile_bins_share_ties(spark):
    from marketlens.operators.quantiles import bin_by_edges, exact_percentiles, quantile_name

    vals = [1, 2, 2, 2, 3, 4, 5, 6, 7]
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    probs = [0.25, 0.5, 0.75]
    edges = exact_percentiles(df, ["v"], probs)
    binned = df.crossJoin(edges).select(bin_by_edges(F.col("v"), [F.col(quantile_name("v", p)) for p in probs]))
    assert [r[0] for r in binned.collect()] == [1, 1, 1, 1, 2, 3, 3, 4, 4]


def test_churn_label_threshold(spark):
    from marketlens.plans.churn import churn_labels

    rows = [("a", dt.datetime(2018, 1, 1), 1, 1.0, 1.0, None, 1),
            ("b", dt.datetime(2018, 6, 30), 1, 1.0, 1.0, 4.0, 1),
            ("c", dt.datetime(2018, 6, 29), 1, 1.0, 1.0, 4.0, 1),
            ("d", dt.datetime(2017, 12, 31), 1, 1.0, 1.0, 4.0, 1)]
    feats = spark.createDataFrame(rows, "customer_id string, last_purchase timestamp_ntz, frequency long, "
                                        "monetary double, avg_order_value double, avg_review_score double, unique_products long")
    got = {r.customer_id: (r.recency_days, r.is_churned, r.avg_review_score) for r in churn_labels(feats).collect()}
    assert got["a"] == (180, 0, 0.0) and got["d"] == (181, 1, 4.0)
