"""Approximate variants stay within their stated error bounds of the exact queries."""

from marketlens import jobs


def _rank_window_ok(values, edge, p, n):
    """edge is a column value whose rank lies within 0.001 n of p (n - 1)."""
    target = p * (n - 1)
    ranks = [i for i, v in enumerate(values) if v == edge]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(0.001 * n, 1)


def test_payment_fences_approx(spark, sf_mid):
    values = sorted(r[0] for r in jobs.clean_payments(spark, sf_mid).select("payment_value").collect())
    n = len(values)
    row = jobs.payment_fences_approx(spark, sf_mid).first()
    assert _rank_window_ok(values, row.q1, 0.25, n) and _rank_window_ok(values, row.q3, 0.75, n)
    iqr = row.q3 - row.q1
    assert row.iqr == iqr and row.lower_bound == row.q1 - 1.5 * iqr and row.upper_bound == row.q3 + 1.5 * iqr
    exact = sum(1 for v in values if v < row.lower_bound or v > row.upper_bound)
    assert row.outliers == exact and abs(row.outlier_pct - 100.0 * exact / n) < 1e-9


def test_rfm_scores_approx_close_to_exact(spark, sf_mid):
    exact = {r.customer_id: r for r in jobs.rfm_scores(spark, sf_mid).collect()}
    approx = {r.customer_id: r for r in jobs.rfm_scores_approx(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys()
    for k, a in approx.items():
        e = exact[k]
        assert a.F_score == e.F_score
        assert abs(a.R_score - e.R_score) <= 1 and abs(a.M_score - e.M_score) <= 1
        assert a.RFM_Score == a.R_score + a.F_score + a.M_score


def test_monthly_revenue_approx(spark, sf_mid):
    exact = {r.month: r for r in jobs.monthly_revenue(spark, sf_mid).collect()}
    approx = {r.month: r for r in jobs.monthly_revenue_approx(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys()
    for m, a in approx.items():
        assert a.monthly_revenue == exact[m].monthly_revenue
        assert abs(a.total_orders - exact[m].total_orders) <= 0.05 * exact[m].total_orders


def test_unreadable_source_is_reported(spark, tmp_path, sf_small):
    import os

    spark.read.parquet(os.path.join(sf_small, "sellers.parquet")).write.parquet(str(tmp_path / "sellers.parquet"))
    (tmp_path / "products.parquet").write_bytes(b"not a parquet file")  # made-up corrupt file
    got = {r.table_name: r for r in jobs.raw_ingest_check(spark, str(tmp_path)).collect()}
    assert got["sellers"].loaded and got["sellers"].rows == spark.read.parquet(str(tmp_path / "sellers.parquet")).count()
    assert not got["products"].loaded and got["products"].error
