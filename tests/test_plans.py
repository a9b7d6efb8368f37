"""Plan checks: batch queries run without Python UDFs, and scans read only the columns they need."""

import pytest

from marketlens import jobs

BATCH_QUERIES = [
    jobs.clean_orders, jobs.clean_shoppers, jobs.clean_products, jobs.clean_order_lines, jobs.clean_payments,
    jobs.clean_reviews, jobs.clean_sellers, jobs.order_features, jobs.payment_summary, jobs.master_dataset,
    jobs.payment_outliers, jobs.business_overview, jobs.monthly_revenue, jobs.top_states, jobs.top_categories,
    jobs.top_sellers, jobs.review_vs_delivery, jobs.delivery_time_histogram, jobs.executive_summary,
    jobs.rfm_scores, jobs.clv_predict, jobs.churn_features, jobs.data_quality_profile, jobs.delay_features,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_QUERIES, ids=lambda j: j.__name__)
def test_no_python_udf(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_monthly_revenue_prunes_columns(spark, sf_small):
    df = jobs.monthly_revenue(spark, sf_small)
    plan = _plan(df)
    assert "order_approved_at" not in plan and "review_comment_message" not in plan
    assert "order_purchase_timestamp" in plan
