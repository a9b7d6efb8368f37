"""Results do not depend on session settings: the time zone (times carry no zone) or ANSI mode."""

import pytest

from marketlens import jobs

ZONE_SENSITIVE = [
    jobs.clean_orders, jobs.order_features, jobs.monthly_revenue, jobs.orders_by_hour,
    jobs.orders_by_weekday, jobs.orders_by_month, jobs.delay_features,
]


@pytest.mark.parametrize("job", ZONE_SENSITIVE, ids=lambda j: j.__name__)
def test_same_result_in_any_session_zone(spark, sf_small, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(job(spark, sf_small).collect())
        # A zone with daylight-saving gaps inside the data's date range.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = sorted(job(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other


ANSI_SENSITIVE = [jobs.clean_orders, jobs.clean_payments, jobs.business_overview, jobs.rfm_scores, jobs.clv_predict]


@pytest.mark.parametrize("job", ANSI_SENSITIVE, ids=lambda j: j.__name__)
def test_same_result_without_ansi_mode(spark, sf_small, job):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = sorted(job(spark, sf_small).collect())
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = sorted(job(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert strict == lenient
