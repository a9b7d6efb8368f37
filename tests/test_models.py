"""Model jobs on the smallest tables: invariants, not scores."""

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import churn
from marketlens.tables import CleanTables


@pytest.fixture(scope="module")
def churn_data(spark, sf_small):
    t = CleanTables(spark, sf_small)
    return churn.prepare(churn.churn_labels(churn.churn_features(t.orders, t.payments, t.reviews, t.lines)))


def test_split_is_disjoint_and_complete(spark, churn_data):
    f = churn_data.frame
    n = f.count()
    assert f.select("customer_id").distinct().count() == n
    assert churn_data.test.count() == -(-n // 5)


@pytest.mark.parametrize("model", churn.MODELS)
def test_churn_models_score_every_test_customer(spark, churn_data, model):
    fitted, scored = churn.fit_model(churn_data, model)
    rows = scored.collect()
    assert len(rows) == churn_data.test.count()
    assert all(0.0 <= r.score <= 1.0 and r.prediction == (1 if r.score > 0.5 else 0) for r in rows)
    if model == "Random Forest":
        imp = fitted.featureImportances.toArray()
        assert abs(sum(imp) - 1.0) < 1e-9 and min(imp) >= 0


def test_comparison_marks_one_best_and_matches_roc_area(spark, churn_data):
    fitted = churn.fit_all(churn_data)
    scored = {m: fitted[m][1] for m in churn.MODELS}
    comp = churn.compare(churn.test_metrics(scored), None).collect()
    assert sum(r.is_best for r in comp) == 1
    curves = churn.roc_curves(scored).collect()
    for r in comp:
        pts = sorted((c.fpr, c.tpr) for c in curves if c.model == r.model)
        area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
        assert abs(area - r.auc) < 1e-9


def test_cross_validation_bounds(spark, churn_data):
    cv = churn.cross_validate(spark, churn_data).collect()
    assert [r.model for r in cv] == list(churn.MODELS)
    assert all(0 <= r.cv_mean <= 1 and r.cv_std >= 0 for r in cv)


def test_linear_forecast_is_exact(spark, sf_mid):
    rows = jobs.demand_forecast_linear(spark, sf_mid).collect()
    assert len(rows) == 3
    assert all(abs(r.prediction - r.actual) <= 1e-6 * r.actual for r in rows)


def test_forest_forecast_within_training_range(spark, sf_mid):
    feats = jobs.demand_features(spark, sf_mid)
    split = jobs.demand_time_holdout(spark, sf_mid)
    train = feats.join(split, "month_num").where("split = 'train'").agg(F.min("total_orders"), F.max("total_orders")).first()
    for r in jobs.demand_forecast_forest(spark, sf_mid).collect():
        assert train[0] <= r.prediction <= train[1]


def test_delay_report_and_importances(spark, sf_small):
    rep = {r["class"]: r for r in jobs.delay_classification_report(spark, sf_small).collect()}
    assert set(rep) == {"On Time", "Late", "accuracy", "macro avg", "weighted avg"}
    assert rep["On Time"].support + rep["Late"].support == rep["accuracy"].support
    imp = jobs.delay_feature_importance(spark, sf_small).collect()
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9 and [r.rank for r in imp] == [1, 2, 3, 4, 5]


def test_model_summary_has_seven_rows(spark, sf_small):
    rows = jobs.model_summary(spark, sf_small).collect()
    assert [(r.task, r.metric) for r in rows] == [
        ("churn", "accuracy"), ("churn", "auc"), ("demand", "mae"), ("demand", "r2_score"),
        ("delay", "accuracy"), ("delay", "auc"), ("clv", "avg_clv")]


def test_boosting_runs_in_few_tasks(spark):
    train = spark.range(1000).select(F.col("id").cast("string").alias("customer_id")).repartition(20)
    packed = churn.few_tasks(train)
    assert packed.rdd.getNumPartitions() == 1 and packed.distinct().count() == 1000
    assert not churn.boosting().getCacheNodeIds()


def test_cross_validation_starts_with_the_longest_fits(spark, monkeypatch):
    started = []
    monkeypatch.setattr(churn, "run_parallel", lambda tasks, workers: started.extend(tasks) or dict.fromkeys(tasks, 1.0))
    assert [tuple(r) for r in churn.cross_validate(spark, None).collect()] == [(m, 1.0, 0.0) for m in churn.MODELS]
    assert [m for m, _ in started[:5]] == ["Gradient Boosting"] * 5
