"""Customer churn: features, labels, split, three models, cross-validation and comparison.

Fact tables are reduced to order grain before joining: the spend a
customer would show after joining every payment with every review and line
of an order is ``payments x max(1, reviews) x max(1, lines)``, computed per
order rather than by materialising the combinations.

The label is recency above 180 days and recency is a feature, so test
scores near 1 are expected and show no skill.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marketlens.functions import floor_days, ratio_r2, rounded_mean_money
from marketlens.operators import metrics
from marketlens.operators.forest import Forest, ForestModel
from marketlens.operators.splits import stratified_folds, stratified_split
from marketlens.plans.modeling import (
    FIT_ROWS, SEED, assemble, fit_rows, materialize, run_parallel, with_scores,
)
from marketlens.plans.reports import delivered, payments_per_order, reviews_per_order
from marketlens.session import ensure_checkpoint_dir

FEATURES = ["recency_days", "frequency", "monetary", "avg_order_value", "avg_review_score", "unique_products"]
LABEL = "is_churned"
MODELS = ("Logistic Regression", "Random Forest", "Gradient Boosting")
CHURN_DAYS = 180
# Rows that one task of a boosting job goes through.
ROWS_A_TASK = 100_000


def churn_features(clean_orders: DataFrame, clean_payments: DataFrame, clean_reviews: DataFrame,
                   clean_lines: DataFrame) -> DataFrame:
    """Per customer of delivered, paid orders: purchase, spend (join-multiplied), review and product features."""
    paid = delivered(clean_orders).select("order_id", "customer_id", "order_purchase_timestamp").join(
        payments_per_order(clean_payments), "order_id"
    )
    lines = clean_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_rows"))
    per_order = (
        paid.join(reviews_per_order(clean_reviews), "order_id", "left").join(lines, "order_id", "left")
        .withColumn("r", F.greatest(F.coalesce(F.col("rev_rows"), F.lit(0)), F.lit(1)))
        .withColumn("l", F.greatest(F.coalesce(F.col("line_rows"), F.lit(0)), F.lit(1)))
    )
    rl = F.col("r") * F.col("l")
    g = per_order.groupBy("customer_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.col("pay_total") * rl).cast("double").alias("monetary"),
        rounded_mean_money(F.sum(F.col("pay_cents") * rl), F.sum(F.col("pay_rows") * rl)).alias("avg_order_value"),
        ratio_r2(F.sum(F.col("score_sum") * F.col("pay_rows") * F.col("l")),
                 F.sum(F.col("score_cnt") * F.col("pay_rows") * F.col("l"))).alias("avg_review_score"),
    )
    products = (
        clean_lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
        .join(paid.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id").agg(F.count_distinct("product_id").alias("unique_products"))
    )
    return g.join(products, "customer_id", "left").select(
        "customer_id", "last_purchase", "frequency", "monetary", "avg_order_value", "avg_review_score",
        F.coalesce(F.col("unique_products"), F.lit(0)).cast("long").alias("unique_products"),
    )


def churn_labels(features: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Recency in whole days before the latest purchase, churn label, and gaps filled with 0."""
    out = _with_recency(features, features.agg(F.max("last_purchase").alias("_until")))
    out = out.withColumn(LABEL, F.when(F.col("recency_days") > days, 1).otherwise(0).cast("int"))
    out = out.fillna(0, subset=FEATURES)
    return out.select("customer_id", *FEATURES, LABEL)


def _with_recency(features: DataFrame, until: DataFrame) -> DataFrame:
    """Add whole days from the last purchase to the time in ``until`` (one row, column ``_until``)."""
    recency = floor_days(F.col("last_purchase"), F.col("_until"))
    return features.crossJoin(F.broadcast(until)).withColumn("recency_days", recency)


def past_behaviour(clean_orders: DataFrame, clean_payments: DataFrame, clean_reviews: DataFrame,
                   clean_lines: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """What was known of each customer ``days`` before the latest purchase, and whether they then stayed away.

    Features come from delivered, paid orders up to that moment and recency is
    counted to it. The label is 1 when no such order followed. Customers whose
    first order came later are left out.
    """
    paid = delivered(clean_orders).join(clean_payments.select("order_id"), "order_id", "left_semi")
    bought = F.col("order_purchase_timestamp")
    cut = paid.agg((F.max(bought) - F.make_dt_interval(days=F.lit(days))).alias("_until"))
    timed = paid.crossJoin(F.broadcast(cut))
    features = churn_features(timed.where(bought <= F.col("_until")).drop("_until"), clean_payments, clean_reviews, clean_lines)
    came_back = timed.where(bought > F.col("_until")).select("customer_id", F.lit(0).alias(LABEL)).distinct()
    return (
        _with_recency(features, cut).join(came_back, "customer_id", "left")
        .fillna(0, subset=FEATURES).fillna(1, subset=[LABEL]).select("customer_id", *FEATURES, LABEL)
    )


def store_risk_model(past: DataFrame, path: str, most_rows: int = FIT_ROWS) -> bool:
    """Fit a forest to past behaviour and store it at ``path``; False when there is nothing to learn from.

    Every row is used up to about ``most_rows``.
    """
    past = materialize(past)
    if past.isEmpty():
        return False
    forest().fit(fit_rows(past, "customer_id", most_rows)).write().overwrite().save(path)
    return True


def score_risk(labels: DataFrame, model_path: str | None) -> DataFrame:
    """Each customer's probability, by the stored forest, of not buying in the coming period; nothing is fitted.

    Without a model the scores are null.
    """
    keep = ["customer_id", *FEATURES]
    if model_path is None:
        return labels.select(*keep, F.lit(None).cast("double").alias("score"), F.lit(0).alias("prediction"))
    return with_scores(ForestModel.load(model_path).transform(labels), LABEL, keep)


def churn_summary(labels: DataFrame) -> DataFrame:
    return labels.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col(LABEL) == 1).alias("churned"),
        F.count_if(F.col(LABEL) == 0).alias("active"),
        F.try_divide((F.count_if(F.col(LABEL) == 1) * 100).cast("double"), F.count(F.lit(1)).cast("double")).alias(
            "churn_rate"
        ),
    )


def train_test_split(labels: DataFrame, seed: int = SEED) -> DataFrame:
    return stratified_split(labels, LABEL, "customer_id", seed).select("customer_id", LABEL, "split")


@dataclass
class ChurnData:
    """Labelled customers with split and fold, materialised once for all fits."""

    frame: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.frame.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.frame.where(F.col("split") == "test")


def prepare(labels: DataFrame, seed: int = SEED, folds: int = 5) -> ChurnData:
    """Split and folds over labels computed once: the split and the folds each read the labels twice."""
    ensure_checkpoint_dir(labels.sparkSession)
    labels = labels.checkpoint(eager=True)
    split = stratified_split(labels, LABEL, "customer_id", seed)
    return ChurnData(materialize(stratified_folds(split, LABEL, "customer_id", folds)))


def _standardized(train: DataFrame, other: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Z-scores from the training mean and population deviation; a constant column divides by 1."""
    stats = train.agg(*[F.avg(c).alias(f"_m_{c}") for c in FEATURES],
                      *[F.stddev_pop(c).alias(f"_s_{c}") for c in FEATURES])

    def apply(df):
        j = df.crossJoin(F.broadcast(stats))
        return j.withColumns({
            c: (F.col(c) - F.col(f"_m_{c}")) / F.when(F.col(f"_s_{c}") > 0, F.col(f"_s_{c}")).otherwise(1.0)
            for c in FEATURES
        })

    return apply(train), apply(other)


def logistic(n_train: int) -> LogisticRegression:
    # C = 1 on the summed log loss equals regParam = 1 / n on Spark's mean loss.
    return LogisticRegression(
        featuresCol="features", labelCol=LABEL, maxIter=1000, regParam=1.0 / max(n_train, 1),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, tol=1e-6,
    )


def forest(max_depth: float = math.inf, trees: int = 100) -> Forest:
    return Forest(FEATURES, LABEL, "customer_id", trees, SEED, max_depth)


def boosting(stages: int = 100) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features", labelCol=LABEL, maxIter=stages, maxDepth=3, stepSize=0.1, maxBins=64,
        lossType="logistic", featureSubsetStrategy="all", seed=SEED, maxMemoryInMB=1024, checkpointInterval=10,
    )


def few_tasks(train: DataFrame) -> DataFrame:
    """The rows in as few partitions as their number needs: boosting runs hundreds of short jobs, one after another."""
    parts = -(-train.count() // ROWS_A_TASK) or 1
    return train.repartition(parts, "customer_id").sortWithinPartitions("customer_id")


def _fit_score(model_name: str, train: DataFrame, test: DataFrame, scale: bool):
    if scale:
        train, test = _standardized(train, test)
    if model_name == "Logistic Regression":
        est = logistic(train.count())
    else:
        train = fit_rows(train, "customer_id")
        est = forest() if model_name == "Random Forest" else boosting()
        train = few_tasks(train) if model_name == "Gradient Boosting" else train
    model = est.fit(assemble(train, FEATURES))
    return model, model.transform(assemble(test, FEATURES))


def fit_model(data: ChurnData, model_name: str):
    """Fit one churn model on the training customers; return (model, scored test rows)."""
    model, pred = _fit_score(model_name, data.train, data.test, scale=model_name == "Logistic Regression")
    return model, with_scores(pred, LABEL, ["customer_id", LABEL])


def fit_all(data: ChurnData) -> dict:
    return run_parallel({m: (lambda m=m: fit_model(data, m)) for m in MODELS})


def cross_validate(spark: SparkSession, data: ChurnData, folds: int = 5) -> DataFrame:
    """Per model: mean and population deviation of fold accuracies, fitted unscaled on the other folds."""
    tasks = {}
    # Boosting starts first: its many short jobs leave room for the other fits beside them.
    for m in reversed(MODELS):
        for f in range(folds):
            def task(m=m, f=f):
                train = data.frame.where(F.col("fold") != f)
                test = data.frame.where(F.col("fold") == f)
                _, pred = _fit_score(m, train, test, scale=False)
                return pred.agg(F.avg((F.col(LABEL) == F.col("prediction")).cast("double"))).first()[0]
            tasks[(m, f)] = task
    acc = run_parallel(tasks, workers=6)
    rows = []
    for m in MODELS:
        vals = [acc[(m, f)] for f in range(folds) if acc[(m, f)] is not None]
        mean = sum(vals) / len(vals) if vals else None
        std = (sum((v - mean) ** 2 for v in vals) / len(vals)) ** 0.5 if vals else None
        rows.append((m, mean, std))
    return spark.createDataFrame(rows, "model string, cv_mean double, cv_std double")


def test_metrics(scored: dict) -> DataFrame:
    """Accuracy and AUC per model from its scored test rows (name -> DataFrame)."""
    parts = []
    for pos, m in enumerate(MODELS):
        df = scored[m]
        one = metrics.accuracy(df, LABEL).crossJoin(metrics.roc_auc(df, LABEL))
        parts.append(one.select(F.lit(m).alias("model"), F.lit(pos).alias("_pos"), "accuracy", "auc"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare(test_rows: DataFrame, cv: DataFrame | None) -> DataFrame:
    """Models with accuracy, AUC and CV figures; the highest AUC is best, ties to the earlier model."""
    w = Window.orderBy(F.desc_nulls_last("auc"), F.asc("_pos"))
    ranked = test_rows.withColumn("is_best", F.row_number().over(w) == 1)
    if cv is not None:
        ranked = ranked.join(cv, "model", "left")
    else:
        ranked = ranked.withColumn("cv_mean", F.lit(None).cast("double")).withColumn("cv_std", F.lit(None).cast("double"))
    return ranked.orderBy("_pos").select("model", "accuracy", "auc", "cv_mean", "cv_std", "is_best")


def best_model_name(comparison: DataFrame) -> str:
    return comparison.where(F.col("is_best")).first()["model"]


def roc_curves(scored: dict) -> DataFrame:
    parts = [metrics.roc_curve(scored[m], LABEL).select(F.lit(m).alias("model"), "threshold", "fpr", "tpr")
             for m in MODELS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
