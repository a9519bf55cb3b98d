"""The churn model ranks customers by their real outcome in the held-out
horizon (which the model never sees) well above chance."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillflow.operators import churn_model
from tillflow.operators.customers import dated_customer_lines
from tillflow.plans.stages import OrderTables


def _auc(pairs):
    """Area under the ROC curve: the chance that a churned customer scores
    above one who came back, ties counting half."""
    ranked = sorted(pairs)
    positives = sum(1 for _, y in ranked if y == 1.0)
    negatives = len(ranked) - positives
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        mean_rank = (i + 1 + j) / 2
        rank_sum += mean_rank * sum(1 for _, y in ranked[i:j] if y == 1.0)
        i = j
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_held_out_auc(spark, roots):
    clean = OrderTables(spark, roots["sf0.01"]).clean
    scores = churn_model.churn_prediction(clean)
    lines = dated_customer_lines(clean)
    as_of = lines.agg(F.max("order_date")).first()[0]
    t1 = F.date_sub(F.lit(as_of), 90)
    came_back = lines.where(F.col("order_date") > t1).select("customer_id").distinct().withColumn("back", F.lit(1))
    labelled = scores.join(came_back, "customer_id", "left").select(
        F.col("churn_probability").alias("rawPrediction"),
        F.when(F.col("back").isNull(), 1.0).otherwise(0.0).alias("label"),
    )
    eligible = lines.where(F.col("order_date") <= t1).select("customer_id").distinct().count()
    assert scores.count() == eligible
    auc = _auc([(r["rawPrediction"], r["label"]) for r in labelled.collect()])
    assert auc >= 0.70, auc
    bounds = scores.agg(F.min("churn_probability"), F.max("churn_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
