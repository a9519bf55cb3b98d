"""Predict which customers place no order in the next 90 days.

Features are computed as of a cut-off date from the lines on or before it;
the label of a training customer is whether they ordered in the horizon
after an earlier cut-off.  Training is Spark ML logistic regression, whose
optimizer aggregates gradients across executors, so neither the features
nor the model fit pass through the driver.

    t1 = as_of - horizon      scoring cut-off (its outcome is not yet known)
    t0 = t1 - horizon         training cut-off, labelled by (t0, t1]
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.scalars import fact
from tillflow.operators.customers import dated_customer_lines
from tillflow.session import cut_lineage

FEATURES = (
    "recency_days",
    "tenure_days",
    "log_order_days",
    "log_orders",
    "log_revenue",
    "orders_last_30",
    "orders_last_90",
    "mean_gap_days",
    "gap_ratio",
)


def customer_days(lines: DataFrame) -> DataFrame:
    """Orders and revenue per customer and order day.

    Lines are first reduced to orders, then to customer-days, each a partial
    aggregation over a smaller table; no distinct count makes Spark replicate
    the lines.  An order counts once per day it has lines.
    """
    return (
        lines.groupBy("customer_id", "order_id", "order_date")
        .agg(F.sum("line_revenue").alias("revenue"))
        .groupBy("customer_id", "order_date")
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )


def churn_features(days: DataFrame, cutoffs: dict[str, Column], horizon: int = 90) -> DataFrame:
    """Per customer and for each named cut-off, from the customer-day table:
    features from the days on or before it, and ``<name>_active_next`` =
    ordered in (cutoff, cutoff + horizon]."""
    d = F.col("order_date")
    aggs = []
    for name, cutoff in cutoffs.items():
        seen = d <= cutoff

        def within(days_back: int, seen=seen, cutoff=cutoff) -> Column:
            return seen & (d > F.date_sub(cutoff, days_back))

        aggs += [
            F.max(cutoff).alias(f"{name}_cutoff"),
            F.max(F.when(seen, d)).alias(f"{name}_last"),
            F.min(F.when(seen, d)).alias(f"{name}_first"),
            F.count(F.when(seen, d)).alias(f"{name}_order_days"),
            F.sum(F.when(seen, F.col("orders"))).alias(f"{name}_orders"),
            F.sum(F.when(seen, F.col("revenue"))).alias(f"{name}_revenue"),
            F.sum(F.when(within(30), F.col("orders"))).alias(f"{name}_orders_last_30"),
            F.sum(F.when(within(90), F.col("orders"))).alias(f"{name}_orders_last_90"),
            F.max((d > cutoff) & (d <= F.date_add(cutoff, horizon))).alias(f"{name}_active_next"),
        ]
    return days.groupBy("customer_id").agg(*aggs)


def features_at(per: DataFrame, name: str) -> DataFrame:
    """The model's feature columns for one cut-off, for customers with a line
    on or before it.  The cut-off date is read from the table itself, so no
    later pass re-evaluates it from the lines."""

    def c(field: str) -> Column:
        return F.col(f"{name}_{field}")

    rows = per.where(c("last").isNotNull())
    cutoff = c("cutoff")
    recency = F.datediff(cutoff, c("last")).cast("double")
    tenure = F.datediff(cutoff, c("first")).cast("double")
    span = F.datediff(c("last"), c("first")).cast("double")
    mean_gap = F.when(c("order_days") > 1, span / (c("order_days") - 1)).otherwise(tenure + 1.0)
    return rows.select(
        "customer_id",
        recency.alias("recency_days"),
        tenure.alias("tenure_days"),
        F.log1p(c("order_days").cast("double")).alias("log_order_days"),
        F.log1p(c("orders").cast("double")).alias("log_orders"),
        F.log1p(F.greatest(F.coalesce(c("revenue"), F.lit(0.0)), F.lit(0.0))).alias("log_revenue"),
        F.coalesce(c("orders_last_30"), F.lit(0)).cast("double").alias("orders_last_30"),
        F.coalesce(c("orders_last_90"), F.lit(0)).cast("double").alias("orders_last_90"),
        mean_gap.alias("mean_gap_days"),
        (recency / (mean_gap + 1.0)).alias("gap_ratio"),
        F.coalesce(c("active_next"), F.lit(False)).alias("active_next"),
    )


def churn_prediction(clean: DataFrame, horizon: int = 90, max_iter: int = 100) -> DataFrame:
    """``customer_id, churn_probability`` for every customer with a dated line
    on or before ``as_of - horizon``, from a model trained one horizon
    earlier.  Raises when the training window holds no customers."""
    lines = dated_customer_lines(clean).select("customer_id", "order_id", "order_date", "line_revenue")
    days = cut_lineage(customer_days(lines))
    as_of = fact(days.agg(F.max("order_date")))
    t1 = F.date_sub(as_of, horizon)
    t0 = F.date_sub(t1, horizon)
    per = cut_lineage(churn_features(days, {"train": t0, "score": t1}, horizon))
    train = features_at(per, "train").withColumn("label", (~F.col("active_next")).cast("double"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(maxIter=max_iter, regParam=0.001, elasticNetParam=0.0, tol=1e-5),
        ]
    )
    model = pipeline.fit(train)
    scored = features_at(per, "score")
    return scored.select("customer_id", churn_probability(model).alias("churn_probability"))


def churn_probability(model) -> Column:
    """The fitted pipeline as one column expression: standardize each
    feature, weight it, add the intercept and apply the logistic function.

    The weights are a handful of numbers taken from the fitted model, so
    scoring is plain generated code with no model object shipped to tasks.
    """
    scaler, logistic = model.stages[1], model.stages[2]
    means, stds = scaler.mean.toArray(), scaler.std.toArray()
    weights = logistic.coefficients.toArray()
    z = F.lit(float(logistic.intercept))
    for name, mean, std, weight in zip(FEATURES, means, stds, weights):
        if std > 0:
            z = z + F.lit(float(weight / std)) * (F.col(name) - F.lit(float(mean)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
