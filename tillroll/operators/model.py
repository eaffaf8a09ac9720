"""Chance that a payment attempt fails, learned from order and user features.

Each distinct payment attempt is described by what is known when it is
made: its method, amount, attempt number within the order, minutes since
the order, hour and weekday, and the user's loyalty tier. A logistic
regression from Spark ML is fitted on the attempts before a time cutoff and
scores the later ones, so the held-out score measures how well it ranks new
attempts. Fitting and scoring are distributed like any Spark job; the only
values brought to the Spark driver are the cutoff and the model weights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import minutes_between, normalized
from tillroll.operators.analytics import highest_tier
from tillroll.operators.common import unique_rows

CATEGORICAL = ("method", "tier")
NUMERIC = ("log_amount", "attempt_no", "log_minutes", "hour", "weekend")


def attempt_features(orders: DataFrame, payments: DataFrame, users: DataFrame) -> DataFrame:
    """One row per distinct payment attempt with its features and label."""
    pays = unique_rows(payments, "payment_id", "order_id", "payment_method", "amount", "payment_status", "payment_date")
    order_side = unique_rows(orders, "order_id", "user_id", "order_date")
    tier = highest_tier(users).withColumnRenamed("loyalty_status", "tier")
    # An order has a handful of attempts, so numbering them per order is cheap.
    attempt = F.row_number().over(Window.partitionBy("order_id").orderBy("payment_date", "payment_id"))
    joined = pays.join(order_side, "order_id", "left").join(tier, "user_id", "left")
    minutes = minutes_between("order_date", "payment_date")
    return joined.select(
        "payment_id",
        "order_id",
        "payment_date",
        F.coalesce(normalized("payment_method"), F.lit("unknown")).alias("method"),
        F.coalesce("tier", F.lit("unknown")).alias("tier"),
        F.log1p(F.greatest(F.coalesce(F.col("amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        attempt.cast("double").alias("attempt_no"),
        F.log1p(F.greatest(F.coalesce(minutes, F.lit(0.0)), F.lit(0.0))).alias("log_minutes"),
        F.hour("payment_date").cast("double").alias("hour"),
        F.when(F.dayofweek("payment_date").isin(1, 7), 1.0).otherwise(0.0).alias("weekend"),
        (normalized("payment_status") == F.lit("failed")).cast("double").alias("label"),
    )


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL]
    )
    assembler = VectorAssembler(inputCols=[*(f"{c}_vec" for c in CATEGORICAL), *NUMERIC], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def payment_failure_model(
    orders: DataFrame, payments: DataFrame, users: DataFrame, train_share: float = 0.8
) -> tuple[DataFrame, float]:
    """Fit on the earliest ``train_share`` of attempts, score every attempt.

    Returns (scores, held-out area under the ROC curve). Scores hold
    payment_id, order_id, payment_date, split ('train' or 'test'),
    failure_probability and failed (the actual outcome).
    """
    features = attempt_features(orders, payments, users).checkpoint(eager=True)
    epoch = F.unix_micros(F.col("payment_date").cast("timestamp")).cast("double")
    cutoff = features.select(epoch.alias("t")).approxQuantile("t", [train_share], 0.001)[0]
    split = F.when(epoch <= F.lit(cutoff), F.lit("train")).otherwise(F.lit("test"))
    labelled = features.withColumn("split", split)
    fitted = _pipeline().fit(labelled.where(F.col("split") == "train"))
    scored = fitted.transform(labelled).select(
        "payment_id",
        "order_id",
        "payment_date",
        "split",
        vector_to_array("probability")[1].alias("failure_probability"),
        (F.col("label") == 1.0).alias("failed"),
        "rawPrediction",
        "label",
    )
    test = scored.where(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(test)
    return scored.drop("rawPrediction", "label"), auc
