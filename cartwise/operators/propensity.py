"""Churn propensity: a logistic model of the churn label on purchase behaviour.

Features are the customer roll-up (recency, frequency, lifetime and order value,
age, gender, return rate), never the label. Customers whose id is divisible by 5 are
held out for testing; the model learns from the others only. Training runs on Spark
ML, so the data stays partitioned across executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("recency", "log_frequency", "log_clv", "log_aov", "age", "is_female", "return_rate", "aov_missing")


def model_frame(cust: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Customers with a label, their test flag and model-ready numeric features."""
    return cust.where(F.col("churn").isNotNull()).select(
        "customer_id",
        (F.pmod(F.col("customer_id"), F.lit(holdout_mod)) == 0).alias("in_test"),
        F.col("churn").cast("int").alias("churn"),
        F.coalesce(F.col("recency").cast("double"), F.lit(0.0)).alias("recency"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        F.log1p(F.greatest(F.col("clv"), F.lit(0.0))).alias("log_clv"),
        F.coalesce(F.log1p(F.greatest(F.col("aov"), F.lit(0.0))), F.lit(0.0)).alias("log_aov"),
        F.coalesce(F.col("age").cast("double"), F.lit(44.0)).alias("age"),
        (F.col("gender") == F.lit("Female")).cast("double").alias("is_female"),
        F.coalesce(F.col("return_rate"), F.lit(0.0)).alias("return_rate"),
        F.col("aov").isNull().cast("double").alias("aov_missing"),
    ).fillna({"is_female": 0.0})


def fit(train: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="churn", maxIter=100, regParam=0.001)
    return Pipeline(stages=[assembler, scaler, lr]).fit(train)


def churn_propensity(cust: DataFrame, model_path: str) -> tuple[DataFrame, float]:
    """Fit on non-test customers, store the model at ``model_path``, score everyone.

    Returns (customer_id, in_test, churn, churn_probability) and the test-set area
    under the ROC curve.
    """
    frame = model_frame(cust)
    model = fit(frame.where(~F.col("in_test")))
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(frame)
    out = scored.select(
        "customer_id", "in_test", "churn", vector_to_array("probability")[1].alias("churn_probability")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="churn")
    auc = evaluator.evaluate(out.where(F.col("in_test")).withColumn("churn", F.col("churn").cast("double")))
    return out, auc


def recency_auc(cust: DataFrame) -> float:
    """Test-set AUC of recency alone (older last purchase meaning more churn): the baseline."""
    frame = model_frame(cust).where(F.col("in_test"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="recency", labelCol="churn")
    return evaluator.evaluate(frame.withColumn("churn", F.col("churn").cast("double")))
