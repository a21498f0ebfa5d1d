"""Fraud scoring with a logistic regression model trained on labelled historical payments."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import TRANSACTIONS
from paystrata.functions.times import time_literal
from paystrata.operators.schema import create_literal_df
from paystrata.plans.staging import stage
from paystrata.sources.exports import read_landed
from paystrata.storage.scratch import Scratch
from paystrata.storage.warehouse import Warehouse

_CATEGORICAL_COLUMNS = (
    "device_id",
    "payment_method_id",
    "transaction_type",
    "currency",
)
_DERIVED_FEATURES = {
    "size": "double(coalesce(floor(2 * log1p(abs(amount))), 0))",
    "size_unknown": "amount is null",
    "time_of_day": "string(hour(transaction_timestamp) div 2)",
}
_FEATURE_COLUMNS = [*_CATEGORICAL_COLUMNS, *_DERIVED_FEATURES]
_NUM_HASHED_FEATURES = 1 << 12
_REGULARISATION = 0.002

METRIC_FIELDS = {
    "flagged_rows": "bigint",
    "fraud_rate": "double",
    "mean_score": "double",
    "area_under_roc": "double",
}


def _with_derived_features(payments: DataFrame) -> DataFrame:
    return payments.withColumns(
        {name: F.expr(sql) for name, sql in _DERIVED_FEATURES.items()}
    )


def _with_hashed_features(df: DataFrame) -> DataFrame:
    """Add a hashed feature vector. Hashing handles null and unseen categories without collecting a vocabulary."""
    return FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    ).transform(df)


def train_model(payments: DataFrame, model_path: str) -> None:
    """Fit the model on labelled payments and save it.

    Payments with identical features and label form one weighted example, so iteration cost does not grow with
    row count. One dummy example per class acts as a prior, which keeps the fit defined when a class is absent.
    """
    spark = payments.sparkSession
    prior = create_literal_df(
        spark, [{"fraud_flag": True}, {"fraud_flag": False}], {"fraud_flag": "boolean"}
    )
    labelled = _with_derived_features(
        payments.filter("fraud_flag is not null").unionByName(
            prior, allowMissingColumns=True
        )
    )
    weighted_examples = labelled.groupBy(
        *_FEATURE_COLUMNS, F.col("fraud_flag").cast("double").alias("label")
    ).count()
    estimator = LogisticRegression(
        weightCol="count", regParam=_REGULARISATION, maxIter=50, tol=1e-5
    )
    with Scratch(spark) as scratch:
        estimator.fit(_with_hashed_features(scratch.store(weighted_examples))).save(
            model_path
        )


def score(payments: DataFrame, model_path: str) -> DataFrame:
    """Return each payment's fraud label and the fraud probability predicted by a saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_hashed_features(_with_derived_features(payments))
    )
    return scored.select(
        "transaction_id",
        "fraud_flag",
        vector_to_array("probability")[1].alias("fraud_score"),
    )


def evaluate_scores(scores: DataFrame) -> dict:
    """Compute ROC AUC and overall calibration (mean score versus fraud rate) on labelled payments."""
    labelled = scores.filter("fraud_flag is not null").withColumn(
        "label", F.col("fraud_flag").cast("double")
    )
    row_count, fraud_rate, mean_score = labelled.agg(
        F.count("*"), F.avg("label"), F.avg("fraud_score")
    ).collect()[0]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_score")
    auc = evaluator.evaluate(labelled) if row_count and 0 < fraud_rate < 1 else None
    return dict(zip(METRIC_FIELDS, (row_count, fraud_rate, mean_score, auc)))


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 15),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train on payments before ``cutoff`` and score those at or after it with the saved model.

    Writes the scores to ``fraud_scores`` and evaluation metrics for the scored period to ``fraud_model_quality``.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    model_path = warehouse.new_model_path("fraud")
    is_training = F.col("transaction_timestamp") < time_literal(cutoff)
    columns = [
        "transaction_id",
        "transaction_timestamp",
        "amount",
        *_CATEGORICAL_COLUMNS,
        "fraud_flag",
    ]
    with Scratch(spark) as scratch:
        payments = scratch.store(
            stage(read_landed(spark, data_dir, TRANSACTIONS), TRANSACTIONS, columns)
        )
        train_model(payments.filter(is_training), model_path)
        scored = score(payments.filter(~is_training), model_path)
        scores = warehouse.table("gold", "fraud_scores").overwrite(scored).read()
    metrics = create_literal_df(
        spark, [evaluate_scores(scores)], METRIC_FIELDS
    ).withColumn("model_path", F.lit(model_path))
    warehouse.table("quality", "fraud_model_quality").append(metrics)
    return scores
