"""Default-risk model: probability that an active loan ends written off.

A logistic regression trained with Spark ML on clean loans whose outcome is
known (status exactly 'Closed' or 'Written Off'), using the loan's terms, its
customer's credit score and segment and how much of the principal has been
repaid. Current days past due is not a feature: a loan is written off because
it is long overdue, so for loans with a known outcome it repeats the answer. Training and scoring are distributed; only
the fitted coefficients live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.plans.metrics import loans_with_repaid
from loanbook.portfolio import Portfolio
from loanbook.schemas import ACTIVE, WRITTEN_OFF

NUMERIC_FEATURES = ["credit_score", "interest_rate_d", "tenor_months", "log_principal", "repaid_share"]
CATEGORICAL_FEATURES = ["segment", "loan_type"]


def loan_features(portfolio: Portfolio) -> DataFrame:
    """One row per clean loan with model features and the written-off label."""
    repaid = loans_with_repaid(portfolio.loans, portfolio.repayments).select("loan_id", "total_repaid")
    customers = portfolio.customers.select("customer_id", "segment", "credit_score")
    loans = portfolio.loans.join(repaid, "loan_id", "left").join(customers, "customer_id", "left")
    principal = F.col("principal_amount").cast("double")
    return loans.select(
        "loan_id", "customer_id", "loan_type", "loan_status", "principal_amount", "days_past_due",
        F.coalesce("segment", F.lit("(none)")).alias("segment"),
        F.coalesce("loan_type", F.lit("(none)")).alias("_loan_type"),
        F.coalesce("credit_score", F.lit(0.0)).alias("credit_score"),
        F.col("interest_rate").cast("double").alias("interest_rate_d"),
        F.coalesce("tenor_months", F.lit(0.0)).alias("tenor_months"),
        F.log1p(F.greatest(principal, F.lit(0.0))).alias("log_principal"),
        F.coalesce(F.try_divide(F.col("total_repaid").cast("double"), principal), F.lit(0.0)).alias("repaid_share"),
        (F.col("loan_status") == WRITTEN_OFF).cast("double").alias("label"),
    )


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c if c != "loan_type" else "_loan_type", outputCol=f"{c}_idx",
                              handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_vec" for c in CATEGORICAL_FEATURES],
                                outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                            standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def training_rows(features: DataFrame) -> DataFrame:
    """Loans with a known outcome: closed (0) or written off (1)."""
    return features.filter(F.col("loan_status").isin("Closed", WRITTEN_OFF))


def train(features: DataFrame, seed: int = 7) -> PipelineModel:
    return _pipeline().fit(training_rows(features))


def evaluate(model: PipelineModel, rows: DataFrame) -> float:
    """Area under the ROC curve on labelled rows."""
    scored = model.transform(rows)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(scored)


def rank_quality(rows: DataFrame, column: str) -> float:
    """Area under the ROC curve of one column on its own, in whichever direction ranks better: a baseline."""
    area = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=column,
                                         metricName="areaUnderROC").evaluate(rows.withColumn(column, F.col(column).cast("double")))
    return max(area, 1 - area)


def score_active(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every active loan with its probability of being written off."""
    active = features.filter(F.col("loan_status") == ACTIVE)
    return (model.transform(active)
            .select("loan_id", "customer_id", "loan_type", "principal_amount", "days_past_due",
                    vector_to_array("probability")[1].alias("default_probability")))


def default_risk_scores(portfolio: Portfolio) -> DataFrame:
    """Train on known outcomes and score every active loan."""
    features = loan_features(portfolio)
    return score_active(train(features), features)
