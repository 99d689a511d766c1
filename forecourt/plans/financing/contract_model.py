"""Propensity model for the probability that a credit approval converts to a contract."""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    isnotnull,
    lit,
    to_date,
    when,
    zeroifnull,
)

from forecourt.operators.lookup import lookup
from forecourt.operators.reshape import union_by_name
from forecourt.period import DEFAULT_AS_OF
from forecourt.plans.financing.approvals import APPROVAL_VALID_DAYS
from forecourt.plans.financing.leads import credit_tier
from forecourt.sources.scratch import materialize

DEFAULT_TRAINING_CUTOFF = date(2026, 2, 1)

# Features available at approval time; lead status and contract fields would cause target leakage.
# The tier pools rare credit grades with similar ones.
PREDICTORS = ("tier", "profile", "project")

# Features are hashed into a fixed-size vector, so the model stays small at any cardinality.
NUM_HASH_FEATURES = 2**12

# Prior standard deviation of a feature value's or agency's effect on the log odds. It shrinks
# estimates based on few approvals toward the mean.
AGENCY_EFFECT_SCALE = 0.4


def score_approvals(
    leads: DataFrame,
    as_of: date = DEFAULT_AS_OF,
    training_cutoff: date = DEFAULT_TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the contract probability of each dated approval from ``build_funnel_leads``.

    A logistic regression is trained on approvals before ``training_cutoff`` (fold 'train'). Later
    approvals are held out for evaluation (fold 'test') or are still valid on ``as_of`` (fold
    'open'). Agency cardinality grows with the data, so agency effects are stored in a lookup table
    rather than in the model.
    """
    decided_on = to_date("decided_at")
    fold = (
        when(decided_on < training_cutoff, "train")
        .when(decided_on < as_of - timedelta(days=APPROVAL_VALID_DAYS), "test")
        .otherwise("open")
    )
    approvals = materialize(
        leads.filter(col("approved") & decided_on.isNotNull()).select(
            "lead_id",
            "agency_id",
            "profile",
            "project",
            credit_tier().alias("tier"),
            fold.alias("fold"),
            isnotnull("signed_on").alias("has_contract"),
        )
    )
    is_train = col("fold") == "train"
    model = _fit_model(approvals.filter(is_train))
    predictions = model.transform(approvals).withColumn(
        "log_odds", vector_to_array("rawPrediction")[1]
    )
    score = _sigmoid(col("log_odds") + zeroifnull("agency_effect"))
    return lookup(
        predictions, _estimate_agency_effects(predictions.filter(is_train)), "agency_id"
    ).select("lead_id", "fold", "has_contract", score.alias("score"))


def _fit_model(training_data: DataFrame) -> PipelineModel:
    """Fit the model, aggregating identical samples into weighted rows to keep iterations cheap.

    One pseudo-observation with null features is added per class, as in Laplace smoothing. This
    keeps scores away from 0 and 1 when all labels are the same, and yields 0.5 when the training
    set is empty.
    """
    grouped = training_data.groupBy(
        *PREDICTORS, col("has_contract").cast("bigint").alias("label")
    )
    pseudo_samples = training_data.sparkSession.range(2, numPartitions=1).toDF("label")
    weighted_samples = materialize(
        union_by_name(
            grouped.agg(count("*").alias("weight")),
            pseudo_samples.withColumn("weight", lit(1)),
        )
    )
    l2_penalty = 1 / (
        AGENCY_EFFECT_SCALE**2 * weighted_samples.agg(F.sum("weight")).first()[0]
    )
    stages = [
        FeatureHasher(
            inputCols=PREDICTORS, outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        LogisticRegression(
            weightCol="weight", regParam=l2_penalty, standardization=False, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(weighted_samples)


def _estimate_agency_effects(predictions: DataFrame) -> DataFrame:
    """Estimate each agency's log-odds offset using one regularized Newton step from zero."""
    probability = _sigmoid(col("log_odds"))
    residual_sum = F.sum(col("has_contract").cast("double") - probability)
    hessian = F.sum(probability * (1 - probability)) + 1 / AGENCY_EFFECT_SCALE**2
    return predictions.groupBy("agency_id").agg(
        (residual_sum / hessian).alias("agency_effect")
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
