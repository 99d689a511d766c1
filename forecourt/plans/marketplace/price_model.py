"""Regression model that estimates the market price of listings that lack one."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    percentile_approx,
    when,
    zeroifnull,
)

from forecourt.functions.json_fields import extract_json_amount
from forecourt.plans.marketplace.guide import with_guide_prices
from forecourt.sources.scratch import materialize
from forecourt.sources.warehouse import Warehouse

DEFAULT_TRAINING_CUTOFF = date(2026, 2, 1)

# Mileage breakpoints of the piecewise linear price curve.
KM_KNOTS = (50_000, 100_000, 200_000, 300_000)

# Makes are hashed into a fixed number of features to bound the model size at any cardinality.
NUM_MAKE_FEATURES = 256

# L2 penalty that shrinks rare makes toward the mean. Divided by the number of training rows.
RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class InputLimits:
    """Clipping limits that bound the effect of typos. No row is dropped and no estimate is clipped.

    Attributes:
        greatest_km: Cap on mileage; higher values do not lower the price further.
        greatest_age: Cap on age in years; higher values do not lower the price further.
        outlier_fence: Training labels are clipped to this many interquartile ranges (IQR) beyond
            the quartiles, unless the IQR is zero.
    """

    greatest_km: int = 500_000
    greatest_age: int = 30
    outlier_fence: float = 3.0


def estimate_market_prices(
    src: Warehouse,
    training_cutoff: date = DEFAULT_TRAINING_CUTOFF,
    limits: InputLimits = InputLimits(),
) -> DataFrame:
    """Estimate the market price of every listing whose SKU has a guide price.

    A ridge regression predicts log(market price / guide price) from mileage, age and make. It is
    trained on listings created before ``training_cutoff`` (fold 'train'); later ones (fold 'test')
    are held out for evaluation. Without training rows, the estimate falls back to the guide price.
    """
    listings = src["listings"].select(
        "listing_id",
        "sku",
        "market_price",
        "created_at",
        extract_json_amount("details", "km").alias("km"),
    )
    fold = (
        when(zeroifnull("market_price") <= 0, "missing")
        .when(col("created_at") < training_cutoff, "train")
        .otherwise("test")
    )
    cars = materialize(
        with_guide_prices(listings, src)
        .filter(isnotnull("guide_price"))
        .select(
            "listing_id",
            fold.alias("fold"),
            "market_price",
            "make",
            col("guide_price").cast("double").alias("guide_price"),
            col("km").cast("double").alias("km"),
            (training_cutoff.year - col("model_year").cast("double")).alias("age"),
        )
    )
    estimate = col("guide_price") * exp("log_ratio")
    return _with_log_ratio(cars, limits).select(
        "listing_id", "fold", "market_price", estimate.alias("estimate")
    )


def _with_log_ratio(cars: DataFrame, limits: InputLimits) -> DataFrame:
    features = _depreciation_features(limits)
    cars = cars.withColumns(features)
    training_set = cars.filter(col("fold") == "train")
    label = log(col("market_price") / col("guide_price"))
    summary = training_set.agg(count("*"), percentile_approx(label, [0.25, 0.75]))
    num_rows, quartiles = summary.first()
    if not num_rows:
        return cars.withColumn("log_ratio", lit(0.0))

    if margin := limits.outlier_fence * (quartiles[1] - quartiles[0]):
        label = _clamp(label, quartiles[0] - margin, quartiles[1] + margin)
    stages = [
        FeatureHasher(
            inputCols=["make"], outputCol="make_columns", numFeatures=NUM_MAKE_FEATURES
        ),
        VectorAssembler(inputCols=[*features, "make_columns"], outputCol="features"),
        LinearRegression(
            solver="normal", regParam=RIDGE_PENALTY / num_rows, standardization=False
        ),
    ]
    model = Pipeline(stages=stages).fit(training_set.withColumn("label", label))
    return model.transform(cars).withColumnRenamed("prediction", "log_ratio")


def _depreciation_features(limits: InputLimits) -> dict[str, Column]:
    """Build age and piecewise linear mileage features, with age as a proxy for missing mileage."""
    km_unknown = isnull("km").cast("double")
    age = _clamp(zeroifnull("age"), 0, limits.greatest_age)
    knots = [
        *(knot for knot in KM_KNOTS if knot < limits.greatest_km),
        limits.greatest_km,
    ]
    return {
        **{
            f"km_up_to_{knot}": _clamp(zeroifnull("km"), 0, knot) / 10_000
            for knot in knots
        },
        "km_unknown": km_unknown,
        "age": age,
        "age_unknown": isnull("age").cast("double"),
        "age_without_km": age * km_unknown,
    }


def _clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))
