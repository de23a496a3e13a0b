"""Calibration of churn scores into probabilities that can be summed to give expected counts.

The models use balanced class weights, so their scores rank well but overestimate the minority class.
"""

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, least, lit, sqrt

from viewloom.errors import InsufficientDataError
from viewloom.functions.numeric import compared
from viewloom.functions.reshaping import unpivot_columns
from viewloom.operators.modelling.churn_features import LABEL
from viewloom.operators.modelling.churn_models import PROBABILITY, predicts_churn
from viewloom.sources.literals import create_small_df
from viewloom.sources.scratch import materialize

CALIBRATED = "calibrated_probability"

# Scores are pre-aggregated into this many bins because Spark ML finishes an isotonic fit on the driver.
_PROBABILITY_STEPS = 1000


@dataclass(frozen=True)
class Calibration:
    """An isotonic regression from model scores to churn rates, fitted on labelled rows."""

    model: IsotonicRegressionModel

    @classmethod
    def fit(cls, scored: DataFrame) -> "Calibration":
        """Fit on all scored rows, which must be held out from the churn model's training data."""
        bins = scored.groupBy(
            floor(col(PROBABILITY) * _PROBABILITY_STEPS).alias("step")
        )
        aggregations = compared(avg(PROBABILITY)).alias(PROBABILITY), avg(LABEL).alias(
            LABEL
        )
        bin_stats = materialize(bins.agg(*aggregations, count("*").alias("weight")))
        if bin_stats.isEmpty():
            raise InsufficientDataError("a calibration needs held-out rows")
        column_params = {
            "featuresCol": PROBABILITY,
            "labelCol": LABEL,
            "weightCol": "weight",
        }
        return cls(
            IsotonicRegression(**column_params, predictionCol=CALIBRATED).fit(bin_stats)
        )

    def transform(self, scored: DataFrame) -> DataFrame:
        """Add ``calibrated_probability``. Scores outside the fitted range are clipped to that range."""
        return self.model.transform(scored)

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return the breakpoints of the piecewise linear calibration curve."""
        breakpoints = zip(
            self.model.boundaries.toArray().tolist(),
            self.model.predictions.toArray().tolist(),
        )
        return create_small_df(
            spark, breakpoints, f"{PROBABILITY} double, {CALIBRATED} double"
        )


def expected_churn(calibrated: DataFrame, group_col: str) -> DataFrame:
    """Return expected and observed cancellations per group, with a standard deviation assuming independence."""
    probability = col(CALIBRATED)
    return calibrated.groupBy(group_col).agg(
        count("*").alias("n_active_pairs"),
        count_if(predicts_churn()).alias("n_flagged"),
        F.sum(probability).alias("expected_cancellations"),
        sqrt(F.sum(probability * (1 - probability))).alias("deviation"),
        F.sum(LABEL).alias("n_cancelled"),
    )


def reliability_curve(calibrated: DataFrame) -> DataFrame:
    """Compare mean probability with observed churn rate per ``kind`` (raw or calibrated) and bin (``tenth``)."""
    kinds = {"raw": col(PROBABILITY), "calibrated": col(CALIBRATED)}
    unpivoted = calibrated.select(LABEL, unpivot_columns(kinds, "kind", "value"))
    probability = col("value")
    return unpivoted.groupBy(
        "kind", least(floor(probability * 10), lit(9)).alias("tenth")
    ).agg(
        count("*").alias("n_pairs"),
        avg(probability).alias("mean_probability"),
        avg(LABEL).alias("churn_rate"),
        avg((probability - col(LABEL)) ** 2).alias("brier_score"),
    )


def calibration_errors(reliability_bins: DataFrame) -> DataFrame:
    """Compute the Brier score and expected calibration error per ``kind`` from :func:`reliability_curve`."""
    abs_error = F.abs(col("mean_probability") - col("churn_rate"))
    errors = {"brier_score": col("brier_score"), "calibration_error": abs_error}
    bin_size = col("n_pairs")
    weighted_means = (
        (F.sum(error * bin_size) / F.sum(bin_size)).alias(name)
        for name, error in errors.items()
    )
    return reliability_bins.groupBy("kind").agg(*weighted_means)
