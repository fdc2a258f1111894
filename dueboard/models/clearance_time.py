"""Predict how long a newly listed ticket will remain in the exports."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, exp, lit, log

from dueboard.analytics.lifecycles import compute_ticket_spans
from dueboard.functions.times import hours_between, timestamp_ntz_lit
from dueboard.layout import TICKET_KEY
from dueboard.models.features import age_band, fit_categorical_model
from dueboard.operators.filters import is_standalone

FEATURES = ("age", "category", "classification", "standalone")

# Fallback when there is no training data: assume a ticket clears by the next daily export.
_DEFAULT_HOURS = 24.0


def build_clearance_cases(snapshots: DataFrame) -> DataFrame:
    """Return one row per ticket with its ``actual_hours`` and features from its first snapshot."""
    return compute_ticket_spans(
        snapshots, "category", "classification", "group_id", "reported_at"
    ).withColumns(
        {
            "age": age_band("first_seen"),
            "standalone": is_standalone(),
            "actual_hours": hours_between("first_seen", "cleared_at"),
        }
    )


def fit_clearance_model(cases: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression to the log of hours to clearance, using only cleared tickets."""
    examples = (
        cases.filter(col("cleared_at").isNotNull())
        .groupBy(*FEATURES)
        .agg(avg(log("actual_hours")).alias("label"), count("*").alias("weight"))
    )
    estimator = LinearRegression(
        weightCol="weight", regParam=0.005, standardization=False, maxIter=30, tol=1e-4
    )
    return fit_categorical_model(examples, FEATURES, estimator)


def predict_clearance_time(snapshots: DataFrame, predict_from: date) -> DataFrame:
    """Predict hours to clearance for tickets first seen on or after ``predict_from``.

    The model is trained only on earlier snapshots.
    """
    cutoff = timestamp_ntz_lit(predict_from)
    model = fit_clearance_model(
        build_clearance_cases(snapshots.filter(col("as_of") < cutoff))
    )
    scored = build_clearance_cases(snapshots).filter(col("first_seen") >= cutoff)
    hours = lit(_DEFAULT_HOURS)
    if model:
        scored = model.transform(scored)
        hours = exp("prediction")
    return scored.select(
        *TICKET_KEY, "first_seen", "actual_hours", hours.alias("predicted_hours")
    )
