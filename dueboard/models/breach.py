"""Predict which due-soon tickets will be overdue in the next day's export."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from dueboard.functions.deadlines import deadline_bucket
from dueboard.functions.times import to_calendar_date, hours_between
from dueboard.models.features import age_band, fit_categorical_model
from dueboard.operators.filters import is_level3, is_overdue, with_parsed_deadline
from dueboard.operators.snapshots import daily_calendar, ticket_transitions
from dueboard.rules import REPORT_RULES, ReportRules
from dueboard.session import materialize

FEATURES = ("slack", "age", "category", "classification")


def build_breach_cases(
    snapshots: DataFrame, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Build features and a label for each due-soon Level 3 ticket in the daily snapshots.

    ``breached`` indicates whether the ticket is listed as overdue on the next date. It is null if
    the desk has no snapshot on that date. Features use only the ticket's current snapshot row.
    """
    # The strongest signal is whether the deadline falls before the next export, 24 hours later.
    slack = floor(hours_between("as_of", "deadline")) - 24
    features = struct(
        greatest(least(slack, lit(4)), lit(-4)).alias("slack"),
        age_band("as_of").alias("age"),
        "category",
        "classification",
    )
    is_eligible = is_level3(rules) & (
        deadline_bucket("deadline", "as_of", rules) == "due_soon"
    )
    state = struct(
        when(is_eligible, features).alias("case"), is_overdue().alias("overdue")
    )

    # Pair a snapshot that has no next day with itself, so that its cases are not dropped.
    calendar = daily_calendar(snapshots).withColumn(
        "next_as_of", coalesce("next_as_of", "as_of")
    )
    has_next_day = col("as_of") > col("previous_as_of")
    return (
        ticket_transitions(with_parsed_deadline(snapshots), calendar, state)
        .filter(col("before.case").isNotNull())
        .select(
            "mailbox_id",
            to_calendar_date("previous_as_of").alias("report_date"),
            "ticket_id",
            when(has_next_day, col("after.overdue").eqNullSafe(True)).alias("breached"),
            "before.case.*",
        )
    )


def fit_breach_model(cases: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression to the cases whose outcome is known."""
    examples = (
        cases.filter(col("breached").isNotNull())
        .groupBy(*FEATURES, col("breached").cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.002, standardization=False, maxIter=30, tol=1e-4
    )
    return fit_categorical_model(examples, FEATURES, estimator)


def predict_deadline_breach(
    snapshots: DataFrame, predict_from: date, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Score cases on or after ``predict_from``, training only on outcomes known before that date."""
    cases = materialize(build_breach_cases(snapshots, rules), "breach-cases")
    model = fit_breach_model(
        cases.filter(col("report_date") < predict_from - timedelta(days=1))
    )
    scored = cases.filter(col("report_date") >= predict_from)
    probability = lit(0.5)
    if model:
        scored = model.transform(scored)
        probability = 1 - vector_to_array(col("probability"))[0]
    key_columns = ["mailbox_id", "report_date", "ticket_id"]
    return scored.select(
        *key_columns, "breached", probability.alias("breach_probability")
    )
