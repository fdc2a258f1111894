"""Forecast each desk's Level 3 backlog for staff planning."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    lit,
    median,
    sequence,
    struct,
    try_divide,
)

from dueboard.operators.snapshots import report_date_window, keep_latest_per_day
from dueboard.report.summary import compute_summary_kpis
from dueboard.rules import REPORT_RULES, ReportRules
from dueboard.session import materialize


def forecast_open_backlog(
    tickets_df: DataFrame,
    predict_from: date,
    horizon_days: int = 7,
    rules: ReportRules = REPORT_RULES,
) -> DataFrame:
    """Forecast open ticket counts for ``horizon_days`` days, with actuals where available.

    A backlog spikes after an outage and reverts to the desk's baseline, its median. The forecast
    is that baseline plus the last observed deviation, decayed daily by an AR(1) coefficient fitted
    across all desks. Only dates before ``predict_from`` are used for fitting.
    """
    counts_df = keep_latest_per_day(compute_summary_kpis(tickets_df, rules=rules))
    counts_df = materialize(
        counts_df.select("mailbox_id", "report_date", "open_count"), "open-counts"
    )
    history_df = (
        counts_df.filter(col("report_date") < predict_from)
        .withColumn(
            "level", median("open_count").over(Window.partitionBy("mailbox_id"))
        )
        .withColumn("excess", col("open_count") - col("level"))
    )
    days_ahead = datediff("forecast_date", "last.report_date")
    forecast = col("last.level") + col("last.excess") * F.pow(
        _fit_ar1_coefficient(history_df), days_ahead
    )
    actuals_df = counts_df.toDF("mailbox_id", "forecast_date", "actual_count")
    return (
        history_df.groupBy("mailbox_id")
        .agg(F.max(struct("report_date", "level", "excess")).alias("last"))
        .withColumn("offset", explode(sequence(lit(0), lit(horizon_days - 1))))
        .withColumn("forecast_date", date_add(lit(predict_from), col("offset")))
        .join(actuals_df, ["mailbox_id", "forecast_date"], "left")
        .select(
            "mailbox_id",
            "forecast_date",
            "actual_count",
            forecast.alias("forecast_count"),
        )
    )


def _fit_ar1_coefficient(history_df: DataFrame) -> float:
    """Fit the AR(1) coefficient of ``excess`` by weighted least squares, clipped to [0, 1].

    Observations are weighted inversely to their desk's baseline so large desks do not dominate.
    """
    lagged_excess = F.max("excess").over(report_date_window().rangeBetween(-1, -1))
    weighted_lag = col("day_before") / (col("level") + 1)
    slope = try_divide(
        F.sum(weighted_lag * col("excess")), F.sum(weighted_lag * col("day_before"))
    )
    (coefficient,) = (
        history_df.withColumn("day_before", lagged_excess).agg(slope).first()
    )
    # Round to mask floating-point differences caused by the order of partial aggregation.
    return round(min(max(coefficient or 0.0, 0.0), 1.0), 4)
