"""Models trained on the earlier part of the archive and applied to the later part."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dueboard.models import (
    breach,
    classification,
    clearance_chain,
    clearance_time,
    forecast,
    profiles,
)
from dueboard.sources.tables import read_archive

# Default prediction start dates. Data from these dates onward is excluded from training.
PREDICT_FROM = date(2024, 3, 25)
FORECAST_FROM = date(2024, 4, 1)


def predict_deadline_breach(
    spark: SparkSession, data_dir: str, predict_from: date = PREDICT_FROM
) -> DataFrame:
    """Predict the probability that each due-soon ticket is overdue in the next day's export."""
    return breach.predict_deadline_breach(read_archive(spark, data_dir), predict_from)


def predict_clearance_time(
    spark: SparkSession, data_dir: str, predict_from: date = PREDICT_FROM
) -> DataFrame:
    """Predict how many hours each new ticket will remain in the exports."""
    return clearance_time.predict_clearance_time(
        read_archive(spark, data_dir), predict_from
    )


def suggest_classification(
    spark: SparkSession, data_dir: str, predict_from: date = PREDICT_FROM
) -> DataFrame:
    """Predict the most likely cause of each new ticket from its remark and category."""
    return classification.suggest_classification(
        read_archive(spark, data_dir), predict_from
    )


def forecast_open_backlog(
    spark: SparkSession, data_dir: str, predict_from: date = FORECAST_FROM
) -> DataFrame:
    """Forecast each mailbox's Level 3 backlog over a seven-day horizon."""
    return forecast.forecast_open_backlog(read_archive(spark, data_dir), predict_from)


def expected_days_to_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days until a ticket clears, given its mailbox, queue and overdue status."""
    return clearance_chain.expected_days_to_clear(read_archive(spark, data_dir))


def cluster_technician_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group technicians into four clusters by backlog composition."""
    return profiles.cluster_technician_profiles(read_archive(spark, data_dir))
