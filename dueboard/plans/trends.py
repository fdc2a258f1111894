"""Backlog and technician trend queries."""

from pyspark.sql import DataFrame, SparkSession

from dueboard.analytics import backlog, sketches, technicians
from dueboard.session import materialize
from dueboard.sources.tables import read_archive


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open and due counts with their deltas and a weekly average."""
    return backlog.kpi_trend(read_archive(spark, data_dir))


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics that changed in a same-day rerun."""
    return backlog.get_report_revisions(read_archive(spark, data_dir))


def backlog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily backlog of all mailboxes as a cube over region, queue and category."""
    return backlog.backlog_cube(read_archive(spark, data_dir))


def backlog_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a region's backlog was at least double its rolling median."""
    return backlog.detect_backlog_spikes(read_archive(spark, data_dir))


def overdue_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket breached tickets by time overdue, with the median and maximum."""
    return backlog.overdue_ageing(read_archive(spark, data_dir))


def cutoff_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the due-soon metrics under twelve alternative cutoffs."""
    return backlog.simulate_cutoffs(read_archive(spark, data_dir))


def technician_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all active tickets per technician, including those excluded from the report."""
    return technicians.compute_technician_workload(read_archive(spark, data_dir))


def overdue_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find technicians on the overdue list for at least three consecutive days."""
    return technicians.find_overdue_streaks(read_archive(spark, data_dir))


def top_overdue_technicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three technicians by overdue ticket count, per mailbox and week."""
    return technicians.rank_overdue_technicians(read_archive(spark, data_dir))


def approx_affected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct lines with a fault by merging stored sketches per region and week."""
    sketches_df = materialize(
        sketches.build_line_sketches(read_archive(spark, data_dir)), "line-sketches"
    )
    return sketches.approx_affected_lines(sketches_df)


def approx_rolling_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate overdue tickets over a rolling four-week window, by day and category."""
    return sketches.approx_rolling_breaches(read_archive(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ticket age quantiles of the Level 3 backlog, by day and category."""
    return sketches.approx_age_quantiles(read_archive(spark, data_dir))


def approx_chronic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lines that recur frequently in each mailbox's exports."""
    return sketches.approx_chronic_lines(read_archive(spark, data_dir))
