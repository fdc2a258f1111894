"""Queries that build the deadline report and its email for every archived snapshot."""

from pyspark.sql import DataFrame, SparkSession

from dueboard.layout import MAILED_TABLES
from dueboard.report import counts, digest, summary, tickets
from dueboard.sources.tables import read_archive


def all_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export row with its parsed deadline and SLA status."""
    return tickets.all_tickets(read_archive(spark, data_dir))


def active_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open Level 3 rows that make up the data sheet."""
    return tickets.active_tickets(read_archive(spark, data_dir))


def technician_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each technician's standalone Level 3 tickets, most urgent first."""
    return tickets.build_technician_worklists(read_archive(spark, data_dir))


def backlog_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breached, due-soon and on-track tickets by region and technician, with totals."""
    return counts.backlog_matrix(read_archive(spark, data_dir))


def group_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count at-risk tickets linked to outages, by region and outage class, with totals."""
    return counts.group_outages(read_archive(spark, data_dir))


def overdue_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Level 3 tickets due by end of day, by region and technician, with totals."""
    return counts.overdue_today(read_archive(spark, data_dir))


def queue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CSOD queue's standalone tickets by classification, with a grand total."""
    return counts.queue_breakdown(read_archive(spark, data_dir))


def stacked_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four count tables as one long-format table in a single scan."""
    return counts.stacked_report_rows(read_archive(spark, data_dir))


def region_label_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive report rows with the same region label."""
    return counts.region_label_runs(read_archive(spark, data_dir))


def summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five summary KPIs as numeric columns."""
    return summary.compute_summary_kpis(read_archive(spark, data_dir))


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the five KPIs as labelled rows for the summary sheet."""
    return summary.summary_table(summary_kpis(spark, data_dir))


def html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the email's three tables as HTML."""
    archive_df = read_archive(spark, data_dir)
    return digest.html_tables(
        counts.stacked_report_rows(archive_df, tables=MAILED_TABLES)
    )


def report_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the email's subject, headline metrics and body."""
    return digest.digest_of_lines(
        counts.build_mail_report_lines(read_archive(spark, data_dir))
    )
