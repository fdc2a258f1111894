"""Ticket, line and outage history queries over the snapshot archive."""

from pyspark.sql import DataFrame, SparkSession

from dueboard.analytics import changes, faults, lifecycles, outages
from dueboard.sources.tables import read_archive


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets added, removed or changed in each snapshot."""
    return changes.snapshot_changes(read_archive(spark, data_dir))


def backlog_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each change in the Level 3 backlog into inflow and outflow."""
    return changes.backlog_flow(read_archive(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count day-over-day transitions between deadline statuses."""
    return changes.status_transitions(read_archive(spark, data_dir))


def queue_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize handoffs between queues, including wait times and bounce-backs."""
    return changes.summarize_queue_handoffs(read_archive(spark, data_dir))


def deadline_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every deadline change, flagging those that masked an SLA breach."""
    return changes.deadline_changes(read_archive(spark, data_dir))


def ticket_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ticket's lifecycle in a single row."""
    return lifecycles.build_ticket_lifecycles(read_archive(spark, data_dir))


def sla_compliance_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of cleared tickets that met their deadline, by week and region."""
    return lifecycles.compute_weekly_sla_compliance(read_archive(spark, data_dir))


def ticket_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of tickets still open after each number of days, by category."""
    return lifecycles.compute_ticket_survival_curve(read_archive(spark, data_dir))


def repeat_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find faults that occur within 30 days of a previous fault on the same line."""
    return faults.find_repeat_faults(read_archive(spark, data_dir))


def unlinked_fault_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of standalone faults that may indicate an undeclared outage."""
    return faults.detect_unlinked_fault_bursts(read_archive(spark, data_dir))


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration, scope and impact of each group outage."""
    return outages.compute_outage_impact(read_archive(spark, data_dir))


def outage_link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find standalone tickets that likely belong to an open outage."""
    return outages.find_outage_link_candidates(read_archive(spark, data_dir))


def outage_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outages into connected components based on shared lines."""
    return outages.cluster_outages(read_archive(spark, data_dir))
