"""Predicates and filters for ticket rows.

The ``is_*`` predicates expect a parsed ``deadline`` column; the DataFrame filters parse it
themselves. String comparisons are exact: 'ssod' and 'SSOD ' do not match the queue 'SSOD'.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from dueboard.functions.columns import built_once
from dueboard.functions.deadlines import sla_cutoff
from dueboard.functions.times import to_calendar_date, parse_day_first
from dueboard.rules import REPORT_RULES, ReportRules

UNKNOWN_LINE_ID = "0000000"


def with_parsed_deadline(df: DataFrame) -> DataFrame:
    """Convert ``deadline`` to a timestamp, whether it is a string or already parsed."""
    return df.withColumn("deadline", _parse_time_column("deadline"))


def filter_valid_time(df: DataFrame, col_name: str) -> DataFrame:
    """Parse ``col_name`` as a timestamp and drop rows where it is null or invalid.

    Predicate pushdown inlines a computed column into every filter on it, which would parse each
    string several times. Producing the column with a generator (``explode``) prevents this.
    """
    parsed_df = df.withColumn(col_name, explode(array(_parse_time_column(col_name))))
    return parsed_df.filter(col(col_name).isNotNull())


def known_line_id() -> Column:
    """Return the subscriber line ID, or null if it is the ``UNKNOWN_LINE_ID`` placeholder."""
    return when(col("line_id") != UNKNOWN_LINE_ID, col("line_id"))


def is_active(rules: ReportRules = REPORT_RULES) -> Column:
    """True if the work order is not cancelled. A null status counts as active."""
    return ~col("order_status").eqNullSafe(rules.cancelled_status)


def is_active_in(queue: str, rules: ReportRules = REPORT_RULES) -> Column:
    """True if the row is active and assigned to ``queue``. Never null."""
    return col("queue").eqNullSafe(queue) & is_active(rules)


@built_once
def is_level3(rules: ReportRules = REPORT_RULES) -> Column:
    """True if the row belongs to the Level 3 backlog. Never null."""
    return is_active_in(rules.level3_queue, rules)


def is_standalone() -> Column:
    """True if the ticket is not linked to a group outage. A blank group ID counts as linked."""
    return col("group_id").isNull()


def is_overdue() -> Column:
    """True if the deadline is at or before the snapshot timestamp."""
    return col("deadline") <= col("as_of")


def is_due_by_today() -> Column:
    """True if the deadline is on or before the snapshot date, ignoring the time of day."""
    return to_calendar_date("deadline") <= to_calendar_date("as_of")


def is_linked_and_due(rules: ReportRules = REPORT_RULES) -> Column:
    """True if the ticket is linked to a group outage and is breached or due by the SLA cutoff."""
    return ~is_standalone() & (col("deadline") <= sla_cutoff("as_of", rules))


def filter_active_in_queue(
    df: DataFrame, queue: str, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Return the rows in ``queue`` that are not cancelled."""
    return df.filter(is_active_in(queue, rules))


def filter_standalone_in_queue(
    df: DataFrame, queue: str, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Return active rows in ``queue`` with no linked group outage, regardless of deadline."""
    return filter_active_in_queue(df, queue, rules).filter(is_standalone())


def filter_standalone_with_deadline(df: DataFrame) -> DataFrame:
    """Return rows with a valid deadline and no linked group outage."""
    return filter_valid_time(df.filter(is_standalone()), "deadline")


def due_by_today(df: DataFrame) -> DataFrame:
    """Return rows due on or before their snapshot date."""
    return filter_valid_time(df, "deadline").filter(is_due_by_today())


def filter_group_linked_due(
    df: DataFrame, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Return outage-linked rows due by the SLA cutoff, regardless of queue or status."""
    return filter_valid_time(df, "deadline").filter(is_linked_and_due(rules))


def filter_level3_breaches(
    df: DataFrame, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Return overdue Level 3 rows with a non-null ``ticket_id``."""
    backlog_df = df.filter(is_level3(rules) & col("ticket_id").isNotNull())
    return filter_valid_time(backlog_df, "deadline").filter(is_overdue())


@built_once
def _parse_time_column(col_name: str) -> Column:
    return parse_day_first(col_name)
