"""Deadline classification relative to the snapshot time.

A ticket's displayed status and its backlog bucket follow separate rules that differ in two
cases. A deadline later on the snapshot date is 'not overdue' but 'due_soon'; a deadline
exactly equal to the snapshot time is 'overdue' but has no bucket.
"""

from pyspark.sql import Column
from pyspark.sql.functions import date_add, when

from dueboard.functions.columns import ColumnOrName, as_column
from dueboard.functions.times import to_calendar_date, hours_interval
from dueboard.rules import REPORT_RULES, ReportRules

# Values of the report's status column.
SLA_STATUSES = ("unknown", "overdue", "will be overdue tomorrow at 4", "not overdue")


def sla_cutoff(as_of: ColumnOrName, rules: ReportRules = REPORT_RULES) -> Column:
    """Return the end of the warning period: by default 16:00 the next day, including weekends."""
    cutoff_date = date_add(to_calendar_date(as_of), rules.cutoff_days)
    return cutoff_date.cast("timestamp_ntz") + hours_interval(rules.cutoff_hour)


def sla_status(
    deadline: ColumnOrName, as_of: ColumnOrName, rules: ReportRules = REPORT_RULES
) -> Column:
    """Return the deadline status displayed for each ticket, one of ``SLA_STATUSES``."""
    deadline = as_column(deadline)
    as_of = as_column(as_of)
    unknown, overdue, at_risk, not_overdue = SLA_STATUSES
    return (
        when(deadline.isNull(), unknown)
        .when(deadline <= as_of, overdue)
        .when(
            (to_calendar_date(deadline) > to_calendar_date(as_of))
            & (deadline <= sla_cutoff(as_of, rules)),
            at_risk,
        )
        .otherwise(not_overdue)
    )


def deadline_bucket(
    deadline: ColumnOrName, as_of: ColumnOrName, rules: ReportRules = REPORT_RULES
) -> Column:
    """Return the backlog matrix bucket for a deadline, or null if none applies."""
    deadline = as_column(deadline)
    as_of = as_column(as_of)
    future_bucket = when(deadline <= sla_cutoff(as_of, rules), "due_soon").otherwise(
        "on_track"
    )
    return when(deadline < as_of, "breached").when(deadline > as_of, future_bucket)
