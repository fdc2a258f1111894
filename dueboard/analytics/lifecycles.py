"""Ticket lifecycle metrics, from first observation to clearance.

Exports contain only open tickets, so a ticket is considered cleared at its mailbox's first
snapshot after it was last seen.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    max_by,
    min_by,
    product,
    try_divide,
    when,
)

from dueboard.functions.columns import first_matching_name
from dueboard.functions.times import to_calendar_date, week_start
from dueboard.layout import SNAPSHOT_KEY, TICKET_KEY
from dueboard.operators.filters import is_level3, is_overdue, with_parsed_deadline
from dueboard.operators.snapshots import (
    earliest_sighting,
    latest_sighting,
    aggregate_per_ticket,
    ticket_sightings,
    snapshot_calendar,
    ticket_window,
)
from dueboard.rules import REPORT_RULES, ReportRules


def build_ticket_lifecycles(df: DataFrame) -> DataFrame:
    """Return one row per ticket with its first-seen, breach and clearance times and reopen count.

    A ticket is reopened when it reappears after being absent from a snapshot. Days without a
    snapshot do not count as an absence.
    """
    flagged_df = with_parsed_deadline(df).withColumn("is_overdue", is_overdue())
    previous_seen_at = lag("as_of").over(ticket_window())
    return (
        ticket_sightings(flagged_df, "queue", "is_overdue")
        .join(snapshot_calendar(df), list(SNAPSHOT_KEY))
        .withColumn("came_back", previous_seen_at != col("previous_as_of"))
        .groupBy(*TICKET_KEY)
        .agg(
            F.min("as_of").alias("first_seen"),
            F.max("as_of").alias("last_seen"),
            count("*").alias("sightings"),
            max_by("next_as_of", "as_of").alias("cleared_at"),
            count_if("came_back").alias("reopenings"),
            F.min(when(col("is_overdue"), col("as_of"))).alias("first_overdue_at"),
            min_by("queue", "as_of").alias("first_queue"),
            max_by("queue", "as_of").alias("last_queue"),
        )
    )


def compute_weekly_sla_compliance(
    df: DataFrame, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Count cleared Level 3 tickets by SLA outcome, per mailbox, week and region.

    A ticket is 'unclear' if its deadline fell between its last observation and its clearance.
    ``met_share`` is computed over met and missed tickets only.
    """
    last_record = latest_sighting("queue", "order_status", "region", "deadline")
    cleared_df = (
        aggregate_per_ticket(df, last_record.alias("last"))
        .select("mailbox_id", "last.*")
        .filter(is_level3(rules) & col("region").isNotNull())
        .join(
            snapshot_calendar(df).filter(col("next_as_of").isNotNull()),
            list(SNAPSHOT_KEY),
        )
    )
    outcome_conditions = {
        "undated": col("deadline").isNull(),
        "missed": is_overdue(),
        "met": col("deadline") >= col("next_as_of"),
    }
    return (
        with_parsed_deadline(cleared_df)
        .withColumn("outcome", first_matching_name(outcome_conditions, "unclear"))
        .groupBy("mailbox_id", week_start("next_as_of").alias("week_start"), "region")
        .agg(
            count("*").alias("cleared"),
            *(
                count_if(col("outcome") == name).alias(name)
                for name in ("met", "missed", "unclear", "undated")
            ),
        )
        .withColumn("met_share", try_divide("met", col("met") + col("missed")))
    )


def compute_ticket_spans(df: DataFrame, *columns: str) -> DataFrame:
    """Return each ticket's ``first_seen``, ``last_seen``, ``cleared_at`` and initial ``columns``.

    ``predates_archive`` flags tickets in a mailbox's first snapshot, whose true start is unknown.
    """
    first_snapshot = F.min("as_of").over(Window.partitionBy("mailbox_id"))
    calendar_df = snapshot_calendar(df).withColumn("first_snapshot", first_snapshot)
    first_record = earliest_sighting(*columns).alias("first")
    return (
        aggregate_per_ticket(df, first_record, F.max("as_of").alias("as_of"))
        .join(calendar_df, list(SNAPSHOT_KEY))
        .select(
            *TICKET_KEY,
            col("first.as_of").alias("first_seen"),
            col("as_of").alias("last_seen"),
            col("next_as_of").alias("cleared_at"),
            (col("first.as_of") == col("first_snapshot")).alias("predates_archive"),
            *(f"first.{name}" for name in columns),
        )
    )


def compute_ticket_survival_curve(df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of tickets by days open, per category.

    Tickets that have not cleared yet are right-censored at their last observation.
    """
    end_time = coalesce("cleared_at", "last_seen")
    category_window = Window.partitionBy("category")
    at_risk_window = category_window.orderBy(desc("open_days"))
    at_risk = F.sum(col("cleared") + col("censored")).over(at_risk_window)
    conditional_survival = 1 - col("cleared") / col("at_risk")
    return (
        compute_ticket_spans(df, "category")
        .filter(~col("predates_archive") & col("category").isNotNull())
        .groupBy(
            "category",
            datediff(to_calendar_date(end_time), to_calendar_date("first_seen")).alias(
                "open_days"
            ),
        )
        .agg(
            count("cleared_at").alias("cleared"),
            count_if(col("cleared_at").isNull()).alias("censored"),
        )
        .select(
            "category", "open_days", at_risk.alias("at_risk"), "cleared", "censored"
        )
        .withColumn(
            "survival",
            product(conditional_survival).over(category_window.orderBy("open_days")),
        )
    )
