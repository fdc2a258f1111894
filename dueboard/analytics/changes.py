"""Change data capture for tickets, derived by comparing full snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from dueboard.functions.columns import any_of, first_matching_name, matching_names
from dueboard.functions.deadlines import SLA_STATUSES, sla_status
from dueboard.functions.times import hours_between, parse_day_first
from dueboard.layout import SNAPSHOT_KEY, TICKET_KEY
from dueboard.operators.filters import is_level3, with_parsed_deadline
from dueboard.operators.snapshots import (
    daily_calendar,
    ticket_sightings,
    snapshot_calendar,
    ticket_transitions,
    ticket_window,
)
from dueboard.rules import REPORT_RULES, ReportRules

TRACKED_FIELDS = (
    "classification",
    "deadline",
    "group_id",
    "order_status",
    "queue",
    "region",
    "technician",
)


def snapshot_changes(df: DataFrame) -> DataFrame:
    """Return a change feed of added, removed and changed tickets, with the changed fields."""
    before, after = col("before"), col("after")
    field_changed = {
        name: ~before[name].eqNullSafe(after[name]) for name in TRACKED_FIELDS
    }
    # A reformatted deadline is not a change. Only the few strings that differ need to be parsed.
    old_deadline, new_deadline = (
        parse_day_first(state["deadline"]) for state in (before, after)
    )
    field_changed["deadline"] &= ~old_deadline.eqNullSafe(new_deadline)
    change_kind = first_matching_name(
        {"added": before.isNull(), "removed": after.isNull()}, "changed"
    )
    changed_fields = when(
        change_kind == "changed", matching_names(field_changed)
    ).otherwise(array())
    return (
        ticket_transitions(df, snapshot_calendar(df), struct(*TRACKED_FIELDS))
        .filter((change_kind != "changed") | any_of(field_changed.values()))
        .select(
            *SNAPSHOT_KEY,
            "ticket_id",
            "previous_as_of",
            change_kind.alias("change_kind"),
            changed_fields.alias("changed_fields"),
        )
    )


def backlog_flow(df: DataFrame, rules: ReportRules = REPORT_RULES) -> DataFrame:
    """Break down each change in the Level 3 backlog into ticket inflows and outflows.

    ``opening + arrived + moved_in - cleared - moved_out = closing``. A ticket moves in or out
    when it is present in both snapshots but is Level 3 in only one.
    """
    was_in_backlog = col("before")
    is_in_backlog = col("after")
    flow_conditions = {
        "opening": was_in_backlog,
        "arrived": is_in_backlog & was_in_backlog.isNull(),
        "moved_in": is_in_backlog & ~was_in_backlog,
        "cleared": was_in_backlog & is_in_backlog.isNull(),
        "moved_out": was_in_backlog & ~is_in_backlog,
        "closing": is_in_backlog,
    }
    calendar_df = snapshot_calendar(df)
    counts_df = (
        ticket_transitions(df, calendar_df, is_level3(rules))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in flow_conditions.items()
            )
        )
    )
    snapshot_pairs_df = calendar_df.select(*SNAPSHOT_KEY, "previous_as_of").dropna()
    return snapshot_pairs_df.join(counts_df, list(SNAPSHOT_KEY), "left").fillna(
        0, list(flow_conditions)
    )


def status_transitions(df: DataFrame, rules: ReportRules = REPORT_RULES) -> DataFrame:
    """Count day-over-day SLA status transitions per mailbox, with 'gone' for removed tickets."""
    # Encode statuses as their position in this list so that Spark can aggregate without sorting.
    statuses = lit(list(SLA_STATUSES))
    status_code = array_position(statuses, sla_status("deadline", "as_of", rules)).cast(
        "int"
    )

    def decode_status(code_col: str, alias: str) -> Column:
        return coalesce(get(statuses, col(code_col) - 1), lit("gone")).alias(alias)

    from_status_window = Window.partitionBy("mailbox_id", "from_status")
    return (
        ticket_transitions(with_parsed_deadline(df), daily_calendar(df), status_code)
        .filter(col("before").isNotNull())
        .groupBy(
            "mailbox_id",
            decode_status("before", "from_status"),
            decode_status("after", "to_status"),
        )
        .agg(count("*").alias("moves"))
        .withColumn("share", col("moves") / F.sum("moves").over(from_status_window))
    )


def summarize_queue_handoffs(df: DataFrame) -> DataFrame:
    """Summarize handoffs between queues: counts, mean wait and bounces to an earlier queue."""
    history_window = ticket_window()
    first_entered_at = F.min("as_of").over(Window.partitionBy(*TICKET_KEY, "to_queue"))
    queue_entries_df = (
        ticket_sightings(df, "queue")
        .filter(col("queue").isNotNull())
        .withColumn("from_queue", lag("queue").over(history_window))
        .withColumnRenamed("queue", "to_queue")
        .filter(~col("from_queue").eqNullSafe(col("to_queue")))
    )
    return (
        queue_entries_df.withColumn(
            "wait", hours_between(lag("as_of").over(history_window), "as_of")
        )
        .withColumn("is_bounce", first_entered_at < col("as_of"))
        .filter(col("from_queue").isNotNull())
        .groupBy("mailbox_id", "from_queue", "to_queue")
        .agg(
            count("*").alias("handoffs"),
            count_distinct("ticket_id").alias("tickets"),
            count_if("is_bounce").alias("bounces"),
            avg("wait").alias("mean_wait_hours"),
        )
    )


def deadline_changes(df: DataFrame) -> DataFrame:
    """Return all deadline changes. ``hides_breach`` flags a past deadline moved into the future."""
    history_window = ticket_window()
    old_deadline = col("old_deadline")
    new_deadline = col("deadline")
    as_of = col("as_of")
    return (
        ticket_sightings(with_parsed_deadline(df), "deadline", "technician")
        .filter(new_deadline.isNotNull())
        .withColumn("old_deadline", lag(new_deadline).over(history_window))
        .filter(old_deadline != new_deadline)
        .select(
            *TICKET_KEY,
            "as_of",
            row_number().over(history_window).alias("change_no"),
            "old_deadline",
            new_deadline.alias("new_deadline"),
            hours_between(old_deadline, new_deadline).alias("shift_hours"),
            ((old_deadline <= as_of) & (as_of < new_deadline)).alias("hides_breach"),
            "technician",
        )
    )
