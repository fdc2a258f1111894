"""Ticket-level tables for the report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, struct, when

from dueboard.functions.columns import all_not_null
from dueboard.functions.deadlines import deadline_bucket, sla_cutoff, sla_status
from dueboard.functions.times import (
    MICROS_PER_HOUR,
    epoch_micros,
    epoch_hours,
    hours_between,
)
from dueboard.layout import SNAPSHOT_KEY, TICKET_COLUMNS
from dueboard.operators.filters import (
    filter_active_in_queue,
    filter_standalone_with_deadline,
    with_parsed_deadline,
)
from dueboard.operators.ordered import rank_in_blocks
from dueboard.rules import REPORT_RULES, ReportRules

_ROWS_PER_BLOCK = 100_000


def all_tickets(
    df: DataFrame, by: Sequence[str] = SNAPSHOT_KEY, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Return every export row with its parsed deadline and SLA status."""
    status = sla_status("deadline", "as_of", rules).alias("sla_status")
    return with_parsed_deadline(df).select(*by, "row_no", *TICKET_COLUMNS, status)


def active_tickets(
    df: DataFrame, by: Sequence[str] = SNAPSHOT_KEY, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Return the Level 3 rows of ``all_tickets``, including duplicate, linked and undated ones."""
    return all_tickets(filter_active_in_queue(df, rules.level3_queue, rules), by, rules)


def build_technician_worklists(
    df: DataFrame, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Rank each technician's standalone Level 3 tickets, most urgent first.

    Ranking is done in hourly deadline blocks to distribute a long worklist across many tasks.
    Deadlines are skewed towards exact hours, so those rows are split further by row number.
    """
    partition_cols = [*SNAPSHOT_KEY, "region", "technician"]
    order_cols = ["deadline", "row_no"]
    assigned_df = filter_active_in_queue(df, rules.level3_queue, rules).filter(
        all_not_null(*partition_cols)
    )
    worklist_df = filter_standalone_with_deadline(assigned_df).select(
        *partition_cols, *order_cols, "ticket_id"
    )
    is_past_hour = epoch_micros("deadline") % MICROS_PER_HOUR != 0
    row_block = when(is_past_hour, 0).otherwise(floor(col("row_no") / _ROWS_PER_BLOCK))
    block_key = struct(epoch_hours("deadline"), is_past_hour, row_block)
    return rank_in_blocks(
        worklist_df, partition_cols, order_cols, block_key, "list_rank"
    ).select(
        *SNAPSHOT_KEY,
        "row_no",
        "region",
        "technician",
        col("list_rank").cast("int"),
        "ticket_id",
        "deadline",
        sla_cutoff("as_of", rules).alias("cutoff"),
        deadline_bucket("deadline", "as_of", rules).alias("bucket"),
        hours_between("as_of", "deadline").alias("hours_left"),
    )
