"""Operators for snapshots and for tracking tickets across them.

A *snapshot* is the complete list of a desk's open tickets at one ``as_of``. A desk's *daily
snapshot* is its latest snapshot on a calendar date. A *sighting* is a ticket's deduplicated record
in a snapshot: the row with the lowest ``row_no``, since an export may contain duplicates.

The data can be heavily skewed by desk, snapshot or duplicated ticket. These operators therefore
aggregate before applying window functions, so window partitions hold at most one row per snapshot.
Calendars grow with the number of desks, so joins with them have no broadcast hint: Spark
broadcasts them while they are small and otherwise splits the skewed partitions of large snapshots.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bitwise_not,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from dueboard.functions.columns import all_not_null
from dueboard.functions.times import to_calendar_date, is_in_dates, timestamp_ntz_lit
from dueboard.layout import SNAPSHOT_KEY, TICKET_KEY
from dueboard.operators.ordered import top_n_per_group
from dueboard.session import partition_count_for_rows

_ROWS_PER_BLOCK = 100_000


def as_snapshot(
    export_df: DataFrame, as_of: datetime | str, mailbox_id: int = 0
) -> DataFrame:
    """Add the snapshot key to a single export: ``mailbox_id`` and a timezone-naive ``as_of``."""
    return export_df.withColumns(
        {"mailbox_id": lit(mailbox_id).cast("long"), "as_of": timestamp_ntz_lit(as_of)}
    )


def snapshot_day(df: DataFrame) -> Column:
    """Return the snapshot date, using the ``snapshot_date`` partition column if present."""
    return (
        col("snapshot_date")
        if "snapshot_date" in df.columns
        else to_calendar_date("as_of")
    )


def filter_snapshot_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter to the given snapshot dates, allowing predicate pushdown and partition pruning."""
    return df.filter(is_in_dates("as_of", days) & snapshot_day(df).isin(list(days)))


def desk_window() -> WindowSpec:
    """Return a window partitioned by desk and ordered by snapshot time."""
    return Window.partitionBy("mailbox_id").orderBy("as_of")


def report_date_window(*keys: str) -> WindowSpec:
    """Return a window per desk and ``keys``, ordered by report date. Range offsets are in days."""
    return Window.partitionBy("mailbox_id", *keys).orderBy(unix_date("report_date"))


def ticket_window() -> WindowSpec:
    """Return a window partitioned by ticket and ordered by snapshot time."""
    return Window.partitionBy(*TICKET_KEY).orderBy("as_of")


def distinct_snapshots(df: DataFrame) -> DataFrame:
    """Return the distinct non-null snapshot keys in ``df``."""
    # Joins infer this filter on only some branches. Adding it to all lets Spark reuse a single scan.
    return df.filter(all_not_null(*SNAPSHOT_KEY)).select(*SNAPSHOT_KEY).distinct()


def snapshot_calendar(df: DataFrame) -> DataFrame:
    """Return one row per snapshot, with ``snapshot_no``, ``previous_as_of`` and ``next_as_of``."""
    window = desk_window()
    calendar_cols = {
        "snapshot_no": row_number().over(window),
        "previous_as_of": lag("as_of").over(window),
        "next_as_of": lead("as_of").over(window),
    }
    return distinct_snapshots(df).withColumns(calendar_cols)


def daily_calendar(df: DataFrame) -> DataFrame:
    """Return one row per daily snapshot; ``next_as_of`` is the next day's snapshot time, or null."""
    next_as_of = lead("as_of").over(desk_window())
    is_next_day = datediff(to_calendar_date(next_as_of), "report_date") == 1
    daily_df = keep_latest_per_day(distinct_snapshots(df))
    return daily_df.withColumn("next_as_of", when(is_next_day, next_as_of))


def keep_latest_per_day(snapshots_df: DataFrame) -> DataFrame:
    """Keep the latest row per desk and day and add ``report_date``. Expects one row per snapshot."""
    return (
        snapshots_df.withColumn("_next", lead("as_of").over(desk_window()))
        .withColumn("report_date", to_calendar_date("as_of"))
        .filter(~to_calendar_date("_next").eqNullSafe(col("report_date")))
        .drop("_next")
    )


def superseded_snapshots(df: DataFrame) -> DataFrame:
    """Return the keys of snapshots superseded by a later one for the same desk and date."""
    calendar_df = snapshot_calendar(df)
    return calendar_df.filter(
        to_calendar_date("next_as_of") == to_calendar_date("as_of")
    ).select(*SNAPSHOT_KEY)


def keep_daily_snapshots(df: DataFrame, superseded_df: DataFrame) -> DataFrame:
    """Keep the rows of daily snapshots and add ``report_date``.

    Same-day reruns are rare, so an anti join against ``superseded_snapshots`` has a far smaller
    right side than a semi join against the daily snapshots. Compute ``superseded_df`` from the
    unfiltered archive: a later snapshot supersedes an earlier one even if all of its rows were
    filtered out of ``df``.
    """
    daily_df = df.join(superseded_df, list(SNAPSHOT_KEY), "left_anti")
    return daily_df.withColumn("report_date", to_calendar_date("as_of"))


def ticket_sightings(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to one row per snapshot and ticket, returning its keys and ``columns``."""
    tickets_df = df.filter(col("ticket_id").isNotNull())
    deduplicated_df = top_n_per_group(
        tickets_df, ["ticket_id", *SNAPSHOT_KEY], [asc("row_no")]
    )
    return deduplicated_df.select(*TICKET_KEY, "as_of", *columns)


def earliest_sighting(*columns: str) -> Column:
    """Aggregate a ticket's rows to a struct of ``as_of`` and ``columns`` from its earliest record."""
    return F.min(struct("as_of", "row_no", *columns))


def latest_sighting(*columns: str) -> Column:
    """Aggregate a ticket's rows to a struct of ``as_of`` and ``columns`` from its latest record."""
    return F.max(struct("as_of", bitwise_not("row_no").alias("precedence"), *columns))


def aggregate_per_ticket(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per ticket, dropping rows with a null ``ticket_id``, such as footers."""
    return df.filter(col("ticket_id").isNotNull()).groupBy(*TICKET_KEY).agg(*aggregates)


def ticket_transitions(
    df: DataFrame, calendar_df: DataFrame, state: Column
) -> DataFrame:
    """Compare each ticket's state between every snapshot and its ``next_as_of``.

    Returns one row per snapshot pair (``previous_as_of``, ``as_of``) and ticket present in either
    snapshot, with its ``state`` in ``before`` and ``after``. Null means the ticket is absent from
    that snapshot, so ``state`` itself must never be null. Each row is replicated to both pairs its
    snapshot belongs to, so aggregation replaces a separate deduplication and self-join.

    The grouping keys are nearly unique, so the partition count scales with the row count. Rows are
    salted by ``row_no`` block for the calendar join, which spreads a large snapshot across many
    tasks. Tickets are first deduplicated within each block.
    """
    pairs_df = calendar_df.filter(col("next_as_of").isNotNull()).select(
        "mailbox_id",
        col("as_of").alias("_from"),
        col("next_as_of").alias("_to"),
        explode(array("as_of", "next_as_of")).alias("as_of"),
    )

    def state_at(as_of_col: str) -> Column:
        return min_by("_state", when(col("as_of") == col(as_of_col), col("row_no")))

    block_keys = [*SNAPSHOT_KEY, "_block"]
    transition_keys = ["ticket_id", "mailbox_id", "_from", "_to"]
    num_partitions = partition_count_for_rows(df.sparkSession, df.count())
    tickets_df = df.filter(col("ticket_id").isNotNull()).select(
        *SNAPSHOT_KEY,
        floor(coalesce("row_no", lit(0)) / _ROWS_PER_BLOCK).alias("_block"),
        "ticket_id",
        "row_no",
        state.alias("_state"),
    )
    block_pairs_df = (
        tickets_df.select(*block_keys).distinct().join(pairs_df, list(SNAPSHOT_KEY))
    )
    return (
        tickets_df.repartition(num_partitions, *block_keys)
        .groupBy(*block_keys, "ticket_id")
        .agg(
            min_by("_state", "row_no").alias("_state"), F.min("row_no").alias("row_no")
        )
        # A shuffle hash join avoids a sort, and each task holds only the pairs for its own blocks.
        .join(block_pairs_df.hint("shuffle_hash"), block_keys)
        .drop("_block")
        .repartition(num_partitions, *transition_keys)
        .groupBy(*transition_keys)
        .agg(state_at("_from").alias("before"), state_at("_to").alias("after"))
        .withColumnsRenamed({"_from": "previous_as_of", "_to": "as_of"})
    )
