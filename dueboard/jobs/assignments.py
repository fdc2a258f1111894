"""Ticket assignment history as a type 2 slowly changing dimension (SCD)."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from dueboard.functions.columns import row_hash
from dueboard.functions.numbers import row_total
from dueboard.layout import SNAPSHOT_KEY, TICKET_KEY
from dueboard.operators.runs import run_number
from dueboard.operators.shaping import union_by_name
from dueboard.operators.snapshots import (
    desk_window,
    ticket_sightings,
    distinct_snapshots,
)
from dueboard.session import materialized
from dueboard.sinks.tables import StoredTable, partition_week

ASSIGNMENT_COLUMNS = ("queue", "region", "technician", "order_status")

_VERSIONS_SCHEMA = (
    "mailbox_id bigint, ticket_id string, version_no int, queue string, region string, "
    "technician string, order_status string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "sightings bigint, snapshot_no int, week date"
)
_MERGED_SCHEMA = "mailbox_id bigint, as_of timestamp_ntz, merged_hash bigint, week date"


@dataclass(frozen=True)
class AssignmentHistory:
    """SCD type 2 table with one version per run of consecutive snapshots with the same assignment.

    A version is valid from its first snapshot until the desk's next snapshot after the run. It
    ends when a value changes or the ticket is absent. Versions are partitioned by the week they
    ended, so a daily merge rewrites only current versions and those closed in the current week.
    """

    spark: SparkSession
    path: str

    def catch_up(self, df: DataFrame) -> None:
        """Merge a full archive, rebuilding any desk missing a previously merged snapshot."""
        self._merged.finish_interrupted()
        self._versions.finish_interrupted()
        missing_df = self._merged.read().join(
            distinct_snapshots(df), list(SNAPSHOT_KEY), "left_anti"
        )
        with materialized(missing_df.select("mailbox_id").distinct()) as stale_desks_df:
            for table in (
                () if stale_desks_df.isEmpty() else (self._versions, self._merged)
            ):
                stale_df = table.read().join(stale_desks_df, "mailbox_id", "left_semi")
                table.upsert(stale_df.limit(0), ["mailbox_id"], stale_df)
        self.merge(df)

    def merge(self, df: DataFrame) -> None:
        """Merge the new or changed snapshots in ``df``, each of which must be complete.

        Each desk's history is truncated at its earliest such snapshot and rebuilt from there,
        which makes the merge idempotent and handles late-arriving and corrected snapshots. For
        those, ``df`` must also contain the desk's later snapshots.
        """
        self._merged.finish_interrupted()
        with materialized(self._snapshots_to_merge(df)) as pending_df:
            first_week, missing_count = pending_df.agg(
                F.min("week"), count_if(isnull("hash"))
            ).first()
            if missing_count:
                raise ValueError(
                    "A late snapshot can only be merged along with all later ones"
                )
            if first_week:
                self._rewrite_from(first_week, df, pending_df)
                self._merged.upsert(
                    pending_df.withColumn("merged_hash", col("hash")), SNAPSHOT_KEY
                )

    def read(self) -> DataFrame:
        """Return one row per version; ``valid_to`` is null for current versions."""
        return self._versions.read().drop("snapshot_no", "week")

    def _rewrite_from(
        self, first_week: date, df: DataFrame, pending_df: DataFrame
    ) -> None:
        """Rewrite partitions from ``first_week`` on, continuing the earlier version numbering."""
        self._versions.finish_interrupted()
        weeks = self._versions.partitions()
        closed_df = self._versions.read([week for week in weeks if week < first_week])
        max_version_df = closed_df.groupBy(*TICKET_KEY).agg(
            F.max("version_no").alias("settled")
        )
        recent_df = df.filter(partition_week("as_of") >= first_week)

        def rebuild_versions(existing_df: DataFrame) -> DataFrame:
            intervals_df = union_by_name(
                [
                    _truncate_versions(existing_df, pending_df),
                    _build_snapshot_versions(recent_df, pending_df),
                ]
            )
            versions_df = _merge_adjacent_versions(intervals_df).join(
                max_version_df, list(TICKET_KEY), "left"
            )
            numbered_df = versions_df.withColumn(
                "version_no", row_total(["settled", "run"])
            )
            return numbered_df.select("*", partition_week("valid_to"))

        self._versions.update(
            [week for week in weeks if week >= first_week], rebuild_versions
        )

    def _snapshots_to_merge(self, df: DataFrame) -> DataFrame:
        """Return each desk's snapshots starting at ``since``, its first new or changed snapshot."""
        content_hash = bit_xor(row_hash(["row_no", "ticket_id", *ASSIGNMENT_COLUMNS]))
        incoming_df = df.groupBy(*SNAPSHOT_KEY).agg(content_hash.alias("hash"))
        is_new_or_changed = col("hash").isNotNull() & ~col("hash").eqNullSafe(
            col("merged_hash")
        )
        window = desk_window()
        return (
            incoming_df.join(self._merged.read(), list(SNAPSHOT_KEY), "full_outer")
            .select(
                *SNAPSHOT_KEY,
                "hash",
                row_number().over(window).alias("snapshot_no"),
                lead("as_of").over(window).alias("next_as_of"),
                F.min(when(is_new_or_changed, col("as_of")))
                .over(window)
                .alias("since"),
                partition_week("as_of"),
            )
            .filter(col("since").isNotNull())
        )

    @property
    def _versions(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path}/assignments", _VERSIONS_SCHEMA, "week"
        )

    @property
    def _merged(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path}/assignments_merged", _MERGED_SCHEMA, "week"
        )


def _build_snapshot_versions(df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Build a separate version for each ticket in each pending snapshot."""
    return (
        ticket_sightings(df, *ASSIGNMENT_COLUMNS)
        .join(pending_df, list(SNAPSHOT_KEY))
        .withColumnsRenamed({"as_of": "valid_from", "next_as_of": "valid_to"})
        .withColumn("sightings", lit(1))
    )


def _truncate_versions(versions_df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Close or drop the stored versions that overlap the pending snapshots."""
    cutoffs_df = pending_df.filter(col("as_of") == col("since")).select(
        "mailbox_id", "since", col("snapshot_no").alias("since_no")
    )
    truncated_cols = {
        "valid_to": least("valid_to", "since"),
        "sightings": least("sightings", col("since_no") - col("snapshot_no")),
    }
    starts_before = col("since").isNull() | (col("valid_from") < col("since"))
    return (
        versions_df.join(cutoffs_df, "mailbox_id", "left")
        .filter(starts_before)
        .withColumns(truncated_cols)
    )


def _merge_adjacent_versions(intervals_df: DataFrame) -> DataFrame:
    """Merge each ticket's contiguous validity intervals that have the same assignment."""
    window = Window.partitionBy(*TICKET_KEY).orderBy("valid_from")
    previous_end = lag(struct(col("valid_to").alias("at"), *ASSIGNMENT_COLUMNS)).over(
        window
    )
    is_continuation = previous_end == struct(
        col("valid_from").alias("at"), *ASSIGNMENT_COLUMNS
    )
    return (
        intervals_df.withColumn("run", run_number(is_continuation, window))
        .groupBy(*TICKET_KEY, "run", *ASSIGNMENT_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("sightings").alias("sightings"),
            F.min("snapshot_no").alias("snapshot_no"),
        )
    )
