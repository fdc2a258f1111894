"""Maintain one current record per ticket by upserting the rows that land each day."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col

from dueboard.functions.columns import row_hash
from dueboard.functions.times import to_calendar_date, is_in_dates
from dueboard.layout import SNAPSHOT_KEY, TICKET_KEY
from dueboard.operators.filters import with_parsed_deadline
from dueboard.operators.shaping import union_by_name
from dueboard.operators.snapshots import latest_sighting, aggregate_per_ticket
from dueboard.session import materialized, run_concurrently
from dueboard.sinks.progress import ProgressLog, fingerprint_days, batch_days
from dueboard.sinks.tables import StoredTable, desk_bucket, partition_week

_log = logging.getLogger(__name__)

_CURRENT_STATE_COLUMNS = (
    "queue",
    "order_status",
    "region",
    "technician",
    "group_id",
    "deadline",
)
_TICKETS_SCHEMA = (
    "mailbox_id bigint, ticket_id string, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "row_no bigint, queue string, order_status string, region string, technician string, "
    "group_id string, deadline timestamp_ntz, week date"
)
_DESKS_SCHEMA = "mailbox_id bigint, as_of timestamp_ntz, bucket int"
# A load is the set of a snapshot's rows that landed together. Its key includes a content hash.
_LOAD_KEY = [*SNAPSHOT_KEY, "landed_at", "hash"]
_LOADS_SCHEMA = "mailbox_id bigint, as_of timestamp_ntz, landed_at timestamp_ntz, hash bigint, week date"


@dataclass(frozen=True)
class TicketState:
    """Persisted state of every ticket that has appeared in a snapshot.

    Merges use only min and max aggregates, so they are idempotent and independent of row order and
    batching. Tickets are partitioned by the week they were last seen, so a batch does not rewrite
    tickets that closed long ago. For the same reason, ``is_open`` is derived on read from each
    desk's latest snapshot, which is tracked in a small separate table.
    """

    spark: SparkSession
    path: str

    def catch_up(self, archive_df: DataFrame, days_per_batch: int = 31) -> list[date]:
        """Process new or changed landing dates in order and return those dates.

        ``archive_df`` must be the full archive. If previously applied rows have been removed, for
        example by a corrected export, the affected desk is first rebuilt from its current rows.
        """
        progress = ProgressLog(self.spark, f"{self.path}/ticket_state_progress")
        content_hash = bit_xor(
            row_hash(["row_no", "ticket_id", *_CURRENT_STATE_COLUMNS])
        ).alias("hash")
        load_hashes_df = archive_df.groupBy(*SNAPSHOT_KEY, "landed_at").agg(
            content_hash, partition_week("landed_at")
        )
        with materialized(load_hashes_df) as loads_df:
            self._follow_corrections(archive_df, loads_df)
            pending_dates = progress.pending(
                fingerprint_days(loads_df, to_calendar_date("landed_at"), _LOAD_KEY)
            )
        for batch in batch_days(pending_dates, days_per_batch):
            _log.info(
                "Applying the rows that landed from %s to %s", min(batch), max(batch)
            )
            self.apply(archive_df.filter(is_in_dates("landed_at", batch)))
            progress.record(batch)
        return sorted(pending_dates)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert one batch of archive rows."""
        merges = [self._merge_tickets, self._merge_desks]
        run_concurrently(self.spark, lambda merge: merge(batch_df), merges)

    def read(self) -> DataFrame:
        """Return one row per ticket with its latest values and an ``is_open`` flag."""
        is_open = (col("last_seen") == col("as_of")).alias("is_open")
        tickets_df = self._tickets.read().join(self._desks.read(), "mailbox_id")
        return tickets_df.select(
            *TICKET_KEY, "first_seen", "last_seen", *_CURRENT_STATE_COLUMNS, is_open
        )

    def _follow_corrections(self, archive_df: DataFrame, loads_df: DataFrame) -> None:
        """Record new loads before they are applied; drop removed ones after the desk is rebuilt."""
        self._pieces.finish_interrupted()
        if not self._pieces.exists():
            self._pieces.overwrite(loads_df)
            return
        with materialized(
            loads_df.join(self._pieces.read(), _LOAD_KEY, "left_anti")
        ) as new_df:
            self._pieces.upsert(new_df, _LOAD_KEY)
        with materialized(
            self._pieces.read().join(loads_df, _LOAD_KEY, "left_anti")
        ) as removed_df:
            if not removed_df.isEmpty():
                self._rebuild(
                    archive_df,
                    removed_df.select("mailbox_id", desk_bucket()).distinct(),
                )
                self._pieces.upsert(removed_df.limit(0), _LOAD_KEY, removed_df)

    def _rebuild(self, archive_df: DataFrame, desks_df: DataFrame) -> None:
        desk_rows_df = archive_df.join(desks_df, "mailbox_id", "left_semi")
        self._tickets.finish_interrupted()
        with materialized(_to_state_records(desk_rows_df)) as rebuilt_df:
            stale_df = self._tickets.read().join(desks_df, "mailbox_id", "left_semi")
            self._tickets.upsert(
                rebuilt_df, ["mailbox_id"], union_by_name([stale_df, rebuilt_df])
            )
        self._desks.upsert(
            _get_latest_snapshots(desk_rows_df), ["mailbox_id"], desks_df
        )

    def _merge_tickets(self, batch_df: DataFrame) -> None:
        records_df = _to_state_records(batch_df)
        self._tickets.finish_interrupted()
        if not self._tickets.exists():
            self._tickets.overwrite(records_df)
            return
        with materialized(records_df) as updates_df:
            matched_df = self._tickets.read().join(
                updates_df, list(TICKET_KEY), "left_semi"
            )
            weeks = self._tickets.partitions_of(union_by_name([matched_df, updates_df]))
            self._tickets.update(
                weeks,
                lambda stored_df: _aggregate_by_ticket(
                    union_by_name([stored_df, updates_df])
                ),
            )

    def _merge_desks(self, batch_df: DataFrame) -> None:
        with materialized(_get_latest_snapshots(batch_df)) as updates_df:
            buckets = self._desks.partitions_of(updates_df)
            self._desks.update(
                buckets,
                lambda stored_df: _get_latest_snapshots(
                    stored_df.unionByName(updates_df)
                ),
            )

    @property
    def _tickets(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path}/ticket_state", _TICKETS_SCHEMA, "week"
        )

    @property
    def _desks(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path}/ticket_state_desks", _DESKS_SCHEMA, "bucket"
        )

    @property
    def _pieces(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path}/ticket_state_pieces", _LOADS_SCHEMA, "week"
        )


def _get_latest_snapshots(df: DataFrame) -> DataFrame:
    return df.groupBy("mailbox_id").agg(F.max("as_of").alias("as_of"), desk_bucket())


def _to_state_records(df: DataFrame) -> DataFrame:
    return with_parsed_deadline(
        _aggregate_by_ticket(df.withColumn("first_seen", col("as_of")))
    )


def _aggregate_by_ticket(df: DataFrame) -> DataFrame:
    """Reduce archive rows or state records to one record per ticket with its latest values."""
    first_seen = F.min("first_seen").alias("first_seen")
    latest = latest_sighting("row_no", *_CURRENT_STATE_COLUMNS).alias("last")
    return (
        aggregate_per_ticket(
            df.withColumnRenamed("last_seen", "as_of"), first_seen, latest
        )
        .select(*TICKET_KEY, "first_seen", "last.*", partition_week("last.as_of"))
        .withColumnRenamed("as_of", "last_seen")
    )
