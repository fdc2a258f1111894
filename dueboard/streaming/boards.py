"""Tables maintained from the stream of export rows: alerts, current backlog and new faults."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from dueboard.layout import BACKLOG_MATRIX, BUCKETS, SNAPSHOT_KEY, TICKET_KEY
from dueboard.operators.filters import (
    filter_level3_breaches,
    with_parsed_deadline,
    filter_valid_time,
)
from dueboard.operators.ordered import top_n_per_group
from dueboard.report.counts import counts_in, counts_in_bucket
from dueboard.rules import REPORT_RULES, ReportRules
from dueboard.session import materialized
from dueboard.sinks.tables import StoredTable, desk_bucket, partition_week
from dueboard.streaming.runner import for_each_batch

_BOARD_KEY = (*SNAPSHOT_KEY, "region", "bucket")


@dataclass(frozen=True)
class BreachAlerts:
    """One alert per Level 3 ticket and missed deadline, however long it stays overdue.

    The stored table is the only state. Each alert records the earliest breach, so a late-arriving
    earlier snapshot corrects it and replaying a batch has no effect. Alerts are partitioned by
    deadline week, and only partitions with a new or corrected alert are rewritten.
    """

    spark: SparkSession
    path: str
    rules: ReportRules = REPORT_RULES

    def start(
        self, df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start updating the alerts from a stream of archive rows."""
        breaches = filter_level3_breaches(df, self.rules).select(
            *TICKET_KEY,
            "deadline",
            col("as_of").alias("first_as_of"),
            "region",
            "technician",
            "row_no",
            partition_week("deadline"),
        )
        return for_each_batch(
            breaches, self._merge, f"{self.path}/alerts_checkpoint", trigger_interval
        )

    def read(self) -> DataFrame:
        """Read the alerts raised so far."""
        return self._table.read().drop("row_no", "week")

    def _merge(self, batch_df: DataFrame, _batch_id: int) -> None:
        alert_key = ["deadline", *TICKET_KEY]
        order_by = ["first_as_of", "row_no"]
        self._table.finish_interrupted()
        with materialized(
            top_n_per_group(batch_df, alert_key, order_by), self.spark
        ) as earliest_df:
            stored_df = self._table.read(self._table.partitions_of(earliest_df))
            existing_df = stored_df.select(*alert_key, struct(*order_by).alias("known"))
            is_new_or_earlier = col("known").isNull() | (
                struct(*order_by) < col("known")
            )
            self._table.upsert(
                earliest_df.join(existing_df, alert_key, "left").filter(
                    is_new_or_earlier
                ),
                alert_key,
            )

    @property
    def _table(self) -> StoredTable:
        schema = (
            "mailbox_id bigint, ticket_id string, deadline timestamp_ntz, "
            "first_as_of timestamp_ntz, region string, technician string, row_no bigint, week date"
        )
        return StoredTable(self.spark, f"{self.path}/alerts", schema, "week")


@dataclass(frozen=True)
class BacklogBoard:
    """Each desk's backlog by region, based on its latest snapshot.

    The stored table is the only state and holds one snapshot per desk. Partial counts for that
    snapshot are summed across batches, and each row stores the last batch ID applied so that a
    replayed batch is not double-counted. A row with a null region preserves the timestamp of a
    snapshot that has no qualifying tickets.
    """

    spark: SparkSession
    path: str
    rules: ReportRules = REPORT_RULES

    def start(
        self, df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start updating the backlog from a stream of archive rows."""
        classified_df = with_parsed_deadline(df).select(
            *SNAPSHOT_KEY,
            when(counts_in(BACKLOG_MATRIX, self.rules), col("region")).alias("region"),
            *(counts_in_bucket(name, self.rules).alias(name) for name in BUCKETS),
            desk_bucket(),
        )
        return for_each_batch(
            classified_df,
            self._merge,
            f"{self.path}/board_checkpoint",
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Read the current backlog."""
        regions_df = self._table.read().filter(col("region").isNotNull())
        return regions_df.select("mailbox_id", "region", "as_of", *BUCKETS)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = (count_if(name).alias(name) for name in BUCKETS)
        counts_df = batch_df.groupBy(*_BOARD_KEY).agg(
            *count_exprs, lit(batch_id).alias("batch_no")
        )
        with materialized(counts_df, self.spark) as batch_counts:
            partitions = self._table.partitions_of(batch_counts)
            self._table.update(
                partitions, lambda board_df: _merge_batch_counts(board_df, batch_counts)
            )

    @property
    def _table(self) -> StoredTable:
        schema = (
            "mailbox_id bigint, as_of timestamp_ntz, region string, breached bigint, "
            "due_soon bigint, on_track bigint, batch_no bigint, bucket int"
        )
        return StoredTable(self.spark, f"{self.path}/board", schema, "bucket")


@dataclass(frozen=True)
class FaultArrivals:
    """Counts of newly reported faults per desk in sliding wall-clock windows.

    Tickets recur in every snapshot, so the stream deduplicates faults before counting them. Counts
    are partitioned by week, and only partitions with a new fault are rewritten.
    """

    spark: SparkSession
    path: str
    window: str = "24 hours"
    slide: str = "6 hours"

    def start(
        self, df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start updating the fault counts from a stream of archive rows."""
        counts_df = (
            filter_valid_time(
                df.select(*TICKET_KEY, "reported_at").dropna(), "reported_at"
            )
            .dropDuplicates()
            .groupBy("mailbox_id", F.window("reported_at", self.window, self.slide))
            .agg(count("*").alias("faults"))
            .select(
                "mailbox_id",
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
                "faults",
                partition_week("window.start"),
            )
        )
        return for_each_batch(
            counts_df, self._store, f"{self.path}/faults_checkpoint", trigger_interval
        )

    def read(self) -> DataFrame:
        """Read the counts of all windows with at least one fault so far."""
        return self._table.read().drop("week")

    def _store(self, batch_df: DataFrame, _batch_id: int) -> None:
        with materialized(batch_df, self.spark) as counts_df:
            self._table.upsert(counts_df, ["mailbox_id", "window_start"])

    @property
    def _table(self) -> StoredTable:
        schema = (
            "mailbox_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, "
            "faults bigint, week date"
        )
        return StoredTable(self.spark, f"{self.path}/faults", schema, "week")


def _merge_batch_counts(board_df: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Add a batch's counts unless already applied to the desk, and drop superseded snapshots."""
    unapplied_df = batch_counts.join(board_df, ["mailbox_id", "batch_no"], "left_anti")
    return (
        board_df.unionByName(unapplied_df)
        .groupBy(*_BOARD_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in BUCKETS),
            F.max("batch_no").alias("batch_no"),
        )
        .withColumn("newest", F.max("as_of").over(Window.partitionBy("mailbox_id")))
        .filter(col("as_of") == col("newest"))
    )
