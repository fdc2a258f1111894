"""Merge saved export workbooks into the ticket archive."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    localtimestamp,
    struct,
    when,
)

from dueboard.folders import Folder
from dueboard.functions.columns import first_matching_name
from dueboard.functions.times import to_calendar_date, parse_day_first
from dueboard.jobs.findings import quarantine_files
from dueboard.layout import SNAPSHOT_KEY
from dueboard.operators.ordered import top_n_per_group
from dueboard.operators.shaping import conform_columns, merge_counts
from dueboard.session import materialized
from dueboard.sinks.tables import StoredTable
from dueboard.sources.tables import SCHEMAS
from dueboard.sources.workbooks import (
    UNUSABLE,
    decode_sheets,
    export_rows,
    validate_workbooks,
)

_SEEDED_MARKER = "_SEEDED"


@dataclass(frozen=True)
class TicketArchive:
    """Export archive partitioned by snapshot date, tracking the source file of each snapshot."""

    spark: SparkSession
    path: str

    @property
    def rows(self) -> StoredTable:
        """The archive table, with the ``ticket_rows`` columns plus ``snapshot_date``."""
        return replace(self._table("archive", SCHEMAS["ticket_rows"]), rebalanced=False)

    @property
    def sources(self) -> StoredTable:
        """The lineage table, mapping each merged snapshot to its source file."""
        file_schema = "file_id bigint, file_name string, saved_at timestamp_ltz"
        return self._table(
            "archive_files", f"mailbox_id bigint, as_of timestamp_ntz, {file_schema}"
        )

    def seed(self, df: DataFrame) -> None:
        """Seed a new archive with existing rows. This is a no-op once seeding has succeeded."""
        folder = Folder(self.spark, self.rows.path)
        if _SEEDED_MARKER not in folder.names():
            self.rows.overwrite(_with_snapshot_date(df))
            folder.mark(_SEEDED_MARKER)

    def merge(self, files_df: DataFrame) -> None:
        """Replace each snapshot with the rows of its latest usable file, even if it has no rows.

        Files from a folder are ordered by save time and then by name. Files from the table count
        as older and are ordered by ID. Unusable files are quarantined and do not affect the
        archive. Files that were already merged or are superseded by a correction are skipped.
        """
        self.sources.finish_interrupted()
        with materialized(decode_sheets(files_df)) as decoded_df:
            validation_df = validate_workbooks(decoded_df)
            quarantine_files(validation_df, self.path)
            with materialized(self._newer_files(validation_df)) as newer_files_df:
                rows_df = export_rows(decoded_df, ["file_id", *SNAPSHOT_KEY])
                rows_df = rows_df.join(newer_files_df, "file_id", "left_semi")
                self.rows.upsert(
                    _with_snapshot_date(rows_df).withColumn(
                        "landed_at", localtimestamp()
                    ),
                    SNAPSHOT_KEY,
                    newer_files_df,
                )
                self.sources.upsert(newer_files_df, SNAPSHOT_KEY)

    def changes_since(self, before_df: DataFrame) -> DataFrame:
        """Return the merge action ('kept', 'inserted' or 'replaced') and counts per snapshot."""
        counts_df = merge_counts(
            [
                before_df.groupBy(*SNAPSHOT_KEY).agg(count("*").alias("rows_before")),
                self.rows.read()
                .groupBy(*SNAPSHOT_KEY)
                .agg(
                    count("*").alias("rows_after"),
                    count_distinct("ticket_id").alias("tickets"),
                    count(parse_day_first("deadline")).alias("dated_rows"),
                ),
            ],
            SNAPSHOT_KEY,
        )
        count_cols = counts_df.drop(*SNAPSHOT_KEY).columns
        action_conditions = {
            "kept": col("file_id").isNull(),
            "inserted": col("rows_before") == 0,
        }
        action = first_matching_name(action_conditions, "replaced").alias("action")
        joined_df = counts_df.join(
            self.sources.read(), list(SNAPSHOT_KEY), "full_outer"
        ).fillna(0, count_cols)
        return joined_df.select(*SNAPSHOT_KEY, action, "file_id", *count_cols)

    def _newer_files(self, validation_df: DataFrame) -> DataFrame:
        usable_df = validation_df.filter(~col("status").isin(*UNUSABLE))
        files_df = conform_columns(_with_snapshot_date(usable_df), self.sources.schema)
        file_name = when(col("saved_at").isNotNull(), col("file_name"))
        recency = struct("saved_at", file_name.alias("name"), "file_id")
        latest_df = top_n_per_group(
            files_df.withColumn("recency", recency), SNAPSHOT_KEY, [desc("recency")]
        )
        merged_df = self.sources.read().select(*SNAPSHOT_KEY, recency.alias("merged"))
        is_newer = col("merged").isNull() | (col("recency") > col("merged"))
        return (
            latest_df.join(merged_df, list(SNAPSHOT_KEY), "left")
            .filter(is_newer)
            .select(files_df.columns)
        )

    def _table(self, name: str, schema: str) -> StoredTable:
        schema = f"{schema}, snapshot_date date"
        return StoredTable(self.spark, f"{self.path}/{name}", schema, "snapshot_date")


def _with_snapshot_date(df: DataFrame) -> DataFrame:
    return df.withColumn("snapshot_date", to_calendar_date("as_of"))
