"""Convert export workbooks to ticket rows as the files arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from dueboard.functions.times import to_calendar_date
from dueboard.jobs.findings import quarantine_files
from dueboard.layout import SNAPSHOT_KEY, TICKET_COLUMNS
from dueboard.operators.filters import is_level3, is_overdue
from dueboard.rules import REPORT_RULES, ReportRules
from dueboard.session import materialized
from dueboard.sinks.report_store import report_schema
from dueboard.sinks.tables import StoredTable
from dueboard.sources.workbooks import (
    UNUSABLE,
    decode_sheets,
    read_workbooks,
    validate_workbooks,
)
from dueboard.streaming.runner import for_each_batch

_FILE_KEY = ("file_id", *SNAPSHOT_KEY)
_UNLISTED_BATCH_ID = -1


@dataclass(frozen=True)
class WorkbookIngest:
    """Exactly-once ingestion of workbook files into a ticket table.

    Each batch writes its own subpartitions, which are overwritten if the batch is replayed.
    """

    spark: SparkSession
    path: str

    @property
    def tickets(self) -> StoredTable:
        """The table of typed rows from all loaded files."""
        return self._table(
            "ingested_tickets", ("row_no", *TICKET_COLUMNS, "classification")
        )

    @property
    def files(self) -> StoredTable:
        """The table of received files, each with status 'loaded' or a rejection reason."""
        return self._table("ingested_files", ("status",))

    def start(
        self, files_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Ingest a stream of workbooks, quarantining invalid files without failing the query."""
        checkpoint_dir = f"{self.path}/ingest_checkpoint"
        return for_each_batch(
            decode_sheets(files_df), self._append, checkpoint_dir, trigger_interval
        )

    def load_unlisted(self, files_df: DataFrame) -> None:
        """Load all files a stream cannot discover as one batch, replacing the previous such batch."""
        self._append(decode_sheets(files_df), _UNLISTED_BATCH_ID)

    def summary(self, rules: ReportRules = REPORT_RULES) -> DataFrame:
        """Return one row per file with its status and its total, open and overdue row counts."""
        count_exprs = {
            "data_rows": count("*"),
            "open_count": count_if(is_level3(rules)),
            "overdue_rows": count_if(is_level3(rules) & is_overdue()),
        }
        by_file = self.tickets.read().groupBy("file_id")
        counts_df = by_file.agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        files_df = self.files.read().select(*_FILE_KEY, "status")
        return files_df.join(counts_df, "file_id", "left").fillna(0, list(count_exprs))

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        partition_cols = {
            "report_date": to_calendar_date("as_of"),
            "batch_no": lit(batch_id),
        }
        status = when(col("status").isin(*UNUSABLE), col("status")).otherwise("loaded")
        with materialized(batch_df, self.spark) as decoded_df:
            validation_df = validate_workbooks(decoded_df)
            self.tickets.overwrite(
                read_workbooks(decoded_df, _FILE_KEY).withColumns(partition_cols)
            )
            quarantine_files(validation_df, self.path)
            self.files.overwrite(
                validation_df.withColumns({**partition_cols, "status": status})
            )

    def _table(self, name: str, columns: tuple[str, ...]) -> StoredTable:
        schema = f"{report_schema(_FILE_KEY, columns)}, batch_no bigint"
        path = f"{self.path}/{name}"
        return StoredTable(
            self.spark, path, schema, "report_date", subpartition="batch_no"
        )
