"""Propagate new and corrected exports to the archive, reports and ticket records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from dueboard.functions.columns import first_matching_name
from dueboard.functions.times import to_calendar_date
from dueboard.jobs.archive import TicketArchive
from dueboard.jobs.backfill import backfill_reports
from dueboard.jobs.ticket_state import TicketState
from dueboard.layout import SNAPSHOT_KEY
from dueboard.rules import REPORT_RULES, ReportRules
from dueboard.session import run_concurrently
from dueboard.sinks.report_store import ReportStore

_REPORT_KEY = ["mailbox_id", "report_date"]


@dataclass(frozen=True)
class CorrectedHistory:
    """An archive and its derived stores, updated incrementally to match a full rebuild.

    Each store detects its own input changes, so only the dates and desks affected by a file are
    rebuilt, and a restart completes any interrupted work.
    """

    spark: SparkSession
    path: str
    rules: ReportRules = REPORT_RULES

    @property
    def archive(self) -> TicketArchive:
        """The archive of merged exports."""
        return TicketArchive(self.spark, self.path)

    @property
    def reports(self) -> ReportStore:
        """The daily report store."""
        return ReportStore(self.spark, f"{self.path}/daily_reports")

    @property
    def tickets(self) -> TicketState:
        """The current state of each ticket."""
        return TicketState(self.spark, self.path)

    def apply(self, files_df: DataFrame) -> None:
        """Merge saved exports, quarantining the unusable ones, and update both stores."""
        self.archive.merge(files_df)
        self.update()

    def update(self) -> None:
        """Bring the reports and the ticket records up to date with the archive."""
        update_fns = (
            lambda df: backfill_reports(df, self.reports, rules=self.rules),
            self.tickets.catch_up,
        )
        archive_df = self.archive.rows.read()
        run_concurrently(
            self.spark, lambda update_fn: update_fn(archive_df), update_fns
        )

    def restatements(self, before_df: DataFrame) -> DataFrame:
        """Classify report changes per desk and date against the earlier overview ``before_df``."""
        old_df = before_df.selectExpr(
            *_REPORT_KEY, "as_of AS old_as_of", "open_count AS old_open_count"
        )
        is_open_level3 = col("is_open") & (col("queue") == self.rules.level3_queue)
        last_seen_df = (
            self.tickets.read()
            .groupBy("mailbox_id", to_calendar_date("last_seen").alias("report_date"))
            .agg(
                count("*").alias("last_seen_tickets"),
                count_if(is_open_level3).alias("open_ssod_tickets"),
            )
        )
        action_conditions = {
            "added": col("old_as_of").isNull(),
            "removed": col("as_of").isNull(),
            "restated": (col("as_of") != col("old_as_of")) | col("file_id").isNotNull(),
        }
        action = first_matching_name(action_conditions, "kept").alias("action")
        metric_cols = [
            "all_rows",
            "open_count",
            "due_today_count",
            "due_soon_count",
            "group_due_count",
        ]
        ticket_count_cols = last_seen_df.drop(*_REPORT_KEY).columns
        return (
            self.reports.overview(with_kpis=True)
            .join(self.archive.sources.read(), list(SNAPSHOT_KEY), "left")
            .join(old_df, _REPORT_KEY, "full_outer")
            .join(last_seen_df, _REPORT_KEY, "left")
            .fillna(0, ticket_count_cols)
            .select(
                *_REPORT_KEY,
                action,
                "old_open_count",
                "as_of",
                *metric_cols,
                *ticket_count_cols,
            )
        )
