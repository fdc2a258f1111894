"""A container for the seven tables of any number of reports."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dueboard.layout import (
    ACTIVE_TICKETS,
    ALL_TICKETS,
    SNAPSHOT_KEY,
    SUMMARY,
    ReportTable,
)
from dueboard.operators.snapshots import keep_daily_snapshots, superseded_snapshots
from dueboard.report.counts import stacked_report_rows
from dueboard.report.summary import compute_summary_kpis, summary_table
from dueboard.report.tickets import active_tickets, all_tickets
from dueboard.rules import REPORT_RULES, ReportRules
from dueboard.session import cached


@dataclass(frozen=True)
class ReportBundle:
    """Report DataFrames, either built lazily from export rows or read from storage.

    Attributes:
        by: The report key columns, which include ``mailbox_id`` and ``as_of``.
        all_tickets: Every export row.
        active_tickets: The Level 3 rows.
        summary: Five KPI rows per report.
        counts: The four count tables, stacked in long format.
    """

    by: tuple[str, ...]
    all_tickets: DataFrame
    active_tickets: DataFrame
    summary: DataFrame
    counts: DataFrame

    def keys(self) -> DataFrame:
        """Return the key columns, with one row per report."""
        return self.summary.filter(col("report_row") == 1).select(*self.by)

    def table(self, table: ReportTable) -> DataFrame:
        """Return one of the seven tables, projected to the report key and its stored columns."""
        if table.measures:
            df = self.counts.filter(col("table_name") == table.name)
        else:
            df = {
                ALL_TICKETS: self.all_tickets,
                ACTIVE_TICKETS: self.active_tickets,
                SUMMARY: self.summary,
            }[table]
        return df.select(*self.by, *table.stored_columns)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "ReportBundle":
        """Apply a transformation, such as a report filter, to every table."""
        dfs = (self.all_tickets, self.active_tickets, self.summary, self.counts)
        return ReportBundle(self.by, *map(func, dfs))


def build_reports(
    df: DataFrame, by: Sequence[str] = SNAPSHOT_KEY, rules: ReportRules = REPORT_RULES
) -> ReportBundle:
    """Lazily build the seven tables for each report in ``df``.

    A row with a null ``row_no`` is a placeholder, not a ticket. It ensures that an export with
    no data rows still gets a summary and zero totals.
    """
    tickets_df = df.filter(col("row_no").isNotNull())
    return ReportBundle(
        by=tuple(by),
        all_tickets=all_tickets(tickets_df, by, rules),
        active_tickets=active_tickets(tickets_df, by, rules),
        summary=summary_table(compute_summary_kpis(df, by, rules), by),
        counts=stacked_report_rows(df, by, rules),
    )


@contextmanager
def daily_reports(
    df: DataFrame, rules: ReportRules = REPORT_RULES
) -> Iterator[ReportBundle]:
    """Yield the reports for the latest snapshot per mailbox and day, as a context manager.

    Superseded snapshots are filtered from the output tables rather than from ``df``, so that
    the counts are aggregated before any join.
    """
    with cached(superseded_snapshots(df)) as superseded_df:
        reports = build_reports(df, rules=rules)
        yield reports.transform(
            lambda table_df: keep_daily_snapshots(table_df, superseded_df)
        )
