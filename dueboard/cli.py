"""The command line: list and run queries, and run jobs into an output folder."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from dueboard.intake.exports import StoredMail
from dueboard.jobs import findings, handouts
from dueboard.jobs.archive import TicketArchive
from dueboard.jobs.assignments import AssignmentHistory
from dueboard.jobs.backfill import backfill_reports
from dueboard.jobs.bundles import build_report_bundles
from dueboard.jobs.corrections import CorrectedHistory
from dueboard.jobs.cycle import DailyCycle
from dueboard.jobs.delivery import delivery_status, record_undelivered
from dueboard.jobs.fetch import fetch_daily_exports
from dueboard.jobs.publish import Outbox
from dueboard.jobs.purge import purge_delivered
from dueboard.jobs.ticket_state import TicketState
from dueboard.operators.shaping import union_by_name
from dueboard.plans.catalog import all_queries
from dueboard.report.recipients import mailing_lists, resolve_recipients
from dueboard.rules import MailRules, ReportRules
from dueboard.session import build_session, materialized
from dueboard.sinks.report_store import ReportStore
from dueboard.sources.saved_files import (
    listed_workbooks,
    unlisted_workbooks,
    workbook_folder,
)
from dueboard.sources.tables import read_archive, read_table, read_tables, stream_table
from dueboard.sources.workbooks import decode_sheets, validate_workbooks
from dueboard.streaming.arrivals import ExportArrivals
from dueboard.streaming.boards import BacklogBoard, BreachAlerts, FaultArrivals
from dueboard.streaming.reports import start_incremental_reports
from dueboard.streaming.workbooks import WorkbookIngest

Command = Callable[[SparkSession, Namespace], None]

STREAMS = ("reports", "workbooks", "arrivals", "alerts", "board", "faults")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one query, and show its first rows or write all of them to a new folder."""
    result = all_queries()[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


def cycle(spark: SparkSession, args: Namespace) -> None:
    """Run the daily job for all open runs: fetch the export, report, queue the mail."""
    runs, subscriptions = read_tables(spark, args.data, "report_runs", "subscriptions")
    job = DailyCycle(
        spark, args.out, _parse_report_rules(args), _parse_mail_rules(args)
    )
    job.run(runs, StoredMail.read(spark, args.data), subscriptions, retry=args.retry)
    job.log.read().groupBy("status").count().show()


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Land each desk's export of each day."""
    runs = read_table(spark, args.data, "report_runs")
    mail = StoredMail.read(spark, args.data)
    fetch_daily_exports(runs, mail, args.out, _parse_mail_rules(args)).groupBy(
        "status"
    ).count().show()


def bundle(spark: SparkSession, args: Namespace) -> None:
    """Store one report for every saved workbook."""
    store = build_report_bundles(
        _load_workbooks(spark, args), args.out, _parse_report_rules(args)
    )
    if args.xlsx:
        handouts.write_workbooks(store.read(), f"{args.out}/file_workbooks")


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Bring the stored daily reports up to date with the archive."""
    rows = _load_archive(spark, args)
    store = _get_daily_report_store(spark, args)
    built = backfill_reports(
        rows, store, args.first, args.last, _parse_report_rules(args), args.force
    )
    print(f"Built the reports of {len(built)} dates")


def publish(spark: SparkSession, args: Namespace) -> None:
    """Queue the mail of the stored daily reports."""
    lists = mailing_lists(*read_tables(spark, args.data, "subscriptions", "mailboxes"))
    Outbox(_get_daily_report_store(spark, args)).publish_days(lists, args.day)


def deliveries(spark: SparkSession, args: Namespace) -> None:
    """Check the queued mail against the sender's receipts, and record what was not accepted."""
    job = DailyCycle(spark, args.out)
    now = datetime.now(UTC).replace(tzinfo=None)
    outboxes = job.outbox, Outbox(_get_daily_report_store(spark, args))
    envelopes = union_by_name(outbox.envelopes.read() for outbox in outboxes)
    receipts = read_table(spark, args.data, "delivery_receipts")
    with materialized(delivery_status(envelopes, receipts, now)) as statuses:
        record_undelivered(statuses, args.out)
        if args.purge:
            purge_delivered(job, statuses)
        statuses.groupBy("status").count().show()


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the daily reports as XLSX workbooks, or their data sheets as CSV and JSON."""
    write = handouts.export_data_sheets if args.text else handouts.export_workbooks
    write(_load_archive(spark, args), args.out, _parse_report_rules(args))


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge saved workbooks into the archive, which starts as a copy of ticket_rows."""
    archive = TicketArchive(spark, args.out)
    archive.seed(read_archive(spark, args.data))
    archive.merge(_load_workbooks(spark, args))


def correct(spark: SparkSession, args: Namespace) -> None:
    """Merge saved workbooks, then update the daily reports and the ticket records."""
    history = CorrectedHistory(spark, args.out, _parse_report_rules(args))
    history.archive.seed(read_archive(spark, args.data))
    history.apply(_load_workbooks(spark, args))


def track(spark: SparkSession, args: Namespace) -> None:
    """Update the current state and the assignment history of all tickets."""
    rows = _load_archive(spark, args)
    TicketState(spark, args.out).catch_up(rows)
    AssignmentHistory(spark, args.out).catch_up(rows)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Record flawed rows, unreadable pages, deviating workbooks and unresolved aliases."""
    findings.record_invalid_rows(
        _load_archive(spark, args), args.out, _parse_report_rules(args)
    )
    pages = read_tables(spark, args.data, "message_pages", "attachment_pages")
    findings.quarantine_mail_pages(*pages, args.out)
    resolved = resolve_recipients(
        *read_tables(spark, args.data, "subscriptions", "mailboxes")
    )
    findings.record_recipient_errors(resolved, args.out)
    with materialized(
        validate_workbooks(decode_sheets(_load_workbooks(spark, args)))
    ) as verdicts:
        findings.record_layout_findings(verdicts, args.out)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until it has caught up, or for good with --every."""
    out = args.out
    every = args.every
    rules = _parse_report_rules(args)

    def source(table: str) -> DataFrame:
        return stream_table(spark, args.data, table)

    if args.name == "reports":
        job = start_incremental_reports(
            source("ticket_rows"), _get_daily_report_store(spark, args), rules, every
        )
    elif args.name == "workbooks" and args.files:
        ingest = WorkbookIngest(spark, out)
        ingest.load_unlisted(unlisted_workbooks(spark, args.files))
        job = ingest.start(listed_workbooks(spark, args.files, streaming=True), every)
    elif args.name == "workbooks":
        job = WorkbookIngest(spark, out).start(source("workbook_files"), every)
    elif args.name == "arrivals":
        pages = source("message_pages"), source("attachment_pages")
        mailboxes = read_table(spark, args.data, "mailboxes")
        job = ExportArrivals(spark, out, _parse_mail_rules(args)).start(
            *pages, mailboxes, every
        )
    else:
        boards = {
            "alerts": BreachAlerts(spark, out, rules),
            "board": BacklogBoard(spark, out, rules),
            "faults": FaultArrivals(spark, out),
        }
        job = boards[args.name].start(source("ticket_rows"), every)
    job.awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, by default that of the process."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in all_queries().items():
            print(f"{name:30}{function.__doc__}")
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
        args.run(SparkSession.getActiveSession() or build_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dueboard", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries.")

    def add(command: Command) -> argparse.ArgumentParser:
        summary = command.__doc__
        options = commands.add_parser(
            command.__name__, help=summary, description=summary
        )
        options.set_defaults(run=command)
        options.add_argument("--data", default=".", help="folder of the input tables")
        options.add_argument(
            "--out", required=command is not query, help="output folder"
        )
        if command in (cycle, bundle, backfill, export, correct, validate, stream):
            _add_rule_arguments(options, ReportRules)
        if command in (cycle, fetch, stream):
            _add_rule_arguments(options, MailRules)
        if command in (bundle, merge, correct, validate, stream):
            options.add_argument(
                "--files", help="folder of XLSX files, in place of the table"
            )
        if command in (backfill, export, track, validate):
            options.add_argument(
                "--archive", help="output of merge, in place of ticket_rows"
            )
        return options

    add(query).add_argument("name", choices=all_queries(), metavar="NAME")
    add(cycle).add_argument(
        "--retry", action="store_true", help="also repeat failed runs"
    )
    dated = add(backfill)
    dated.add_argument("--first", type=date.fromisoformat, help="first date to build")
    dated.add_argument("--last", type=date.fromisoformat, help="last date to build")
    dated.add_argument(
        "--force", action="store_true", help="also rebuild finished dates"
    )
    add(publish).add_argument(
        "--day", type=date.fromisoformat, nargs="+", help="default: all"
    )
    add(export).add_argument("--text", action="store_true", help="write CSV and JSON")
    add(bundle).add_argument(
        "--xlsx", action="store_true", help="also write report workbooks"
    )
    add(deliveries).add_argument(
        "--purge", action="store_true", help="discard delivered files"
    )
    for command in (fetch, merge, correct, track, validate):
        add(command)
    live = add(stream)
    live.add_argument("name", choices=STREAMS)
    live.add_argument("--every", help="interval between batches, such as '5 minutes'")
    return parser


def _add_rule_arguments(options: argparse.ArgumentParser, rules: type) -> None:
    for rule in fields(rules):
        is_list = isinstance(rule.default, tuple)
        options.add_argument(
            f"--{rule.name.replace('_', '-')}",
            type=str if is_list else type(rule.default),
            nargs="+" if is_list else None,
            default=rule.default,
            help="default: %(default)s",
        )


def _parse_report_rules(args: Namespace) -> ReportRules:
    return ReportRules(
        **{rule.name: getattr(args, rule.name) for rule in fields(ReportRules)}
    )


def _parse_mail_rules(args: Namespace) -> MailRules:
    """On the command line, a message limit of 0 stands for none."""
    limit = args.message_limit or None
    suffixes = tuple(args.spreadsheet_suffixes)
    return MailRules(args.subject_keyword, args.days_back, limit, suffixes)


def _get_daily_report_store(spark: SparkSession, args: Namespace) -> ReportStore:
    return ReportStore(spark, f"{args.out}/daily_reports")


def _load_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.archive:
        return TicketArchive(spark, args.archive).rows.read()
    return read_archive(spark, args.data)


def _load_workbooks(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.files:
        return workbook_folder(spark, args.files)
    return read_table(spark, args.data, "workbook_files")
