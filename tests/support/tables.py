"""Build input tables from plain Python rows. All test data is synthetic."""

import base64
import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dueboard.sources.mail import FILE_ATTACHMENT_TYPE
from dueboard.sources.tables import SCHEMAS

AS_OF = datetime(2024, 1, 15, 10)
SENDER = "svc@example.com"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def dataframe_from_columns(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a small DataFrame from column values, inferring the schema."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``data_dir``. Omitted tables are written empty."""
    for name in SCHEMAS:
        append_to_table(data_dir, name, tables.get(name, []))
    return str(data_dir)


def append_to_table(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append ``rows`` to a table in ``data_dir`` as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def make_snapshot(
    *tickets: dict, as_of: datetime = AS_OF, mailbox_id: int = 1
) -> list[dict]:
    """Build the archive rows for one snapshot. Tickets default to assigned, Level 3 and overdue."""
    defaults = {
        "mailbox_id": mailbox_id,
        "as_of": as_of,
        "landed_at": as_of,
        "queue": "SSOD",
        "region": "North",
        "technician": "Crew 1",
        "deadline": "01.01.2024 08:00",
    }
    return [
        {**defaults, "row_no": row_no, "ticket_id": f"T{row_no}", **ticket}
        for row_no, ticket in enumerate(tickets, start=1)
    ]


def archive(spark: SparkSession, *snapshots: list[dict]) -> DataFrame:
    return make_dataframe(
        spark, "ticket_rows", (row for rows in snapshots for row in rows)
    )


def make_two_file_archive(spark: SparkSession, data_dir: Path) -> DataFrame:
    """Build an archive with one four-row snapshot split across two files, so two tasks read it."""
    rows = make_snapshot(*[{}] * 4)
    append_to_table(data_dir, "ticket_rows", rows[:2])
    append_to_table(data_dir, "ticket_rows", rows[2:])
    return spark.read.schema(SCHEMAS["ticket_rows"]).parquet(
        str(data_dir / "ticket_rows.parquet")
    )


def make_message(message_id: str, received_at: datetime, **overrides: object) -> dict:
    """Build an inbox message that qualifies as an export email by default."""
    return {
        "id": message_id,
        "subject": "FW: OtvoreniPrecki",
        "from": {"emailAddress": {"address": SENDER.upper()}},
        "receivedDateTime": f"{received_at:%Y-%m-%dT%H:%M:%SZ}",
        "hasAttachments": True,
        **overrides,
    }


def make_attachment(
    name: str | None, content: bytes | None = None, url: str | None = None
) -> dict:
    return {
        "@odata.type": FILE_ATTACHMENT_TYPE,
        "name": name,
        "contentBytes": None if content is None else base64.b64encode(content).decode(),
        "@microsoft.graph.downloadUrl": url,
    }


def make_page(page_id: int, entries: list | str | None, **columns: object) -> dict:
    """Build an API response page row. A list is wrapped in JSON; anything else is the raw body."""
    body = json.dumps({"value": entries}) if isinstance(entries, list) else entries
    return {
        "page_id": page_id,
        "mailbox_id": 1,
        "fetched_utc": AS_OF,
        "body": body,
        **columns,
    }


def make_mailbox(
    mailbox_id: int, address_book: str | None = '{"lead": "lead@example.com"}'
) -> dict:
    return {
        "mailbox_id": mailbox_id,
        "address": f"desk{mailbox_id}@example.com",
        "expected_sender": SENDER,
        "address_book": address_book,
    }


def run(run_id: int, mailbox_id: int = 1, run_time: datetime = AS_OF) -> dict:
    return {
        "run_id": run_id,
        "mailbox_id": mailbox_id,
        "started_utc": run_time,
        "as_of": run_time,
    }


def make_saved_file(file_id: int, content: bytes | None, **columns: object) -> dict:
    defaults = {"mailbox_id": 1, "as_of": AS_OF, "file_name": f"{file_id}.xlsx"}
    return {**defaults, "file_id": file_id, "content": content, **columns}
