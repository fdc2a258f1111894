"""Helpers for injecting job failures and inspecting the files a job writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from dueboard.sinks.tables import StoredTable


@contextmanager
def stopping_after(table_name: str, writes: int = 1) -> Iterator[None]:
    """Inject a failure after ``writes`` writes to ``table_name`` and assert the block raises it."""
    original_write = StoredTable._write
    written_tables = []

    def write_then_fail(table: StoredTable, df: object) -> None:
        original_write(table, df)
        written_tables.append(Path(table.path).name)
        if (
            Path(table.path).name == table_name
            and written_tables.count(table_name) == writes
        ):
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_write", write_then_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def list_data_files(directory: Path | str, substring: str = "") -> set[str]:
    """List part files under ``directory``. Spark generates new file names on every write."""
    return {
        str(path) for path in Path(directory).rglob("part-*") if substring in str(path)
    }


@contextmanager
def scratch_columns() -> Iterator[set[str]]:
    """Collect the column names of all intermediate tables written inside the block."""
    original_write = DataFrameWriter.parquet
    columns = set()

    def write_and_record_columns(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        for file in list_data_files(path.removeprefix("file:")):
            columns.update(pq.read_schema(file).names)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_record_columns)
        yield columns
