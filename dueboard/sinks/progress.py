"""Track which input days a job has completed, so that it can resume after a restart."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, concat_ws, count

from dueboard.folders import Folder
from dueboard.functions.columns import row_hash

Fingerprints = Mapping[date, str | None]


def fingerprint_days(
    df: DataFrame, day: Column, columns: Sequence[str]
) -> dict[date, str]:
    """Compute a fingerprint per day to detect changes in ``columns`` of that day's rows."""
    daily_df = df.groupBy(day).agg(
        concat_ws(":", count("*"), bit_xor(row_hash(columns)))
    )
    return dict(daily_df.collect())


def batch_days(days: Fingerprints, batch_size: int) -> Iterator[dict[date, str | None]]:
    """Yield the days in date order, in batches of up to ``batch_size``."""
    sorted_days = sorted(days)
    for start in range(0, len(sorted_days), batch_size):
        yield {day: days[day] for day in sorted_days[start : start + batch_size]}


@dataclass(frozen=True)
class ProgressLog:
    """An append-only log of completed days and their input fingerprints."""

    spark: SparkSession
    path: str

    def pending(self, days: Fingerprints) -> dict[date, str | None]:
        """Return the days that were never completed or whose input has since changed."""
        completed = {day: fingerprint for _, day, fingerprint in self._entries()}
        return {
            day: current
            for day, current in days.items()
            if completed.get(day) != current
        }

    def days(self) -> set[date]:
        """Return every day that has ever been completed."""
        return {day for _, day, _ in self._entries()}

    def reopen(self, days: Fingerprints) -> None:
        """Mark these days as incomplete before their output is rewritten."""
        self.record(dict.fromkeys(self.days() & set(days)))

    def record(self, days: Fingerprints) -> None:
        """Record these days as completed."""
        if not days:
            return
        entries = {
            "entry_no": pa.repeat(len(self._files()), len(days)),
            "day": list(days),
            "fingerprint": pa.array(days.values(), pa.string()),
        }
        self.spark.createDataFrame(pa.table(entries)).coalesce(1).write.parquet(
            self.path, "append"
        )

    def _files(self) -> list[str]:
        return [
            name
            for name in Folder(self.spark, self.path).names()
            if name.endswith(".parquet")
        ]

    def _entries(self) -> list[tuple[int, date, str | None]]:
        if not self._files():
            return []
        reader = self.spark.read.schema("entry_no bigint, day date, fingerprint string")
        return sorted(
            reader.parquet(self.path).collect(), key=lambda entry: entry.entry_no
        )
