"""Tests for storing, exporting and publishing reports, including reruns and interrupted runs."""

import base64
import json
from datetime import timedelta

import pytest
from dueboard.jobs.bundles import build_report_bundles
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    AS_OF,
    archive,
    make_dataframe,
    make_saved_file,
    make_snapshot,
)
from tests.support.workbooks import build_export_workbook

NEXT_DAY = AS_OF + timedelta(days=1)
FIRST, SECOND = AS_OF.date(), NEXT_DAY.date()
TWO_DAY_SNAPSHOTS = make_snapshot({}, {}) + make_snapshot({}, as_of=NEXT_DAY)
SECOND_RUN_SNAPSHOT = make_snapshot(
    {"queue": "FIELD"}, as_of=AS_OF + timedelta(hours=1)
)


def test_rerun_overwrites_reprocessed_bundles_and_preserves_others(spark, tmp_path):
    def build_bundles(content_by_file_id):
        files_df = make_dataframe(
            spark,
            "workbook_files",
            (make_saved_file(*item) for item in content_by_file_id.items()),
        )
        return build_report_bundles(files_df, str(tmp_path))

    one_row_workbook = build_export_workbook({"queue": "SSOD"})
    build_bundles(
        {1: one_row_workbook, 2: one_row_workbook, 3: b"made-up damage", 4: None}
    )
    store = build_bundles({1: build_export_workbook(), 3: one_row_workbook})

    row_counts = collect_sorted_rows(
        store.overview(), "file_id", "all_rows", "active_rows"
    )
    assert row_counts == [(1, 0, 0), (2, 1, 1), (3, 1, 1)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/file_quarantine")
    assert collect_sorted_rows(quarantine_df, "file_id", "file_name", "reason") == [
        (4, "4.xlsx", "no content")
    ]
