"""Corrected and emptied exports propagate to every table derived from the archive."""

import os
from datetime import timedelta
from dueboard.plans.batch_jobs import apply_export_corrections
from tests.support.compare import collect_sorted_rows
from tests.support.tables import AS_OF, make_saved_file, make_snapshot, write_tables
from tests.support.workbooks import build_export_workbook

DAYS = [AS_OF + timedelta(days=day) for day in range(4)]
HISTORY = [
    *make_snapshot({}, {}, as_of=DAYS[0]),
    *make_snapshot({}, {}, {}, as_of=DAYS[1]),
    *make_snapshot({}, {}, {}, {}, as_of=DAYS[2]),
    *make_snapshot({}, as_of=DAYS[1], mailbox_id=2),
]
CORRECTED_SNAPSHOT = make_snapshot({"queue": "CSOD"}, as_of=DAYS[1])


def test_each_report_is_kept_restated_removed_or_added(spark, tmp_path):
    files = [
        make_saved_file(1, b"made-up damage", as_of=DAYS[0]),
        make_saved_file(2, build_export_workbook(*CORRECTED_SNAPSHOT), as_of=DAYS[1]),
        make_saved_file(3, build_export_workbook(), as_of=DAYS[2]),
        make_saved_file(
            4, build_export_workbook(*make_snapshot({"ticket_id": "T9"})), as_of=DAYS[3]
        ),
    ]
    data_dir = write_tables(tmp_path, ticket_rows=HISTORY, workbook_files=files)
    assert collect_sorted_rows(apply_export_corrections(spark, data_dir)) == [
        (1, DAYS[0].date(), "kept", 2, DAYS[0], 2, 2, 2, 0, 0, 1, 0),
        (1, DAYS[1].date(), "restated", 3, DAYS[1], 1, 0, 0, 0, 0, 1, 0),
        (1, DAYS[2].date(), "removed", 4, *[None] * 6, 0, 0),
        (1, DAYS[3].date(), "added", None, DAYS[3], 1, 1, 1, 0, 0, 1, 1),
        (2, DAYS[1].date(), "kept", 1, DAYS[1], 1, 1, 1, 0, 0, 1, 1),
    ]
