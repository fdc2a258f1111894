from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from dueboard import session
from dueboard.jobs.archive import TicketArchive
from dueboard.session import (
    materialized,
    run_concurrently,
    new_scratch_path,
    get_checkpoint_dir,
)
from dueboard.sinks.progress import ProgressLog, fingerprint_days, batch_days
from dueboard.sinks.tables import StoredTable
from tests.support.compare import collect_sorted_rows
from tests.support.stops import list_data_files, stopping_after
from tests.support.tables import make_two_file_archive, dataframe_from_columns

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path / "a table"), "key string, n bigint, day date", "day"
    )
    stored_table.overwrite(
        dataframe_from_columns(
            spark, key="abc", n=[1, 2, 3], day=[MONDAY, TUESDAY, WEDNESDAY]
        )
    )
    return stored_table


def test_missing_table_reads_as_empty_dataframe(spark, tmp_path):
    missing_table = StoredTable(
        spark, str(tmp_path / "absent"), "n int, day date", "day"
    )
    assert not missing_table.exists()
    assert (missing_table.read().dtypes, missing_table.read().count()) == (
        [("n", "int"), ("day", "date")],
        0,
    )


def test_overwrite_replaces_or_clears_only_specified_partitions(spark, table):
    table.overwrite(
        dataframe_from_columns(spark, key="x", n=[9], day=[MONDAY]), [MONDAY, TUESDAY]
    )
    assert collect_sorted_rows(table.read()) == [("c", 3, WEDNESDAY), ("x", 9, MONDAY)]


def test_upsert_preserves_other_keys_and_skips_unaffected_partitions(spark, table):
    original_files = list_data_files(table.path, str(WEDNESDAY))
    replaced_keys_df = dataframe_from_columns(spark, key="xb", day=[MONDAY, TUESDAY])
    table.upsert(
        dataframe_from_columns(spark, key="x", n=[9], day=[MONDAY]),
        ["key"],
        replaced_keys_df,
    )
    assert collect_sorted_rows(table.read(), "key", "n") == [
        ("a", 1),
        ("c", 3),
        ("x", 9),
    ]
    assert list_data_files(table.path, str(WEDNESDAY)) == original_files
    assert not list_data_files(table.path, "_staged")


def test_recovers_partition_deleted_during_interrupted_upsert(
    spark, table, monkeypatch
):
    def delete_partition_and_fail(_table, _df):
        for file_path in list_data_files(table.path, f"day={MONDAY}"):
            Path(file_path).unlink()
        raise InterruptedError

    updates_df = dataframe_from_columns(spark, key="x", n=[9], day=[MONDAY])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_write", delete_partition_and_fail)
        table.upsert(updates_df, ["key"])

    table.upsert(updates_df, ["key"])
    table.upsert(updates_df.withColumn("n", lit(10)), ["key"])
    table.finish_interrupted()
    assert collect_sorted_rows(table.read([MONDAY]), "key", "n") == [
        ("a", 1),
        ("x", 10),
    ]


def test_interrupted_cross_partition_update_does_not_duplicate_rows(table):
    with stopping_after("a table"):
        table.update([MONDAY, TUESDAY], lambda df: df.withColumn("day", lit(TUESDAY)))
    table.finish_interrupted()
    assert collect_sorted_rows(table.read(), "key", "day") == [
        ("a", TUESDAY),
        ("b", TUESDAY),
        ("c", WEDNESDAY),
    ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip_losslessly(spark, tmp_path, file_format):
    # Synthetic strings that cover CSV serialization edge cases.
    values = [
        None,
        "",
        " ",
        '"',
        '""',
        '"a"',
        "\\",
        '\\"',
        "a\\",
        ",",
        "\r",
        "\n",
        "\r\n",
        "a\rb",
    ]
    values += ["null", "\\N", "#", "007", " a\t", "\x00", "a\x00b"]
    values += ["\N{ZERO WIDTH NO-BREAK SPACE}", "\N{WORLD MAP}", "ж" * 70_000]
    df = dataframe_from_columns(
        spark, n=range(len(values)), first=values, last=values[::-1]
    ).withColumns(
        {
            "at": lit("2024-03-31 02:30:00.000001").cast("timestamp_ntz"),
            "day": lit(MONDAY),
        }
    )
    schema = "n bigint, at timestamp_ntz, first string, last string, day date"
    stored_table = StoredTable(spark, str(tmp_path), schema, "day", file_format)
    stored_table.overwrite(df)
    assert collect_sorted_rows(stored_table.read(), *df.columns) == collect_sorted_rows(
        df
    )
    assert stored_table.read().first().at == datetime(2024, 3, 31, 2, 30, 0, 1)


def test_progress_log_detects_new_changed_and_reopened_days(spark, tmp_path):
    progress = ProgressLog(spark, str(tmp_path / "progress"))
    progress.record({MONDAY: "a", TUESDAY: "b"})
    fingerprints = {MONDAY: "a", TUESDAY: "changed", WEDNESDAY: "c"}
    assert list(progress.pending(fingerprints)) == [TUESDAY, WEDNESDAY]
    progress.record(fingerprints)
    progress.reopen({MONDAY: "a"})
    assert list(progress.pending(fingerprints)) == [MONDAY]
    assert [list(batch) for batch in batch_days(fingerprints, 2)] == [
        [MONDAY, TUESDAY],
        [WEDNESDAY],
    ]


def test_fingerprints_ignore_row_order_but_not_null_position(spark):
    def compute_fingerprint(**columns):
        return fingerprint_days(
            dataframe_from_columns(spark, **columns), lit(MONDAY), ["a", "b"]
        )

    original = compute_fingerprint(a=["x", "y"], b=[None, "z"])
    assert original == compute_fingerprint(a=["y", "x"], b=["z", None])
    assert original != compute_fingerprint(a=[None, "y"], b=["x", "z"])


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    with materialized(spark.range(3)) as materialized_df:
        files = [
            Path(uri.removeprefix("file:")) for uri in materialized_df.inputFiles()
        ]
        assert materialized_df.count() == 3
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        path.is_relative_to(checkpoint_dir) and not path.exists() for path in files
    )


def test_scratch_path_falls_back_to_warehouse_dir_if_shared_with_executors(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "spark.made.up.dir")
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        new_scratch_path(spark, "x")
    configure(session.SHARED_FOLDER_SETTING, "hdfs:///shared/")
    assert new_scratch_path(spark, "x").startswith("hdfs:///shared/x-")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda size: results.append(1 / spark.range(size).count()), [0, 1, 2]
        )
    assert sorted(results) == [0.5, 1]


def test_archive_seed_writes_without_shuffle(spark, tmp_path):
    source_df = make_two_file_archive(spark, tmp_path)
    archive = TicketArchive(spark, str(tmp_path))
    archive.seed(source_df)
    assert len(list_data_files(archive.rows.path)) == 2
    assert collect_sorted_rows(
        archive.rows.read().drop("snapshot_date")
    ) == collect_sorted_rows(source_df)


def test_rebalanced_write_sets_max_concurrent_output_file_writers(
    spark, table, monkeypatch
):
    original_writer = StoredTable._writer
    observed_values = []

    def spy_writer(stored_table, df):
        observed_values.append(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        return original_writer(stored_table, df)

    monkeypatch.setattr(StoredTable, "_writer", spy_writer)
    table.overwrite(dataframe_from_columns(spark, key="x", n=[9], day=[MONDAY]))
    assert observed_values == ["64"]
