"""Aggregations for the report's four count tables.

``by`` lists the report key columns. Every report gets a grand total, even if no rows qualify.
Building any number of tables takes one scan and two shuffles. The first aggregates tickets by
label, which distributes a large mailbox across the cluster. The second repartitions by report
key so that totals and row numbers can be computed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from dueboard.functions.columns import all_not_null, any_of, built_once
from dueboard.functions.deadlines import deadline_bucket
from dueboard.layout import (
    BACKLOG_MATRIX,
    BUCKETS,
    COUNT_TABLES,
    GRAND,
    GRAND_TOTAL_LABEL,
    GROUP_OUTAGES,
    MAILED_TABLES,
    MEASURES,
    OVERDUE_TODAY,
    QUEUE_BREAKDOWN,
    REGION_TABLES,
    SNAPSHOT_KEY,
    SUBTOTAL,
    SUMMARY,
    SUMMARY_LABELS,
    ReportTable,
)
from dueboard.operators.filters import (
    is_active_in,
    is_due_by_today,
    is_level3,
    is_linked_and_due,
    is_standalone,
    with_parsed_deadline,
)
from dueboard.operators.runs import label_runs
from dueboard.operators.totals import (
    with_report_order,
    with_grand_total,
    with_subtotals,
)
from dueboard.rules import REPORT_RULES, ReportRules


@built_once
def counts_in(table: ReportTable, rules: ReportRules = REPORT_RULES) -> Column:
    """Return the predicate for rows counted in ``table``. Rows with a null label never match."""
    if table == BACKLOG_MATRIX:
        bucket = deadline_bucket("deadline", "as_of", rules)
        predicate = is_level3(rules) & is_standalone() & bucket.isNotNull()
    elif table == GROUP_OUTAGES:
        predicate = is_linked_and_due(rules)
    elif table == OVERDUE_TODAY:
        predicate = is_level3(rules) & is_due_by_today()
    elif table == QUEUE_BREAKDOWN:
        predicate = is_active_in(rules.breakdown_queue, rules) & is_standalone()
    else:
        raise ValueError(f"{table.name} is not a count table")
    return predicate & all_not_null(*table.labels)


@built_once
def counts_in_bucket(bucket: str, rules: ReportRules = REPORT_RULES) -> Column:
    """Return the predicate for rows counted in one deadline bucket of the backlog matrix."""
    in_bucket = deadline_bucket("deadline", "as_of", rules) == bucket
    return counts_in(BACKLOG_MATRIX, rules) & in_bucket


def backlog_matrix(
    df: DataFrame, by: Sequence[str] = SNAPSHOT_KEY, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Count breached, due-soon and on-track standalone Level 3 tickets by region and technician."""
    return _build_count_table(df, BACKLOG_MATRIX, by, rules)


def group_outages(
    df: DataFrame, by: Sequence[str] = SNAPSHOT_KEY, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Count linked tickets due by the cutoff, even if cancelled, by region and outage class."""
    return _build_count_table(df, GROUP_OUTAGES, by, rules)


def overdue_today(
    df: DataFrame, by: Sequence[str] = SNAPSHOT_KEY, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Count Level 3 tickets due today or earlier, even if linked, by region and technician."""
    return _build_count_table(df, OVERDUE_TODAY, by, rules)


def queue_breakdown(
    df: DataFrame, by: Sequence[str] = SNAPSHOT_KEY, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Count standalone open tickets in the breakdown queue by classification, largest first."""
    return _build_count_table(df, QUEUE_BREAKDOWN, by, rules)


def stacked_report_rows(
    df: DataFrame,
    by: Sequence[str] = SNAPSHOT_KEY,
    rules: ReportRules = REPORT_RULES,
    tables: Sequence[ReportTable] = COUNT_TABLES,
) -> DataFrame:
    """Stack count tables, identified by ``table_name``. Columns that a table lacks are null."""
    contributions = array(*(_cell_contribution(table) for table in tables))
    return _stack_count_tables(
        _count_cells(df, tables, by, rules).select(*by, inline(contributions)), by
    )


def build_mail_report_lines(
    df: DataFrame, by: Sequence[str] = SNAPSHOT_KEY, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Build the email's count tables and the summary's open count in a single scan."""
    open_contribution = struct(
        lit(SUMMARY.name).alias("table_name"),
        *(lit("").alias(name) for name in ("region", "detail")),
        *(lit(0).alias(name) for name in BUCKETS),
        col("open_count").alias("total"),
    )
    contributions = array(*map(_cell_contribution, MAILED_TABLES), open_contribution)
    report_df = _stack_count_tables(
        _count_cells(df, MAILED_TABLES, by, rules).select(*by, inline(contributions)),
        by,
    )
    label = when(col("table_name") == SUMMARY.name, SUMMARY_LABELS["open_count"])
    return report_df.withColumns({"label": label, "value": col("total").cast("string")})


def region_label_runs(
    df: DataFrame, by: Sequence[str] = SNAPSHOT_KEY, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Find runs of equal region labels in the three regional tables, to show each label once."""
    table_key = [*by, "table_name"]
    report_df = stacked_report_rows(df, by, rules, REGION_TABLES)
    return label_runs(
        report_df.select(*table_key, "report_row", "region"),
        "region",
        "report_row",
        table_key,
    )


def _stack_count_tables(cells_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate per-table cell contributions into numbered report rows with totals."""
    table_key = [*by, "table_name"]
    table_name = col("table_name")
    row_kind = col("row_kind")
    has_subtotals = table_name.isin([table.name for table in REGION_TABLES])
    report_df = with_subtotals(cells_df, "region", "detail", MEASURES, table_key)
    report_df = with_report_order(
        report_df.filter(has_subtotals | (row_kind != SUBTOTAL)),
        "region",
        "detail",
        by=table_key,
    )

    detail = when(~has_subtotals & (row_kind == GRAND), GRAND_TOTAL_LABEL).otherwise(
        col("detail")
    )
    column_exprs = {
        "region": col("region"),
        **{table.labels[-1]: detail for table in COUNT_TABLES},
        **{bucket: col(bucket) for bucket in BUCKETS},
    }

    def mask_column(column: str) -> Column:
        tables_with_column = [
            table.name for table in COUNT_TABLES if column in table.columns
        ]
        return when(table_name.isin(tables_with_column), column_exprs[column]).alias(
            column
        )

    return report_df.select(
        *table_key, "report_row", "row_kind", *map(mask_column, column_exprs), "total"
    )


def _build_count_table(
    df: DataFrame, table: ReportTable, by: Sequence[str], rules: ReportRules
) -> DataFrame:
    cells_df = _count_cells(df, [table], by, rules).withColumnRenamed(
        table.name, "total"
    )
    detail_col = table.labels[-1]
    if table.has_subtotals:
        report_df = with_subtotals(cells_df, "region", detail_col, table.measures, by)
        return with_report_order(report_df, "region", detail_col, by=by)
    return with_report_order(
        with_grand_total(cells_df, detail_col, table.measures, by),
        None,
        detail_col,
        by=by,
    )


def _count_cells(
    df: DataFrame, tables: Sequence[ReportTable], by: Sequence[str], rules: ReportRules
) -> DataFrame:
    """Count rows by report key and label combination, with one count column named after each table.

    Rows that match no table have their labels set to null instead of being filtered out. They
    aggregate into one cell with zero table counts, which keeps their report in the result
    without a second scan. ``open_count`` is the number of Level 3 rows in each cell.
    """
    flags = {table.name: counts_in(table, rules) for table in tables}
    flags["open_count"] = is_level3(rules)
    if BACKLOG_MATRIX in tables:
        flags |= {name: counts_in_bucket(name, rules) for name in BUCKETS}

    def label_if_counted(label: str) -> Column:
        is_counted = any_of(
            col(table.name) for table in tables if label in table.labels
        )
        return when(is_counted, col(label)).alias(label)

    label_cols = dict.fromkeys(label for table in tables for label in table.labels)
    cells_df = (
        with_parsed_deadline(df)
        .withColumns(flags)
        .groupBy(*by, *map(label_if_counted, label_cols))
        .agg(*(count_if(name).alias(name) for name in flags))
    )
    return cells_df.repartition(*by) if by else cells_df


@built_once
def _cell_contribution(table: ReportTable) -> Column:
    """Return a cell's contribution to ``table`` as a struct with the schema all tables share."""
    return struct(
        lit(table.name).alias("table_name"),
        (col("region") if table.has_subtotals else lit("")).alias("region"),
        when(col(table.name) > 0, col(table.labels[-1])).alias("detail"),
        *(
            (col(name) if name in table.columns else lit(0)).alias(name)
            for name in BUCKETS
        ),
        col(table.name).alias("total"),
    )
