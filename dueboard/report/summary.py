"""Summary KPIs for the report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from dueboard.functions.numbers import format_percent, share_percent
from dueboard.layout import GROUP_OUTAGES, SNAPSHOT_KEY, SUMMARY_LABELS
from dueboard.operators.filters import is_due_by_today, is_level3, with_parsed_deadline
from dueboard.report.counts import counts_in, counts_in_bucket
from dueboard.rules import REPORT_RULES, ReportRules


def compute_summary_kpis(
    df: DataFrame, by: Sequence[str] = SNAPSHOT_KEY, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Compute the five KPIs for each report as numeric columns.

    ``open_count`` and ``due_today_count`` count Level 3 rows, including those with a null region
    or technician. ``due_soon_count`` and ``group_due_count`` match the totals of the backlog
    matrix and the outage table, which exclude rows with null labels. ``standalone_share`` is
    ``due_soon_count`` as a percentage of ``due_soon_count + group_due_count``.
    """
    level3 = is_level3(rules)
    return (
        with_parsed_deadline(df)
        .groupBy(*by)
        .agg(
            count_if(level3).alias("open_count"),
            count_if(level3 & is_due_by_today()).alias("due_today_count"),
            count_if(counts_in_bucket("due_soon", rules)).alias("due_soon_count"),
            count_if(counts_in(GROUP_OUTAGES, rules)).alias("group_due_count"),
        )
        .withColumn(
            "standalone_share", share_percent("due_soon_count", "group_due_count")
        )
    )


def summary_table(
    kpis_df: DataFrame,
    by: Sequence[str] = SNAPSHOT_KEY,
    labels: Mapping[str, str] = SUMMARY_LABELS,
) -> DataFrame:
    """Unpivot the KPIs named in ``labels`` into numbered rows of label and formatted value."""
    row_structs = [
        struct(
            lit(report_row).alias("report_row"),
            lit(label).alias("label"),
            _format_kpi(kpi_col).alias("value"),
        )
        for report_row, (kpi_col, label) in enumerate(labels.items(), start=1)
    ]
    return kpis_df.select(*by, inline(array(*row_structs)))


def _format_kpi(kpi_col: str) -> Column:
    return (
        format_percent(kpi_col)
        if kpi_col == "standalone_share"
        else col(kpi_col).cast("string")
    )
