"""Subtotals, grand totals and row ordering for count tables.

These operators take pre-aggregated counts rather than tickets, so the input has one row per report
line. ``by`` lists the columns that identify a report; if empty, the table is a single report.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    inline,
    left,
    length,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from dueboard.functions.columns import all_not_null
from dueboard.layout import DETAIL, GRAND, GRAND_TOTAL_LABEL, SUBTOTAL, SUBTOTAL_SUFFIX
from dueboard.operators.shaping import union_by_name


def with_subtotals(
    df: DataFrame,
    group_col: str,
    detail_col: str,
    measures: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a labelled subtotal per ``group_col`` and a grand total, identified by ``row_kind``.

    ``measures`` defaults to all other numeric columns. Rows with a null label are excluded from
    the output and the totals, but their report still gets a grand total, which may be zero.
    """
    subtotal_label = concat(group_col, lit(SUBTOTAL_SUFFIX))
    labels_by_kind = {
        DETAIL: [col(group_col), col(detail_col)],
        SUBTOTAL: [subtotal_label.alias(group_col), lit("").alias(detail_col)],
        GRAND: [lit(GRAND_TOTAL_LABEL).alias(group_col), lit("").alias(detail_col)],
    }
    return _aggregate_report_lines(
        df, [group_col, detail_col], labels_by_kind, measures, by
    )


def with_grand_total(
    df: DataFrame,
    label_col: str,
    measures: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a grand total to a table with one label column. See ``with_subtotals`` for details."""
    labels_by_kind = {
        DETAIL: [col(label_col)],
        GRAND: [lit(GRAND_TOTAL_LABEL).alias(label_col)],
    }
    return _aggregate_report_lines(df, [label_col], labels_by_kind, measures, by)


def _aggregate_report_lines(
    df: DataFrame,
    label_cols: list[str],
    labels_by_kind: dict[str, list[Column]],
    measures: Sequence[str] | None,
    by: Sequence[str],
) -> DataFrame:
    """Explode each row into the report lines it contributes to and sum the measures per line.

    Unlike ``rollup``, exploding preserves the partitioning of ``df``, so a table that is already
    partitioned by report can be aggregated and then numbered without another shuffle.
    """
    if measures is None:
        numeric_cols = (
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        )
        measures = [name for name in numeric_cols if name not in (*by, *label_cols)]
    if not by:
        df = union_by_name([df, df.sparkSession.range(1).select()])
    structs = {
        kind: struct(lit(kind).alias("row_kind"), *cols)
        for kind, cols in labels_by_kind.items()
    }
    has_labels = all_not_null(*label_cols)
    target_lines = when(has_labels, array(*structs.values())).otherwise(
        array(structs[GRAND])
    )
    measure_exprs = (
        when(has_labels, col(name)).otherwise(0).alias(name) for name in measures
    )
    return (
        df.select(*by, inline(target_lines), *measure_exprs)
        .groupBy(*by, "row_kind", *label_cols)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def with_report_order(
    df: DataFrame,
    group_col: str | None,
    detail_col: str,
    measure: str = "total",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``report_row``, the 1-based display order of the rows in each report.

    Groups are sorted ascending by name, ignoring the subtotal suffix. Within a group, detail rows
    are sorted by ``measure`` descending and followed by the subtotal. The grand total comes last.
    If ``row_kind`` is missing, all rows are treated as detail rows.
    """
    row_kind = col("row_kind") if "row_kind" in df.columns else lit(DETAIL)
    sort_keys = [row_kind == GRAND]
    if group_col:
        group_name = left(group_col, length(group_col) - len(SUBTOTAL_SUFFIX))
        sort_keys += [
            when(row_kind == SUBTOTAL, group_name).otherwise(col(group_col)),
            row_kind == SUBTOTAL,
        ]
    window = Window.partitionBy(*by).orderBy(*sort_keys, desc(measure), detail_col)
    other_cols = [name for name in df.columns if name not in by]
    return df.select(*by, row_number().over(window).alias("report_row"), *other_cols)
