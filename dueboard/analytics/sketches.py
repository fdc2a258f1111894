"""Approximate metrics using mergeable, bounded-size sketches to avoid shuffling tickets or lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from dueboard.functions.times import (
    to_calendar_date,
    hours_between,
    parse_day_first,
    week_start,
)
from dueboard.layout import SNAPSHOT_KEY, TICKET_KEY
from dueboard.operators.filters import is_level3, known_line_id, filter_level3_breaches
from dueboard.operators.snapshots import keep_daily_snapshots, superseded_snapshots
from dueboard.rules import REPORT_RULES, ReportRules

# 2 ** 14 HyperLogLog registers use at most 16 KB and have a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of the quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# At this capacity, a frequent-items sketch overcounts by less than 0.2% of its input rows.
_MAX_TRACKED_LINES = 1_500


def build_line_sketches(df: DataFrame) -> DataFrame:
    """Return the row count and an HLL sketch of lines with an open fault, per region and week."""
    line_hash = xxhash64("mailbox_id", "line_id")
    return (
        df.filter(col("region").isNotNull() & known_line_id().isNotNull())
        .groupBy("region", week_start("as_of").alias("week_start"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(line_hash, _REGISTER_BITS).alias("lines"),
        )
    )


def approx_affected_lines(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct affected lines, cubed by region and week, from ``build_line_sketches``."""
    grains = lit(["region_week", "region", "week", "all"])
    return (
        sketches_df.cube("region", "week_start")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("lines")).alias("approx_lines"),
        )
        .select("grain", "region", "week_start", "row_count", "approx_lines")
    )


def approx_rolling_breaches(
    df: DataFrame, rules: ReportRules = REPORT_RULES, window_days: int = 28
) -> DataFrame:
    """Estimate distinct Level 3 tickets overdue in the last ``window_days``, per day and category.

    Each day is sketched once. The sketches, rather than the rows, are replicated to each window.
    """
    daily_sketches_df = (
        filter_level3_breaches(df.filter(col("category").isNotNull()), rules)
        .groupBy("category", to_calendar_date("as_of").alias("day"))
        .agg(
            count("*").alias("breach_rows"),
            hll_sketch_agg(xxhash64(*TICKET_KEY), _REGISTER_BITS).alias("tickets"),
        )
    )
    report_dates_df = df.select(
        to_calendar_date("as_of").alias("report_date")
    ).distinct()
    return (
        daily_sketches_df.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("day", col("days_later")).alias("report_date"), "category")
        .agg(
            F.sum("breach_rows").alias("breach_rows"),
            hll_sketch_estimate(hll_union_agg("tickets")).alias("approx_tickets"),
        )
        .join(report_dates_df, "report_date")
    )


def approx_age_quantiles(df: DataFrame, rules: ReportRules = REPORT_RULES) -> DataFrame:
    """Estimate p50, p90, p99 and max age in hours of open Level 3 tickets, per day and category."""
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    ages_df = df.filter(is_level3(rules) & col("category").isNotNull()).select(
        *SNAPSHOT_KEY,
        "category",
        hours_between(parse_day_first("reported_at"), "as_of").alias("age"),
    )
    valid_age = when(col("age") >= 0, col("age"))
    return (
        keep_daily_snapshots(ages_df, superseded_snapshots(df))
        .groupBy("report_date", "category")
        .agg(
            count(valid_age).alias("row_count"),
            percentile_approx(
                valid_age, list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("ages"),
            F.max(valid_age).alias("max_hours"),
        )
        .filter(col("row_count") > 0)
        .select(
            "report_date",
            "category",
            "row_count",
            *(get("ages", index).alias(name) for index, name in enumerate(quantiles)),
            "max_hours",
        )
    )


def approx_chronic_lines(df: DataFrame) -> DataFrame:
    """Find heavy hitters: lines that account for roughly 1% or more of their mailbox's rows.

    Estimates are filtered at a 0.75% threshold. Given the sketch's error bound, this includes every
    line at or above 1% and none below 0.5%, so at most 200 lines per mailbox can qualify.
    """
    top_lines = call_function(
        "approx_top_k", col("line_id"), lit(200), lit(_MAX_TRACKED_LINES)
    )
    return (
        df.filter(known_line_id().isNotNull())
        .groupBy("mailbox_id")
        .agg(count("*").alias("mailbox_rows"), top_lines.alias("lines"))
        .select(
            "mailbox_id",
            "mailbox_rows",
            inline("lines").alias("line_id", "approx_rows"),
        )
        .filter(col("approx_rows") >= col("mailbox_rows") * 0.0075)
        .select("mailbox_id", "line_id", "mailbox_rows", "approx_rows")
    )
