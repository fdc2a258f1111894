"""Daily backlog metrics, based on the latest snapshot per mailbox and date."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    greatest,
    inline_outer,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)

from dueboard.functions.columns import all_not_null
from dueboard.functions.deadlines import sla_cutoff
from dueboard.functions.times import to_calendar_date, epoch_hours, hours_between
from dueboard.layout import BACKLOG_MATRIX, GROUP_OUTAGES, SNAPSHOT_KEY
from dueboard.operators.filters import (
    is_active,
    is_level3,
    is_overdue,
    with_parsed_deadline,
    filter_valid_time,
)
from dueboard.operators.ordered import running_sum_in_blocks
from dueboard.operators.snapshots import (
    daily_calendar,
    report_date_window,
    keep_daily_snapshots,
    keep_latest_per_day,
    superseded_snapshots,
)
from dueboard.report.counts import counts_in
from dueboard.report.summary import compute_summary_kpis
from dueboard.rules import REPORT_RULES, ReportRules
from dueboard.session import materialize, partition_count_for_rows

# Aging buckets by hours overdue: (name, inclusive lower bound, exclusive upper bound).
AGE_BANDS = (
    ("under_1d", 0, 24),
    ("from_1d", 24, 72),
    ("from_3d", 72, 168),
    ("from_7d", 168, float("inf")),
)


def kpi_trend(df: DataFrame, rules: ReportRules = REPORT_RULES) -> DataFrame:
    """Return open and due counts per mailbox and day, with deltas and a 7-day moving average.

    Days without a snapshot are treated as missing: deltas against them are null, and they are
    excluded from the average.
    """
    date_window = report_date_window()
    week_window = date_window.rangeBetween(-6, 0)

    def change_since(days_ago: int) -> Column:
        previous_count = F.max("open_count").over(
            date_window.rangeBetween(-days_ago, -days_ago)
        )
        return col("open_count") - previous_count

    return keep_latest_per_day(compute_summary_kpis(df, rules=rules)).select(
        "mailbox_id",
        "report_date",
        "open_count",
        "due_today_count",
        change_since(1).alias("day_change"),
        change_since(7).alias("week_change"),
        avg("open_count").over(week_window).alias("open_mean_7d"),
        F.count("*").over(week_window).cast("int").alias("days_in_mean"),
    )


def get_report_revisions(df: DataFrame, rules: ReportRules = REPORT_RULES) -> DataFrame:
    """Return the KPIs that differ between a mailbox's first and last report of the day.

    Only the last report is retained, so this shows which values in the first email were revised.
    """
    kpi_cols = ["open_count", "due_today_count", "due_soon_count", "group_due_count"]
    return (
        compute_summary_kpis(df, rules=rules)
        .unpivot(list(SNAPSHOT_KEY), kpi_cols, "figure", "value")
        .groupBy("mailbox_id", to_calendar_date("as_of").alias("report_date"), "figure")
        .agg(
            F.min("as_of").alias("first_as_of"),
            F.max("as_of").alias("last_as_of"),
            min_by("value", "as_of").alias("first_value"),
            max_by("value", "as_of").alias("last_value"),
        )
        .filter(col("first_value") != col("last_value"))
    )


def backlog_cube(df: DataFrame, rules: ReportRules = REPORT_RULES) -> DataFrame:
    """Build a daily cube of active row counts by region, queue and category across mailboxes.

    ``rolled_up`` is a bitmask of the aggregated dimensions (region 4, queue 2, category 1), which
    distinguishes subtotal nulls from nulls in the data. Counting mailboxes requires a per-mailbox
    cube first. ``cube`` would shuffle all of those rows, so they are instead expanded locally
    after partitioning by snapshot, in tasks of bounded size.
    """
    dimension_bits = {"region": 4, "queue": 2, "category": 1}
    base_counts_df = (
        with_parsed_deadline(df.filter(is_active(rules)))
        .groupBy(*SNAPSHOT_KEY, *dimension_bits)
        .agg(
            F.count("*").alias("open_rows"),
            count_if(is_overdue()).alias("overdue_rows"),
        )
    )
    masked_dimensions = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in dimension_bits.items()
    }
    sum_exprs = [F.sum(name).alias(name) for name in ("open_rows", "overdue_rows")]
    return (
        keep_daily_snapshots(base_counts_df, superseded_snapshots(df))
        .repartition(
            partition_count_for_rows(df.sparkSession, df.count()), *SNAPSHOT_KEY
        )
        .withColumn(
            "rolled_up", explode(sequence(lit(0), lit(sum(dimension_bits.values()))))
        )
        .withColumns(masked_dimensions)
        .groupBy(*SNAPSHOT_KEY, "rolled_up", *dimension_bits)
        .agg(*sum_exprs)
        .groupBy(
            to_calendar_date("as_of").alias("report_date"), "rolled_up", *dimension_bits
        )
        .agg(*sum_exprs, F.count("*").alias("mailbox_count"))
    )


def detect_backlog_spikes(
    df: DataFrame,
    rules: ReportRules = REPORT_RULES,
    days_back: int = 14,
    min_days: int = 7,
    min_factor: float = 2,
    min_rise: int = 5,
) -> DataFrame:
    """Find the days on which a region's Level 3 backlog spikes above its rolling median.

    The baseline is the median over the mailbox's report dates in the preceding ``days_back`` days
    and requires at least ``min_days`` such dates. A spike is at least ``min_factor`` times the
    baseline and at least ``min_rise`` rows above it.
    """
    baseline_days = (
        F.count("*").over(report_date_window().rangeBetween(-days_back, -1)).cast("int")
    )
    calendar_df = daily_calendar(df).select(
        *SNAPSHOT_KEY, "report_date", baseline_days.alias("baseline_days")
    )
    recent_counts = collect_list("open_rows").over(
        report_date_window("region").rangeBetween(-days_back, -1)
    )
    zero_padding = array_repeat(lit(0), col("baseline_days") - F.size("recent"))
    open_rows = col("open_rows")
    baseline = col("baseline")
    return (
        df.filter(is_level3(rules) & col("region").isNotNull())
        .groupBy(*SNAPSHOT_KEY, "region")
        .agg(F.count("*").alias("open_rows"))
        .join(calendar_df, list(SNAPSHOT_KEY))
        .withColumn("recent", recent_counts)
        .filter((col("baseline_days") >= min_days) & (open_rows >= min_rise))
        .withColumn("recent", concat(zero_padding, sort_array("recent")))
        .withColumn("baseline", _middle(col("recent")))
        .filter(open_rows >= greatest(baseline * min_factor, baseline + min_rise))
        .select(
            "mailbox_id",
            "report_date",
            "region",
            "open_rows",
            "baseline",
            "baseline_days",
        )
    )


def overdue_ageing(df: DataFrame, rules: ReportRules = REPORT_RULES) -> DataFrame:
    """Summarize how long breached Level 3 rows have been overdue, per mailbox, day and region.

    The median is exact. It is derived from cumulative counts per distinct deadline, computed in
    hourly blocks, so a region's tickets are never collected in one place, regardless of volume.
    """
    deadline_counts_df = (
        filter_valid_time(
            df.filter(is_level3(rules) & col("region").isNotNull()), "deadline"
        )
        .filter(col("deadline") < col("as_of"))
        .groupBy(*SNAPSHOT_KEY, "region", "deadline")
        .count()
    )
    group_cols = ["mailbox_id", "report_date", "region"]
    daily_df = materialize(
        keep_daily_snapshots(deadline_counts_df, superseded_snapshots(df)), "deadlines"
    )
    overdue_df = daily_df.withColumn("hours", hours_between("deadline", "as_of"))
    hours_overdue = col("hours")
    count = col("count")
    lower_median = F.min(when(col("so_far") * 2 >= col("in_all"), hours_overdue))
    upper_median = F.min(when(col("so_far") * 2 > col("in_all"), hours_overdue))
    return (
        running_sum_in_blocks(
            overdue_df, group_cols, ["hours"], -epoch_hours("deadline"), count
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(count).alias("breached"),
            *(
                F.sum(
                    when(
                        (hours_overdue >= low) & (hours_overdue < high), count
                    ).otherwise(0)
                ).alias(name)
                for name, low, high in AGE_BANDS
            ),
            ((lower_median + upper_median) / 2).alias("median_hours"),
            F.max(hours_overdue).alias("max_hours"),
        )
    )


def simulate_cutoffs(
    df: DataFrame,
    rules: ReportRules = REPORT_RULES,
    days_ahead: Sequence[int] = (0, 1, 2, 3),
    cutoff_hours: Sequence[int] = (8, 16, 20),
) -> DataFrame:
    """Recompute each daily report's due-soon and group-due counts under alternative cutoffs.

    All cutoffs are evaluated in a single aggregation and only then exploded into rows.
    """
    flags = {
        "upcoming": counts_in(BACKLOG_MATRIX, rules) & (col("deadline") > col("as_of")),
        "linked": all_not_null("group_id", *GROUP_OUTAGES.labels),
    }

    def build_scenario(days: int, hour: int) -> Column:
        cutoff = sla_cutoff("as_of", replace(rules, cutoff_days=days, cutoff_hour=hour))
        is_due = col("deadline") <= cutoff
        return struct(
            lit(days).alias("days_ahead"),
            lit(hour).alias("cutoff_hour"),
            count_if(col("upcoming") & is_due).alias("due_soon_count"),
            count_if(col("linked") & is_due).alias("group_due_count"),
        )

    scenarios = array(
        *(build_scenario(*cutoff) for cutoff in product(days_ahead, cutoff_hours))
    )
    counts_df = (
        with_parsed_deadline(df)
        .withColumns(flags)
        .groupBy(*SNAPSHOT_KEY)
        .agg(scenarios.alias("all"))
    )
    return keep_latest_per_day(counts_df).select(
        "mailbox_id", "report_date", inline_outer("all")
    )


def _middle(sorted_values: Column) -> Column:
    """Return the median of a sorted array."""
    size = F.size(sorted_values)
    lower, upper = (get(sorted_values, (n / 2).cast("int")) for n in (size - 1, size))
    return (lower + upper) / 2
