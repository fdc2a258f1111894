"""Workload and overdue metrics per technician, identified by name within a desk's region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    row_number,
)

from dueboard.functions.columns import all_not_null
from dueboard.functions.numbers import row_total
from dueboard.functions.times import week_start
from dueboard.layout import OVERDUE_TODAY, SNAPSHOT_KEY
from dueboard.operators.filters import (
    is_active,
    is_level3,
    is_standalone,
    filter_level3_breaches,
    with_parsed_deadline,
)
from dueboard.operators.snapshots import daily_calendar, report_date_window
from dueboard.report.counts import counts_in
from dueboard.rules import REPORT_RULES, ReportRules

TECHNICIAN_KEY = ("region", "technician")


def compute_technician_workload(
    df: DataFrame, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Compute each technician's open workload per snapshot and its share of the region total.

    Unlike the backlog matrix, this includes linked, undated and other teams' tickets.
    """
    level3 = is_level3(rules)
    workload_conditions = {
        "standalone_rows": level3 & is_standalone(),
        "linked_rows": level3 & ~is_standalone(),
        "other_rows": ~level3,
    }
    region_total = F.sum("total").over(Window.partitionBy(*SNAPSHOT_KEY, "region"))
    return (
        df.filter(is_active(rules) & all_not_null(*TECHNICIAN_KEY))
        .groupBy(*SNAPSHOT_KEY, *TECHNICIAN_KEY)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in workload_conditions.items()
            )
        )
        .withColumn("total", row_total(workload_conditions))
        .withColumn("region_share", col("total") / region_total)
    )


def find_overdue_streaks(
    df: DataFrame, rules: ReportRules = REPORT_RULES, min_days: int = 3
) -> DataFrame:
    """Find streaks of consecutive dates on which a technician appears in ``overdue_today``.

    A date without a snapshot ends a streak. A streak is ``ongoing`` if it includes the desk's
    latest report.
    """
    last_date = F.max("report_date").over(Window.partitionBy("mailbox_id"))
    calendar_df = daily_calendar(df).select(
        *SNAPSHOT_KEY, "report_date", (col("report_date") == last_date).alias("is_last")
    )
    # Gaps and islands: date minus row number is constant across consecutive dates.
    streak_key = date_sub(
        "report_date", row_number().over(report_date_window(*TECHNICIAN_KEY))
    )
    return (
        with_parsed_deadline(df)
        .filter(counts_in(OVERDUE_TODAY, rules))
        .groupBy(*SNAPSHOT_KEY, *TECHNICIAN_KEY)
        .count()
        .join(calendar_df, list(SNAPSHOT_KEY))
        .withColumn("streak", streak_key)
        .groupBy("mailbox_id", *TECHNICIAN_KEY, "streak")
        .agg(
            F.min("report_date").alias("streak_start"),
            F.max("report_date").alias("streak_end"),
            count("*").cast("int").alias("streak_days"),
            F.max("count").alias("peak_total"),
            bool_or("is_last").alias("ongoing"),
        )
        .filter(col("streak_days") >= min_days)
        .drop("streak")
    )


def rank_overdue_technicians(
    df: DataFrame, rules: ReportRules = REPORT_RULES, top_n: int = 3
) -> DataFrame:
    """Return the top technicians by distinct overdue tickets per desk and week, including ties."""
    week_key = ["mailbox_id", "week_start"]
    rank = F.rank().over(Window.partitionBy(*week_key).orderBy(desc("overdue_tickets")))
    return (
        filter_level3_breaches(df.filter(all_not_null(*TECHNICIAN_KEY)), rules)
        .withColumn("week_start", week_start("as_of"))
        .groupBy(*week_key, *TECHNICIAN_KEY)
        .agg(count_distinct("ticket_id").alias("overdue_tickets"))
        .withColumn("week_rank", rank)
        .filter(col("week_rank") <= top_n)
    )
