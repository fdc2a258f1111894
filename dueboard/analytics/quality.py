"""Data quality checks on the archive, and the impact of each issue on the reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    greatest,
    inline,
    lag,
    lead,
    lit,
    min_by,
    sort_array,
    struct,
    trim,
    try_divide,
    when,
)

from dueboard.functions.columns import (
    all_not_null,
    any_of,
    first_matching_name,
    matching_names,
)
from dueboard.functions.text import normalize_label
from dueboard.functions.times import to_calendar_date, parse_day_first, seconds_between
from dueboard.layout import EXPORT_COLUMNS, SNAPSHOT_KEY, TICKET_KEY
from dueboard.operators.filters import is_level3, is_standalone, with_parsed_deadline
from dueboard.operators.shaping import union_by_name
from dueboard.operators.snapshots import desk_window
from dueboard.rules import REPORT_RULES, ReportRules
from dueboard.session import materialize

LABEL_COLUMNS = ("region", "technician", "classification", "queue", "order_status")


def profile_deadline_formats(df: DataFrame) -> DataFrame:
    """Return each distinct deadline string with its parsed value and row count."""
    return (
        df.filter(col("deadline").isNotNull())
        .groupBy(col("deadline").alias("deadline_text"))
        .agg(count("*").alias("row_count"))
        .select(
            "deadline_text",
            parse_day_first("deadline_text").alias("deadline"),
            "row_count",
        )
    )


def find_invalid_rows(df: DataFrame, rules: ReportRules = REPORT_RULES) -> DataFrame:
    """Return rows a report would silently drop or misclassify, unchanged, with all ``reasons``."""
    deadline = col("_due")
    reported_at = col("_reported")
    error_conditions = {
        "no_ticket_id": col("ticket_id").isNull(),
        "no_deadline": col("deadline").isNull(),
        "bad_deadline": col("deadline").isNotNull() & deadline.isNull(),
        "due_before_reported": deadline < reported_at,
        "no_queue": col("queue").isNull(),
        "no_region": col("region").isNull(),
        "no_technician": col("technician").isNull() & is_level3(rules),
        "blank_group": trim("group_id") == "",
        "no_group_class": ~is_standalone() & col("group_class").isNull(),
    }
    parsed_timestamps = struct(
        parse_day_first("deadline").alias("_due"),
        parse_day_first("reported_at").alias("_reported"),
    )
    # Use a generator so the optimizer does not duplicate the parsing expressions in the filter.
    return (
        df.select("*", inline(array(parsed_timestamps)))
        .filter(any_of(error_conditions.values()))
        .select(*df.columns, matching_names(error_conditions).alias("reasons"))
    )


def find_duplicate_tickets(
    df: DataFrame, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Find tickets duplicated within an export, and how much they inflate the open count.

    ``variants`` is the number of distinct rows for the ticket. Duplicate keys are identified
    first, so only their rows need to be compared across all columns.
    """
    dedup_key = [*SNAPSHOT_KEY, "ticket_id"]
    tickets_df = df.filter(col("ticket_id").isNotNull())
    duplicate_keys_df = (
        tickets_df.groupBy(*dedup_key).count().filter(col("count") > 1).drop("count")
    )
    return (
        tickets_df.join(
            materialize(duplicate_keys_df, "repeated-tickets"), dedup_key, "left_semi"
        )
        .groupBy(*SNAPSHOT_KEY, *EXPORT_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("row_no").alias("row_no"),
            count_if(is_level3(rules)).alias("open_rows"),
        )
        .groupBy(*dedup_key)
        .agg(
            F.sum("copies").alias("row_count"),
            F.min("row_no").alias("first_row_no"),
            count("*").alias("variants"),
            greatest(F.sum("open_rows") - 1, lit(0)).alias("surplus_open"),
        )
    )


def find_label_variants(df: DataFrame) -> DataFrame:
    """Find labels in a mailbox that differ only in case or leading and trailing whitespace.

    Each variant is returned with the most frequent spelling. Reports compare strings exactly, so
    such labels split a report row or bypass a filter.
    """
    normal_form = normalize_label("spelling", "upper").alias("normal_form")
    label_window = Window.partitionBy("mailbox_id", "field", "normal_form")
    most_frequent = min_by("spelling", struct(-col("row_count"), "spelling"))
    return (
        df.unpivot("mailbox_id", list(LABEL_COLUMNS), "field", "spelling")
        .filter(col("spelling").isNotNull())
        .groupBy("mailbox_id", "field", "spelling")
        .agg(normal_form, count("*").alias("row_count"))
        .withColumns(
            {
                "usual_spelling": most_frequent.over(label_window),
                "_alike": count("*").over(label_window),
            }
        )
        .filter(col("_alike") > 1)
        .drop("_alike")
    )


def reconcile_report_counts(
    df: DataFrame, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Split each snapshot's open count into the matrix total and counts per exclusion reason."""
    exclusions = {
        "linked": ~is_standalone(),
        "undated": col("deadline").isNull(),
        "no_region": col("region").isNull(),
        "no_technician": col("technician").isNull(),
        "due_at_as_of": col("deadline") == col("as_of"),
    }
    outcome = when(is_level3(rules), first_matching_name(exclusions, "matrix_total"))
    outcome_counts = (
        count_if(col("fate") == name).alias(name)
        for name in (*exclusions, "matrix_total")
    )
    return (
        with_parsed_deadline(df)
        .withColumn("fate", outcome)
        .groupBy(*SNAPSHOT_KEY)
        .agg(count("fate").alias("open_count"), *outcome_counts)
    )


def find_missing_report_days(df: DataFrame, mailboxes_df: DataFrame) -> DataFrame:
    """Find the gaps within the archive's date range for which a mailbox has no export."""
    report_dates_df = df.select("mailbox_id", to_calendar_date("as_of").alias("day"))
    date_range = report_dates_df.agg(F.min("day"), F.max("day")).first()
    min_date, max_date = (lit(day).cast("date") for day in date_range)
    sorted_dates = sort_array(collect_set("day"))
    adjacent_dates = arrays_zip(
        array_prepend(sorted_dates, date_sub(min_date, 1)).alias("before"),
        array_append(sorted_dates, date_add(max_date, 1)).alias("after"),
    )
    is_leading = col("gap_start") == min_date
    is_trailing = col("gap_end") == max_date
    gap_kinds = {
        "never": is_leading & is_trailing,
        "not_started": is_leading,
        "silent": is_trailing,
    }
    return (
        union_by_name([report_dates_df, mailboxes_df.select("mailbox_id")])
        .groupBy("mailbox_id")
        .agg(adjacent_dates.alias("neighbours"))
        .select("mailbox_id", inline("neighbours"))
        .select(
            "mailbox_id",
            date_add("before", 1).alias("gap_start"),
            date_sub("after", 1).alias("gap_end"),
            (datediff("after", "before") - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
        .withColumn("kind", first_matching_name(gap_kinds, "gap"))
    )


def detect_truncated_exports(
    df: DataFrame, min_share: float = 0.2, min_tickets: int = 3
) -> DataFrame:
    """Detect snapshots that appear incomplete, causing their report to understate the backlog.

    A ticket is ``expected`` in every snapshot between its first and last observation, so
    consecutive truncated exports are all detected. A real drop in the backlog is not flagged,
    since cleared tickets do not reappear.
    """
    history_window = Window.partitionBy(*TICKET_KEY).orderBy("as_of")
    has_ticket_id = col("ticket_id").isNotNull()
    seen_flags = {
        "seen_before": has_ticket_id & lag("as_of").over(history_window).isNotNull(),
        "seen_after": has_ticket_id & lead("as_of").over(history_window).isNotNull(),
    }
    # Each pair of consecutive observations is an interval, opened by one and closed by the next.
    open_intervals = F.sum(col("opened") - col("closed")).over(desk_window())
    return (
        df.select(*TICKET_KEY, "as_of")
        .distinct()
        .withColumns(seen_flags)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count_if("seen_after").alias("opened"),
            count_if("seen_before").alias("closed"),
            count_if(col("seen_before") & col("seen_after")).alias("present"),
        )
        .withColumn("missing", open_intervals - col("opened"))
        .select(
            *SNAPSHOT_KEY,
            (col("present") + col("missing")).alias("expected"),
            "missing"
        )
        .withColumn("missing_share", try_divide("missing", "expected"))
        .filter((col("missing") >= min_tickets) & (col("missing_share") >= min_share))
    )


def audit_late_arrivals(df: DataFrame) -> DataFrame:
    """Return each snapshot's ingestion delay and its count of rows that landed out of order.

    A row is out of order if it landed after any row of a newer snapshot of the same mailbox.
    """
    batches_df = (
        df.filter(all_not_null(*SNAPSHOT_KEY))
        .groupBy(*SNAPSHOT_KEY, "landed_at")
        .count()
    )
    newer_snapshots_window = (
        Window.partitionBy("mailbox_id")
        .orderBy(desc("as_of"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    metric_cols = ["row_count", "first_landed_at", "last_landed_at"]
    snapshots_df = (
        batches_df.groupBy(*SNAPSHOT_KEY)
        .agg(F.sum("count"), F.min("landed_at"), F.max("landed_at"))
        .toDF(*SNAPSHOT_KEY, *metric_cols)
        .withColumn(
            "overtaken_at", F.min("first_landed_at").over(newer_snapshots_window)
        )
    )
    out_of_order_count = when(
        col("landed_at") > col("overtaken_at"), col("count")
    ).otherwise(0)
    delay_minutes = seconds_between("as_of", "last_landed_at").cast("double") / 60
    return (
        batches_df.join(snapshots_df, list(SNAPSHOT_KEY))
        .groupBy(*SNAPSHOT_KEY, *metric_cols)
        .agg(
            delay_minutes.alias("delay_minutes"),
            F.sum(out_of_order_count).alias("overtaken_rows"),
        )
    )
