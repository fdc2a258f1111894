"""Patterns in when and where faults are reported.

Tickets may be heavily skewed toward one line or region. Both analyses therefore pre-aggregate by
timestamp or time bucket, so window partition sizes are bounded by the time range covered.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, lit, pmod

from dueboard.functions.times import MICROS_PER_HOUR, epoch_micros, hours_between
from dueboard.layout import TICKET_KEY
from dueboard.operators.filters import known_line_id, filter_valid_time
from dueboard.operators.ordered import sum_in_range
from dueboard.operators.runs import run_number
from dueboard.operators.snapshots import (
    earliest_sighting,
    aggregate_per_ticket,
    ticket_sightings,
)


def find_repeat_faults(df: DataFrame, within_hours: int = 720) -> DataFrame:
    """Find tickets on a line with a recent prior fault, which suggests a failed repair."""
    line_key = ["line_id", "mailbox_id"]
    first_record = earliest_sighting("line_id", "reported_at").alias("first")
    tickets_df = aggregate_per_ticket(df, first_record).select(*TICKET_KEY, "first.*")
    faults_df = filter_valid_time(
        tickets_df.filter(known_line_id().isNotNull()), "reported_at"
    )
    line_window = Window.partitionBy(*line_key).orderBy("micros")
    prior_faults_df = (
        faults_df.groupBy(*line_key, "reported_at")
        .agg(count("*").alias("faults"), F.max("ticket_id").alias("last_ticket_id"))
        .withColumn("micros", epoch_micros("reported_at"))
        .select(
            *line_key,
            "reported_at",
            sum_in_range(
                "faults", line_window, -within_hours * MICROS_PER_HOUR, -1
            ).alias("priors"),
            lag("last_ticket_id").over(line_window).alias("previous_ticket_id"),
            lag("reported_at").over(line_window).alias("previous_at"),
        )
        .filter(col("priors") > 0)
    )
    return faults_df.join(prior_faults_df, [*line_key, "reported_at"]).select(
        *TICKET_KEY,
        "line_id",
        "reported_at",
        col("priors").alias("prior_faults"),
        "previous_ticket_id",
        hours_between("previous_at", "reported_at").alias("hours_since"),
    )


def detect_unlinked_fault_bursts(
    df: DataFrame, gap_minutes: int = 60, min_tickets: int = 5
) -> DataFrame:
    """Detect undeclared outages by sessionizing each region's never-linked faults into bursts.

    Faults are grouped into time buckets as wide as the maximum gap. A burst cannot end inside a
    bucket, so only the first and last fault of each bucket need to be compared.
    """
    max_gap_micros = gap_minutes * MICROS_PER_HOUR // 60
    region_key = ["mailbox_id", "region"]
    micros = epoch_micros("reported_at")
    faults_df = _get_unlinked_tickets(df).withColumn(
        "slot", micros - pmod(micros, lit(max_gap_micros))
    )

    region_window = Window.partitionBy(*region_key).orderBy("slot")
    burst_window = Window.partitionBy(*region_key, "burst")
    gap_micros = epoch_micros("earliest") - epoch_micros(
        lag("latest").over(region_window)
    )
    burst_buckets_df = (
        faults_df.groupBy(*region_key, "slot")
        .agg(
            F.min("reported_at").alias("earliest"),
            F.max("reported_at").alias("latest"),
            count("*").alias("tickets"),
        )
        .withColumn("burst", run_number(gap_micros <= max_gap_micros, region_window))
        .select(
            *region_key,
            "slot",
            F.min("earliest").over(burst_window).alias("burst_start"),
            F.max("latest").over(burst_window).alias("burst_end"),
            F.sum("tickets").over(burst_window).alias("ticket_count"),
        )
        .filter(col("ticket_count") >= min_tickets)
    )
    return (
        faults_df.join(burst_buckets_df, [*region_key, "slot"])
        .groupBy(*region_key, "burst_start", "burst_end", "ticket_count")
        .agg(count_distinct(known_line_id()).alias("line_count"))
    )


def _get_unlinked_tickets(df: DataFrame) -> DataFrame:
    """Return tickets never linked to an outage whose first record has a region and valid time."""
    detail_cols = ("region", "line_id", "reported_at")
    observations_df = ticket_sightings(df, "row_no", "group_id", *detail_cols)
    link_count = count("group_id").alias("links")
    tickets_df = (
        aggregate_per_ticket(
            observations_df, earliest_sighting(*detail_cols).alias("first"), link_count
        )
        .filter((col("links") == 0) & col("first.region").isNotNull())
        .select("mailbox_id", "first.*")
    )
    return filter_valid_time(tickets_df, "reported_at")
