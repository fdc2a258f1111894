"""Group outage analytics. Each non-null ``group_id`` in a mailbox is an outage, even if blank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from dueboard.functions.times import epoch_hours
from dueboard.layout import SNAPSHOT_KEY
from dueboard.operators.components import connected_components
from dueboard.operators.filters import (
    is_active,
    is_overdue,
    is_standalone,
    known_line_id,
    with_parsed_deadline,
    filter_valid_time,
)
from dueboard.operators.intervals import match_covering_intervals
from dueboard.operators.joins import join_summary
from dueboard.rules import REPORT_RULES, ReportRules
from dueboard.session import materialize

OUTAGE_KEY = ("mailbox_id", "group_id")


def compute_outage_impact(df: DataFrame) -> DataFrame:
    """Compute each outage's time span, scope, peak size and number of overdue tickets.

    Grouping sets count each outage's rows by ticket, line, region, class and snapshot in a single
    pass. Every metric is then a simple aggregate over one of those dimensions.
    """
    dimensions = ["ticket_id", "line_id", "region", "group_class", "as_of"]

    def most_frequent(dim: str) -> Column:
        return F.min(when(col(dim).isNotNull(), struct(-col("size"), dim)))[dim]

    return (
        with_parsed_deadline(df.filter(~is_standalone()))
        .withColumns({"line_id": known_line_id(), "is_overdue": is_overdue()})
        .groupingSets(
            [[*OUTAGE_KEY, dim] for dim in dimensions], *OUTAGE_KEY, *dimensions
        )
        .agg(count("*").alias("size"), bool_or("is_overdue").alias("was_overdue"))
        .groupBy(*OUTAGE_KEY)
        .agg(
            F.min("as_of").alias("first_seen"),
            F.max("as_of").alias("last_seen"),
            count("ticket_id").alias("ticket_count"),
            count("line_id").alias("line_count"),
            count("region").alias("region_count"),
            count(when(col("was_overdue"), col("ticket_id"))).alias("overdue_tickets"),
            F.max(when(col("as_of").isNotNull(), col("size"))).alias("peak_rows"),
            most_frequent("as_of").alias("peak_as_of"),
            most_frequent("group_class").alias("main_class"),
        )
    )


def find_outage_link_candidates(
    df: DataFrame, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Suggest the outage that an active standalone ticket most likely belongs to.

    Within a snapshot and region, an outage's interval runs from its first to its last reported
    fault. The largest outage whose interval contains the ticket's report time is suggested.
    """
    region_key = [*SNAPSHOT_KEY, "region"]
    with_region_df = df.filter(col("region").isNotNull())
    intervals_df = (
        filter_valid_time(with_region_df.filter(~is_standalone()), "reported_at")
        .groupBy(*region_key, "group_id")
        .agg(
            F.min("reported_at").alias("start"),
            F.max("reported_at").alias("end"),
            struct((-count("*")).alias("minus_size"), "group_id").alias("preference"),
        )
    )
    outages_df = materialize(intervals_df, "outage-periods")

    # Prefilter with an equi-join, since most tickets fall outside their region's outage time range.
    bounds_df = outages_df.groupBy(*region_key).agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    standalone_df = join_summary(
        with_region_df.filter(is_standalone() & is_active(rules)), bounds_df, region_key
    )
    candidates_df = (
        filter_valid_time(standalone_df, "reported_at")
        .filter(col("reported_at").between(col("start"), col("end")))
        .select(*region_key, col("reported_at").alias("at"), "row_no", "ticket_id")
    )
    tickets_df = materialize(candidates_df, "outage-suspects")
    matches_df = match_covering_intervals(
        tickets_df, outages_df, region_key, epoch_hours("at")
    )
    return join_summary(tickets_df, matches_df, [*region_key, "at"]).select(
        *SNAPSHOT_KEY,
        "row_no",
        "ticket_id",
        col("intervals").alias("candidates"),
        col("preference.group_id").alias("suggested_group_id"),
        (-col("preference.minus_size")).alias("outage_rows"),
    )


def cluster_outages(df: DataFrame) -> DataFrame:
    """Cluster outages that share lines, directly or transitively, using connected components.

    ``family_id`` is the cluster's minimum ``group_id``. A line's outages are linked to the one with
    the minimum ID rather than pairwise, so a line in many outages adds only one edge per outage.
    """
    outage_lines_df = (
        df.filter(~is_standalone())
        .select(*OUTAGE_KEY, known_line_id().alias("line_id"))
        .distinct()
    )
    outage_lines_df = materialize(outage_lines_df, "outage-lines")
    line_key = ["mailbox_id", "line_id"]
    line_owners_df = (
        outage_lines_df.dropna()
        .groupBy(*line_key)
        .agg(F.min("group_id").alias("owner"))
    )
    edges_df = join_summary(outage_lines_df, line_owners_df, line_key).select(
        "mailbox_id", col("group_id").alias("node"), col("owner").alias("other")
    )
    components_df = connected_components(edges_df, ["mailbox_id"]).withColumnRenamed(
        "node", "group_id"
    )
    line_counts_df = line_owners_df.groupBy(
        "mailbox_id", col("owner").alias("group_id")
    ).count()
    members_df = (
        outage_lines_df.select(*OUTAGE_KEY)
        .distinct()
        .join(line_counts_df, list(OUTAGE_KEY), "left")
        .join(components_df, list(OUTAGE_KEY), "left")
        .select(
            *OUTAGE_KEY, coalesce("component", "group_id").alias("family_id"), "count"
        )
    )
    cluster_key = ["mailbox_id", "family_id"]
    cluster_sizes_df = members_df.groupBy(*cluster_key).agg(
        count("*").alias("family_outages"),
        coalesce(F.sum("count"), lit(0)).alias("family_lines"),
    )
    return join_summary(members_df, cluster_sizes_df, cluster_key).select(
        *OUTAGE_KEY, "family_id", "family_outages", "family_lines"
    )
