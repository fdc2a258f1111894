"""Cluster technicians by backlog composition for peer comparison."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit

from dueboard.analytics.technicians import TECHNICIAN_KEY
from dueboard.functions.columns import all_not_null
from dueboard.functions.deadlines import deadline_bucket
from dueboard.layout import SNAPSHOT_KEY
from dueboard.models.features import training_set
from dueboard.operators.filters import is_level3, is_standalone, filter_valid_time
from dueboard.operators.snapshots import keep_daily_snapshots, superseded_snapshots
from dueboard.rules import REPORT_RULES, ReportRules
from dueboard.session import materialize

SHARE_COLUMNS = ("breached_share", "due_soon_share", "linked_share")


def build_technician_profiles(
    tickets_df: DataFrame, rules: ReportRules = REPORT_RULES, min_rows: int = 20
) -> DataFrame:
    """Compute each technician's share of breached, due-soon and outage-linked rows.

    Only Level 3 rows with a valid deadline in daily snapshots are counted. Technicians with fewer
    than ``min_rows`` such rows are excluded.
    """
    bucket = deadline_bucket("deadline", "as_of", rules)
    predicates = dict(
        zip(
            SHARE_COLUMNS,
            [bucket == "breached", bucket == "due_soon", ~is_standalone()],
        )
    )
    snapshot_counts_df = (
        filter_valid_time(
            tickets_df.filter(is_level3(rules) & all_not_null(*TECHNICIAN_KEY)),
            "deadline",
        )
        .groupBy(*SNAPSHOT_KEY, *TECHNICIAN_KEY)
        .agg(
            count("*").alias("all"),
            *(count_if(predicates[name]).alias(name) for name in SHARE_COLUMNS)
        )
    )
    share_exprs = ((F.sum(name) / F.sum("all")).alias(name) for name in SHARE_COLUMNS)
    return (
        keep_daily_snapshots(snapshot_counts_df, superseded_snapshots(tickets_df))
        .groupBy("mailbox_id", *TECHNICIAN_KEY)
        .agg(F.sum("all").alias("row_count"), *share_exprs)
        .filter(col("row_count") >= min_rows)
    )


def cluster_technician_profiles(
    tickets_df: DataFrame, rules: ReportRules = REPORT_RULES, num_clusters: int = 4
) -> DataFrame:
    """Return the technician profiles of all desks with their k-means label in ``cluster_no``.

    The features are all proportions, so no scaling is applied.
    """
    profiles_df = materialize(build_technician_profiles(tickets_df, rules), "profiles")
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster_no", lit(0))
    features = array_to_vector(array(*SHARE_COLUMNS)).alias("features")
    # The default solver fails if there are fewer distinct profiles than clusters.
    estimator = KMeans(
        k=num_clusters, solver="row", predictionCol="cluster_no", tol=1e-3, seed=1
    )
    with training_set(profiles_df.select(*SHARE_COLUMNS)) as train_df:
        model = estimator.fit(train_df.select(features))
    return model.transform(profiles_df.select("*", features)).drop("features")
