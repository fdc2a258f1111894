"""Suggest ticket classifications, since unclassified tickets are excluded from the queue breakdown.

The model is naive Bayes over the category and the words of the full remark. Classifications are
entered manually and have a long tail, so the model is stored as a DataFrame with one row per observed
(term, classification) pair. It scales to any number of classifications and is applied with a join.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    sort_array,
    struct,
    upper,
    when,
    xxhash64,
)

from dueboard.functions.times import timestamp_ntz_lit
from dueboard.layout import TICKET_KEY
from dueboard.operators.joins import join_summary
from dueboard.operators.snapshots import earliest_sighting, aggregate_per_ticket
from dueboard.session import materialize

_SMOOTHING = 0.01
_CATEGORY_PREFIX = "category="
# Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
_LOG_DECIMAL_TYPE = "decimal(18, 9)"


@dataclass(frozen=True)
class Classifier:
    """Naive Bayes weights (``evidence``), with a majority-class fallback when no term is known."""

    evidence: DataFrame
    commonest: str | None
    commonest_share: float

    def suggest(self, tickets: DataFrame) -> DataFrame:
        """Add the ``suggested`` classification and its ``confidence``.

        Candidates are the classifications that co-occurred with any of the ticket's terms in
        training. Each distinct set of terms is scored only once.
        """
        with_terms = tickets.withColumn("terms", _extract_terms()).withColumn(
            "case", xxhash64("terms")
        )
        case_window = Window.partitionBy("case")
        known_term_count = F.sum("first_of_terms").over(case_window)
        predictions = (
            with_terms.select("case", "terms")
            .distinct()
            .select("case", explode("terms").alias("term"))
            .join(self.evidence, "term")
            .groupBy("case", "classification", "log_prior", "log_unseen")
            .agg(
                F.sum("log_gain").alias("gain"),
                count_if("is_first").alias("first_of_terms"),
            )
            .withColumn("known_terms", known_term_count.cast("int"))
            .withColumn(
                "score", expr("double(log_prior + known_terms * log_unseen + gain)")
            )
            .withColumn("odds", exp(col("score") - F.max("score").over(case_window)))
            .groupBy("case")
            .agg(
                F.min(when(col("odds") == 1, col("classification"))).alias("suggested"),
                (1 / F.sum("odds")).alias("confidence"),
            )
        )
        return join_summary(
            with_terms.drop("terms"), predictions, ["case"], "left"
        ).select(
            *tickets.columns,
            coalesce("suggested", lit(self.commonest)).alias("suggested"),
            coalesce("confidence", lit(self.commonest_share)).alias("confidence"),
        )


def fit_classifier(tickets: DataFrame) -> Classifier:
    """Train on all classified tickets. If there are none, every suggestion is null."""
    term_counts = (
        tickets.filter(col("classification").isNotNull())
        .select("classification", explode(_extract_terms()).alias("term"))
        .groupBy("classification", "term")
        .agg(count("*").alias("uses"))
    )
    term_counts = materialize(term_counts, "term-uses")
    # Every ticket has exactly one category term, so summing their counts gives the ticket count.
    category_term_count = when(col("term").startswith(_CATEGORY_PREFIX), col("uses"))
    class_totals = term_counts.groupBy("classification").agg(
        F.sum(category_term_count).alias("tickets"), F.sum("uses").alias("all_uses")
    )
    majority_class, majority_fraction = class_totals.agg(
        min_by("classification", struct(-col("tickets"), "classification")),
        F.max("tickets") / F.sum("tickets"),
    ).first()
    vocabulary = term_counts.groupBy("term").agg(F.min("classification").alias("first"))
    unseen_probability = _SMOOTHING / (
        col("all_uses") + _SMOOTHING * vocabulary.count()
    )
    with_totals = join_summary(term_counts, class_totals, ["classification"])
    term_weights = join_summary(with_totals, vocabulary, ["term"]).select(
        "term",
        "classification",
        (col("classification") == col("first")).alias("is_first"),
        log("tickets").cast(_LOG_DECIMAL_TYPE).alias("log_prior"),
        log(unseen_probability).cast(_LOG_DECIMAL_TYPE).alias("log_unseen"),
        log1p(col("uses") / _SMOOTHING).cast(_LOG_DECIMAL_TYPE).alias("log_gain"),
    )
    return Classifier(
        materialize(term_weights, "term-evidence"),
        majority_class,
        majority_fraction or 0.0,
    )


def suggest_classification(snapshots: DataFrame, predict_from: date) -> DataFrame:
    """Classify tickets first seen on or after ``predict_from``, training on earlier tickets."""
    first_record = earliest_sighting("last_remark", "category", "classification").alias(
        "first"
    )
    tickets = materialize(
        aggregate_per_ticket(snapshots, first_record).select(*TICKET_KEY, "first.*"),
        "first-sightings",
    )
    is_new = col("as_of") >= timestamp_ntz_lit(predict_from)
    predictions = fit_classifier(tickets.filter(~is_new)).suggest(
        tickets.filter(is_new)
    )
    return predictions.select(*TICKET_KEY, "classification", "suggested", "confidence")


def _extract_terms() -> Column:
    remark = upper(lower(coalesce("last_remark", lit(""))))
    words = array_distinct(regexp_extract_all(remark, lit(r"[\p{L}\p{N}]+"), 0))
    return array_append(
        sort_array(words), concat_ws("", lit(_CATEGORY_PREFIX), "category")
    )
