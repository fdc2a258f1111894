"""Feature engineering and training helpers shared by the models."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, greatest, least, lit, log2

from dueboard.functions.columns import ColumnOrName
from dueboard.functions.times import hours_between, parse_day_first
from dueboard.session import cached

# Feature hashing bounds the model size and handles values not seen in training.
_NUM_HASHED_FEATURES = 2**10
_EXAMPLES_PER_TASK = 200_000


def age_band(as_of: ColumnOrName) -> Column:
    """Return the log2 bucket of a ticket's age in hours, capped at about six weeks; -1 if unknown."""
    age_hours = hours_between(parse_day_first("reported_at"), as_of)
    return least(floor(log2(greatest(age_hours + 1, lit(0.5)))), lit(10))


@contextmanager
def training_set(examples: DataFrame) -> Iterator[DataFrame]:
    """Yield the examples in as few partitions as their row count requires, sorted within each.

    This makes training deterministic regardless of the archive's file layout.
    """
    with cached(examples):
        num_partitions = examples.count() // _EXAMPLES_PER_TASK + 1
        yield examples.repartition(
            num_partitions, *examples.columns
        ).sortWithinPartitions(examples.columns)


def fit_categorical_model(
    examples: DataFrame, feature_cols: Sequence[str], estimator: Estimator
) -> PipelineModel | None:
    """Fit a linear model to ``feature_cols``, ``label`` and ``weight``; return None for empty input.

    Callers pre-aggregate to one weighted example per feature combination, so the optimizer
    iterates over that small table instead of the full archive.
    """
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="features",
    )
    with training_set(examples) as train_df:
        return (
            None
            if train_df.isEmpty()
            else Pipeline(stages=[hasher, estimator]).fit(train_df)
        )
