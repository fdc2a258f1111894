import pyarrow as pa

from dueboard.llm.cogroups import cogroup_streamed
from tests.llm.support import table
from tests.support.compare import collect_sorted_rows


def test_streams_hot_key_in_bounded_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    weights = [(1, 1)] * 20 + [(2, 5), (4, 9)]
    amounts = [(1, n) for n in range(1_000)] + [(2, 3), (3, 4)]

    def compute_weighted_total(buffered_batches, streamed_batches):
        weight = sum(sum(batch["weight"].to_pylist()) for batch in buffered_batches)
        total = 0
        for batch in streamed_batches:
            assert len(batch) <= 7
            total += sum(batch["amount"].to_pylist())
        yield pa.record_batch({"key": batch["key"][:1], "total": [weight * total]})

    actual = cogroup_streamed(
        table(spark, "key bigint, weight bigint", weights),
        table(spark, "key bigint, amount bigint", amounts),
        "key",
        compute_weighted_total,
        "key bigint, total bigint",
    )
    assert collect_sorted_rows(actual) == [(1, 20 * 499_500), (2, 15), (3, 0)]
