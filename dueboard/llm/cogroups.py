"""A cogroup that buffers one side in memory and streams the other."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dueboard.llm.batches import run_offsets
from dueboard.session import default_partition_count

CombineFn = Callable[
    [list[pa.RecordBatch], Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]

_HELD, _STREAMED = 0, 1


def cogroup_streamed(
    buffered_df: DataFrame,
    streamed_df: DataFrame,
    key: str,
    combine: CombineFn,
    schema: str,
) -> DataFrame:
    """Call ``combine`` once per value of the non-null integer column ``key`` in ``streamed_df``.

    ``combine`` receives a possibly empty list of the key's ``buffered_df`` batches and an iterator
    over its ``streamed_df`` batches. Spark's built-in cogroup loads both sides of a group; here
    only the buffered side has to fit in memory.
    """
    tagged_df = buffered_df.withColumn("side", lit(_HELD)).unionByName(
        streamed_df.withColumn("side", lit(_STREAMED)), allowMissingColumns=True
    )
    return (
        tagged_df.repartition(default_partition_count(buffered_df.sparkSession), key)
        .sortWithinPartitions(key, "side")
        .mapInArrow(partial(_combine_groups, key=key, combine=combine), schema)
    )


def _combine_groups(
    batches: Iterator[pa.RecordBatch], key: str, combine: CombineFn
) -> Iterator[pa.RecordBatch]:
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(
            run_offsets(batch[key].to_numpy(), batch["side"].to_numpy())
        )
    )
    for _, group in groupby(runs, lambda run: run[key][0].as_py()):
        buffered_batches = []
        for side, side_batches in groupby(group, lambda run: run["side"][0].as_py()):
            if side == _HELD:
                buffered_batches = list(side_batches)
            else:
                yield from combine(buffered_batches, side_batches)
