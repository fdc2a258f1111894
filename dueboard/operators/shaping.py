"""Helpers for projecting columns, conforming schemas and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType


def project_by_position(
    df: DataFrame, positions: Mapping[str, int], keep: Sequence[str] = ()
) -> DataFrame:
    """Select columns by position and rename them.

    Args:
        df: A DataFrame whose column names may be duplicated or contain special characters.
        positions: Mapping of output name to zero-based index among the columns not in ``keep``.
        keep: Pass-through columns, selected by name and placed first.
    """
    columns = df.columns
    other_indices = [i for i, name in enumerate(columns) if name not in keep]
    if max(positions.values()) >= len(other_indices):
        raise ValueError(
            f"Need {max(positions.values()) + 1} columns, found {len(other_indices)}"
        )
    index_by_name = {name: columns.index(name) for name in keep}
    index_by_name |= {name: other_indices[i] for name, i in positions.items()}
    positional_df = df.toDF(*(f"_{i}" for i in range(len(columns))))
    return positional_df.select(
        *(col(f"_{i}").alias(name) for name, i in index_by_name.items())
    )


def conform_columns(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with null and dropping extra ones."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    existing_cols = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        quoted_name = "`{}`".format(field.name.replace("`", "``"))
        source_expr = quoted_name if field.name in existing_cols else "NULL"
        return (
            f"CAST({source_expr} AS {field.dataType.simpleString()}) AS {quoted_name}"
        )

    return df.selectExpr(*map(build_cast_expr, target_schema))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_counts(dfs: Iterable[DataFrame], join_keys: Sequence[str]) -> DataFrame:
    """Full outer join count tables on non-null ``join_keys``, filling missing counts with 0."""
    merged_df = reduce(
        lambda left, right: left.join(right, list(join_keys), "full_outer"), dfs
    )
    return merged_df.fillna(
        0, [name for name in merged_df.columns if name not in join_keys]
    )
