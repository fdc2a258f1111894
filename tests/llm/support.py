"""Helpers for building small test corpora. All text is synthetic."""

import re
import string
import zlib
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dueboard.llm.tables import SCHEMAS

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row row_key key label names hash score words start count kind value a.b".split()
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: object, num_words: int) -> list[str]:
    """Generate random words that share no phrases with those from another seed."""
    rng = Random(str(seed))
    return ["".join(rng.choices("abcdefghijklmnopqrsé", k=5)) for _ in range(num_words)]


def replace_words(
    words: list[str], *positions: int, mark: object = "edit"
) -> list[str]:
    """Replace the words at ``positions`` with placeholders prefixed by ``mark``."""
    return [f"{mark}x{i}" if i in positions else word for i, word in enumerate(words)]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def as_text(words: list[str] | str | None) -> str | None:
    return " ".join(words) if isinstance(words, list) else words


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (ID, text or word list) pairs, adding ``CONFLICTING_COLUMNS``."""
    text_rows = ((doc_id, as_text(words)) for doc_id, words in rows)
    return with_conflicting_columns(
        table(spark, "doc_id bigint, text string", text_rows).repartition(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("own").alias(n) for n in CONFLICTING_COLUMNS if n not in df.columns)
    )


def assert_keeps_columns(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert result.drop("doc_id", "text").first() == ("own",) * len(CONFLICTING_COLUMNS)


def plain_words(text: list[str] | str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (as_text(text) or "").translate(_ASCII_LOWER)
    )


def reference_shingles(words: list[str], shingle_size: int) -> set[tuple[str, ...]]:
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def run_corpus_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the corpus tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()
