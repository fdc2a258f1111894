"""Queries that apply the corpus operators to a data directory, given ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from dueboard.llm.decontamination import find_contamination
from dueboard.llm.language_model import score_documents, train_language_model
from dueboard.llm.near_duplicates import NearDuplicateRules, find_near_duplicate_groups
from dueboard.llm.packing import pack_pieces
from dueboard.llm.passages import remove_repeated_passages
from dueboard.llm.pii import replace_pii
from dueboard.llm.site_templates import extract_main_text
from dueboard.llm.tables import read_table
from dueboard.llm.tokens import tokenise_into_pieces
from dueboard.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    estimate_toxic_prior,
    train_toxicity_model,
)
from dueboard.llm.vector_search import quantise, top_inner_products

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER_NAME = "byte_bpe_50k.json"
SECRET_SETTING = "spark.dueboard.surrogateSecret"

_DEFAULT_SECRET = "for trials only"


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which documents contain which benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, items)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("vector", quantise(col("embedding"), scale=256))
    return top_inner_products(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with surrogates and count the replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_pii(docs, get_surrogate_secret(spark), count_column="n_replaced")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in its training sequence."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, NearDuplicateRules(shingle_words=4))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.totals.tokens).cast("bigint").alias("train_tokens")
    metric_columns = ["n_tokens", "n_known", train_tokens, "base_score", "score"]
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), *metric_columns
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained on two of three folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, data_dir, "labels")
    model = train_toxicity_model_from_labels(
        docs.filter(~held_out), labels.filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages that also occur in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def train_toxicity_model_from_labels(
    docs: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Train with the documents labelled toxic as positives. Other labels only inform the prior."""
    return train_toxicity_model(
        docs, labels.filter(col("toxic") == 1), estimate_toxic_prior(docs, labels)
    )


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return ``spark.dueboard.surrogateSecret``. If it is unset, anyone can recompute surrogates."""
    return spark.conf.get(SECRET_SETTING, _DEFAULT_SECRET)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token ids with a checksum.

    The tokenizer is read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment
    variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenise_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack_pieces(checksummed, SEQUENCE_TOKENS)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a document is in ``fold`` out of ``of`` folds. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
