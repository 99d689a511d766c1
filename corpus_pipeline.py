"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, sanitise and tokenize.

Each stage takes a session, the previous stage's output, and the directory or URI of the source
tables. All stages except the last preserve their input columns, including any extra ones.
Stages accept nulls in any column, duplicate ids and duplicate rows. Empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, struct, when

from forecourt import build_session
from forecourt.llm import bpe, queries
from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.quality_classifier import score_quality
from forecourt.llm.sanitisation import sanitise
from forecourt.llm.tables import (
    text_or_empty,
    read_table,
    unused_column_name,
    materialize,
    flatten_struct,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the source labels.

    Null text is scored as an empty string. If there are no usable training labels, all documents
    are kept.
    """
    model = queries.train_quality_model(spark, sf_dir)
    if not model.n_examples:
        return docs
    scored = score_quality(_pack_document(docs), model)
    return scored.filter(col("score") >= queries.MIN_CLASSIFIER_SCORE).select(
        "document.*"
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster, plus all rows with no words.

    Two texts are linked if their five-word shingle sets have a Jaccard similarity of at least 0.8.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sanitise texts containing PII and update their ``n_chars``; other values are unchanged."""
    sanitised = col("sanitised")
    document = col("document").withField("text", sanitised)
    if "n_chars" in docs.columns:
        n_chars = when(size("spans") > 0, length(sanitised))
        n_chars = n_chars.cast(docs.schema["n_chars"].dataType)
        document = document.withField("n_chars", coalesce(n_chars, "document.n_chars"))
    return (
        sanitise(_pack_document(docs))
        .select(document.alias("document"))
        .select("document.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; null text produces no tokens.

    ``lossless`` indicates whether decoding the ids reproduces the original text.
    """
    encoded = bpe.encode(
        _pack_document(docs), queries.load_tokenizer(), and_decode=True
    )
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    lossless = (col("decoded") == text_or_empty("text")).alias("lossless")
    temp_col = unused_column_name(docs)
    result = encoded.select(
        "document.*", struct("token_ids", n_tokens, lossless).alias(temp_col)
    )
    return flatten_struct(result, temp_col).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the source documents.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir`` and read back,
    so losing an executor only requires recomputing the current stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_document(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a ``document`` struct to avoid name collisions."""
    return docs.select("text", struct("*").alias("document"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("source", help="folder or URI that holds the source tables")
    parser.add_argument(
        "output", help="new folder or URI for the token ids, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)
