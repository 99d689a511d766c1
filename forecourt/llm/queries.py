"""Queries that run each corpus operator on a full source table with production parameters.

Each query takes a SparkSession and the directory or URI containing the ``documents``, ``pages``,
``benchmark`` and ``labels`` tables, and returns one row per document or page.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from forecourt.llm import (
    bpe,
    decontamination,
    language_model,
    licenses,
    near_duplicates,
    page_differencing,
    quality_classifier,
    quality_rules,
    sanitisation,
    sharding,
)
from forecourt.llm.identifiers import PII_DETECTORS
from forecourt.llm.sketches import SimilarityConfig
from forecourt.llm.tables import read_table
from forecourt.sources import scratch

TOKENIZER_FILE = "byte_bpe_50k.json"
DUPLICATE_SIMILARITY = SimilarityConfig(threshold=0.85)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_RULE_QUALITY = 0.5
MIN_CLASSIFIER_SCORE = 0.7
N_SHARDS = 64


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the licenses it mentions by name or contains notices for.

    The ``base`` columns cover name mentions only. ``score`` is the highest containment among
    labelled notices, or 0 if there are none.
    """
    scanned_df = licenses.scan_licenses(read_table(spark, source, "documents"))
    notices = F.filter("notices", lambda notice: notice["label"].isNotNull())

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        _array_length(col("mentions")).alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", notices["label"])).alias("labels"),
        coalesce(array_max(notices["containment"]), lit(0.0)).alias("score"),
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, source, "documents")
    token_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.encode(docs, load_tokenizer(tokenizer_dir), and_decode=True).select(
        "doc_id",
        _array_length(col("token_ids")).alias("n_tokens"),
        sha2(token_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under the unigram (``base_score``) and full models.

    10% of the documents are held out from both models for evaluation.
    """
    docs = read_table(spark, source, "documents")
    is_holdout = _in_fold(0, of=10)
    model = language_model.train_language_model(docs.filter(~is_holdout))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of the PII spans, and all sanitised spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        span_strings = transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        )
        return array_join(span_strings, ",")

    pii_kinds = [detector.kind for detector in PII_DETECTORS]
    return sanitisation.sanitise(_read_documents(spark, source)).select(
        "doc_id",
        *(_array_length(filter_spans(kind)).alias(f"n_{kind}") for kind in pii_kinds),
        sha2(format_spans(filter_spans(*pii_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        _array_length(filter_spans(sanitisation.TERM_KIND)).alias("n_terms"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = page_differencing.extract_main_text(
        read_table(spark, source, "pages")
    )
    n_chars = length("text").cast("bigint")
    return extracted_df.select("page_id", "url", "text", n_chars.alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the representative to keep."""
    docs = read_table(spark, source, "documents")
    groups = near_duplicates.group_near_duplicates(docs, DUPLICATE_SIMILARITY)
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag benchmark contamination per document, with the leaked items and their maximum coverage."""
    benchmark = read_table(spark, source, "benchmark")
    return decontamination.flag_contamination(
        _read_documents(spark, source), benchmark
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        _array_length(col("leaks")).alias("n_items"),
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage"),
        array_contains("leaks.reparameterised", True).alias("reparameterised"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def rule_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's basic text metrics, rule-based quality score and ``kept`` flag.

    Documents that are too short or too repetitive are rejected regardless of the rule votes.
    """
    scored_df = quality_rules.rate_quality(read_table(spark, source, "documents"))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return scored_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (col("quality") >= MIN_RULE_QUALITY)).alias("kept"),
        "quality",
    )


def shard_placement(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Write the documents as shards to a new ``folder`` and return each one's slot and shard."""
    docs = read_table(spark, source, "documents")
    shards = sharding.shard_names(N_SHARDS)
    sharded_df = sharding.write_shards(
        docs, folder or scratch.make_unique_path(spark), shards
    )
    return sharded_df.select("doc_id", "slot", "shard")


def classifier_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being labelled good, predicted label and holdout flag."""
    docs = read_table(spark, source, "documents")
    return quality_classifier.score_quality(
        docs, train_quality_model(spark, source)
    ).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= MIN_CLASSIFIER_SCORE).cast("int").alias("predicted"),
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass the folder that holds {TOKENIZER_FILE}, or set TOKENIZER_DIR"
        )
    return bpe.Tokenizer.from_file(os.path.join(directory, TOKENIZER_FILE))


def train_quality_model(
    spark: SparkSession, source: str
) -> quality_classifier.QualityModel:
    """Train the production classifier, holding out 25% of the labels for evaluation."""
    train_labels = read_table(spark, source, "labels").filter(~_is_holdout())
    return quality_classifier.train_classifier(
        read_table(spark, source, "documents"), train_labels
    )


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _array_length(values: Column) -> Column:
    return size(values).cast("bigint")


def _is_holdout() -> Column:
    return _in_fold(2, of=4)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
