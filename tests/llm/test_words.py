import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from forecourt.llm.batches import CHUNK_BYTES, with_computed_columns
from forecourt.llm.bloom import BloomFilter
from forecourt.llm.tables import text_or_empty
from forecourt.llm.words import segment_sums, split_words, window_hashes
from tests.llm.samples import make_documents

TEXTS = st.lists(st.text("ab é😀\n\t\x0b\x1c ", max_size=20), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_split_words_matches_reference_regex_on_sliced_array(texts):
    words = split_words(pa.array(["before", *texts, "after"])[1:-1])
    tokens = words.vocabulary.take(words.codes).to_pylist()
    assert [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_window_hashes_respect_document_boundaries_and_do_not_collide(texts, width):
    words = split_words(pa.array(texts))
    hashes, starts = window_hashes(
        words.vocabulary_hashes[words.codes], words.owners, width
    )
    ngrams = [tuple(words.codes[start : start + width]) for start in starts]
    assert len(ngrams) == sum(max(count - width + 1, 0) for count in words.counts)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_empty_segments_sum_to_zero():
    sums = segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3]))
    assert sums.tolist() == [0, 3, 0, 3, 0]


def test_limits_chunk_size_without_splitting_documents(spark):
    def compute_sizes_and_offsets(texts):
        sizes = [len(text) for text in texts.to_pylist()]
        return {"size": sizes, "before": np.cumsum(sizes) - sizes}

    sizes = [CHUNK_BYTES // 3] * 12 + [2 * CHUNK_BYTES, 0]
    docs_df = make_documents(spark, [(size, "x" * size) for size in sizes])
    result_df = with_computed_columns(
        docs_df, compute_sizes_and_offsets, "size long, before long", col("text")
    ).drop("text")
    rows = result_df.collect()
    assert [row.size for row in rows] == [row.doc_id for row in rows] == sizes
    assert 0 < max(row.before for row in rows) < CHUNK_BYTES


def test_invalid_utf8_reaches_python_as_replacement_characters(spark):
    # The text is deliberately corrupted.
    docs_df = spark.sql("SELECT CAST(x'61ff62' AS string) AS text")
    result_df = with_computed_columns(
        docs_df,
        lambda texts: {"read": texts.to_pylist()},
        "read string",
        text_or_empty("text"),
    )
    assert result_df.select("read").collect() == [("a\ufffdb",)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    inserted_keys_df = spark.createDataFrame(
        pa.table({"key": keys[:50_000].view(np.int64)})
    )
    matched_indices = BloomFilter(inserted_keys_df, "key").passing(keys)
    assert matched_indices[:50_000].tolist() == list(range(50_000))
    assert len(matched_indices) < 50_010
