"""Tests for the columns that queries derive from operator output. All PII here is synthetic."""

import html
import re
from hashlib import sha256
from zlib import crc32

import pytest

from forecourt.llm import queries
from forecourt.llm.__main__ import COMMANDS, main
from forecourt.llm.tables import read_table
from tests.llm import test_near_duplicates, test_quality_rules
from tests.llm.samples import to_multiset
from tests.llm.test_sanitisation import find_reference_spans


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, sample) -> dict[int, str]:
    return dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )


def test_license_labels(spark, corpus):
    text = "MIT License or CC BY.\nLicensed under CC BY-NC.\nAll rights reserved."
    assert sorted(
        queries.license_labels(spark, corpus([(1, text), (2, None)])).collect()
    ) == [
        (1, 13, 3, 0, 7, "cc-by,mit", "all-rights-reserved,cc-by,mit", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_bpe_round_trip(spark, corpus):
    assert sorted(
        queries.bpe_round_trip(spark, corpus([(1, "a b"), (2, None)])).collect()
    ) == [
        (1, 2, sha256_hex("64,275"), sha256_hex("a b")),
        (2, 0, sha256_hex(""), sha256_hex("")),
    ]


def test_language_model_scores(spark, sample, texts):
    rows = queries.language_model_scores(spark, sample).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in texts if crc32(b"%d" % doc_id) % 10 == 0
    }
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.2


def test_personal_data(spark, sample, texts):
    rows = queries.personal_data(spark, sample).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        pii_types = [pii_type for pii_type, *_ in spans]
        assert row[1:6] == (
            *map(pii_types.count, ("email", "ip", "card", "phone")),
            sha256_hex(serialised_spans),
        )
        assert row.spans.startswith(serialised_spans)
        assert row.spans.count("term:") == row.n_terms


def test_page_texts(spark, sample):
    def build_expected_row(page) -> tuple:
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page.page_id, page.url, text, len(text)

    pages = read_table(spark, sample, "pages").collect()
    assert to_multiset(queries.page_texts(spark, sample).collect()) == to_multiset(
        map(build_expected_row, pages)
    )


def test_near_duplicate_groups(spark, sample, texts):
    expected = test_near_duplicates.brute_force_clusters(list(texts.items()), 85)
    actual = queries.near_duplicate_groups(spark, sample).collect()
    assert to_multiset(actual) == to_multiset(
        (*row, row[0] == row[2]) for row in expected
    )


def test_benchmark_leaks(spark, sample, texts):
    def normalise_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [
        (item_id, normalise_text(text))
        for item_id, text in read_table(spark, sample, "benchmark").collect()
    ]
    rows = queries.benchmark_leaks(spark, sample).collect()
    assert len(rows) == len(texts)
    assert any(row.contaminated for row in rows)
    for row in rows:
        text = normalise_text(texts[row.doc_id])
        matched_ids = [
            str(item_id) for item_id, item_text in sorted(items) if item_text in text
        ]
        assert row[1:] == (
            bool(matched_ids),
            len(matched_ids),
            float(bool(matched_ids)),
            False,
            ",".join(matched_ids),
        )


def test_rule_quality(spark, sample, texts):
    labels = dict(
        read_table(spark, sample, "labels").select("doc_id", "quality").collect()
    )
    rows = queries.rule_quality(spark, sample).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row[1:6] == test_quality_rules.brute_force(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    predictions = {row.doc_id: row.kept for row in rows if not row.base_failed}
    is_correct = [
        predictions[doc_id] == labels[doc_id]
        for doc_id in predictions.keys() & labels.keys()
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_shard_placement(spark, sample, texts, output_dir):
    assignments = queries.shard_placement(spark, sample, folder=output_dir).collect()
    assert sorted(row.doc_id for row in assignments) == sorted(texts)
    first_shard_df = spark.read.parquet(f"{output_dir}/shard=shard-00000").select(
        "doc_id", "text"
    )
    expected = {
        doc_id: texts[doc_id]
        for doc_id, _, shard in assignments
        if shard == "shard-00000"
    }
    assert dict(first_shard_df.collect()) == expected


def test_classifier_quality(spark, sample, texts):
    labels = dict(
        read_table(spark, sample, "labels").select("doc_id", "quality").collect()
    )
    rows = queries.classifier_quality(spark, sample).collect()
    held_out = {row.doc_id: row.predicted for row in rows if row.held_out}
    assert set(held_out) == {
        doc_id for doc_id in texts if crc32(b"%d" % doc_id) % 4 == 2
    }
    assert queries.train_quality_model(spark, sample).n_examples == len(
        labels.keys() - held_out
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, predicted in held_out.items()
        if doc_id in labels
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)


@pytest.mark.parametrize("query", COMMANDS)
def test_handles_all_null_rows(spark, corpus, query):
    tables = {
        "pages": [(None,) * 3] * 2,
        "benchmark": [(None,) * 2],
        "labels": [(None,) * 2],
    }
    first, second = query(spark, corpus([(None, None)] * 2, **tables)).collect()
    assert first == second


def test_cli_writes_result_to_parquet(spark, corpus, output_dir):
    main(
        ["license_labels", corpus([(1, "Released under the MIT License.")]), output_dir]
    )
    assert spark.read.parquet(output_dir).select("doc_id", "labels").collect() == [
        (1, "mit")
    ]
