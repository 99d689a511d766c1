import random
import re

import pytest

from forecourt.llm.license_templates import TEMPLATES, Template
from forecourt.llm.licenses import scan_licenses
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents,
    prose,
    add_conflicting_columns,
)


def tokenize(text: str) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())


def brute_force_matches(
    text: str, templates: list[Template], threshold_percent: int
) -> list[tuple]:
    matches, start = [], 0
    for block in re.split(r"(?<=[.!?\n])\r?\n|(?<=[.!?]) (?=\W*[A-Z])", text):
        for template_index, template in enumerate(templates):
            template_tokens = set(tokenize(template.text))
            overlap = len(template_tokens & set(tokenize(block)))
            if 100 * overlap >= threshold_percent * len(template_tokens):
                matches.append((start, template_index, overlap / len(template_tokens)))
        start += len(tokenize(block))
    return matches


def collect_license_labels(spark, texts: list[str]) -> list[set[str]]:
    rows = scan_licenses(make_documents(spark, enumerate(texts))).collect()
    return [{notice.label for notice in row.notices} - {None} for row in rows]


@pytest.mark.parametrize("percent", [30, 70, 80, 100])
def test_candidate_filtering_preserves_all_brute_force_matches(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(16)]
    templates = [
        Template("x", " ".join(rng.sample(vocabulary, size))) for size in range(1, 13)
    ]
    separators = [" "] * 16 + [" other ", "\n", ".\n", "\r\n\r\n", ". ", "?  (Other "]
    texts = [
        "".join(
            rng.choice(vocabulary) + rng.choice(separators)
            for _ in range(rng.randrange(80))
        )
        for _ in range(150)
    ]
    scanned_df = scan_licenses(
        make_documents(spark, enumerate(texts)), templates, {}, percent / 100
    )
    actual = [[notice[:3] for notice in row.notices] for row in scanned_df.collect()]
    assert actual == [brute_force_matches(text, templates, percent) for text in texts]
    assert sum(map(len, actual)) > 100


def test_distinguishes_notices_of_similar_licenses(spark):
    texts = [
        f"{prose(n)}\n{template.text}.\n{prose(n + 1)}"
        for n, template in enumerate(TEMPLATES)
    ]
    assert collect_license_labels(spark, texts) == [
        {template.label} for template in TEMPLATES
    ]


def test_matches_wrapped_and_reworded_notices_without_false_positives(spark):
    texts = [
        "# Permission is granted, free of charge, to anybody obtaining\n# a copy of this software "
        "and the documentation files, to deal\n# in the Software without restriction.",
        "Licensed under the Example License, Version 2.0.",
        "All tables are reserved.\nHe knows his rights.",
    ]
    assert collect_license_labels(spark, texts) == [{"mit"}, set(), set()]


def test_matches_each_sentence_independently(spark):
    texts = [
        "All tables are reserved. He knows his rights. ",
        "MIT released a study.  The cyclists under 20 had no license.",
        "This work is licensed under the GNU General Public License. Lesser bugs remain.",
        "Sample text. Licensed under the Apache License, ver. 2.0! More text.",
    ]
    assert collect_license_labels(spark, texts) == [set(), set(), {"gpl"}, {"apache"}]


def test_finds_all_mentions_within_document_boundaries(spark):
    texts = [
        "An MIT\nLicense, CC-BY; mit_license. Admit license mit",
        "license cc",
        "by",
    ]
    rows = scan_licenses(make_documents(spark, enumerate(texts))).collect()
    assert [row.mentions for row in rows] == [
        [(1, "mit"), (3, "cc-by"), (5, "mit")],
        [],
        [],
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = scan_licenses(
        add_conflicting_columns(
            make_documents(spark, EDGE_CASE_ROWS), "n_words", "Notices"
        )
    ).collect()
    assert_passed_through(rows, len(EDGE_CASE_ROWS))
    assert [(row.n_words, row.mentions, row.notices) for row in rows] == [
        (len(tokenize(text or "")), [], []) for _, text in EDGE_CASE_ROWS
    ]


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
