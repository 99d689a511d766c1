"""All names, addresses and numbers here are synthetic test data."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.identifiers import PII_DETECTORS, build_dictionary_detector
from forecourt.llm.sanitisation import SanitisationPolicy, sanitise
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    to_multiset,
    make_documents,
    prose,
    add_conflicting_columns,
)

CARD = "4111 1111 1111 1111"


def find_reference_spans(text: str) -> list[tuple]:
    """Find PII spans using naive reference regexes, which can take quadratic time."""

    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        doubled = "".join(str(2 * digit) for digit in extract_digits(match)[-2::-2])
        luhn_checksum = sum(extract_digits(doubled) + extract_digits(match)[::-2])
        return 16 <= len(extract_digits(match)) <= 19 and luhn_checksum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_spans(text: str) -> list[tuple]:
    return [
        mention[:3] for detector in PII_DETECTORS for mention in detector.mentions(text)
    ]


def sanitised(
    spark, texts: list[str], policy: SanitisationPolicy = SanitisationPolicy()
) -> list[str]:
    rows = sanitise(make_documents(spark, enumerate(texts)), policy).collect()
    return [row.sanitised for row in sorted(rows)]


def embed_in_prose(seed: int, passage: str) -> str:
    return f"{prose(seed, 24)} {passage} {prose(seed + 500, 24)}"


BACKGROUND_TEXTS = [prose(1000 + n, 300) for n in range(200)]


@given(
    st.lists(
        st.sampled_from([*"a1.@ -+(_é", "255", "256", "1.2.", "a@b.c", "5550100", CARD])
    )
)
@settings(deadline=None, database=None, max_examples=1000)
def test_detected_spans_match_reference_regexes(fragments):
    assert detect_spans("".join(fragments)) == find_reference_spans("".join(fragments))


def test_skips_invalid_candidates_and_scans_long_runs_in_linear_time():
    assert detect_spans(f"999.1.1.1.1 and 7 {CARD} and +1 555 0100 0100 0100 0") == []
    assert detect_spans("a" * 500_000 + " @ " + "7" * 500_000 + ".1.1.1") == []


def test_redacts_pii_and_merges_overlapping_spans(spark):
    text = (
        f"😀 ann@example.org, 192.0.2.1, {CARD}, +1 (555) 010-0199 or +1.202.55.101 99."
    )
    (row,) = sanitise(make_documents(spark, [(1, text)])).collect()
    assert row.sanitised == "😀 [EMAIL], [IP], [CARD], [PHONE] or [PHONE]."
    assert row.spans == find_reference_spans(text)


def test_removes_generalises_or_keeps_terms_by_disclosure_risk(spark):
    texts_with_entity = [
        embed_in_prose(n, "Zelda Quorn 1987 Baker zq@example.org") + " ZELDA"
        for n in range(4)
    ]
    texts_without_entity = ["Quorn 1987"] * 2 + ["Baker"] * 30
    texts = texts_with_entity + texts_without_entity + BACKGROUND_TEXTS
    information_content = math.log2(len(texts) / 4)
    assert (
        1 + math.log2(4 / 34) / information_content
        < 0.8
        < 1 + math.log2(4 / 6) / information_content
        < 0.95
    )

    result = sanitised(spark, texts)

    assert result[:4] == [
        embed_in_prose(n, " [NAME] 19xx Baker [EMAIL]") + " " for n in range(4)
    ]
    assert result[4:] == texts[4:]


@pytest.mark.parametrize(("margin", "expected"), [(-1e-6, "[TERM]"), (1e-6, "clinic")])
def test_threshold_uses_exact_disclosure_risk_for_dictionary_entity(
    spark, margin, expected
):
    texts = ["clinic Blue Fever"] * 3 + ["clinic"] * 2 + ["blue fever"] * 3 + ["x"] * 4
    disclosure_risk = math.log2((3 / 12) / ((6 / 12) * (5 / 12))) / -math.log2(6 / 12)
    policy = SanitisationPolicy(
        [build_dictionary_detector("illness", ["blue fever"])],
        generalise_from=disclosure_risk + margin,
    )
    assert sanitised(spark, texts, policy)[0] == f"{expected} [ILLNESS]"


@pytest.mark.parametrize(("min_contexts", "name"), [(1, ""), (2, "Zelda")])
def test_deduplicates_contexts_and_ignores_terms_outside_context_window(
    spark, min_contexts, name
):
    duplicate_texts = ["Zelda zq@example.org"] * 50
    distant_term_texts = [
        f"Yorick {embed_in_prose(n, 'yk@example.org')}" for n in range(4)
    ]
    result = sanitised(
        spark,
        duplicate_texts + distant_term_texts + BACKGROUND_TEXTS,
        SanitisationPolicy(min_contexts=min_contexts),
    )
    assert result[0] == f"{name} [EMAIL]"
    assert result[50] == f"Yorick {embed_in_prose(0, '[EMAIL]')}"


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = prose(1, 30_000) + " the" * 8
    docs_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (None, f"{long_text} a@example.org")]
    )
    rows = sanitise(add_conflicting_columns(docs_df, "spans", "sanitised")).collect()
    assert_passed_through(rows, len(EDGE_CASE_ROWS) + 1)
    assert to_multiset(
        (row.doc_id, row.sanitised, len(row.spans)) for row in rows
    ) == to_multiset(
        [*((*row, 0) for row in EDGE_CASE_ROWS), (None, f"{long_text} [EMAIL]", 1)]
    )


def test_handles_empty_input(spark):
    assert sanitise(make_documents(spark, [])).collect() == []
