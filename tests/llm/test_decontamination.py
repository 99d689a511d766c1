"""The questions here are synthetic and do not come from any real benchmark."""

import re

import pytest

from forecourt.llm import decontamination
from forecourt.llm.decontamination import drop_contaminated, flag_contamination
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    to_multiset,
    make_documents,
    prose,
    table,
    add_conflicting_columns,
)

TEMPLATE = (
    "{a} walks {x} {unit} to the market and buys {y} apples. On the way home {b} gives {z} of the "
    "apples to {friend}. How many apples does {c} still have?"
)
ORIGINAL_VALUES = dict.fromkeys("abc", "Tom") | {
    "friend": "Ida",
    "x": 3,
    "y": 9,
    "z": 2,
    "unit": "km",
}
QUESTION = TEMPLATE.format(**ORIGINAL_VALUES)
SHORT_QUESTION = "which bird cannot ever fly backwards"
INSTRUCTION = "read the passage below with care and then choose the single option that answers it best"


def make_question_variant(**overrides) -> str:
    return TEMPLATE.format(**ORIGINAL_VALUES | overrides)


CASES = {
    "verbatim": (QUESTION, [(1, 1.0, False)]),
    "lower case": (QUESTION.lower(), [(1, 1.0, False)]),
    "upper case": (QUESTION.upper(), [(1, 1.0, False)]),
    "other punctuation": (re.sub(r"\W+", " — ", QUESTION), [(1, 1.0, False)]),
    "other numbers": (
        make_question_variant(x="1,250.5", y="twenty five", z=7),
        [(1, 1.0, True)],
    ),
    "other unit": (make_question_variant(unit="miles"), [(1, 1.0, True)]),
    "other names": (
        make_question_variant(a="Mary Ann", b="Mary Ann", c="Mary Ann"),
        [(1, 1.0, True)],
    ),
    "inconsistent names": (
        make_question_variant(a="Al", b="Bo", c="Cy", friend="Di", x=1, y=4, z=6),
        [],
    ),
    "a few words": (" ".join(QUESTION.split()[:10]), []),
    "same topic": (
        "Tom walks to the market. How many apples does he buy on the way home?",
        [],
    ),
    "shorter than a window": (SHORT_QUESTION, [(2, 1.0, False)]),
    "too short to search for": ("yes or no", []),
    "two items": (
        f"{SHORT_QUESTION}? {QUESTION} {QUESTION}",
        [(1, 1.0, False), (2, 1.0, False)],
    ),
}


def make_benchmark(spark, items):
    return table(spark, items, "item_id bigint, text string")


@pytest.fixture
def n_hits(monkeypatch) -> list[int]:
    """Record the number of matching n-gram pairs processed by each search."""
    original_matches = decontamination._matches
    counts = []

    def spy_matches(hits_df, criteria):
        counts.append(hits_df.count())
        return original_matches(hits_df, criteria)

    monkeypatch.setattr(decontamination, "_matches", spy_matches)
    return counts


@pytest.fixture(scope="module")
def leaks_by_case(spark) -> dict[str, list]:
    rows = [
        (name, f"{prose(1)}\n{text}\n{prose(2)}") for name, (text, _) in CASES.items()
    ]
    benchmark_df = make_benchmark(
        spark, [(1, QUESTION), (2, SHORT_QUESTION), (3, "yes or no")]
    )
    flagged_df = flag_contamination(
        table(spark, rows, "name string, text string"), benchmark_df
    )
    return {row.name: row.leaks for row in flagged_df.collect()}


@pytest.mark.parametrize("case", CASES)
def test_flags_expected_leaks(leaks_by_case, case):
    actual = [
        (leak.item_id, leak.coverage, leak.reparameterised)
        for leak in leaks_by_case[case]
    ]
    assert actual == CASES[case][1]


def test_partial_match_of_long_item_requires_thirteen_words(cluster_like):
    items = [(n, prose(100 + n, 60).lower()) for n in range(30)]
    rows = [
        (
            n,
            f"{prose(n)} before {' '.join(text.split()[5 : 5 + n])} after {prose(n + 50)}",
        )
        for n, text in items
    ]
    flagged_df = flag_contamination(
        make_documents(cluster_like, rows), make_benchmark(cluster_like, items)
    )
    leaks_df = flagged_df.selectExpr("doc_id", "inline(leaks)").select(
        "doc_id", "item_id", "n_matched"
    )
    assert sorted(leaks_df.collect()) == [(n, n, n) for n in range(13, 30)]


def test_boilerplate_generates_no_candidates_but_counts_towards_overlap(
    cluster_like, n_hits
):
    phrase = (
        "which of the following statements about the passage below is most accurate"
    )
    items = [(n, f"{phrase} topic{n} {prose(n, 30).lower()}") for n in range(100)]
    rows = [(n, f"{phrase} remark{n}") for n in range(100)] + [
        (100, f"{phrase} topic7")
    ]
    benchmark_with_duplicate_df = make_benchmark(
        cluster_like, [*items, (100, items[7][1])]
    )
    flagged_df = flag_contamination(
        make_documents(cluster_like, rows), benchmark_with_duplicate_df
    )

    leaks_df = flagged_df.selectExpr("doc_id", "inline(leaks)").select(
        "doc_id", "item_id", "n_matched"
    )
    assert sorted(leaks_df.collect()) == [(100, 7, 13), (100, 100, 13)]
    # The only contaminated document matches six n-grams of its item under each of the two normalisations.
    assert n_hits == [12]


def test_shared_phrase_matches_only_items_with_high_coverage(spark):
    phrase = "name the largest planet that orbits our own bright star"
    items = [
        (n, " ".join([phrase, *(f"word{n}x{k}" for k in range(n))])) for n in range(8)
    ]
    flagged_df = flag_contamination(
        make_documents(spark, [(1, phrase)]), make_benchmark(spark, items)
    )
    assert [leak[:2] for leak in flagged_df.first().leaks] == [
        (n, 10 / (10 + n)) for n in range(5)
    ]


def test_drop_contaminated_avoids_join_fanout_on_similar_items(cluster_like, n_hits):
    items = [f"{INSTRUCTION} topic{n} {prose(n, 20).lower()}" for n in range(100)]
    items += [make_question_variant(x=100 + n) for n in range(100)]
    contaminated_texts = [f"{INSTRUCTION} remark{n}" for n in range(100)]
    contaminated_texts += [
        make_question_variant(y=1000 + n, unit="miles") for n in range(100)
    ]
    docs_df = make_documents(cluster_like, enumerate([*contaminated_texts, prose(900)]))

    clean_df = drop_contaminated(
        docs_df, make_benchmark(cluster_like, enumerate(items))
    )

    assert clean_df.collect() == [(200, prose(900))]
    # Under each of the two normalisations, a document n-gram joins to one item rather than 100.
    assert sum(n_hits) < 2 * sum(len(text.split()) for text in contaminated_texts)


def test_drop_contaminated_checks_remaining_documents_against_all_similar_items(spark):
    questions = [prose(n, 20).lower() for n in range(10)]
    items = [
        *(f"{INSTRUCTION} {question}" for question in questions),
        QUESTION,
        SHORT_QUESTION,
    ]
    texts = [
        *questions,
        " ".join(INSTRUCTION.split()[2:14]),
        *(text for text, _ in CASES.values()),
    ]
    items += [make_question_variant(x=100 + n) for n in range(10)]

    clean_df = drop_contaminated(
        make_documents(spark, enumerate(texts)), make_benchmark(spark, enumerate(items))
    )

    expected = [texts[10], *(text for text, leaks in CASES.values() if not leaks)]
    assert sorted(row.text for row in clean_df.collect()) == sorted(expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    contaminated_rows = [
        (None, QUESTION),
        *[(9008, QUESTION)] * 2,
        (1, prose(1, 30_000) + QUESTION),
    ]
    docs_df = add_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS + contaminated_rows),
        "leaks",
        "item_id",
        "windows",
    )
    items = [
        (None, QUESTION),
        (None, QUESTION),
        (None, make_question_variant(x=5)),
        (1, None),
        (2, ""),
    ]
    items = add_conflicting_columns(make_benchmark(spark, items), "window")

    flagged_rows = flag_contamination(docs_df, items).collect()
    assert_passed_through(flagged_rows, len(EDGE_CASE_ROWS + contaminated_rows))
    assert to_multiset(
        (*row[:2], *leak[:2]) for row in flagged_rows for leak in row.leaks
    ) == to_multiset((*row, None, 1.0) for row in contaminated_rows)
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text").collect()) == to_multiset(
        EDGE_CASE_ROWS
    )


def test_handles_empty_input(spark):
    docs_df = make_documents(spark, [(1, QUESTION)])
    benchmark_df = make_benchmark(spark, [(1, QUESTION)])
    assert flag_contamination(docs_df, make_benchmark(spark, [])).collect() == [
        (1, QUESTION, [])
    ]
    assert flag_contamination(make_documents(spark, []), benchmark_df).collect() == []
