"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_FUNCTION_WORDS = {
    "en": "the of and to in is that with",
    "de": "der die und in den von zu das",
}
_SYLLABLES = {
    "en": "th er on an re he ed nd ha",
    "de": "sch ung keit ä ge ber lich ü ach",
}

# Names that the operators use for their internal columns.
INTERNAL_COLUMN_NAMES = "key row id node count wanted document _work0 _word a.b".split()


def prose(seed: int, n_words: int = 120, language: str = "en") -> str:
    """Generate synthetic sentences with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[language].split()
    vocab = _FUNCTION_WORDS[language].split() + [
        "".join(s) for s in product(syllables, repeat=3)
    ]
    cum_weights = list(accumulate(1 / (rank + 3) for rank in range(len(vocab))))
    sampled_words = rng.choices(vocab, cum_weights=cum_weights, k=n_words)
    sentences = (
        " ".join(sampled_words[start : start + 12]) for start in range(0, n_words, 12)
    )
    return "".join(
        f"{sentence.capitalize()}.{rng.choice('  \n')}" for sentence in sentences
    ).strip()


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways, selected by ``seed``."""
    words = prose(seed).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:4] for _ in range(30)),
    ][seed % 4]


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly selected words with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


# Null, empty and very long texts, null and duplicate IDs, and an exact duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "Word"),
    (9005, "ÉCOLE Straße İ 数据 😀\x00\x1f é end\r\n"),
    (9006, "x" * 1_200_000),
    (9007, prose(9007, 30_000)),
    (9008, "The same row comes twice in this table."),
    (9008, "The same row comes twice in this table."),
    (9008, "Another text has its id as well."),
    (None, "This text has no id."),
    (None, None),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *output_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and internal columns."""
    names = dict.fromkeys((*INTERNAL_COLUMN_NAMES, *output_names))
    return df.select("*", *(lit("mine").alias(name) for name in names))


def assert_passed_through(result: list, n_rows: int) -> None:
    """Assert that the internal-name columns added by ``add_conflicting_columns`` are unchanged."""
    assert [[row[name] for name in INTERNAL_COLUMN_NAMES] for row in result] == (
        [["mine"] * len(INTERNAL_COLUMN_NAMES)] * n_rows
    )


def to_multiset(rows: Iterable) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison that preserves duplicates."""
    return Counter(map(tuple, rows))
