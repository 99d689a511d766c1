"""Text templating that replaces numbers, units and names with typed placeholders."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.words import (
    ALPHANUMERIC,
    Words,
    replace_unicode_punctuation,
    hash_strings,
    split_words,
)

NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)

# Units of length, mass, volume, time, money and others. Each also matches with a trailing "s".
UNIT_WORDS = (
    """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer
    kilometre inch inches ft foot feet yard mile
    mg g kg milligram gram kilogram ton tonne oz ounce lb pound
    ml l milliliter millilitre liter litre cup pint quart gallon
    sec second min minute hr hour day week month year
    cent dollar euro peso rupee yen usd eur gbp
    percent degree celsius fahrenheit kelvin mph kph joule calorie volt watt""".split()
)

# Common sentence openers, which are not treated as names when capitalised.
OPENING_WORDS = (
    """a after an and at but calculate each every find for he her his how i if in it of
    on she so solve that the their then there they this to we what when where which who why
    you""".split()
)

_LITERAL, _NUMBER, _UNIT, _NAME = range(4)
_PLACEHOLDER_HASHES = hash_strings(pa.array(["", "<number>", "<unit>", "<name>"]))


@dataclass(frozen=True)
class Tokens:
    """One tokenization of a batch of texts, stored as flat arrays of 64-bit hashes.

    Attributes:
        values: Hash of the case-folded word or the placeholder.
        fillers: Hash of the words that a placeholder replaces; 0 for a literal word.
        owners: Index of the text that each token belongs to.
    """

    values: np.ndarray
    fillers: np.ndarray
    owners: np.ndarray


def tokenize_variants(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the literal and templated tokens. Both ignore case, punctuation and spacing.

    Names are detected by capitalisation, so only the literal tokens are fully case-insensitive.
    Adjacent words of the same type, such as ``3.5`` or ``Mary Ann``, merge into one placeholder.
    """
    words = split_words(replace_unicode_punctuation(texts), ALPHANUMERIC)
    casefolded = pc.replace_substring(pc.utf8_lower(words.vocabulary), "ß", "ss")
    word_hashes = hash_strings(casefolded)[words.codes]
    token_types = _classify_words(words.vocabulary, casefolded)[words.codes]

    slots = np.flatnonzero(token_types)
    is_continuation = _continues_slot(words, token_types, slots)
    values = word_hashes.copy()
    fillers = np.zeros_like(word_hashes)
    values[slots] = _PLACEHOLDER_HASHES[token_types[slots]]
    fillers[slots[~is_continuation]] = np.add.reduceat(
        word_hashes[slots], np.flatnonzero(~is_continuation)
    )
    keep_mask = np.ones(len(values), bool)
    keep_mask[slots[is_continuation]] = False
    return (
        Tokens(word_hashes, np.zeros_like(word_hashes), words.owners),
        Tokens(values[keep_mask], fillers[keep_mask], words.owners[keep_mask]),
    )


def _classify_words(vocabulary: pa.Array, casefolded: pa.Array) -> np.ndarray:
    initials = pc.utf8_slice_codeunits(vocabulary, 0, 1)
    token_types = np.zeros(len(vocabulary), np.int8)
    token_types[pc.utf8_is_upper(initials).to_numpy(zero_copy_only=False)] = _NAME
    token_types[pc.utf8_is_numeric(initials).to_numpy(zero_copy_only=False)] = _NUMBER
    type_by_word = (
        dict.fromkeys(OPENING_WORDS, _LITERAL)
        | dict.fromkeys(NUMBER_WORDS, _NUMBER)
        | {unit + plural: _UNIT for unit in UNIT_WORDS for plural in ("", "s")}
    )
    indices = (
        pc.index_in(casefolded, pa.array(list(type_by_word), casefolded.type))
        .fill_null(-1)
        .to_numpy()
    )
    return np.where(
        indices < 0,
        token_types,
        np.array(list(type_by_word.values()), np.int8)[indices],
    )


def _continues_slot(
    words: Words, token_types: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """Flag the words at ``slots`` that follow a word of the same type, one character apart."""
    prev = np.maximum(slots - 1, 0)
    prev_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes[prev]]
    is_adjacent = words.starts[slots] == words.starts[prev] + prev_lengths + 1
    return (
        is_adjacent
        & (token_types[prev] == token_types[slots])
        & (words.owners[prev] == words.owners[slots])
    )
