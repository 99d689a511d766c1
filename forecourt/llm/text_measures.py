"""Text quality metrics that measure how closely a text resembles natural prose."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from forecourt.llm.batches import Columns, with_computed_columns
from forecourt.llm.tables import text_or_empty
from forecourt.llm.words import (
    Words,
    byte_class,
    byte_class_mask,
    mix64,
    segment_sums,
    split_words,
    utf8_bytes,
    window_hashes,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

# Very common function words of each language.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "con de del el en es la las lo los no para por que se un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que sur un une",
}

MEASURES = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters from SYMBOLS",
    "n_letters": "ASCII letters and characters beyond ASCII",
    "n_plain_words": "words of letters, with no more than ordinary punctuation around them",
    "n_stop_words": "words from STOP_WORDS, in any case",
    "n_upper_words": "words of two or more characters whose letters are all capitals",
    "n_sentences": "words that end in a single full stop, question mark or exclamation mark",
    "n_stutters": "words equal to the word before them",
    "n_repeat_words": "words in a run of REPEAT_WINDOW words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
}

_PLAIN_WORD_PATTERN = r"^[\"'“‘«(¿¡]?\pL[\pL\pM'’-]*[.,;:!?]?[\"'”’»)]?[.,]?$"
_SENTENCE_END_PATTERN = r"[\pL\pN)][.!?][\"'”’»)]?$"
_SYMBOL_BYTES = byte_class(SYMBOLS)
_NON_LETTER_BYTES = bytes(
    not is_letter for is_letter in byte_class(string.ascii_letters, non_ascii=True)
)


def measure_texts(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``MEASURES`` columns, computed over the full text. Null or empty text gets zeros."""
    schema = ", ".join(f"{name} bigint" for name in MEASURES)
    return with_computed_columns(
        docs_df, _compute_measures, schema, text_or_empty(text_col)
    )


def _compute_measures(texts: pa.Array) -> Columns:
    words = split_words(texts)
    vocabulary = words.vocabulary
    data, offsets = utf8_bytes(vocabulary)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    stop_words = pa.array(" ".join(STOP_WORDS.values()).split(), vocabulary.type)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]

    def count_matches(mask: pa.BooleanArray) -> np.ndarray:
        return words.total(mask.to_numpy(zero_copy_only=False))

    return {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_symbols": words.total(
            segment_sums(byte_class_mask(data, _SYMBOL_BYTES), offsets)
        ),
        "n_letters": words.total(
            lengths - segment_sums(byte_class_mask(data, _NON_LETTER_BYTES), offsets)
        ),
        "n_plain_words": count_matches(
            pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN)
        ),
        "n_stop_words": count_matches(pc.is_in(pc.utf8_lower(vocabulary), stop_words)),
        "n_upper_words": count_matches(
            pc.and_(pc.utf8_is_upper(vocabulary), lengths > 1)
        ),
        "n_sentences": count_matches(
            pc.match_substring_regex(vocabulary, _SENTENCE_END_PATTERN)
        ),
        "n_stutters": segment_sums(words.stutters, words.bounds),
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.bounds),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    text_word_hashes = mix64((words.owners << 32 | words.codes).view(np.uint64))
    hashes, starts = window_hashes(mix64(text_word_hashes), words.owners, REPEAT_WINDOW)
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + shift] = True
    return is_repeated
