"""Byte-level BPE encoding and decoding. Encoding uses a depth-first traversal of a word trie.

Dropping the last token of a BPE encoding leaves the encoding of the remaining bytes (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023). Storing the last token of each prefix at its
trie node is therefore enough to encode every word, and shared prefixes are encoded only once. A
node's token is the unique token that ends there and that BPE would not merge across the boundary
with the preceding token.

No shuffle is needed: the fixed-size vocabulary is broadcast, and each task builds tries of the
distinct words that are not yet in its cache.
"""

import json
import math
import re
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from forecourt.llm.batches import Columns, build_list_array, with_computed_columns
from forecourt.llm.tables import text_or_empty
from forecourt.llm.words import lengths_to_bounds, byte_class_mask, utf8_bytes

# Byte-level pre-tokenization pattern, with placeholders for letters, numbers and whitespace.
WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# Lookup table of the bytes that never start a whitespace character in UTF-8.
_NON_SPACE_LEAD_BYTES = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)

# Each worker clears its word and token-pair caches when they exceed these limits.
_WORD_CACHE_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 130
_PAIR_CACHE_SIZE = 300_000


class Tokenizer:
    """A byte-level BPE tokenizer.

    Args:
        vocab: Mapping from token bytes to token id. Must include every single byte.
        merges: Token pairs to merge, in priority order.
        special_tokens: Mapping from special token to id. These are always encoded as one token.
    """

    def __init__(
        self,
        vocab: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int] | None = None,
    ) -> None:
        self._special = dict(
            sorted((special_tokens or {}).items(), key=lambda item: -len(item[0]))
        )
        if any(" " in name for name in self._special):
            raise ValueError("special tokens with a space are not supported")
        self._pattern = _compile_word_pattern()
        id_to_bytes = {token_id: token_bytes for token_bytes, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: name.encode() for name, token_id in self._special.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins: dict[int, tuple[int, int, int]] = {}
        self._reachable = {bytes([byte]): vocab[bytes([byte])] for byte in range(256)}
        for rank, (head, tail) in enumerate(merges):
            left = vocab[head]
            right = vocab[tail]
            merged = vocab[head + tail]
            parts_exist = all(
                len(p) == 1 or vocab[p] in self._origins for p in (head, tail)
            )
            if merged in self._origins or not parts_exist:
                raise ValueError(
                    "each token must come from one merge of earlier tokens"
                )
            if {head, tail} <= self._reachable.keys() and self._stay_apart(left, right):
                self._reachable[head + tail] = merged
            self._ranks[left, right] = rank
            self._origins[merged] = rank, left, right
        self._pairs: dict[int, bool] = {}
        self._forget_words()

    @classmethod
    def from_file(cls, path: str, *, match_special: bool = True) -> "Tokenizer":
        """Load a tokenizer from a JSON file in the ``tokenizers`` library format.

        If ``match_special`` is false, special tokens are encoded as ordinary text.
        """
        config = json.loads(Path(path).read_text("utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = (
            model["type"] == "BPE" and pre_tokenizer.get("type") == "ByteLevel"
        )
        if (
            not is_byte_level
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE that takes texts as they are"
            )
        byte_decoder = _build_byte_decoder()

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return cls(
            {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
            [(to_bytes(head), to_bytes(tail)) for head, tail in pairs],
            added_tokens if match_special else None,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must not be null."""
        if self._remembered_bytes > _WORD_CACHE_BYTES:
            self._forget_words()
        segments, bounds = _split_at_spaces(texts)
        word_lists = [
            self._split(s) for s in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        uncached_words = set(chain.from_iterable(word_lists)).difference(self._words)
        for word, ids in self._walk(
            _iter_trie_branches(word.encode() for word in uncached_words)
        ):
            self._words[word.decode()] = ids
            self._remembered_bytes += len(word) + len(ids) + _BYTES_PER_ENTRY
        packed_ids = [
            b"".join(map(self._words.__getitem__, words)) for words in word_lists
        ]
        data, offsets = utf8_bytes(
            pa.array(packed_ids, pa.large_binary()).take(segments.indices)
        )
        ids = data.view(np.intc)
        return build_list_array(offsets[bounds] // ids.itemsize, ids)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to a string."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        token_bytes = self._spellings.take(
            pc.if_else(in_range, flat_ids, None)
        ).fill_null(b"")
        bounds = lengths_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(build_list_array(bounds, token_bytes), b"")
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _forget_words(self) -> None:
        self._words = {
            name: array("i", [token]).tobytes() for name, token in self._special.items()
        }
        self._remembered_bytes = 0

    def _split(self, text: str) -> list[str]:
        for name in self._special:
            if name in text:
                parts = ([name, *self._split(part)] for part in text.split(name))
                return list(chain.from_iterable(parts))[1:]
        return self._pattern.findall(text)

    def _walk(
        self, branches: Iterable[tuple[int, bytes]]
    ) -> Iterator[tuple[bytes, bytes]]:
        """Yield each trie word with its packed ids. ``path[d]`` is the state at depth ``d``."""
        path = [(-1, 0)]
        for prefix_len, word in branches:
            del path[prefix_len + 1 :]
            for _ in range(len(word) - prefix_len):
                path.append(self._next_state(word, path))
            ids, depth = array("i"), len(word)
            while depth:
                token, depth = path[depth]
                ids.append(token)
            yield word, ids[::-1].tobytes()

    def _next_state(self, word: bytes, path: list[tuple[int, int]]) -> tuple[int, int]:
        """Return the last token and its start depth for the prefix one byte beyond ``path``."""
        end, pair_cache = len(path), self._pairs
        for start in range(end - 1, 0, -1):
            token = self._reachable.get(word[start:end])
            if token is None:
                continue
            prev_token = path[start][0]
            is_compatible = pair_cache.get(pair_key := prev_token << 32 | token)
            if is_compatible is None:
                if len(pair_cache) >= _PAIR_CACHE_SIZE:
                    pair_cache.clear()
                is_compatible = pair_cache[pair_key] = self._stay_apart(
                    prev_token, token
                )
            if is_compatible:
                return token, start
        return self._reachable[word[:end]], 0

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as those same tokens.

        Merges adjacent to the token boundary are undone in reverse order. The boundary is valid
        unless a pair spanning it would have merged before the merge just undone. Among identical
        pairs, the leftmost merges first.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self._origins.get(left, (-1, left, left))
            right_rank, right_start, _ = self._origins.get(right, (-1, right, right))
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    *,
    and_decode: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column encoding each full text. Null or empty texts get an empty array.

    If ``and_decode`` is true, also add the ``decoded`` column that ``decode`` would produce,
    avoiding a second round trip to Python. Runtime is linear in text length, even for a single
    long word. Empty input returns no rows.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = tokenizer_bc.value.encode(texts)
        return {
            "token_ids": ids,
            "decoded": tokenizer_bc.value.decode(ids) if and_decode else None,
        }

    schema = (
        "token_ids array<int>, decoded string" if and_decode else "token_ids array<int>"
    )
    return with_computed_columns(docs, encode_batch, schema, text_or_empty(text_col))


def decode(
    df: DataFrame, tokenizer: Tokenizer, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column. Null or empty id arrays decode to an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(ids: pa.ListArray) -> Columns:
        return {"decoded": tokenizer_bc.value.decode(ids)}

    return with_computed_columns(df, decode_batch, "decoded string", col(token_ids_col))


@cache
def _compile_word_pattern() -> re.Pattern:
    """Compile ``WORD_PATTERN`` using the character classes of the ``tokenizers`` library.

    Python's classes follow a different Unicode version and would split newer letters differently.
    """
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    planes = [
        part.tobytes().decode("utf-32-le") for part in np.array_split(code_points, 17)
    ]

    def expand(char_class: str) -> str:
        find_runs = Split(
            Regex(f"{char_class}+"), "removed", invert=True
        ).pre_tokenize_str
        return "".join(
            f"{run[0]}-{run[-1]}" for plane in planes for run, _ in find_runs(plane)
        )

    return re.compile(
        WORD_PATTERN.format(L=expand(r"\p{L}"), N=expand(r"\p{N}"), S=expand(r"\s"))
    )


def _split_at_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded segments and return them with each text's bounds.

    A space before a visible character always starts a word, so no word spans two segments.
    Segments repeat often, and only the distinct ones need to be matched against the word pattern.
    """
    data, offsets = utf8_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (data[:-1] == ord(" ")) & byte_class_mask(
        data[1:], _NON_SPACE_LEAD_BYTES
    )
    is_start[offsets] = True
    splits = np.flatnonzero(is_start)
    segments = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return segments.dictionary_encode(), np.searchsorted(splits, offsets)


def _iter_trie_branches(words: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Yield one ``(common prefix length, word)`` trie branch per distinct word, depth first.

    In sorted order, a word can only branch off the path of the previous word, so the trie can be
    traversed without storing its nodes.
    """
    prev_word = b""
    for word in sorted(words):
        prefix_len = 0
        for byte, prev_byte in zip(word, prev_word):
            if byte != prev_byte:
                break
            prefix_len += 1
        yield prefix_len, word
        prev_word = word


def _build_byte_decoder() -> dict[int, int]:
    """Map the code points from U+0100 that vocabulary files use for invisible bytes to bytes."""
    invisible = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(enumerate(invisible, start=256))
