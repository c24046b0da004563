"""Split texts into the pre-tokens that a byte-level BPE tokenizer encodes independently.

The tokenizer splits text into runs of letters, digits or other symbols, each with an optional
leading space, and runs of whitespace. This module finds boundaries from raw bytes, vectorized over
a whole slice, and splits only where the tokenizer is guaranteed to split. Boundaries that depend on
Unicode tables or the ``'s`` contraction rule are skipped, which never changes the token count.
"""

import json
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_UNSURE, _BLANK, _BREAK, _LETTER, _DIGIT, _SIGN, _APOSTROPHE, _FOREIGN = range(8)

# Byte classes. Lead bytes 0xC2 and 0xE1 to 0xE3 are excluded because they can start Unicode whitespace.
_BYTES_OF_KIND = {
    _BLANK: b" ",
    _BREAK: b"\t\n\v\f\r",
    _LETTER: string.ascii_letters.encode(),
    _DIGIT: string.digits.encode(),
    _SIGN: string.punctuation.replace("'", "").encode(),
    _APOSTROPHE: b"'",
    _FOREIGN: bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)]),
}
_KIND_OF_BYTE = bytes(
    next((kind for kind, members in _BYTES_OF_KIND.items() if byte in members), _UNSURE)
    for byte in range(256)
)
# Maps each byte class to the classes that always start a new pre-token when they follow it.
_SPLIT_BEFORE = {
    _LETTER: (_BLANK, _BREAK, _DIGIT, _SIGN, _APOSTROPHE),
    _DIGIT: (_BLANK, _BREAK, _LETTER, _SIGN, _APOSTROPHE),
    _SIGN: (_BLANK, _BREAK, _LETTER, _DIGIT),
    _APOSTROPHE: (_BLANK, _BREAK, _DIGIT),
    _BREAK: (_LETTER, _DIGIT, _SIGN, _APOSTROPHE, _FOREIGN),
}
_IS_BOUNDARY = bytes(
    pair % 8 in _SPLIT_BEFORE.get(pair // 8, ()) for pair in range(256)
)


class PreTokens(NamedTuple):
    """A batch's pre-tokens in order, their source text indices and each text's special token count."""

    values: pa.DictionaryArray
    owners: np.ndarray
    n_specials: np.ndarray


def get_special_tokens(tokenizer_json: str) -> list[str]:
    """Return the added tokens, longest first. Raise ``ValueError`` for an unsupported tokenizer."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    unsupported_options = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or any(pre_tokenizer.get(name) != value for name, value in expected.items())
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(
            "expected a byte-level BPE tokenizer without a normalizer or prefix space"
        )
    return sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )


def _find_pre_token_offsets(content: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return pre-token start offsets and the final end offset for texts delimited by ``text_offsets``."""
    kinds = np.frombuffer(content.translate(_KIND_OF_BYTE), np.uint8)
    is_text_boundary = np.zeros(len(content) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= np.frombuffer(
        (kinds[:-1] * 8 + kinds[1:]).tobytes().translate(_IS_BOUNDARY), bool
    )
    # The last whitespace character before non-whitespace starts a new pre-token.
    is_whitespace = (kinds[:-1] == _BLANK) | (kinds[:-1] == _BREAK)
    is_start[:-2] |= is_whitespace & (kinds[1:] >= _LETTER) & ~is_text_boundary[1:-1]
    return np.flatnonzero(is_start)


def split_pre_tokens(texts: pa.StringArray, special_tokens: Sequence[str]) -> PreTokens:
    """Split texts on ``special_tokens`` and pre-tokenize the remaining segments."""
    if special_tokens:
        by_text = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, special_tokens))
        )
    else:
        by_text = pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
    segments = by_text.flatten().cast(pa.binary()).to_pylist()
    content = b"".join(segments)
    offsets = np.cumsum([0, *map(len, segments)])
    starts = _find_pre_token_offsets(content, offsets)
    buffers = pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(content)
    values = pa.StringArray.from_buffers(len(starts) - 1, *buffers)
    text_indices = np.repeat(
        pc.list_parent_indices(by_text), np.diff(np.searchsorted(starts, offsets))
    )
    return PreTokens(
        values.dictionary_encode(), text_indices, by_text.value_lengths().to_numpy() - 1
    )
