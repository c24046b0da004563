"""Tokenizer loading and a bounded cache for encoding results."""

import os
from collections.abc import Callable
from pathlib import Path

from tokenizers import Tokenizer

_MAX_CACHE_KEY_LENGTH = 64

# Byte-level vocabularies map printable bytes to Latin-1 and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    code for code in range(256) if not chr(code).isprintable() or chr(code) == " "
]
_BYTE_TO_UNICODE = {
    code: 256 + offset for offset, code in enumerate(_NON_PRINTABLE_BYTES)
}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON. It is shipped with the job, so executors don't need the file."""
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """A byte-level BPE tokenizer that encodes without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize

    def text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def pre_token_ids(self, pre_token: str) -> list[int]:
        """Encode an already normalized pre-token. Several times faster than ``text_ids``."""
        byte_level_text = (
            pre_token.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        )
        return [token.id for token in self._merge(byte_level_text)]


class GenerationalCache(dict):
    """Returns ``compute(key)`` on lookup, caching the results for short, recently used keys.

    Entries are stored in two generations of ``capacity`` each. When the young generation is full,
    the old one is evicted, which bounds memory while retaining frequently used keys.
    """

    def __init__(self, compute: Callable[[str], object], capacity: int = 250_000):
        super().__init__()
        self._compute, self._capacity = compute, capacity
        self._old: dict = {}

    def __missing__(self, key: str):
        result = self._old.pop(key, None) or self._compute(key)
        if len(self) >= self._capacity:
            self._old = self.copy()
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result
