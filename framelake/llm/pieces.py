"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
import struct
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.types import DataType

from framelake.llm.columns import quoted_col
from framelake.llm.vocabulary import Encoder, GenerationalCache, read_tokenizer_json
from framelake.llm.workers import (
    as_list,
    map_texts,
    broadcast_worker_singleton,
    split_words,
    sum_by_group,
)

ID_BYTES = 4
_PIECES_TYPE = "array<struct<piece: int, start: long, length: long, ids: binary>>"
# Latin letters followed by punctuation: two pre-tokens whose only normalization is lowercasing.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")
_PROBE_TEXT = "The  café's\nSTRAßE, No. 42: Ànd so-on!! (end)"


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordEncoder:
    """Encodes texts word by word. Requires a tokenizer that lowercases and drops whitespace."""

    def __init__(self, tokenizer_json: str):
        self._encoder = Encoder(tokenizer_json)
        self._known = GenerationalCache(self._encode_word)
        if self.encode(pa.array([_PROBE_TEXT])) != [
            _pack_ids(self._encoder.text_ids(_PROBE_TEXT))
        ]:
            raise ValueError(
                "expected a tokenizer that lower-cases and marks word ends"
            )

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Return the packed token ids of each text, looking up each distinct word once."""
        words, text_indices = split_words(texts)
        ids_by_word = list(map(self._known.__getitem__, as_list(words.dictionary)))
        encoded_words = pa.array(ids_by_word, pa.large_binary()).take(words.indices)
        sizes = sum_by_group(
            text_indices, pc.binary_length(encoded_words).to_numpy(), len(texts)
        )
        buffer = encoded_words.buffers()[2]
        return [
            buffer[end - size : end].to_pybytes()
            for size, end in zip(sizes, np.cumsum(sizes))
        ]

    def _encode_word(self, word: str) -> bytes:
        match = _PLAIN_WORD.fullmatch(word)
        if not match:
            return _pack_ids(self._encoder.text_ids(word))
        letters = match[1].lower()
        if letters == word:
            return _pack_ids(self._encoder.pre_token_ids(word))
        return self._known[letters] + self._known[match[2]]


def _chunk_token_ids(ids: bytes, max_tokens: int) -> list[tuple[int, int, int, bytes]]:
    chunk_bytes = max_tokens * ID_BYTES
    chunks = (
        ids[offset : offset + chunk_bytes] for offset in range(0, len(ids), chunk_bytes)
    )
    return [
        (i, i * max_tokens, len(chunk) // ID_BYTES, chunk)
        for i, chunk in enumerate(chunks)
    ]


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_token_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split into pieces of up to ``max_tokens``.

    Returns ``id_col``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). The tokenizer must lowercase and drop whitespace, so that
    words can be encoded independently and repeated words are encoded only once.

    A null or blank text yields one piece containing only ``eos_token_id``. Duplicate rows and rows
    with null ids are tokenized as usual, and other columns are ignored.
    """
    build_encoder = partial(_WordEncoder, read_tokenizer_json(tokenizer_file))
    build_encoder()  # Fail on the driver, not in every task, if the tokenizer is unsupported.
    get_encoder = broadcast_worker_singleton(docs.sparkSession, build_encoder)
    eos_bytes = _pack_ids([eos_token_id])

    def tokenize_and_chunk(texts: pa.StringArray) -> list[list[tuple]]:
        return [
            _chunk_token_ids(ids + eos_bytes, max_tokens)
            for ids in get_encoder().encode(texts)
        ]

    pieces = map_texts(text_col, tokenize_and_chunk, DataType.fromDDL(_PIECES_TYPE))
    return docs.select(quoted_col(id_col), inline(pieces))
