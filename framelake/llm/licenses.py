"""Detect license notices in documents, using fuzzy matching to tolerate minor misspellings."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from framelake.llm.workers import broadcast_worker_singleton, with_text_results

# Phrases that require an exact match, mapped to their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Common short license notices, mapped to their labels.
NOTICES = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "tous droits réservés": "reserved",
    "todos los derechos reservados": "reserved",
    "general public license": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "apache license": "apache",
    "under the apache license": "apache",
    "apache license version": "apache",
    "mit license": "mit",
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "3 clause bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "attribution sharealike": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "attribution noderivatives": "cc-by-nd",
    "cc0 1 0": "public-domain",
    "released into the public domain": "public-domain",
}

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
# Translation table that lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_WORD_BYTES = bytes(
    code if _WORD.match(chr(code)) else ord(" ") for code in range(256)
).lower()
_MIN_FUZZY_NOTICE_LENGTH = 16
_CHARS_PER_EDIT = 8
# Shorter notices allow a typo only in this word, since one edit can turn a name into another name.
_GENERIC_WORD = "license"
_SCAN_RESULT_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
    "labels array<string>, score double, "
    "spans array<struct<start: long, end: long, label: string, edits: int>>"
)


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


def _find_phrase_offsets(normalized: str, phrase: str) -> Iterator[int]:
    """Yield the offset of the space before each ``phrase`` in space-delimited, padded text."""
    offset = -1
    while (offset := normalized.find(f" {phrase} ", offset + 1)) >= 0:
        yield offset


class _Match(NamedTuple):
    """A matched notice, delimited by the spaces at ``start`` and ``end`` in the normalized text."""

    start: int
    end: int
    label: str
    edits: int
    likeness: float


class _NoticePattern:
    """Fuzzy notice pattern. Allowed edits grow with length; short notices get one, in "license"."""

    def __init__(self, phrase: str, label: str, max_edits: int):
        self.text = b" ".join(_tokenize(phrase)).decode()
        self.label = label
        prefix, fuzzy_part, suffix, allowed_edits = "", self.text, "", 0
        if len(self.text) >= _MIN_FUZZY_NOTICE_LENGTH:
            allowed_edits = len(self.text) // _CHARS_PER_EDIT
        elif (offset := f" {self.text} ".find(f" {_GENERIC_WORD} ")) >= 0:
            prefix, suffix = (
                self.text[:offset],
                self.text[offset + len(_GENERIC_WORD) :],
            )
            fuzzy_part, allowed_edits = _GENERIC_WORD, 1
        self.edits = min(max_edits, allowed_edits)
        prefix, fuzzy_part, suffix = map(regex.escape, (prefix, fuzzy_part, suffix))
        patterns = (
            f" {prefix}(?:{fuzzy_part}){{e<={edits}}}{suffix} "
            for edits in range(self.edits + 1)
        )
        self._patterns = list(map(regex.compile, patterns))

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Return ``edits + 1`` substrings with end offsets. Every match contains one unchanged."""
        boundaries = (
            len(self.text) * n // (self.edits + 1) for n in range(self.edits + 2)
        )
        return ((self.text[start:end], end) for start, end in pairwise(boundaries))

    def verify(self, normalized: str, start: int) -> _Match | None:
        """Return the whole-word match near ``start`` with the fewest edits, if within the limit."""
        margin = self.edits + 1
        window = max(start - margin, 0), start + len(self.text) + margin
        best = None
        for edits in range(self.edits, -1, -1):
            if not (match := self._patterns[edits].search(normalized, *window)):
                break
            similarity = 1 - edits / len(self.text)
            best = _Match(match.start(), match.end() - 1, self.label, edits, similarity)
        return best


class LicenseScanner:
    """Scans each text with one Aho-Corasick pass for all seeds, then verifies each hit."""

    def __init__(self, notices: Mapping[str, str] = NOTICES, max_edits: int = 3):
        notices_by_seed = defaultdict(list)
        for phrase, label in notices.items():
            notice = _NoticePattern(phrase, label, max_edits)
            for seed, end in notice.seeds():
                notices_by_seed[seed].append((notice, end))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in notices_by_seed.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def scan(self, text: str) -> dict:
        """Scan ``text`` and return the values of the columns added by ``with_licenses``."""
        words = _tokenize(text)
        normalized = b" ".join([b"", *words, b""]).decode()
        base_matches = [
            (pos, label)
            for phrase, label in BASE_PHRASES.items()
            for pos in _find_phrase_offsets(normalized, phrase)
        ]
        base_labels = {label for _, label in base_matches}
        matches = self._matches(normalized)
        return {
            "n_words": len(words),
            "n_base": len(base_matches),
            "first_word": (
                normalized.count(" ", 0, min(base_matches)[0]) if base_matches else None
            ),
            "last_word": (
                normalized.count(" ", 0, max(base_matches)[0]) if base_matches else None
            ),
            "base_labels": sorted(base_labels),
            "labels": sorted(base_labels | {match.label for match in matches}),
            "score": (
                1.0
                if base_matches
                else max((match.likeness for match in matches), default=0.0)
            ),
            "spans": (
                list(_map_to_original_spans(text, normalized, matches))
                if matches
                else []
            ),
        }

    def _matches(self, normalized: str) -> list[_Match]:
        """Return verified matches in text order, keeping the best of any same-label overlaps."""
        hits = self._seeds.iter(normalized) if len(self._seeds) else ()
        candidates = {
            (notice, pos + 1 - end) for pos, entries in hits for notice, end in entries
        }
        verified = {
            notice.verify(normalized, start) for notice, start in candidates
        } - {None}
        deduped: list[_Match] = []
        for match in sorted(verified, key=lambda match: (match.label, match)):
            if (
                not deduped
                or deduped[-1].label != match.label
                or deduped[-1].end <= match.start
            ):
                deduped.append(match)
            elif match.likeness > deduped[-1].likeness:
                deduped[-1] = match
        return sorted(deduped)


def _map_to_original_spans(
    text: str, normalized: str, matches: list[_Match]
) -> Iterator[tuple]:
    """Map match offsets from the normalized text back to ``text`` using word indices."""
    word_ranges, word_index, offset = [], 0, 0
    for match in matches:
        word_index = word_index + normalized.count(" ", offset, match.start)
        offset = match.start
        word_ranges.append(
            (word_index, word_index + normalized.count(" ", match.start + 1, match.end))
        )
    boundary_indices = {index for pair in word_ranges for index in pair}
    spans = {
        i: word.span()
        for i, word in enumerate(_WORD.finditer(text))
        if i in boundary_indices
    }
    for match, (first, last) in zip(matches, word_ranges):
        yield spans[first][0], spans[last][1], match.label, match.edits


def with_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    max_edits: int = 3,
    text_col: str = "text",
) -> DataFrame:
    """Label each document with the license notices in its full text, without a shuffle.

    Texts are tokenized on ASCII punctuation and whitespace, and A-Z is lowercased before
    matching. Added columns:

    - ``n_words``: the word count;
    - ``n_base``, ``base_labels``: the number of ``BASE_PHRASES`` matches and their labels;
    - ``first_word``, ``last_word``: zero-based word index of the first and last of those, or null;
    - ``spans``: matches of ``notices`` within their edit limits, as half-open code point ranges;
    - ``labels``: the sorted, distinct labels from both kinds of match;
    - ``score``: 1 minus the normalized edit distance of the best match, or 0 if there is none.

    Null and empty texts have no words or labels. All rows and other columns are preserved, and
    output columns overwrite input columns of the same name.
    """
    get_scanner = broadcast_worker_singleton(
        docs.sparkSession, lambda: LicenseScanner(notices, max_edits)
    )

    def scan_batch(texts: pa.StringArray) -> list[dict]:
        return list(map(get_scanner().scan, texts.to_pylist()))

    return with_text_results(docs, text_col, scan_batch, _SCAN_RESULT_SCHEMA)
