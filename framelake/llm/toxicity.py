"""Toxicity scoring based on a weighted lexicon."""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from framelake.llm.folding import extract_normalized_words
from framelake.llm.workers import broadcast_worker_singleton, with_text_results

TOXICITY_THRESHOLD = 0.7
STEM_WILDCARD = "*"

# English insults by weight: almost always abusive, often abusive, and context-dependent.
_INSULTS = {
    1.0: "asshole, bastard, bitch, cretin, dickhead, dumbass, fuck off, fuck you, go to hell, "
    "idiot, idiots, imbecile, jackass, kill yourself, moron, morons, piece of shit, scumbag",
    0.6: "dumb, hate you, idiotic, jerk, loser, losers, scum, shut up, stupid",
    0.3: "clown, creep, disgusting, fool, freak, garbage, pathetic, trash, ugly, worthless",
}
# Harmless phrases that contain a lexicon term.
_ALLOWLIST_PHRASES = (
    "bastard file, bastard sword, circus clown, clown fish, dumb luck, dumb terminal, fool proof, "
    "freak accident, garbage can, garbage collection, garbage collector, garbage truck, "
    "idiot proof, jerk chicken, knee jerk, pond scum, scope creep, soap scum, take out the trash, "
    "trash bag, trash can, ugly duckling, winners and losers"
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, plus exception phrases within which matches are ignored.

    An entry ending in ``*`` is a stem: its last word is matched as a prefix.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


ENGLISH_INSULTS = Lexicon(
    {term: weight for weight, terms in _INSULTS.items() for term in terms.split(", ")},
    _ALLOWLIST_PHRASES.split(", "),
)


@dataclass(frozen=True)
class LengthNorm:
    """Converts a text's total match weight into a length-normalized score.

    The score equals ``TOXICITY_THRESHOLD`` at ``toxic_density``. Density is weight per word, with
    ``padding_words`` added to the word count so that one mild term doesn't flag a short text.
    """

    toxic_density: float = 0.0025
    padding_words: int = 350

    def score(self, weight: float, n_words: int) -> float:
        density = weight / max(n_words + self.padding_words, 1)
        return 1 - (1 - TOXICITY_THRESHOLD) ** (density / self.toxic_density)


class LexiconMatcher:
    """Finds all terms and exceptions in one Aho-Corasick pass over a text's normalized words."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        # If entries normalize to the same key, the last one added takes precedence: an exception
        # if there is one, otherwise the highest-weighted term.
        terms = sorted(lexicon.weights.items(), key=lambda entry: entry[::-1])
        for phrase, weight in [
            *terms,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if words := extract_normalized_words(phrase):
                key = (
                    " "
                    + " ".join(words)
                    + ("" if phrase.endswith(STEM_WILDCARD) else " ")
                )
                self._automaton.add_word(key, (len(key), phrase, weight))
        self._automaton.make_automaton()

    def matches(self, words: list[str]) -> list[tuple[str, float]]:
        """Return the highest-weighted ``(term, weight)`` match starting at each word.

        Matches contained in an exception phrase are ignored.
        """
        hits = (
            list(self._automaton.iter(f" {' '.join(words)} "))
            if len(self._automaton)
            else []
        )
        allowed_spans = sorted(
            (end - size, end) for end, (size, _, weight) in hits if weight is None
        )
        max_ends = list(accumulate((end for _, end in allowed_spans), max, initial=-1))
        valid_hits = sorted(
            (weight, term, end - size)
            for end, (size, term, weight) in hits
            if max_ends[bisect_right(allowed_spans, (end - size, math.inf))] < end
        )
        return list(
            {start: (term, weight) for weight, term, start in valid_hits}.values()
        )


def with_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_INSULTS,
    norm: LengthNorm = LengthNorm(),
    text_col: str = "text",
) -> DataFrame:
    """Add a ``score`` from 0 to 1, ``n_matches`` and the distinct ``matched_terms``.

    Scoring uses the full text and no other column, and requires no shuffle. Terms match whole words
    after look-alike letters, digits and symbols are normalized. Null, empty and unmatched texts
    score 0. All rows are preserved, and result columns overwrite input columns of the same name.
    """
    get_matcher = broadcast_worker_singleton(
        docs.sparkSession, lambda: LexiconMatcher(lexicon)
    )

    def score_text(text: str) -> tuple[float, int, list[str]]:
        words = extract_normalized_words(text)
        matches = get_matcher().matches(words)
        score = norm.score(sum(weight for _, weight in matches), len(words))
        return score, len(matches), sorted({term for term, _ in matches})

    def score_batch(texts: pa.StringArray) -> list[tuple]:
        return list(map(score_text, texts.to_pylist()))

    schema = "score double, n_matches long, matched_terms array<string>"
    return with_text_results(docs, text_col, score_batch, schema)
