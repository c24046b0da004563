"""Normalize obfuscated text, such as leetspeak (``1d10t``) or homoglyphs, to a canonical form."""

import re
import unicodedata

# Maps each Latin letter to Cyrillic, Greek and other letters resembling it in upper or lower case.
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "һн",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оοօ",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Leetspeak digit substitutions. "1" can mean "i" or "l", so all three normalize to "i".
_LEET_DIGITS = dict(zip("01l345789", "oiieastbg"))
_LEET_SYMBOLS = str.maketrans("@!$", "ais")

# Treat @ and ! as letters only inside a word; one or two $ also count at word boundaries.
_LEET_SYMBOL_PATTERN = re.compile(
    r"[@!$](?:(?<=\w[@!])(?=\w)|(?<=\w\$)\$?(?!\$)|(?<=\$)(?<!\$\$)\$?(?=\w))"
)
_NUMBER = re.compile(r"[0-9](?<![\w@!].)[0-9]*+(?![\w@$]|!\w)")


class _LazyNormalizationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __init__(self):
        homoglyph_to_latin = {
            char: latin for latin, chars in _HOMOGLYPHS.items() for char in chars
        }
        super().__init__(str.maketrans(homoglyph_to_latin | _LEET_DIGITS))

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        is_invisible = unicodedata.category(char) in ("Cf", "Mn", "Me")
        self[code_point] = char if char.isalnum() else "" if is_invisible else " "
        return self[code_point]


_NORMALIZATION_TABLE = _LazyNormalizationTable()


def extract_normalized_words(text: str) -> list[str]:
    """Tokenize ``text`` into normalized words, dropping standalone numbers and keeping accents."""
    normalized = _NUMBER.sub(" ", unicodedata.normalize("NFKC", text).lower())
    substituted = _LEET_SYMBOL_PATTERN.sub(
        lambda match: match[0].translate(_LEET_SYMBOLS), normalized
    )
    return substituted.translate(_NORMALIZATION_TABLE).split()
