"""Proper-noun extraction and stemming for Russian message text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: One capital Cyrillic letter then lower-case Cyrillic letters, with no
#: letter, digit or underscore of any script directly before or after.
#: Explicit look-arounds instead of ``\b``: word boundaries differ between
#: regex engines next to emoji and combining marks.
PROPER_NOUN_PATTERN = r"(?<![\p{L}\p{N}_])[А-ЯЁ][а-яё]+(?![\p{L}\p{N}_])"

#: Trailing run of vowels and й removed by the stemmer, case-insensitively.
#: ``u`` makes case folding Unicode-aware in Java (Ая -> "").
STEM_SUFFIX_PATTERN = r"(?iu)[аеёиоуыэюяй]+$"

#: White space stripped from stop-word lines: Unicode white space plus the
#: ASCII separators U+001C..U+001F; U+FEFF (byte-order mark) is not included.
_EDGE_SPACE = r"[\s\x{1C}-\x{1F}]"
STRIP_PATTERN = rf"(?U)^{_EDGE_SPACE}+|{_EDGE_SPACE}+$"


def extract_proper_nouns(text: Column | str,
                         pattern: str = PROPER_NOUN_PATTERN) -> Column:
    """Array of the capitalised words of ``text``, in text order."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def stem(word: Column | str, suffix_pattern: str = STEM_SUFFIX_PATTERN) -> Column:
    """Strip the trailing vowel run; may return the empty string."""
    word = F.col(word) if isinstance(word, str) else word
    return F.regexp_replace(word, suffix_pattern, "")


def strip_unicode_space(text: Column | str) -> Column:
    """Trim Unicode white space (not the byte-order mark) from both ends."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, STRIP_PATTERN, "")
