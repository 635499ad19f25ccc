"""Keyword tokenisation as Column expressions.

Keywords of a title: lower-case it, delete every character that is not an
ASCII letter or ASCII whitespace (so ``well-known`` becomes ``wellknown`` and a
no-break space glues two words), split on whitespace runs, then drop tokens
shorter than three characters and the default stop words.  Everything here is
a built-in Spark expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 81 default stop words of the keyword counts.
DEFAULT_STOP_WORDS = (
    "the", "a", "an", "and", "or", "but", "in", "on", "at", "to", "for", "of", "with",
    "is", "are", "was", "were", "be", "been", "have", "has", "had", "do", "does", "did",
    "will", "would", "could", "should", "it", "its", "this", "that", "from", "by", "as",
    "not", "no", "can", "more", "also", "they", "he", "she", "we", "you", "their", "there",
    "how", "what", "when", "where", "who", "which", "all", "one", "his", "her", "our",
    "your", "my", "just", "now", "here", "say", "says", "said", "get", "use", "new", "two",
    "after", "before", "during", "while", "since", "into", "over", "than", "then", "so",
)

MIN_KEYWORD_LENGTH = 3

# ASCII whitespace as the tokeniser understands it: space, tab, line feed,
# vertical tab, form feed and carriage return.
_WS = r" \t\n\x0B\f\r"
NOT_LETTER_OR_SPACE = f"[^a-z{_WS}]"
WHITESPACE_RUN = f"[{_WS}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(text: Column | str) -> Column:
    """Lower-case, then delete everything but ASCII letters and whitespace."""
    return F.regexp_replace(F.lower(_col(text)), NOT_LETTER_OR_SPACE, "")


def tokenize(text: Column | str) -> Column:
    """Split normalised text on whitespace runs; edges give empty tokens."""
    return F.split(normalize_text(text), WHITESPACE_RUN)


def is_keyword(
    word: Column | str,
    stop_words: tuple[str, ...] = DEFAULT_STOP_WORDS,
    min_length: int = MIN_KEYWORD_LENGTH,
) -> Column:
    """True for tokens long enough and not in the stop list."""
    w = _col(word)
    return (F.length(w) >= min_length) & ~w.isin(list(stop_words))


def keywords(
    text: Column | str,
    stop_words: tuple[str, ...] = DEFAULT_STOP_WORDS,
    min_length: int = MIN_KEYWORD_LENGTH,
) -> Column:
    """The keyword list of a title in order of appearance, repeats kept.

    A null title gives null.  Use :func:`explode_keywords` for counting: it
    filters after the explode, which keeps the whole projection code-generated.
    """
    return F.filter(tokenize(text), lambda w: is_keyword(w, stop_words, min_length))


def join_words(words: Column | str, n: int, sep: str = ", ") -> Column:
    """The first ``n`` entries of an array joined by ``sep``."""
    return F.array_join(F.slice(_col(words), 1, n), sep)


def truncate(text: Column | str, width: int = 80) -> Column:
    """Cut text longer than ``width`` characters to ``width - 3`` plus ``...``."""
    c = _col(text)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width - 3), F.lit("..."))).otherwise(c)
