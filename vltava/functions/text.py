"""Tokenizer expressions.

Every tokenizer is a pure column expression (``split``, ``regexp_extract_all``, ``filter``, ``transform``), so token
work stays inside whole-stage code generation and never crosses into Python.

Character classes follow Python's Unicode rules rather than Java's ASCII defaults:

* a word character is a Unicode letter, a Unicode digit or ``_`` (Python's ``\\w`` on ``str``);
* white space is what ``str.split()`` splits on: ``\\t``-``\\r``, the four information separators, space,
  ``U+0085`` and every Unicode separator (``\\p{Z}``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHAR = r"[\p{L}\p{N}_]"
WORD_RUN = r"[\p{L}\p{N}_]+"
WHITESPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"
WHITESPACE_RUN = WHITESPACE + "+"
NOT_WORD_OR_SPACE = r"[^\p{L}\p{N}_\t-\r\x1c-\x20\x85\p{Z}]"
NOT_ASCII_LETTER = r"[^a-z]"
JSON_PUNCTUATION = r"[{}\[\]:,\"]"

# The initial-letter alphabet: a-z plus the Czech letters below, and the dotless i and long s that a
# case-insensitive match of the Czech letters also admits. The letter u with acute is deliberately absent.
CZECH_ALPHABET = tuple("abcdefghijklmnopqrstuvwxyz") + (
    "á", "č", "ď", "é", "ě", "í", "ň", "ó", "ř", "š", "ť", "ů", "ý", "ž", "ı", "ſ",
)

TOKENIZER_MODES = ("whitespace", "lower", "strip_punct", "word_runs", "ascii_letters", "raw_json", "single_space")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _drop_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != F.lit(""))


def split_whitespace(text) -> Column:
    """Split on runs of Unicode white space and drop empty strings, like ``str.split()``."""
    return _drop_empty(F.split(_col(text), WHITESPACE_RUN))


def tokens(text, mode: str = "whitespace") -> Column:
    """Array of tokens of ``text`` under one of the tokenizer modes; null text gives null (no tokens).

    * ``whitespace``: split on white-space runs; case and punctuation kept.
    * ``lower``: lower-case, then split on white-space runs.
    * ``strip_punct``: lower-case, delete every character that is neither a word character nor white space,
      then split; ``a-b`` becomes ``ab``.
    * ``word_runs``: lower-case, then every maximal run of word characters; ``a-b`` gives ``a`` and ``b``.
    * ``ascii_letters``: lower-case, split on each single space, delete everything outside ``a-z``;
      empty tokens are kept.
    * ``raw_json``: split unparsed JSON text on white space, lower-case, delete braces, brackets, colons,
      commas and double quotes, drop empties.
    * ``single_space``: trim spaces at both ends, split on each single space; a doubled space gives an
      empty token.
    """
    t = _col(text)
    if mode == "whitespace":
        return split_whitespace(t)
    if mode == "lower":
        return split_whitespace(F.lower(t))
    if mode == "strip_punct":
        return split_whitespace(F.regexp_replace(F.lower(t), NOT_WORD_OR_SPACE, ""))
    if mode == "word_runs":
        return F.regexp_extract_all(F.lower(t), F.lit(WORD_RUN), 0)
    if mode == "ascii_letters":
        return F.transform(F.split(F.lower(t), " ", -1), lambda w: F.regexp_replace(w, NOT_ASCII_LETTER, ""))
    if mode == "raw_json":
        return _drop_empty(
            F.transform(F.split(t, WHITESPACE_RUN), lambda w: F.regexp_replace(F.lower(w), JSON_PUNCTUATION, ""))
        )
    if mode == "single_space":
        return F.split(F.trim(t), " ", -1)
    raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {TOKENIZER_MODES}")


def token_count(text, mode: str = "whitespace") -> Column:
    """Number of tokens, 0 for null text. No explode: the count is computed per row."""
    return F.coalesce(F.size(tokens(text, mode)), F.lit(0)).cast("bigint")


def token_chars(text, mode: str = "whitespace") -> Column:
    """Total length in code points of the tokens of ``text``, 0 for null text."""
    return F.coalesce(
        F.aggregate(tokens(text, mode), F.lit(0).cast("bigint"), lambda acc, w: acc + F.length(w)),
        F.lit(0).cast("bigint"),
    )


def substring_hits(text, phrase: str) -> Column:
    """Non-overlapping, case-insensitive occurrences of ``phrase`` as a plain substring; 0 for null text.

    Counted as ``(len(s) - len(s.replace(p, ''))) / len(p)`` on the lower-cased text, which equals a
    left-to-right non-overlapping scan and avoids a regular expression.
    """
    needle = phrase.lower()
    if not needle:
        raise ValueError("phrase must not be empty")
    lowered = F.lower(_col(text))
    removed = F.length(lowered) - F.length(F.replace(lowered, F.lit(needle), F.lit("")))
    return F.coalesce((removed / F.lit(len(needle))).cast("bigint"), F.lit(0).cast("bigint"))


def first_letter(word) -> Column:
    """First code point of a token."""
    return F.substring(_col(word), 1, 1)
