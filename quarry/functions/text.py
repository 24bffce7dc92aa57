"""Tokenizers as Spark array expressions. Each returns ``array<string>`` for
one text value, with line breaks acting as separators (text is tokenized as
whole documents; a token never spans two lines)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKENIZERS = ("alnum", "whitespace", "blank_tab", "delimiters", "punct_lower", "space", "space_raw")


def _nonempty(arr: Column) -> Column:
    return F.filter(arr, lambda t: t != "")


def _by_line(text: Column, rule: Callable[[Column], Column]) -> Column:
    return F.flatten(F.transform(F.split(text, "\n"), rule))


def tokens(text: Column, tokenizer: str = "alnum") -> Column:
    """Tokens of ``text`` under a named rule.

    * ``alnum``: lower-case, delete all but ASCII letters, digits and spaces
      (a tab joins its neighbours), split on space runs.
    * ``whitespace``: split on whitespace runs; case and punctuation kept.
    * ``punct_lower``: ',', '.' and '-' become spaces, lower-case, split on whitespace.
    * ``space``: split on single spaces, empty tokens dropped.

    Three rules work line by line:

    * ``blank_tab``: split on runs of spaces and tabs; empty tokens at both ends stay.
    * ``delimiters``: split on space, '"', ',', '(', ')' and '*', empty tokens dropped.
    * ``space_raw``: split on every single space; only trailing empty tokens are dropped.
    """
    lines = F.regexp_replace(text, "\n", " ")
    if tokenizer == "alnum":
        kept = F.regexp_replace(F.lower(lines), "[^a-z0-9 ]", "")
        return _nonempty(F.split(kept, " +"))
    if tokenizer == "whitespace":
        return _nonempty(F.split(text, r"\s+"))
    if tokenizer == "punct_lower":
        return _nonempty(F.split(F.lower(F.translate(text, ",.-", "   ")), r"\s+"))
    if tokenizer == "space":
        return _nonempty(F.split(lines, " "))
    if tokenizer == "blank_tab":
        return _by_line(text, lambda line: F.split(line, r"[ \t]+"))
    if tokenizer == "delimiters":
        return _nonempty(F.split(lines, r'[ ",()*]+'))
    if tokenizer == "space_raw":
        return _by_line(text, lambda line: F.when((line != "") & (F.rtrim(line) == ""), F.array().cast("array<string>"))
                        .otherwise(F.split(F.rtrim(line), " ")))
    raise ValueError(f"unknown tokenizer {tokenizer!r}; choose one of {TOKENIZERS}")


def letter_runs(text: Column) -> Column:
    """Distinct maximal runs of ASCII letters in the lower-cased text, in order
    of first appearance; NULL text gives an empty array."""
    return F.coalesce(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)),
                      F.array().cast("array<string>"))


def search_terms(text: Column) -> Column:
    """Search analysis: lower-case, split on every non letter-or-digit
    character (Unicode), empty tokens dropped."""
    return _nonempty(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"))
