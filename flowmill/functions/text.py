"""Tokenizers as column expressions.

All five modes run inside the JVM (``split``, ``filter`` and friends), so a
tokenizer never leaves whole-stage code generation or calls Python.

Modes:

* ``word``: lower-case, split on every run of characters outside ASCII
  letters, digits and ``_``, drop empty tokens. Accented letters and ``ß``
  therefore separate words.
* ``space``: case kept, split on every single space. Trailing empty tokens
  are dropped and inner ones kept, as Java's ``String.split`` does: an empty
  line gives one empty token, a line of only spaces gives none.
* ``upper_space``: as ``space`` after full Unicode upper-casing (``ß`` gives
  ``SS``).
* ``whitespace``: as ``space``, but any single white-space character
  (space, tab, newline, vertical tab, form feed, carriage return) splits.
* ``post``: lower-case, split on runs of space, tab, newline, carriage
  return and form feed, drop empty tokens; punctuation stays in the token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowmill.functions.numbers import WHITE_SPACE

WORD_SEPARATORS = "[^a-z0-9_]+"
POST_SEPARATORS = "[ \\t\\n\\r\\f]+"

MODES = ("word", "space", "upper_space", "whitespace", "post")


def _drop_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != F.lit(""))


def java_split(text: Column, separators: str) -> Column:
    """``text`` split at every single one of the characters ``separators`` with Java's trailing rule.

    Trailing empty strings are removed; the empty string gives ``[""]``.
    """
    trimmed = F.rtrim(text, F.lit(separators))
    return (F.when(text == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, f"[{separators}]", -1)))


def tokens(text: Column | str, mode: str = "word") -> Column:
    """An ``array<string>`` column of the tokens of ``text`` in ``mode``."""
    col = F.col(text) if isinstance(text, str) else text
    if mode == "word":
        return _drop_empty(F.split(F.lower(col), WORD_SEPARATORS, -1))
    if mode == "post":
        return _drop_empty(F.split(F.lower(col), POST_SEPARATORS, -1))
    if mode == "space":
        return java_split(col, " ")
    if mode == "upper_space":
        return java_split(F.upper(col), " ")
    if mode == "whitespace":
        return java_split(col, WHITE_SPACE)
    raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {MODES}")
