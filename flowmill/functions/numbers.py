"""Strict number parsing for raw text fields.

Spark's casts trim white space and accept forms such as ``1e3`` for
integers-as-doubles. Raw feeds need a stricter reading: a field is an integer
only when it is written as one, and it must fit the target type. These helpers
combine a pattern test with ``try_cast``, so a bad field gives null instead of
failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The end is \\z, because $ also matches before a final line break.
INTEGER_TEXT = "^[+-]?[0-9]+\\z"
DECIMAL_TEXT = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\\z"
NUMBER_TEXT = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column | str, type_name: str = "int") -> Column:
    """``text`` as an integer of ``type_name`` when written as one, else null."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_name))


def strict_decimal(text: Column | str) -> Column:
    """``text`` as a double when written as a plain decimal with a dot, else null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def strict_number(text: Column | str) -> Column:
    """``text`` as a double when it is a number, with an exponent or not, and blanks around it, else null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


WHITE_SPACE = " \t\n\u000B\f\r"


def strip_space(text: Column | str) -> Column:
    """``text`` without surrounding white space (not only blanks, as ``trim`` does), in linear time."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))
