"""Splitting delimited lines and typing their fields, as column expressions.

The raw formats follow the JVM ``String.split`` convention: trailing empty
fields are dropped, leading and inner ones stay, an empty line is one empty
field and a line made only of delimiters has no fields.  Spark's ``split``
keeps trailing empties (and turns "" into an empty array), so the rule is
rebuilt here from ``regexp_replace``, ``split`` and ``when``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes used by the raw formats.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"   # space, tab, LF, VT, FF, CR
PIPE = r"\|"

# ``\z`` is the very end; ``$`` would let a final line terminator pass.
INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def split_fields(line: Column, delimiter_regex: str) -> Column:
    """Split ``line`` on ``delimiter_regex`` dropping trailing empty fields.

    The delimiter is one character or class, or a run of it.
    """
    # Looking back for a delimiter tries each run once, not from each character.
    one = delimiter_regex.removesuffix("+")
    trimmed = F.regexp_replace(line, f"(?<!{one}){one}++\\z", "")
    return once(trimmed, lambda t: (
        F.when(line == "", F.array(F.lit("")))
        .when(t == "", F.array().cast("array<string>"))
        .otherwise(F.split(t, delimiter_regex, -1))))


def once(value: Column, body) -> Column:
    """``body(v)`` with ``value`` evaluated once per row.

    The optimizer inlines a projected expression into every place that uses
    it (and into filters pushed below the projection), so an expensive value
    referenced several times would be recomputed each time.  Binding it as
    the argument of a higher-order function makes every use a reference to
    the lambda variable instead.
    """
    return F.get(F.transform(F.array(value), body), 0)


def field(fields: Column, position: int) -> Column:
    """0-based field, null when absent."""
    return F.get(fields, position)


def parse_int(text: Column) -> Column:
    """Signed 32-bit decimal integer, or null."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def parse_long(text: Column) -> Column:
    """Signed 64-bit decimal integer, or null."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("bigint"))


def parse_decimal_float(text: Column) -> Column:
    """Decimal number (sign, fraction, exponent) as FLOAT, or null."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("float"))


def primary_genre(genre_flags: Column) -> Column:
    """0-based position of the first flag equal to "1", or -1 if there is none."""
    return (F.array_position(genre_flags, "1") - 1).cast("int")
