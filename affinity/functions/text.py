"""Text normalisation and tokenising as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators of the standard tokeniser: space, tab, LF, CR and FF.
# Vertical tab, no-break space and every other character belong to tokens.
TOKEN_SEPARATORS = r"[ \t\n\r\f]+"


def fold_case(line: Column, case_sensitive: bool = True) -> Column:
    """Locale-independent Unicode lower-casing unless ``case_sensitive``."""
    return line if case_sensitive else F.lower(line)


def strip_patterns(line: Column, patterns: Sequence[str]) -> Column:
    """Delete every match of each regular expression, in the given order.

    The patterns form one array that the line is folded over, so the plan stays
    flat however long the list is; deletions may join neighbouring words.
    """
    listed = [F.lit(p) for p in patterns if p != ""]
    if not listed:
        return line
    return F.aggregate(F.array(*listed), line,
                       lambda left, pattern: F.regexp_replace(left, pattern, F.lit("")))


def tokens(line: Column) -> Column:
    """Array of maximal runs of characters other than space, tab, LF, CR and FF."""
    return F.filter(F.split(line, TOKEN_SEPARATORS, -1), lambda t: t != "")


def space_split_words(line: Column) -> Column:
    """Split on single spaces, keeping leading and inner empty strings and
    dropping trailing ones; an empty line is one empty word."""
    trimmed = F.regexp_replace(line, r" +\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
