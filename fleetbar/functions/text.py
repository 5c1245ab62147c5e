"""Text helpers for probe output: lines, white-space trimming and splitting.

White space means the ASCII set ``[ \\t\\n\\x0B\\f\\r]`` throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white-space characters (those of the regular-expression class \s).
WS_CHARS = " \t\n\x0b\f\r"


def lines(body: Column | str) -> Column:
    """The ``\\n``-separated lines of a text column (a trailing break gives an empty last line)."""
    return F.split(_c(body), "\n", -1)


def strip_ws(text: Column | str) -> Column:
    """Remove leading and trailing white space (a character-set trim, no regex)."""
    return F.btrim(_c(text), F.lit(WS_CHARS))



def fields(text: Column | str) -> Column:
    """Split on runs of white space, ignoring white space at both ends.

    Blank text gives an empty array.
    """
    stripped = strip_ws(text)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"\s+", -1))


def first_match(arr: Column, pattern: str) -> Column:
    """The first element of a string array that contains a match of ``pattern`` (null if none)."""
    return F.get(F.filter(arr, lambda x: x.rlike(pattern)), 0)



def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x
