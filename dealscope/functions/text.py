"""Text cleanup expressions shared by the cleaning jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells whose whole text is one of these are treated as missing at load time,
# as a spreadsheet reader does: NA, N/A, n/a, NULL, null, NaN, nan, None, #N/A,
# <NA> and the empty string.
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>", ""]

# Unicode white space (Java's Unicode \s) plus the ASCII separators U+001C..U+001F,
# which Python's str.strip also removes.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(col), _STRIP_PATTERN, "")


def null_missing_tokens(col: Column | str, tokens: list[str] | None = None) -> Column:
    """Null out cells whose exact text is a missing-value token."""
    c = _col(col)
    return F.when(c.isin(tokens if tokens is not None else MISSING_TOKENS), F.lit(None)).otherwise(c)


def contains_ci(col: Column | str, keyword: str) -> Column:
    """Case-insensitive substring test (Unicode lower-casing)."""
    return F.lower(_col(col)).contains(keyword.lower())


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
