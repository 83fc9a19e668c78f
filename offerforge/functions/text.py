"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, plus the ASCII separators Python's str.strip() also removes.
_WS = r"[\s\x1c-\x1f\x85]"


def strip(col: Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col, rf"(?U)^{_WS}+|{_WS}+$", "")


def normalize_space(col: Column) -> Column:
    """Strip, and make every inner run of white space one space."""
    return F.regexp_replace(strip(col), rf"(?U){_WS}+", " ")


def strip_tags(col: Column) -> Column:
    """Remove markup: every tag from '<' to the next '>'."""
    return F.regexp_replace(col, r"<[^>]*>", "")


def join_text(arr: Column, sep: str = "") -> Column:
    """Join text fragments; an absent list gives ''."""
    return F.coalesce(F.array_join(arr, sep), F.lit(""))
