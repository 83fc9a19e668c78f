"""Price text checks and money parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerforge.schemas import PRICE

# Display price: starts with an ASCII digit, then word characters, then one non-word character
# ('12.990.000₫', '0₫'); bare digits fail.  Unicode \w, so 'đ' is a word character, '₫' is not.
STRICT_PRICE = r"(?U)^[0-9]\w*\W"
# Loose form: the first token holds a digit followed by a word character, so '₫1.290.000' passes.
LOOSE_PRICE = r"(?U)^\S*[0-9]\w"


def strict_price_text(col: Column) -> Column:
    return F.coalesce(col.rlike(STRICT_PRICE), F.lit(False))


def loose_price_text(col: Column) -> Column:
    return F.coalesce(col.rlike(LOOSE_PRICE), F.lit(False))


def digits(col: Column) -> Column:
    """Every non-digit removed; '' when there is none."""
    return F.coalesce(F.regexp_replace(col, r"[^0-9]", ""), F.lit(""))


def parse_money(col: Column, mode: str = "digits", divisor: int = 1) -> Column:
    """Money text to decimal(18,2).

    ``digits`` drops every non-digit (display prices such as '12.990.000₫');
    ``decimal`` keeps a decimal point (API prices such as '2990000.00').  Unparsable -> null.
    """
    if mode == "digits":
        value = F.when(digits(col) == "", F.lit(None)).otherwise(digits(col)).try_cast(PRICE)
    elif mode == "decimal":
        value = F.regexp_replace(col, r"[^0-9.]", "").try_cast(PRICE)
    else:
        raise ValueError(f"unknown money mode {mode!r}")
    if divisor != 1:
        value = (value / F.lit(divisor)).cast(PRICE)
    return value


def digits_only(col: Column) -> Column:
    """The value when it is non-empty and ASCII digits only, else null."""
    return F.when(col.rlike(r"^[0-9]+\z"), col)


def range_low(col: Column) -> Column:
    """Text before the first '-' of a price range such as '₫a - ₫b'."""
    return F.substring_index(col, "-", 1)
