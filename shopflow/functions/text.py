"""The `$`-separated wire codec as column expressions.

Records on the shop's topics are plain text such as ``1$13.0$5$4242``.  These
helpers split, validate and type the fields without leaving the JVM, and
write typed values back in the same text form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.schemas import MONEY, MONEY_SUM

# Money is printed from four decimal places at the widest decimal type.
MONEY_TEXT = MONEY_SUM

# An integer field: optional minus sign and digits, nothing else (no blanks).
# `\z` is the very end; `$` would also allow a final line break.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# A money field: unsigned decimal text with optional exponent ("13.0", "1.0E7").
NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def fields(value: Column) -> Column:
    """Split at every `$`, keeping empty trailing fields."""
    return F.split(value, "[$]", -1)


def field(parts: Column, i: int) -> Column:
    """Field `i` of a split value, null when absent."""
    return F.get(parts, i)


def is_long_text(text: Column) -> Column:
    """True when `text` is an integer that fits in 64 bits."""
    return F.coalesce(text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), F.lit(False))


def long_from_text(text: Column) -> Column:
    """A 64-bit integer from its text; null when the text is not an integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def is_money_text(text: Column) -> Column:
    """True when `text` is a finite unsigned number that fits the money type."""
    return F.coalesce(text.rlike(NUMBER_PATTERN) & text.try_cast(MONEY).isNotNull(), F.lit(False))


def money_from_text(text: Column) -> Column:
    """Decimal(18,4), rounded half up from the text; null when not a number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(MONEY))


def money_text(amount: Column) -> Column:
    """Money as wire text: trailing zeros removed, one decimal place kept.

    13.0000 is written 13.0 and 5.5250 is written 5.525.  The input is cast to
    four places first (at full width, so large totals fit), so every value
    carries exactly four decimals.
    """
    return F.regexp_replace(amount.cast(MONEY_TEXT).cast("string"), "0{1,3}$", "")
