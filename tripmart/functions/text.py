"""Text conversions: flags, codes, decimal commas and the hand-off masks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag texts read as true (compared ignoring case); any other text is false.
TRUE_FLAG_TEXTS = ["y", "yes", "true", "1"]


def normalize_flag(s: Column) -> Column:
    """Store-and-forward flag as ``Y`` or ``N``; NULL stays NULL.

    The text is not trimmed, so ``'Y '`` is not a true flag.
    """
    return F.when(s.isNull(), F.lit(None).cast("string")).when(
        F.lower(s).isin(*TRUE_FLAG_TEXTS), F.lit("Y")
    ).otherwise(F.lit("N"))


def code_text(c: Column) -> Column:
    """A code as the text of its whole number: ``1``, ``1.000`` and 1 give '1'."""
    return c.cast("decimal(38,6)").cast("long").cast("string")


def code_int(c: Column) -> Column:
    """A code (number or its text) as an int; text that is not a number is NULL."""
    # Nearly all codes are plain whole numbers, which are much faster to read as such.
    return F.coalesce(c.cast("string").try_cast("int"), c.try_cast("decimal(38,6)").cast("int"))


def values_digest(values: list[Column]) -> Column:
    """SHA-256 of named values as 32 bytes.  NULL differs from empty text."""
    return F.unhex(F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256))


def parse_decimal_comma(s: Column) -> Column:
    """``'12,5'`` to 12.5; a decimal point is accepted too."""
    return F.regexp_replace(s, ",", ".").try_cast("double")


def strip_fraction_zeros(s: Column, keep_one: bool) -> Column:
    """Drops trailing fraction zeros of plain decimal text that has a point.

    With ``keep_one`` at least one fraction digit stays ('12.0'); otherwise a
    bare point goes too ('12').  Character trims, no regular expressions.
    """
    trimmed = F.rtrim(s, F.lit("0"))
    if keep_one:
        return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.rtrim(trimmed, F.lit("."))


def mask_amount(x: Column, decimals: int) -> Column:
    """Amount text with at most ``decimals`` places, rounded half to even.

    The value is first brought back to the three-decimal amount it came from,
    so rounding is decided on the decimal amount rather than on its binary
    approximation.  Trailing zeros and a bare point are dropped: 12.0 gives
    '12', 0.125 at two places gives '0.12'.
    """
    exact = x.cast("decimal(18,3)")
    rounded = F.bround(exact, decimals).cast(f"decimal(18,{decimals})")
    return strip_fraction_zeros(rounded.cast("string"), keep_one=False)


def mask_minutes(m: Column) -> Column:
    """Minutes with 1 to 10 decimals and a decimal comma: 1/3 gives '0,3333333333'."""
    text = m.cast("decimal(30,10)").cast("string")
    return F.translate(strip_fraction_zeros(text, keep_one=True), ".", ",")


def mask_integer(x: Column) -> Column:
    """Integer as plain text."""
    return x.cast("long").cast("string")


def mask_date(d: Column) -> Column:
    """Date as ``yyyy-MM-dd``."""
    return F.date_format(d, "yyyy-MM-dd")
