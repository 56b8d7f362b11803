"""Exact decimal money: price parsing and half-up rounding done once."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.functions.text import strip_ws

PRICE_TYPE = "decimal(22,12)"
MONEY_TYPE = "decimal(12,2)"
WIDE_TYPE = "decimal(38,12)"

# Stored money is NUMERIC(12,2): anything at or above 10^10 does not fit.
MONEY_LIMIT = Decimal("10000000000")
# The smallest value that rounds to 10^10, its digits, and the largest amount below it.
ROUNDS_TO_LIMIT = Decimal("9999999999.995")
LIMIT_DIGITS = "9999999999995"
LARGEST = Decimal("9999999999.99")

# A decimal literal as Python's Decimal() accepts it (NaN and Infinity aside):
# optional sign, digits with single underscores between them, an optional
# fraction, an optional exponent; ".5" and "5." are numbers too.
_DIGITS = "[0-9](?:_?[0-9])*"
NUMERIC_PATTERN = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"

# Price status codes, in the order the rules are checked.
MISSING = "missing"
NON_NUMERIC = "non_numeric"
NEGATIVE = "negative"
OUT_OF_RANGE = "out_of_range"
OK = "ok"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_price(rows: DataFrame, raw: Column | str, parsable: Column | None = None) -> DataFrame:
    """Add ``price_status`` and ``price`` for the raw price text ``raw`` of each row.

    ``parsable`` is false for values that can never be numbers whatever their
    text (a JSON boolean, array or object).  ``price`` is the exact value as
    ``DECIMAL(22,12)`` (half-up at 12 fractional digits) when the status is ok.

    The sign is read from the text, not from the rounded decimal, so that
    ``-1e-30`` is negative while ``-0`` is zero.  Each step reads plain columns
    of the step before, so a text is parsed once.
    """
    raw, text, number, value = _c(raw), F.col("_text"), F.col("_number"), F.col("_value")
    rows = rows.withColumn("_text", strip_ws(raw)).withColumn("_number", F.regexp_replace(text, "_", ""))
    # A decimal would be written out in full for an exponent of many digits.  The value is then 0 or far
    # too large, which a double tells as well.
    short = (F.length(number) < 8) | ~number.rlike(r"[eE][+-]?[0-9]{5,}$")
    rows = rows.withColumn("_value", F.coalesce(
        F.when(short, number.try_cast(WIDE_TYPE)), number.try_cast("double").try_cast(WIDE_TYPE)))
    mantissa = F.regexp_extract(number, r"^[+-]?([0-9.]*)", 1)
    # At the limit, the digits tell whether the value was rounded up to it.
    reached = F.regexp_replace(mantissa, r"^[0.]+|\.", "").startswith(LIMIT_DIGITS)
    numeric = text.rlike(NUMERIC_PATTERN)
    if parsable is not None:
        numeric = parsable & numeric
    status = (
        F.when(raw.isNull() | (raw == ""), F.lit(MISSING))
        .when(~numeric, F.lit(NON_NUMERIC))
        .when(number.startswith("-") & mantissa.rlike("[1-9]"), F.lit(NEGATIVE))
        .when(value.isNull() | (value > F.lit(ROUNDS_TO_LIMIT)), F.lit(OUT_OF_RANGE))
        .when((value == F.lit(ROUNDS_TO_LIMIT)) & reached, F.lit(OUT_OF_RANGE))
        .otherwise(F.lit(OK))
    )
    rows = rows.withColumn("price_status", status)
    price = F.when(F.col("price_status") == F.lit(OK), value.cast(PRICE_TYPE))
    return rows.withColumn("price", price).drop("_text", "_number", "_value")


def half_up_quotient(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half-up to ``scale`` digits, exactly.

    Decimal division in Spark may round to as few as six fractional digits
    before a second rounding, which can move a cent.  Integer division of
    ``2 * 10^scale * |n| + d`` by ``2 * d`` rounds half away from zero in one
    step, with no intermediate scale loss.  Returns null when the denominator
    is null or zero.
    """
    num = _c(numerator)
    den = _c(denominator)
    den = F.when(den != 0, den)
    factor = F.lit(2 * 10**scale)
    magnitude = F.call_function("div", F.abs(num) * factor + den, den * F.lit(2))
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    unit = F.lit(Decimal(1).scaleb(-scale))
    return (signed.cast("decimal(38,0)") * unit).cast(f"decimal(38,{scale})")


def to_money(col: Column | str) -> Column:
    """Round an exact decimal half-up to cents as ``DECIMAL(12,2)``.

    Prices keep 12 fractional digits, so one just below the limit may round to
    it; it counts as the largest amount.
    """
    return F.least(F.round(_c(col), 2), F.lit(LARGEST)).cast(MONEY_TYPE)


def money_mean(total: Column | str, count: Column | str) -> Column:
    """Mean price in cents from an exact total and a count, rounded once."""
    return F.least(half_up_quotient(total, count, 2), F.lit(LARGEST)).cast(MONEY_TYPE)
