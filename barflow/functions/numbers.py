"""Strict numeric parsing and validity checks for values used in statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    rtrim,
    transform,
    when,
    zeroifnull,
)

from barflow.schemas import PRICE_COLUMNS

# Spark's casts also accept literals such as "1d", "0x1p3" and "inf", all invalid in price files.
_NUMBER_PATTERN = r"\A *[+-]?((\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|NaN|Infinity) *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"
_LONG_DIGITS = 19


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in a column with null."""
    return when(is_finite(col_name), col(col_name))


def is_valid_price(value: Column) -> Column:
    """Check that a price is finite and positive."""
    return (value > 0) & (value < float("inf"))


def parse_double(text: Column) -> Column:
    """Parse a decimal number, NaN or Infinity as a double, returning null for invalid input."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a plain integer string as a 64-bit integer, returning null for invalid input."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_whole_number(text: Column) -> Column:
    """Parse like :func:`parse_integer`, also accepting whole numbers like ``100.0`` or ``1e2``."""
    # The higher-order function keeps the rarely used fallback out of codegen. Otherwise the
    # generated code would be too large for the JVM to compile, slowing down every row.
    return coalesce(
        parse_integer(text), transform(array(text), _normalize_number_text)[0]
    )


def _normalize_number_text(text: Column) -> Column:
    # Use string operations, since arithmetic on "1e-999999999" would hang or run out of memory.
    digits = regexp_replace(text, r"[eE].*|\D", "")
    significand = btrim(digits, lit("0"))
    exponent = (
        zeroifnull(regexp_extract(text, r"[eE]([+-]?\d+)", 1).try_cast("double"))
        - length(regexp_extract(text, r"\.(\d*)", 1))
        + (length(digits) - length(rtrim(digits, lit("0"))))
    )
    sign = regexp_extract(text, r"\A *(-?)", 1)
    integer_text = concat(sign, significand, repeat(lit("0"), exponent.try_cast("int")))
    is_zero = (significand == "") & (digits != "")
    is_whole = (significand != "") & exponent.between(0, _LONG_DIGITS)
    parsed = when(is_zero, lit(0)).when(is_whole, integer_text.try_cast("long"))
    return when(text.rlike(_NUMBER_PATTERN), parsed)


# String parser for each numeric bar column.
NUMBER_PARSERS = {
    **dict.fromkeys(PRICE_COLUMNS, parse_double),
    "volume": parse_whole_number,
}
