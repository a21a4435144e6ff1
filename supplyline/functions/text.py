"""Text rules of the intake forms as Spark column expressions.

Form values arrive as raw text.  The rules compare *stripped* values, test
numbers the way a ``float()`` parse accepts them and print derived prices with
four decimals.  Everything here stays inside Catalyst expressions so that it
runs in whole-stage code generation on the executors.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that a Unicode-aware ``str.strip()`` removes: the ASCII
# controls TAB..CR and FS..US, space, NEL, NBSP, OGHAM SPACE MARK, EN QUAD..HAIR
# SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE and
# IDEOGRAPHIC SPACE.
WHITESPACE = "".join(
    chr(c) for c in (
        0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0,
        0x1680, 0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007,
        0x2008, 0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    )
)

# A run of Unicode decimal digits with single underscores between them.  The repeat never gives a digit
# back, as a long number would otherwise overflow the matcher's stack.
_DIGITS = r"\p{Nd}(?:_?\p{Nd})*+"
# A number as ``float()`` reads it: sign, digits with optional fraction, or a
# bare fraction, optional exponent; or inf / infinity / nan.  Case-insensitive.
NUMERIC_PATTERN = (
    r"(?i)^[+-]?(?:(?:D(?:\.(?:D)?)?|\.D)(?:e[+-]?D)?|inf(?:inity)?|nan)$".replace("D", _DIGITS)
)
DECIMAL_DIGITS_PATTERN = r"^\p{Nd}+$"


def _decimal_digit_map() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII value, for ``translate``."""
    src, dst = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_DIGIT_FROM, _DIGIT_TO = _decimal_digit_map()


def nz(col: Column | str) -> Column:
    """Null as the empty string: an absent form field reads as ``""``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; null becomes ``""``."""
    return F.btrim(nz(col), F.lit(WHITESPACE))


def given(stripped: Column) -> Column:
    """A stripped value counts as given when it is not empty."""
    return stripped != F.lit("")


def blank(stripped: Column) -> Column:
    return stripped == F.lit("")


def raw_given(col: Column | str) -> Column:
    """A raw (unstripped) value is present when it is neither null nor ``""``."""
    return nz(col) != F.lit("")


def is_numeric(stripped: Column) -> Column:
    """True when the stripped text reads as a floating-point number."""
    return stripped.rlike(NUMERIC_PATTERN)


def is_decimal_digits(stripped: Column) -> Column:
    """True when the text is one or more Unicode decimal digits."""
    return stripped.rlike(DECIMAL_DIGITS_PATTERN)


def parse_number(stripped: Column) -> Column:
    """The double value of a numeric text, null when the text is not numeric.

    Underscores between digits are dropped and non-ASCII digits are read by
    their value, as ``float()`` does; ``nan`` may carry a sign.
    """
    ascii_text = F.translate(F.regexp_replace(stripped, "_", ""), _DIGIT_FROM, _DIGIT_TO)
    return (
        F.when(~is_numeric(stripped), F.lit(None).cast("double"))
        .when(F.lower(ascii_text).rlike(r"^[+-]?nan$"), F.lit(float("nan")))
        .otherwise(ascii_text.try_cast("double"))
    )


def _exact_integer_text(ax: Column) -> Column:
    """Decimal digits of an integral double 2**62 <= ax < 1e38, exactly.

    ``ax = m * 2**e`` with ``m`` below 2**54; both factors are exact decimals.
    """
    e = F.floor(F.log2(ax)).cast("int") - 53
    m = (ax / F.pow(F.lit(2.0), e)).cast("long")
    one = F.lit(1).cast("long")
    lo = F.call_function("shiftleft", one, F.least(e, F.lit(62))).cast("decimal(38,0)")
    hi = F.call_function("shiftleft", one, F.greatest(e - 62, F.lit(0))).cast("decimal(38,0)")
    return (m.cast("decimal(38,0)") * lo * hi).cast("decimal(38,0)").cast("string")


def format_fixed4(x: Column) -> Column:
    """Print a double with exactly four decimals, as ``f"{x:.4f}"`` does.

    Rounding is half-to-even on the exact binary value, with no digit grouping
    and no exponent; ``nan``, ``inf`` and ``-inf`` print as words and a negative
    value that rounds to zero keeps its minus sign.  Below 1e11, ``format_number``
    is exact.  From there on a double's fraction has few enough bits that ten
    thousand times the fraction is exact as well.  Values from 1e38 may differ
    after the seventeenth significant digit.
    """
    ax = F.abs(x)
    grouped = F.regexp_replace(F.format_number(x, 4), ",", "")
    large = (ax >= 1e11) & (ax < 1e38)
    part = F.when(ax < 2.0**53, F.rint((ax - F.floor(ax)) * 10_000)).otherwise(0.0).cast("long")
    whole = F.when(ax < 4.6e18, (F.floor(ax).cast("long") + (part / 10_000).cast("long")).cast("string")
                   ).otherwise(_exact_integer_text(ax))
    large_text = F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), whole, F.lit("."),
                          F.lpad((part % 10_000).cast("string"), 4, "0"))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when(large, large_text)
        .otherwise(grouped)
    )
