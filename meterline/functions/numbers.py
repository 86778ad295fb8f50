"""Numeric expressions: lenient number parsing, the two rounding rules, phase means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional sign, digits with at most one decimal point (at least one digit),
# then optionally an exponent. Anything else ('1,5', '1.5d', '0x1p3', 'NaN',
# '1_000', 'true', arrays) is not a number.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# All white space: control characters, the space and no-break spaces, spaces of other
# widths, and the line and paragraph separators.
WHITESPACE = (
    "\t\n\u000b\f\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(text) -> Column:
    """Text (a JSON number or string) to double when it is clean decimal or
    exponent text, else null. Edge white space is ignored, as in ``' 2 '``.
    Text like ``'1e999'`` overflows to infinity; see :func:`finite`."""
    t = F.trim(_col(text), F.lit(WHITESPACE))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def finite(x) -> Column:
    """``x`` when it is a finite number, else null."""
    value = _col(x)
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def safe_double(text) -> Column:
    """Text to double; null unless it is a finite number (one expression).

    For many columns of a DataFrame prefer :func:`with_safe_doubles`, which
    parses each text once.
    """
    return finite(number_text(text))


def with_safe_doubles(df: DataFrame, keep: list[str], fields: list[str], prefix: str = "") -> DataFrame:
    """The ``keep`` columns plus ``prefix + f`` = :func:`safe_double` of each field.

    The text is parsed in one projection and checked for finiteness in the
    next, on the parsed column. A single expression would read the parsed
    value twice, and Spark evaluates the pattern match and cast twice; kept
    apart, Catalyst does not merge the projections (the parse is not cheap and
    is read twice) and each text is parsed once.
    """
    parsed = df.select(*keep, *[number_text(f).alias(f"_p_{f}") for f in fields])
    return parsed.select(*keep, *[finite(f"_p_{f}").alias(prefix + f) for f in fields])


def round_half_even_exact(x, places: int = 2) -> Column:
    """Round by the exact binary value of the double, ties to even.

    ``0.125 -> 0.12``, ``2.675 -> 2.67`` (it is really 2.67499...), ``0.975 -> 0.97``.
    Decimal formatting rounds the exact value, so the result is the double nearest
    to the correctly rounded decimal. Infinities (a phase mean of huge values can
    overflow) and NaN are returned unchanged, since they have no decimal text.

    Formatting is slow, and only needed near a tie. Below 1e11 the scaled value is off by less
    than 2e-5, so when it lies further than 1e-4 from a tie, its nearest whole number is right.
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    value = _col(x)
    unit = F.lit(float(10 ** places))
    scaled = value * unit
    clear = (F.abs(scaled) < F.lit(1e11)) & (F.abs(scaled - F.rint(scaled)) < F.lit(0.4999))
    exact = F.call_function("format_number", value, F.lit(pattern)).cast("double")
    return (F.when(clear, F.rint(scaled) / unit)
            .when(F.abs(value) < F.lit(float("inf")), exact).otherwise(value))


def round_half_up(x, places: int = 2) -> Column:
    """Round the shortest decimal text of the double, halves away from zero.

    ``1.005 -> 1.01`` and ``-2.345 -> -2.35``; values of ``places`` decimals are unchanged.
    """
    return F.round(_col(x), places)


def phase_mean(a, b, c) -> Column:
    """``(a + b + c) / 3``, summed in that order; null when any phase is null."""
    return (_col(a) + _col(b) + _col(c)) / F.lit(3.0)
