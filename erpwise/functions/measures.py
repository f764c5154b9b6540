"""Exact measures shared by the reports.

Means and percentages are computed in exact decimal or integer arithmetic, so
results never pass through floating point and never round twice:

* ``int_avg``   integer mean truncated toward zero (15 and 16 give 15);
* ``money_avg`` mean truncated toward zero to four places (0, 1, 1 give 0.6666);
* ``ratio2``    quotient rounded half away from zero to two places, null for a
  zero divisor (32 ordered, 1 stocked gives 3.13 percent);
* ``full_name`` first name, one space, last name, a null part read as empty.

All are built-in Catalyst expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_div(x: Column, y: Column) -> Column:
    """Exact quotient of ``x`` by ``y`` truncated toward zero, as an integral decimal.

    ``x - x % y`` is an exact multiple of ``y``, so the decimal division that
    follows has an integral result and cannot round.
    """
    return (x - x % y) / y


def int_mean(total: Column, count: Column) -> Column:
    """Integer ``total / count`` truncated toward zero (bigint); null when count is 0."""
    return F.when(count > 0, F.call_function("div", total, count))


def int_avg(c: Column | str) -> Column:
    """Aggregate: sum of non-null values divided by their count, truncated (bigint)."""
    c = _col(c)
    return int_mean(F.sum(c), F.count(c))


def truncated_mean(total: Column, count: Column, scale: int = 4) -> Column:
    """``total / count`` truncated toward zero to ``scale`` places; null when count is 0.

    Use it to finish a mean from partial sums and counts (for instance after
    aggregating per id and then per name).
    """
    units = total * F.lit(Decimal(10) ** scale)
    mean = trunc_div(units, count) * F.lit(Decimal(1).scaleb(-scale))
    return F.when(count > 0, mean).cast(f"decimal(38,{scale})")


def money_avg(c: Column | str, scale: int = 4) -> Column:
    """Aggregate: mean of non-null values truncated toward zero to ``scale`` places."""
    c = _col(c)
    return truncated_mean(F.sum(c), F.count(c), scale)


def ratio2(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to 2 places; null on 0.

    Computed as floor((200|n| + |d|) / (2|d|)) hundredths with the sign restored,
    all in exact decimal arithmetic.
    """
    n = numerator
    an = F.abs(n)
    ad = F.abs(denominator)
    hundredths = trunc_div(an * F.lit(Decimal(200)) + ad, ad * F.lit(Decimal(2)))
    magnitude = hundredths * F.lit(Decimal("0.01"))
    negative = (n < 0) != (denominator < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(denominator == 0, F.lit(None)).otherwise(signed).cast("decimal(38,2)")


def round_half_up(c: Column, places: int, precision: int = 38) -> Column:
    """Round a decimal half away from zero to ``places`` decimals."""
    return F.round(c, places).cast(f"decimal({precision},{places})")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; a null part reads as empty text."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))
