"""Money and ratio expressions.

Amounts are exact decimals. Ratios that are reported rounded (margins,
percentage changes, means) are computed as exact rational numbers over integer
cents and rounded once, half away from zero, so no intermediate decimal or
floating-point rounding can move a value across a rounding boundary. All of it
is plain column arithmetic and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"
PCT = "decimal(10,2)"
WHOLE = "decimal(38,0)"


def money(c: Column) -> Column:
    """Cast to the reporting money type ``decimal(20,2)``."""
    return c.cast(MONEY)


def cents(c: Column) -> Column:
    """An amount with two decimal places as an exact whole number of cents."""
    return (c * 100).cast(WHOLE)


def whole(c: Column) -> Column:
    """A count or integer as an exact ``decimal(38,0)``."""
    return c.cast(WHOLE)


def _floor_div(x: Column, y: Column) -> Column:
    """Exact floor division of non-negative whole decimals."""
    return ((x - x % y) / y).cast(WHOLE)


def round_rational(num: Column, den: Column, places: int = 2, out: str | None = None) -> Column:
    """``round(num / den, places)`` half away from zero, for whole-number decimals.

    Null when ``den`` is zero or either side is null.
    """
    scale = F.lit(10**places).cast(WHOLE)
    a = F.abs(num)
    b = F.abs(F.nullif(den, F.lit(0).cast(WHOLE)))
    units = _floor_div(a * scale * 2 + b, b * 2)
    signed = F.when((num < 0) != (den < 0), -units).otherwise(units)
    return (signed.cast(WHOLE) / scale).cast(out or f"decimal(38,{places})")


def margin_pct(profit: Column, revenue: Column) -> Column:
    """``round(profit / revenue * 100, 2)``; null when revenue is zero or null."""
    return round_rational(cents(profit) * 100, cents(revenue), 2, PCT)


def row_margin_pct(profit: Column, revenue: Column) -> Column:
    """:func:`margin_pct` of a single sale's amounts, in 64-bit integer arithmetic.

    Same value as :func:`margin_pct` for amounts of at most ten digits (the
    stored sale columns), without wide-decimal arithmetic on every row. Larger
    amounts raise an overflow error in ANSI mode instead of a wrong value.
    """
    p = (profit * 100).cast("bigint")
    r = F.nullif((revenue * 100).cast("bigint"), F.lit(0).cast("bigint"))
    units = F.call_function("div", F.abs(p) * 20000 + F.abs(r), F.abs(r) * 2)
    signed = F.when((p < 0) != (r < 0), -units).otherwise(units)
    return (signed.cast("decimal(18,0)") / 100).cast(PCT)


def weighted(amount: Column, weight: Column) -> Column:
    """``amount * weight`` for a row standing for ``weight`` identical dimension rows.

    The product (wide-decimal arithmetic) is formed only when the weight is
    above one, so the usual single-copy row keeps the amount as it is; the
    result type is that of the product either way.
    """
    return F.when(weight == 1, amount).otherwise(amount * weight)


def mean_money(total: Column, n: Column) -> Column:
    """Mean of ``n`` amounts whose sum is ``total``, rounded to cents."""
    return round_rational(cents(total), whole(n) * 100, 2, MONEY)


def mean_double(total: Column, n: Column) -> Column:
    """Unrounded mean as a double; null when ``n`` is zero."""
    return total.cast("double") / F.nullif(n, F.lit(0))


def avg_double(c: Column) -> Column:
    """Aggregate: unrounded mean of the non-null values as a double."""
    return F.sum(c).cast("double") / F.nullif(F.count(c), F.lit(0))
