"""Money sums, percentages and exact half-away-from-zero rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.schemas import MONEY_SUM

_WHOLE = "decimal(38,0)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def money_sum(c) -> Column:
    """Exact decimal sum of a money column as decimal(28,2); null over no rows."""
    return F.sum(_col(c)).cast(MONEY_SUM)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def pct(numerator, denominator) -> Column:
    """100 x numerator / denominator as a double; null when the denominator is 0 or null."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.try_divide(n * F.lit(100.0), d)


def cents(c) -> Column:
    """A money value with two decimals as a whole number of cents."""
    return (_col(c) * F.lit(100)).cast(_WHOLE)


def rounded_ratio(numerator, denominator, places: int, scale: int = 1) -> Column:
    """scale x numerator / denominator, rounded half away from zero to `places`, as a double.

    Both inputs must be whole numbers (counts, or money in cents). The quotient
    is taken with integer arithmetic, so a value exactly at a half always rounds
    away from zero and no binary floating-point error can move it across the
    half. Null when the denominator is 0 or null.
    """
    n = _col(numerator).cast(_WHOLE)
    d = _col(denominator).cast(_WHOLE)
    two = F.lit(2).cast(_WHOLE)
    factor = F.lit(scale * 10 ** places).cast(_WHOLE)
    top = F.abs(n) * factor * two + F.abs(d)
    bottom = F.when(d != 0, F.abs(d) * two)
    # SQL `div` truncates; on non-negative operands that is the floor.
    quotient = F.call_function("div", top, bottom)
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return signed.cast("double") / F.lit(float(10 ** places))
