"""Exact arithmetic helpers that stay inside Spark's generated code.

Feature values are means and ratios rounded half to even at four places.
Rounding a floating-point mean is not enough: a mean such as 1.39005 is a tie
in decimal but not in binary, so it would round either way. These helpers
divide exact integers or decimals and decide the rounding from the exact
remainder, so every tie is seen as a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,6)"


def round_ratio(num: Column, den: Column, digits: int = 4) -> Column:
    """``num / den`` rounded half to even at ``digits`` places, as a double.

    ``num`` and ``den`` must be exact (integer or decimal with at most six
    fractional digits). The result is null when ``den`` is null or zero.

    Doubles decide wherever the quotient is clearly on one side of a tie; only
    near ties, and for large quotients, is it worked out in exact decimals,
    which takes many times as long.
    """
    near = num.cast("double") * F.lit(float(10**digits)) / F.nullif(den.cast("double"), F.lit(0.0))
    clear = (F.abs(near) < 1e9) & (F.abs(near - F.floor(near) - 0.5) > 1e-5)
    # Within a lambda the long exact formula stays out of the code that Spark generates, which has a size limit.
    pair = F.array(F.struct(num.alias("num"), den.alias("den")))
    exact = F.get(F.transform(pair, lambda p: _exact_ratio(p["num"], p["den"], digits)), F.lit(0))
    # Adding zero turns a negative zero into zero.
    return F.when(clear, F.rint(near) / F.lit(float(10**digits)) + F.lit(0.0)).otherwise(exact)


def _exact_ratio(num: Column, den: Column, digits: int) -> Column:
    scale = F.lit(10**digits).cast("decimal(38,0)")
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    sign = F.when(d < 0, F.lit(-1)).otherwise(F.lit(1)).cast("decimal(38,0)")
    n = n * sign
    d = F.abs(d)
    t = (n * scale).cast(_WIDE)
    q0 = F.floor(t / F.nullif(d, F.lit(0).cast(_WIDE)))
    r0 = t - q0 * d
    # The decimal quotient is rounded, so step the floor by one when the
    # remainder shows it overshot or undershot.
    q1 = F.when(r0 < 0, q0 - 1).when(r0 >= d, q0 + 1).otherwise(q0)
    r1 = t - q1 * d
    twice = r1 * 2
    up = (twice > d) | ((twice == d) & (F.pmod(q1, F.lit(2)) == 1))
    q = F.when(up, q1 + 1).otherwise(q1)
    return (q.cast("decimal(38,0)") / scale).cast("double")


def mean_r4(sum_col: Column, count_col: Column) -> Column:
    """Mean from an exact sum and a count, rounded half to even at 4 places."""
    return round_ratio(sum_col, count_col, 4)
