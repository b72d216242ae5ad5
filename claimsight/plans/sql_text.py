"""Building blocks for plain-SQL (DuckDB dialect) statements of the queries.

The statements are independent restatements of what each query returns,
used by the test suite to check the Spark plans. They run over views named
after the tables (``claim_lines``, ``claim_file_rows``, ...).
"""

from __future__ import annotations


def floor_div(num: str, den: str) -> str:
    """Floor division of integers ``num // den`` for a positive ``den``."""
    return f"(CASE WHEN ({num}) >= 0 THEN ({num}) // ({den}) ELSE -((-({num}) + ({den}) - 1) // ({den})) END)"


def round_ratio(num: str, den: str, digits: int = 4, unit_scale: int = 0) -> str:
    """``num / den`` rounded half to even at ``digits`` places, from integers.

    ``num`` and ``den`` are integer expressions (HUGEINT); ``den`` positive.
    When ``num`` counts ``10**-unit_scale`` units, the result is scaled back
    in the same single division, so it is the double nearest the decimal.
    """
    scale = 10**digits
    n = f"(CAST({num} AS HUGEINT) * {scale})"
    d = f"CAST({den} AS HUGEINT)"
    q = floor_div(n, d)
    r = f"({n} - {d} * {q})"
    return (
        f"(CAST(CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 <> 0) THEN {q} + 1 ELSE {q} END"
        f" AS DOUBLE) / {scale * 10**unit_scale})"
    )


def units(expr: str, scale: int) -> str:
    """An exact decimal as an integer count of ``10**-scale`` units."""
    return f"CAST(round(({expr}) * {10**scale}) AS HUGEINT)"


def double_text(expr: str) -> str:
    """Plain decimal text of a double with at most four decimals."""
    return f"regexp_replace(CAST(CAST({expr} AS DECIMAL(38,4)) AS VARCHAR), '0{{1,3}}$', '')"


def age_years(birth: str, as_of: str) -> str:
    return f"CAST(trunc(date_diff('day', {birth}, DATE '{as_of}') * 4 / 1461) AS INTEGER)"
