"""Snippets for the reference SQL that states what a query returns.

The reference SQL runs on any engine with standard SQL and ``//`` integer division (DuckDB
here) over the stored tables registered as views under their stored names. Rounding is written
in exact integer arithmetic so that the statement and the DataFrame job agree to the last digit.
"""


def rnd(num: str, den: str, scale: int) -> str:
    """SQL for num/den rounded half away from zero to ``scale`` decimals; NULL if den is 0."""
    p = 10 ** scale
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(NULLIF(({den}), 0) AS HUGEINT)"
    return f"(CAST(sign({n}) * ((2 * abs({n}) * {p} + {d}) // (2 * {d})) AS DOUBLE) / {float(p)})"


def units(num: str, den: str, scale: int) -> str:
    """Like ``rnd`` but the integer count of 10^-scale units."""
    p = 10 ** scale
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(NULLIF(({den}), 0) AS HUGEINT)"
    return f"(sign({n}) * ((2 * abs({n}) * {p} + {d}) // (2 * {d})))"


def pct(num: str, den: str) -> str:
    """SQL for 100 x num / den as a double, NULL when den is 0."""
    return f"(CAST(({num}) AS DOUBLE) * 100.0 / CAST(NULLIF(({den}), 0) AS DOUBLE))"


PROMOTER = "(nps_score >= 9)"
DETRACTOR = "(nps_score < 7 OR nps_score IS NULL)"


def nps_sql(prefix: str = "") -> str:
    """Unrounded NPS over the rows of a group."""
    s = f"{prefix}nps_score"
    return pct(f"count(*) FILTER (WHERE {s} >= 9) - count(*) FILTER (WHERE {s} < 7 OR {s} IS NULL)", "count(*)")
