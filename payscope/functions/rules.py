"""Success policies, rule ladders and null-safe arithmetic.

All helpers return Catalyst expressions, so rules stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses that count as a successful payment in the broad reports
# (daily overview, user investigation, user watchlist).
BROAD = ("SUCCESS", "SUCCEEDED", "APPROVAL", "AUTORIZADO", "PAID")
# Statuses under which a payout carries its amount.
PAYOUT = ("SUCCESS", "PAID")
# The strict policy used by merchant trends, channels, audit and monthly work.
STRICT = ("SUCCESS",)

POLICIES = {"broad": BROAD, "payout": PAYOUT, "strict": STRICT}


def _statuses(policy: str | Sequence[str]) -> tuple[str, ...]:
    if isinstance(policy, str):
        return POLICIES[policy]
    return tuple(policy)


def is_success(policy: str | Sequence[str] = "strict", status: str | Column = "status") -> Column:
    """True when the (already upper-cased) status is a success; NULL is not."""
    col = F.col(status) if isinstance(status, str) else status
    return F.coalesce(col.isin(*_statuses(policy)), F.lit(False))


def ladder(rules: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Ordered rule chain: the first condition that holds gives its value.

    A NULL condition matches nothing, like SQL ``CASE WHEN``.
    """
    expr = None
    for cond, value in rules:
        val = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    if expr is None:
        return F.lit(default)
    dflt = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(dflt)


def ntz_literal(moment) -> Column:
    """A zone-less timestamp literal. It is built from text so that neither
    the Python process nor the session time zone can shift it."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def to_double(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` in double precision; NULL when ``den`` is 0 or NULL."""
    n = to_double(num)
    d = to_double(den)
    top = n * F.lit(float(scale)) if scale != 1.0 else n
    return F.when(d != 0, top / d)


def pct_change(value: Column, base: Column, require_positive: bool = True) -> Column:
    """``100 * (value - base) / base``; NULL unless ``base > 0`` (or ``!= 0``)."""
    v = to_double(value)
    b = to_double(base)
    guard = b > 0 if require_positive else b != 0
    return F.when(guard, (v - b) * F.lit(100.0) / b)
