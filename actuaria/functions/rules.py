"""Ladders, scorecards and guarded ratios as native Column expressions.

A ladder is an ordered list of (condition, value) pairs where the first true
condition wins; a NULL condition is not true, so NULL inputs fall through to
the default.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(pairs: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """CASE WHEN c1 THEN v1 WHEN c2 THEN v2 ... ELSE default END."""
    expr = None
    for cond, value in pairs:
        val = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    dflt = default if isinstance(default, Column) else F.lit(default)
    return dflt if expr is None else expr.otherwise(dflt)


def ladder_ge(col: Column, steps: Sequence[tuple[float, object]], default: object) -> Column:
    """Descending thresholds with ``>=``: [(750, 'Excellent'), (700, 'Good')]."""
    return first_match([(col >= t, v) for t, v in steps], default)


def ladder_gt(col: Column, steps: Sequence[tuple[float, object]], default: object) -> Column:
    """Descending thresholds with ``>``."""
    return first_match([(col > t, v) for t, v in steps], default)


def ladder_lt(col: Column, steps: Sequence[tuple[float, object]], default: object) -> Column:
    """Ascending thresholds with ``<``."""
    return first_match([(col < t, v) for t, v in steps], default)


def is_true(cond: Column) -> Column:
    """NULL-safe truth: NULL comparisons count as false."""
    return F.coalesce(cond, F.lit(False))


def points(cond: Column, pts: int | float) -> Column:
    """``pts`` when the condition holds, else 0 (NULL is 0)."""
    return F.when(cond, F.lit(pts)).otherwise(F.lit(0))


def count_true(conds: Iterable[Column]) -> Column:
    """Number of conditions that are true (NULL is false)."""
    total = None
    for c in conds:
        term = is_true(c).cast("int")
        total = term if total is None else total + term
    return total if total is not None else F.lit(0)


def safe_div(num: Column, den: Column, default: object = None) -> Column:
    """num / den when den is positive, else ``default``."""
    dflt = default if isinstance(default, Column) else F.lit(default)
    return F.when(den > 0, num / den).otherwise(dflt)


def nonzero_div(num: Column, den: Column, default: object = None) -> Column:
    """num / den when den is non-NULL and non-zero, else ``default``."""
    dflt = default if isinstance(default, Column) else F.lit(default)
    return F.when(den.isNotNull() & (den != 0), num / den).otherwise(dflt)


def clamp(col: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col, F.lit(lo)), F.lit(hi))


def score_pct(points_col: Column, divisor: int) -> Column:
    """min(100, floor(points / divisor x 100)) in exact integer arithmetic."""
    return F.least(F.lit(100), F.floor(points_col * 100 / divisor).cast("int")).cast("int")


def norm_text(col: Column) -> Column:
    """Trimmed upper-case text, for case- and padding-insensitive matching."""
    return F.upper(F.trim(col))


def squash(col: Column) -> Column:
    """Upper-case text with all white space removed."""
    return F.upper(F.regexp_replace(col, r"\s+", ""))


def round_half_up(col: Column, digits: int) -> Column:
    """Round a computed double half-up after snapping it to 9 decimals, so binary
    noise (e.g. 170620.85499999998 for an exact 170620.855) does not move a tie."""
    return F.round(col.cast("decimal(38,9)"), digits).cast("double")
