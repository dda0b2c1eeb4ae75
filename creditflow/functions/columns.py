"""Scalar column expressions of the loan-risk rules.

Every function returns a :class:`pyspark.sql.Column` built from Spark's
built-in expressions, so the rules stay inside whole-stage code generation.
Column names and thresholds are arguments; the loan presets are the defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Interest-rate band edges (fractions) and the band names they separate:
# below 0.10 is low, from 0.10 up to (not including) 0.15 is medium, the rest high.
RATE_BAND_EDGES = (0.10, 0.15)
RATE_BAND_LABELS = ("low", "medium", "high")

# High-risk borrower rules: debt-to-income above 20, FICO score below 700,
# revolving utilisation above 80.
RISK_DTI_ABOVE = 20.0
RISK_FICO_BELOW = 700
RISK_REVOL_UTIL_ABOVE = 80.0


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator``; NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(_col(numerator), _col(denominator))


def rate_band(
    rate: ColumnOrName,
    edges: Sequence[float] = RATE_BAND_EDGES,
    labels: Sequence[str] = RATE_BAND_LABELS,
) -> Column:
    """Band a rate by ascending ``edges``: ``labels[i]`` for values below ``edges[i]``.

    Values at or above the last edge, NULL and NaN fall to the last label.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    c = _col(rate)
    expr = F.when(c < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def risk_flag(
    dti: ColumnOrName = "dti",
    fico: ColumnOrName = "fico",
    revol_util: ColumnOrName = "revol_util",
    dti_above: float = RISK_DTI_ABOVE,
    fico_below: int = RISK_FICO_BELOW,
    revol_util_above: float = RISK_REVOL_UTIL_ABOVE,
) -> Column:
    """1 when any risk rule holds, else 0.

    A rule on a NULL value is unknown and does not fire; NaN compares above
    every number, as Spark orders it.
    """
    any_rule = (
        F.coalesce(_col(dti) > F.lit(dti_above), F.lit(False))
        | F.coalesce(_col(fico) < F.lit(fico_below), F.lit(False))
        | F.coalesce(_col(revol_util) > F.lit(revol_util_above), F.lit(False))
    )
    return F.when(any_rule, F.lit(1)).otherwise(F.lit(0))


def threshold_label(value: ColumnOrName, threshold: float, high: str = "High", low: str = "Low") -> Column:
    """``high`` when value > threshold, else ``low`` (NULL gives ``low``)."""
    return F.when(_col(value) > F.lit(threshold), F.lit(high)).otherwise(F.lit(low))


def scale_column(value: ColumnOrName, factor: int = 2) -> Column:
    """Multiply by an integer factor, widened to 64 bits so it cannot overflow an int."""
    return _col(value).cast("bigint") * F.lit(factor).cast("bigint")


def int_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Integral division of two integer columns (SQL ``a div b``)."""
    return F.call_function("div", _col(a), _col(b))


def ratio_half_up(numerator: ColumnOrName, denominator: ColumnOrName, digits: int) -> Column:
    """Exact ``numerator / denominator`` rounded half up to ``digits`` decimals.

    Both sides must be non-negative integers. The rounding is done in integer
    arithmetic on the exact ratio, ``((2 s a + b) div (2 b)) / s`` with
    ``s = 10^digits``, so 29/200 gives 0.15 regardless of floating-point
    representation. NULL when either side is NULL or the divisor is 0.
    """
    scale = 10**digits
    a = _col(numerator).cast("bigint")
    b = _col(denominator).cast("bigint")
    q = int_div(F.lit(2 * scale) * a + b, F.lit(2) * b)
    return F.when(b != 0, q / F.lit(float(scale)))


def normalize_text(value: ColumnOrName) -> Column:
    """Lower-case and strip leading and trailing spaces (tabs stay)."""
    return F.trim(F.lower(_col(value)))


def first_of_month(day: ColumnOrName) -> Column:
    """First day of the month of a date; NULL stays NULL."""
    return F.trunc(_col(day), "month")
