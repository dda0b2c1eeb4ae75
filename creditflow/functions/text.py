"""Reading measures delivered as text.

Two readers exist because the loan deliveries are read two ways:

* the *validating* reader (:func:`parse_feed_column`) accepts only the declared
  formats and reports every other value as unreadable, so that rows can be
  quarantined with reasons;
* the *lenient* reader (:func:`lenient_double`, :func:`lenient_int`,
  :func:`lenient_percent_rate`) follows Spark's own casts, turning anything
  it cannot cast into NULL, as the strict batch job does.

All of them are built-in Spark expressions (regular expressions and
``try_cast``), never Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditflow.functions.columns import ColumnOrName, _col

# A number is an optional sign, digits and an optional fraction;
# commas, exponents and NaN are not numbers here.
NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"

# Declared text format of each measure of the loan feed.
# (pattern on the space-trimmed text, output type)
FEED_FORMATS = {
    "int_rate": (rf"^({NUMBER}) *(%)?\z", "double"),
    "installment": (rf"^{NUMBER}\z", "double"),
    "log_annual_inc": (rf"^{NUMBER}\z", "double"),
    "dti": (rf"^{NUMBER}\z", "double"),
    "fico": (r"^([+-]?[0-9]+)(\.0)?\z", "int"),
    "revol_util": (rf"^({NUMBER})%?\z", "double"),
    "not_fully_paid": (r"^[01]\z", "int"),
    "issue_date": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "date"),
}

FEED_MEASURES = tuple(FEED_FORMATS)


def trimmed_text(c: ColumnOrName) -> Column:
    """Text with leading and trailing spaces removed; NULL or empty gives NULL."""
    t = F.trim(_col(c))
    return F.when(t != F.lit(""), t)


def parse_feed_column(name: str, c: ColumnOrName | None = None) -> Column:
    """Read one feed measure by its declared format; unreadable text gives NULL.

    ``int_rate`` ending in ``%`` is divided by 100, otherwise taken as a
    fraction; ``revol_util`` may end in ``%`` and stays a percentage; ``fico``
    may carry ``.0``; ``issue_date`` must be a real ``YYYY-MM-DD`` date.
    """
    pattern, kind = FEED_FORMATS[name]
    t = trimmed_text(name if c is None else c)
    ok = t.rlike(pattern)
    if name == "int_rate":
        num = F.regexp_extract(t, pattern, 1).try_cast("double")
        pct = F.regexp_extract(t, pattern, 3) == F.lit("%")
        value = F.when(pct, num / F.lit(100.0)).otherwise(num)
    elif name == "revol_util":
        value = F.regexp_extract(t, pattern, 1).try_cast("double")
    elif name == "fico":
        value = F.regexp_extract(t, pattern, 1).try_cast("int")
    elif kind == "date":
        value = F.try_to_date(t, "yyyy-MM-dd")
    else:
        value = t.try_cast(kind)
    return F.when(ok, value)


def feed_column_status(name: str, c: ColumnOrName | None = None) -> Column:
    """``'null'``, ``'empty'``, ``'readable'`` or ``'unreadable'`` for one feed cell."""
    raw = _col(name if c is None else c)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(F.trim(raw) == F.lit(""), F.lit("empty"))
        .when(parse_feed_column(name, raw).isNotNull(), F.lit("readable"))
        .otherwise(F.lit("unreadable"))
    )


def feed_unreadable(name: str, c: ColumnOrName | None = None) -> Column:
    """True when the cell holds text that does not read (NULL and empty are not unreadable)."""
    raw = _col(name if c is None else c)
    t = trimmed_text(raw)
    return F.coalesce(t.isNotNull() & parse_feed_column(name, raw).isNull(), F.lit(False))


def lenient_double(c: ColumnOrName) -> Column:
    """Spark's cast of the space-trimmed text to double; NULL when it cannot cast."""
    return F.trim(_col(c)).try_cast("double")


def lenient_int(c: ColumnOrName) -> Column:
    """Text read as a double, then truncated toward zero to an int."""
    return lenient_double(c).try_cast("int")


def lenient_percent_rate(c: ColumnOrName) -> Column:
    """Remove every ``%``, read as a double and always divide by 100."""
    return F.trim(F.regexp_replace(_col(c), "%", "")).try_cast("double") / F.lit(100.0)


def parse_percent(c: ColumnOrName, unit: str = "auto") -> Column:
    """Turn ``'12.5%'`` into 0.125.

    ``unit='auto'`` divides only values written with ``%``; ``unit='percent'``
    always divides by 100; ``unit='fraction'`` never does.
    """
    t = F.trim(_col(c))
    num = F.trim(F.regexp_replace(t, "%", "")).try_cast("double")
    if unit == "percent":
        return num / F.lit(100.0)
    if unit == "fraction":
        return num
    if unit != "auto":
        raise ValueError(f"unknown unit {unit!r}")
    return F.when(t.endswith("%"), num / F.lit(100.0)).otherwise(num)
