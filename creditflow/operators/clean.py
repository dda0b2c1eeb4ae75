"""Row cleaning: deduplication, empty rows, sentinel and missing text, typing.

The two cleaning recipes of the loan jobs are :func:`clean_basic` and
:func:`clean_strict`. Both keep the rows as a bag until deduplication, which
compares every column with NULLs equal (``dropDuplicates``); Spark combines
copies map-side before the shuffle, so repeated deliveries cost little.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.columns import normalize_text

# Text values that mean "missing" in a purpose column besides a real NULL.
MISSING_TEXT = ("", "null")

# Purposes kept by the risk-feature step.
FEATURE_PURPOSES = ("educational", "small_business")


def dedup_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one of each set of rows equal in every column (or in ``subset``); NULLs compare equal."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def drop_empty_rows(df: DataFrame, how: str = "all", subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows NULL in every column (``how='all'``) or in any column (``how='any'``)."""
    return df.dropna(how=how, subset=list(subset) if subset else None)


def normalize_column(df: DataFrame, column: str = "purpose") -> DataFrame:
    """Lower-case a text column and strip its leading and trailing spaces, in place."""
    return df.withColumn(column, normalize_text(column))


def filter_null_sentinel(df: DataFrame, column: str = "purpose", sentinel: str = "null") -> DataFrame:
    """Drop rows whose value is exactly ``sentinel``; real NULLs are dropped with them."""
    return df.filter(F.col(column) != F.lit(sentinel))


def filter_missing_text(df: DataFrame, column: str = "purpose", missing: Iterable[str] = MISSING_TEXT) -> DataFrame:
    """Drop rows whose value is NULL or one of the ``missing`` texts."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.isin(list(missing)))


def filter_in(df: DataFrame, column: str = "purpose", values: Iterable[str] = FEATURE_PURPOSES) -> DataFrame:
    """Keep rows whose value is one of ``values`` (exact match)."""
    return df.filter(F.col(column).isin(list(values)))


def cast_numeric(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast named columns (``{'fico': 'int', ...}``); text that cannot cast becomes NULL.

    Text goes to integer types through double, truncating toward zero.
    """
    out = {}
    for name, kind in types.items():
        c = F.trim(F.col(name)).try_cast("double") if kind in ("int", "bigint", "long", "smallint") else F.col(name)
        out[name] = c.try_cast(kind)
    return df.withColumns(out)


def clean_basic(df: DataFrame, column: str = "purpose") -> DataFrame:
    """Basic cleaning: deduplicate whole rows, then drop the purpose text ``'null'`` (and NULL).

    The empty string, ``'NULL'`` and ``' NULL '`` stay, as the basic job keeps
    them. Catalyst moves the purpose filter below the deduplication and into
    the scan.
    """
    return filter_null_sentinel(dedup_rows(df), column)


def clean_strict(df: DataFrame, column: str = "purpose", normalize_first: bool = False) -> DataFrame:
    """Strict cleaning: drop all-NULL rows, deduplicate, normalise purpose, drop missing purposes.

    By default rows are deduplicated before the purpose is normalised, so
    copies differing only in letter case survive; ``normalize_first=True``
    normalises first so they collapse.
    """
    df = drop_empty_rows(df, "all")
    if normalize_first:
        df = dedup_rows(normalize_column(df, column))
    else:
        df = normalize_column(dedup_rows(df), column)
    return filter_missing_text(df, column)


def filter_by_class(df: DataFrame, label: str, value: int) -> DataFrame:
    """Rows of one label class."""
    return df.filter(F.col(label) == F.lit(value))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL, or a NaN in a floating column, among ``columns``."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in columns:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return df.filter(cond)
