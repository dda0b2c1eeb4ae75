"""Risk features of loans: income ratio, rate band and high-risk flag."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditflow.functions.columns import rate_band, risk_flag, safe_ratio
from creditflow.functions.text import lenient_double, lenient_int, lenient_percent_rate
from creditflow.operators.clean import FEATURE_PURPOSES, filter_in, normalize_column


def add_risk_features(df: DataFrame) -> DataFrame:
    """Append ``income_to_installment_ratio``, ``int_rate_category`` and ``high_risk_borrower``.

    All input columns pass unchanged; the three columns are added in one
    projection.
    """
    return df.withColumns({
        "income_to_installment_ratio": safe_ratio("log_annual_inc", "installment"),
        "int_rate_category": rate_band("int_rate"),
        "high_risk_borrower": risk_flag("dti", "fico", "revol_util"),
    })


def risk_features(df: DataFrame, purposes=FEATURE_PURPOSES) -> DataFrame:
    """Keep the feature purposes (exact match) and append the risk features."""
    return add_risk_features(filter_in(df, "purpose", purposes))


# Measures of the text feed read as doubles, and their integer measure.
TEXT_DOUBLE_MEASURES = ("installment", "log_annual_inc", "dti", "revol_util")


def type_text_measures(df: DataFrame) -> DataFrame:
    """Read text measures with Spark's casts, unreadable text giving NULL.

    Doubles accept what Spark's cast accepts ('NaN' gives NaN, '45.3%' and
    '1,234.50' give NULL); ``fico`` is truncated toward zero; ``int_rate`` has
    every '%' removed and is always divided by 100.
    """
    cols = {c: lenient_double(c) for c in TEXT_DOUBLE_MEASURES}
    cols["fico"] = lenient_int("fico")
    cols["int_rate"] = lenient_percent_rate("int_rate")
    return df.withColumns(cols)


def risk_features_strict(cleaned: DataFrame, purposes=FEATURE_PURPOSES) -> DataFrame:
    """Typed risk features from strictly cleaned text rows.

    The purpose is normalised again (a no-op after strict cleaning, kept so
    the operator is safe on any input), the feature purposes are kept, the
    measures are typed and the risk columns appended.
    """
    kept = filter_in(normalize_column(cleaned, "purpose"), "purpose", purposes)
    return add_risk_features(type_text_measures(kept))


def loan_measures_select(df: DataFrame) -> DataFrame:
    """Column order of the strict risk-feature table."""
    return df.select(
        "id", "purpose", "int_rate", "installment", "log_annual_inc", "dti", "fico", "revol_util",
        "not_fully_paid", "issue_date", "updated_at", "source_file",
        "income_to_installment_ratio", "int_rate_category", "high_risk_borrower",
    )


__all__ = [
    "add_risk_features",
    "loan_measures_select",
    "risk_features",
    "risk_features_strict",
    "type_text_measures",
]
