"""Column expressions: loan rules, text readers and seeded hashes."""

from creditflow.functions.columns import (
    RATE_BAND_EDGES,
    RATE_BAND_LABELS,
    first_of_month,
    int_div,
    normalize_text,
    rate_band,
    ratio_half_up,
    risk_flag,
    safe_ratio,
    scale_column,
    threshold_label,
)
from creditflow.functions.hashing import seeded_bucket, seeded_hash, seeded_uniform
from creditflow.functions.text import (
    FEED_MEASURES,
    feed_column_status,
    feed_unreadable,
    lenient_double,
    lenient_int,
    lenient_percent_rate,
    parse_feed_column,
    parse_percent,
    trimmed_text,
)

__all__ = [
    "FEED_MEASURES",
    "RATE_BAND_EDGES",
    "RATE_BAND_LABELS",
    "feed_column_status",
    "feed_unreadable",
    "first_of_month",
    "int_div",
    "lenient_double",
    "lenient_int",
    "lenient_percent_rate",
    "normalize_text",
    "parse_feed_column",
    "parse_percent",
    "rate_band",
    "ratio_half_up",
    "risk_flag",
    "safe_ratio",
    "scale_column",
    "seeded_bucket",
    "seeded_hash",
    "seeded_uniform",
    "threshold_label",
    "trimmed_text",
]
