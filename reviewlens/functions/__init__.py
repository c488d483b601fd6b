"""Column expressions shared by the operators."""

from reviewlens.functions.columns import (
    CUSTOMER_TYPES,
    LENGTH_BUCKETS,
    SENTIMENT_LABELS,
    category_order,
    customer_type,
    epoch_millis_to_timestamp,
    is_nonblank_text,
    is_valid_rating,
    length_category,
    mean,
    pearson,
    review_count,
    round_half_up,
    sentiment,
    utc_month,
    utc_year,
)

__all__ = [
    "CUSTOMER_TYPES",
    "LENGTH_BUCKETS",
    "SENTIMENT_LABELS",
    "category_order",
    "customer_type",
    "epoch_millis_to_timestamp",
    "is_nonblank_text",
    "is_valid_rating",
    "length_category",
    "mean",
    "pearson",
    "review_count",
    "round_half_up",
    "sentiment",
    "utc_month",
    "utc_year",
]
