"""Column expressions for the business rules: address clean-up, durations,
classifications and shares. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from vitrine.functions.address import (
    clean_text,
    normalize_city,
    normalize_state,
    normalize_status,
    normalize_zip,
    strip_whitespace,
)
from vitrine.functions.classify import (
    DELAY_BUCKETS,
    delay_bucket,
    delivery_route,
    has_comment,
    nps_category,
    nps_contribution,
    review_sentiment,
    safe_share,
    seller_tier,
)
from vitrine.functions.durations import (
    elapsed,
    elapsed_seconds,
    year_month,
)

__all__ = [
    "DELAY_BUCKETS",
    "clean_text",
    "delay_bucket",
    "delivery_route",
    "elapsed",
    "elapsed_seconds",
    "has_comment",
    "normalize_city",
    "normalize_state",
    "normalize_status",
    "normalize_zip",
    "nps_category",
    "nps_contribution",
    "review_sentiment",
    "safe_share",
    "seller_tier",
    "strip_whitespace",
    "year_month",
]
