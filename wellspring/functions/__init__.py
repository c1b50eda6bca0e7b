"""Column expressions used throughout the pipeline."""

from wellspring.functions.keys import NULL_TOKEN, canonical_api10, surrogate_key
from wellspring.functions.casts import (
    has_digit,
    is_blank,
    safe_date,
    safe_double,
    safe_us_date,
    utc_date,
)

__all__ = [
    "NULL_TOKEN",
    "canonical_api10",
    "surrogate_key",
    "has_digit",
    "is_blank",
    "safe_date",
    "safe_double",
    "safe_us_date",
    "utc_date",
]
