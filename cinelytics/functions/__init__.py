"""Column-level building blocks (all JVM-side built-ins)."""

from cinelytics.functions.columns import (
    description_from_json,
    dot,
    hash_bucket,
    is_blank,
    is_json_object,
    split_genres,
    squared_distance,
    valid_rating,
)

__all__ = [
    "description_from_json",
    "dot",
    "hash_bucket",
    "is_blank",
    "is_json_object",
    "split_genres",
    "squared_distance",
    "valid_rating",
]
