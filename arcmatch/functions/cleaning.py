"""Column expressions that clean and normalize raw place attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    when,
)


def clean_label(label: Column | str) -> Column:
    """Trim and lowercase a cuisine or tag, returning null if the result is empty."""
    cleaned = lower(trim(label))
    return when(cleaned != "", cleaned)


def clean_tags(tags: str = "tags") -> Column:
    """Clean and deduplicate tags, returning an empty array for null input."""
    cleaned = array_distinct(array_compact(transform(tags, clean_label)))
    return coalesce(cleaned, array().cast("array<string>"))


def normalize_name(name: str = "name") -> Column:
    """Lowercase a name and keep only its letters and digits. Accents are preserved."""
    return regexp_replace(lower(name), r"[^\p{L}\p{Nd}]+", "")


def tokenize_name(name: str = "name") -> Column:
    """Split a name into lowercase alphanumeric tokens, returning an empty array for null input."""
    lowered = lower(coalesce(col(name), lit("")))
    return regexp_extract_all(lowered, lit(r"[\p{L}\p{Nd}]+"), 0)


def clean_price(price: str = "price") -> Column:
    """Replace zero and negative prices, which are sentinels for 'unknown', with null."""
    return when(col(price) > 0, col(price))


def clean_rating(rating: str = "rating") -> Column:
    """Replace ratings outside the range 1 to 5 with null."""
    return when(col(rating).between(1.0, 5.0), col(rating))
