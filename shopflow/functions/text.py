"""Text expressions: search tokens and phone masking."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# One token per Han-script character, and one per maximal run of other
# Unicode letters or digits; everything else separates tokens.
TOKEN_PATTERN = r"(\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+)"


def tokens(text: Column) -> Column:
    """Search tokens of a text, lower-cased, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 1)


def distinct_tokens(text: Column) -> Column:
    return F.array_distinct(tokens(text))


def mask_phone(tel: Column) -> Column:
    """First 3 characters, then '****', then the 8th character onward.

    Short values still get the four stars; NULL stays NULL.
    """
    return F.concat(F.substring(tel, 1, 3), F.lit("****"), F.substring(tel, 8, 1 << 30))
