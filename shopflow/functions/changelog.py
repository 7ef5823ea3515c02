"""Access to change-log row images: arrays of (name, value) columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def image_value(image: Column, name: str) -> Column:
    """Value of the column ``name`` in a row image; NULL when absent."""
    return F.get(F.filter(image, lambda c: c["name"] == F.lit(name)), 0)["value"]


def image_map(image: Column) -> Column:
    """A row image as a map of column name to value, NULL values kept."""
    return F.map_from_entries(image)


def image_json(image: Column) -> Column:
    """A row image as one JSON object of column name to value, in column order."""
    return F.to_json(F.map_from_entries(image))
