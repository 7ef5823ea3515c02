"""Parsing of app log bodies: one JSON object per line."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Keys an app sends.  All are read as text: a JSON number becomes its
# digits, so 41 and "41" give the same value.  Client ``ts`` is left out on
# purpose: the collector's receive time replaces it.
BODY_FIELDS = ("type", "mid", "uid", "os", "appid", "area", "ch", "vs",
               "evid", "pgid", "npgid", "itemid")
BODY_SCHEMA = StructType([StructField(name, StringType()) for name in BODY_FIELDS])
WHITE_SPACE = " \t\n\x0b\f\r"


def parse_body(body: Column) -> Column:
    """Parse a body in one pass; NULL unless it is one well-formed JSON object.

    The body is read as the only element of a JSON array.  Text after the
    object, a second object, truncated text and single quotes all break the
    array, and so do NaN and Infinity; the brace test rejects arrays and scalars.
    """
    found = F.from_json(F.concat(F.lit("["), body, F.lit("]")), ArrayType(BODY_SCHEMA), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    trimmed = F.trim(body, F.lit(WHITE_SPACE))
    return F.when(trimmed.startswith("{") & trimmed.endswith("}"),
                  F.aggregate(found, F.array().cast(ArrayType(BODY_SCHEMA)), lambda kept, one: F.array_append(kept, one),
                              lambda kept: F.when(F.size(kept) == 1, kept[0])))


def non_empty(col: Column) -> Column:
    return col.isNotNull() & (col != F.lit(""))
