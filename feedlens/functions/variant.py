"""Typed reads from a parsed JSON value (Spark ``VARIANT``).

A JSON key can be absent, hold ``null``, or hold a value of the wrong type.
With a variant these stay distinguishable: an absent key reads as SQL NULL,
a JSON ``null`` is a variant null, and ``schema_of_variant`` names the type.
All helpers build plain Column expressions, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed decimal digits only: no spaces, no fraction, no exponent.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def type_name(value: Column) -> Column:
    """``schema_of_variant``: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(value)


def integer_or_null(value: Column) -> Column:
    """A 64-bit integer, or NULL when the value is not one.

    Accepted: a JSON number (any fraction dropped) or a string of optionally
    signed digits, either within 64 bits. Booleans, padded or decimal strings,
    nulls, objects and arrays give NULL.
    """
    kind = type_name(value)
    as_long = F.try_variant_get(value, "$", "bigint")
    numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    digits = (kind == "STRING") & F.try_variant_get(value, "$", "string").rlike(INTEGER_TEXT)
    return F.when(numeric | digits, as_long)


def is_scalar(value: Column) -> Column:
    """True for a string, number or boolean; false for null, object or array."""
    kind = type_name(value)
    return ~(kind.startswith("OBJECT") | kind.startswith("ARRAY") | (kind == "VOID"))


# One JSON string or one number; the number's characters are the second group.
STRING_OR_NUMBER = r'("(?:[^"\\]++|\\.)*+")|(-?[0-9][0-9.eE+-]*+)'
MARK = "\x01"  # cannot stand in JSON text


def numbers_quoted(line: Column) -> Column:
    """A line of JSON with every number made a string of the same characters."""
    marked = F.regexp_replace(line, STRING_OR_NUMBER, f"$1{MARK}$2{MARK}")
    return F.replace(F.replace(marked, F.lit(MARK * 2), F.lit("")), F.lit(MARK), F.lit('"'))


def scalar_text(value: Column, line: Column, path: str) -> Column:
    """A scalar as text: a string as is, a number or boolean as it is written at ``path`` of the line.

    A parsed number has lost its spelling (``1.10`` reads as ``1.1``), so the
    few lines with a number here are read once more, for this path alone.
    """
    text = F.try_variant_get(value, "$", "string")
    number = text.rlike("^-?[0-9]") & (type_name(value) != "STRING")
    written = F.get_json_object(numbers_quoted(line), path)
    return F.when(number, written).otherwise(text)
