"""Strict JSON checks on text and bytes, as built-in Spark expressions.

Spark's lenient JSON readers accept text with trailing garbage after the first
value.  ``strict_json`` closes that gap: the text is wrapped in a two-element
array whose second element is the text's own MD5.  Only text that is exactly
one JSON value parses into such an array with that digest in second place;
truncated text, trailing text or several values do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))


def sealed_json(text) -> Column:
    """True when ``text`` is exactly one JSON value (white space around it allowed)."""
    text = _col(text)
    digest = F.try_variant_get(_wrapped(text), "$[1]", "string")
    return F.coalesce(digest == F.md5(text), F.lit(False))


def strict_json(text) -> Column:
    """The text parsed as a variant when it is exactly one JSON value, else NULL."""
    text = _col(text)
    return F.when(sealed_json(text), F.try_variant_get(_wrapped(text), "$[0]", "variant"))


def variant_kind(v) -> Column:
    """'object', 'array', 'null', 'string', 'number', 'boolean' or NULL for a variant."""
    schema = F.schema_of_variant(_col(v))
    return (F.when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema == "VOID", "null")
            .when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema.rlike(NUMERIC_VARIANT), "number"))


def variant_number(v, path: str) -> Column:
    """The JSON number at ``path`` as a double; NULL when missing or not a number."""
    leaf = F.try_variant_get(_col(v), path, "variant")
    return F.when(F.schema_of_variant(leaf).rlike(NUMERIC_VARIANT),
                  F.try_variant_get(_col(v), path, "double"))


def variant_text(v, path: str) -> Column:
    """The JSON value at ``path`` as text (strings unquoted); NULL when missing or null."""
    return F.try_variant_get(_col(v), path, "string")
