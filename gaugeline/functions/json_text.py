"""Strict parsing and lossless serialization of individual JSON records."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Possessive quantifiers and an optional closing quote ensure that even a truncated string is scanned only once.
_STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?"


def is_blank(text: Column) -> Column:
    """Return whether `text` is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def parse_object(record: Column, object_type: str) -> Column:
    """Parse `record` into an array of `object_type`. Use `extract_single_object` to unwrap the result.

    `from_json` stops after the first value, so it would accept an object with trailing garbage. Wrapping the record
    in brackets forces the parser to consume all of it.
    """
    ends_with_brace = F.btrim(record, F.lit(" \t\r\n")).endswith("}")
    array_json = F.when(ends_with_brace, F.concat(F.lit("["), record, F.lit("]")))
    return F.from_json(array_json, f"array<{object_type}>", _STANDARD_JSON)


def extract_single_object(parsed: Column) -> Column:
    """Return the object parsed by `parse_object`, or null unless the record was exactly one complete JSON object."""
    return F.when(F.array_size(parsed) == 1, F.get(parsed, 0))


def is_object(record: Column) -> Column:
    """Return whether `record` is exactly one complete JSON object. The result is never null."""
    return F.array_size(parse_object(record, "struct<machine_id: string>")).eqNullSafe(
        1
    )


def variant_to_double(value: Column) -> Column:
    """Convert a variant to a double if it is a JSON number. Unlike a cast, return null for quoted numbers and booleans."""
    overflow_fallback = F.when(
        F.schema_of_variant(value) == "DOUBLE", value.try_cast("double")
    )
    return F.coalesce(F.to_json(value).try_cast("double"), overflow_fallback)


def is_float_literal(text: Column) -> Column:
    """Return whether `text` is a JSON number literal with a fractional part."""
    return text.contains(".") & text.rlike(rf"\A{_FLOAT_PATTERN}\z")


def quote_floats(record: Column, field_names: Sequence[str]) -> Column:
    """Quote the float literals in the given fields, which Spark would otherwise reformat when reading them as strings."""
    return F.regexp_replace(
        record, rf'("(?:{"|".join(field_names)})"\s*+:\s*+)({_FLOAT_PATTERN})', '$1"$2"'
    )


def tag_strings(record: Column) -> Column:
    """Prefix every key and string value with `s`, so `"1"` and `1` stay distinguishable when read as strings."""
    return F.regexp_replace(record, _STRING_TOKEN, '"s$1')


def untag_string(text: Column) -> Column:
    """Strip the prefix added by `tag_strings` from a key or string value."""
    return F.substr(text, F.lit(2))


def infer_tagged_type(value: Column) -> Column:
    """Infer the JSON type of a value that was read as a string from a tagged record."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def to_json_object(columns: Sequence[str]) -> Column:
    """Serialize `columns` to a JSON object, preserving their order and including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
