"""Strict parsing of JSON strings that may be truncated, empty or malformed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column | str, schema: str) -> Column:
    """Parse a JSON object into a struct with the given ``schema``; return null for other input.

    Spark ignores trailing content after the root object's closing brace. To detect it, the text is
    wrapped in an array with a null sentinel, and accepted only if the sentinel is the next element.
    """
    json_array = F.concat(F.lit("["), text, F.lit(",null]"))
    elements = F.from_json(json_array, f"array<struct<{schema}>>", _STRICT_JSON_OPTIONS)
    valid = F.filter(
        F.array(elements), lambda arr: (F.size(arr) == 2) & F.get(arr, 1).isNull()
    )
    return F.get(valid, 0)[0]


def string_field(text: Column | str, name: str) -> Column:
    """Extract a top-level field of a JSON object as a string. ``name`` is case-sensitive."""
    return parse_object(text, f"`{name}`: string")[name]


def canonical_object(text: Column | str) -> Column:
    """Canonicalize JSON for comparison (sorted keys, no whitespace); return null if empty."""
    return F.nullif(F.to_json(F.try_parse_json(text)), F.lit("{}"))
