"""Strict JSON parsing: a payload is null unless it is one complete value matching the schema."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    map_keys,
    regexp_replace,
    schema_of_variant,
    variant_get,
    when,
    xxhash64,
)

from marketscreen.functions.columns import evaluate_once, with_pushdown_barrier

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches the opening quote of a string array element that starts with optional whitespace and
# an opening brace, either of which may be escaped.
_OBJECT_LIKE_STRING_PATTERN = (
    r'(?i)([\[,]\s*+")(?=(?: |\\[nrt]|\\u00(?:20|0[9ad]))*+(?:\{|\\u007b))'
)


def _parse_strict_json(payload: Column | str, schema: str) -> Column:
    """Return a map with the parsed payload under the "value" key, or null if invalid."""
    # from_json ignores trailing content after the first value. Wrap the payload in an object with a
    # sentinel key it cannot contain, so trailing content either fails to parse or changes the keys.
    sentinel = xxhash64(payload).cast("string")
    wrapped = concat(lit('{"value":'), payload, lit(',"'), sentinel, lit('":null}'))
    return evaluate_once(
        from_json(wrapped, f"map<string, {schema}>", _STRICT_JSON_OPTIONS),
        lambda parsed: when(map_keys(parsed) == array(lit("value"), sentinel), parsed),
    )


def is_json(payload: Column | str) -> Column:
    """Check whether ``payload`` is exactly one complete JSON value of any type."""
    return _parse_strict_json(payload, "string").isNotNull()


def parse_payload(payload: Column | str, schema: str) -> Column:
    """Parse ``payload``, returning null if it is truncated, malformed or mismatches ``schema``."""
    return _parse_strict_json(payload, schema)["value"]


def extract_json_entries(payload: Column | str, field: str) -> Column:
    """Extract the array ``field`` from a JSON object as raw JSON strings.

    Entries are left unparsed so that a malformed one cannot affect the others. String entries
    that look like JSON objects are prefixed with a letter so they are not later parsed as objects.
    """
    sanitized = regexp_replace(payload, _OBJECT_LIKE_STRING_PATTERN, "$1x")
    return evaluate_once(
        sanitized,
        lambda text: parse_payload(text, f"struct<{field}: array<string>>")[field],
    )


def parse_entry(entry: Column | str, schema: str) -> Column:
    """Parse an ``extract_json_entries`` element into a struct, with null for mistyped fields."""
    return with_pushdown_barrier(from_json(entry, schema, _STRICT_JSON_OPTIONS))


def text_or_empty(variant: Column | str) -> Column:
    """Return the value of a JSON string, or an empty string for any other type.

    Text fields are declared as VARIANT because a STRING field would also accept numbers.
    """
    is_string = schema_of_variant(variant) == "STRING"
    return when(is_string, variant_get(variant, "$", "string")).otherwise("")
