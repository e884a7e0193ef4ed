"""Parse JSON objects whose schema varies from row to row.

Parsing to a map of strings makes ``2`` and ``"2"`` indistinguishable, and parsing to variants requires
a slow cast per value. Instead, a space is inserted after each double quote before parsing. Between tokens
it is ignored as whitespace, and inside a string it can be removed afterwards. The result is a map of
*tokens* whose first character identifies the JSON type: only strings start with a space.

Spark's JSON parser rejects field names over 50,000 characters, numbers over 1,000 digits, strings over
20 million characters and nesting over 1,000 levels. Such input is treated as not being a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    transform_keys,
    try_element_at,
    when,
    xxhash64,
)

NUMBER, STRING, BOOLEAN, NULL, NESTED = KINDS = (
    "number",
    "string",
    "boolean",
    "null",
    "nested",
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Order matters: rewrite escaped backslashes so that the next pattern matches only real escape sequences,
# then normalize escaped quotes, then insert the marker spaces.
_STRING_MARKER_REPLACEMENTS = ((r"\\", r"\u005c"), (r"\u0022", r"\""), ('"', '" '))


def parse_wrapped_json(text: Column) -> Column:
    """Parse ``text`` as the first element of a two-element array, for use with ``extract_object_tokens``.

    Spark stops parsing after the first value and would accept trailing garbage. The second element is a
    sentinel derived from the hash of ``text``; it appears in that position only if there is no trailing garbage.
    """
    marked = text
    for old, new in _STRING_MARKER_REPLACEMENTS:
        marked = replace(marked, lit(old), lit(new))
    wrapped = concat(lit("["), marked, lit(',{"end":'), _end_sentinel(text), lit("}]"))
    return from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)


def extract_object_tokens(parsed: Column, text: Column) -> Column:
    """Return a map of field name to token, or null if ``text`` is not a strictly valid JSON object.

    Duplicate keys keep their last value.
    """
    raw_fields = get(parsed, 0)
    keys = map_keys(raw_fields)
    has_duplicates = size(array_distinct(keys)) < size(keys)
    unique_fields = when(has_duplicates, _deduplicate_fields(raw_fields)).otherwise(
        raw_fields
    )
    tokens = transform_keys(unique_fields, lambda key, _: to_text(key))
    sentinel = try_element_at(get(parsed, 1), lit("end"))
    return when((size(parsed) == 2) & (sentinel == _end_sentinel(text)), tokens)


def _deduplicate_fields(fields: Column) -> Column:
    """Deduplicate map entries by sorting on key and position and keeping the last entry for each key."""

    def add_sort_key(entry: Column, index: Column) -> Column:
        return struct(
            entry["key"].alias("name"), index.alias("index"), entry.alias("entry")
        )

    def keep_last_per_key(entries: Column) -> Column:
        return F.filter(
            entries, lambda x, i: ~x["name"].eqNullSafe(get(entries, i + 1)["name"])
        )

    # Wrap in a single-element array so that Spark sorts once per row instead of once per entry.
    sorted_entries = array(sort_array(transform(map_entries(fields), add_sort_key)))
    return map_from_entries(transform(sorted_entries, keep_last_per_key)[0]["entry"])


def _end_sentinel(text: Column) -> Column:
    return xxhash64(text).cast("string")


def is_string(token: Column) -> Column:
    return F.ascii(token) == ord(" ")


def is_nested(token: Column) -> Column:
    return F.ascii(token).isin(ord("["), ord("{"))


def get_token_kind(token: Column) -> Column:
    """Return the token's JSON type as one of ``KINDS``."""
    return (
        when(token.isNull(), NULL)
        .when(is_string(token), STRING)
        .when(is_nested(token), NESTED)
        .when(token.isin("true", "false"), BOOLEAN)
        .otherwise(NUMBER)
    )


def to_text(token: Column) -> Column:
    """Decode a string token by removing the marker spaces."""
    return replace(substr(token, lit(2)), lit('" '), lit('"'))


def to_number(token: Column) -> Column:
    """Convert a number token to a double, or a boolean token to 1 or 0.

    The parser returns numbers that overflow a double as a quoted ``"Infinity"``.
    """
    as_double = btrim(token, lit('"')).try_cast("double")
    return when(token == "true", 1.0).when(token == "false", 0.0).otherwise(as_double)
