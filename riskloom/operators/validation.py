"""Parsing and validation of scoring requests. Every step is row-wise, so it also runs on streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    expr,
    isnull,
    lit,
    map_filter,
    map_keys,
    size,
    sort_array,
    transform_values,
    try_element_at,
    when,
)

from riskloom.functions import csv_fields, json_fields
from riskloom.functions.numeric import is_decimal_literal
from riskloom.operators.frames import block_filter_pushdown
from riskloom.schemas import KEY

# The fields required in every request, with their types.
REQUIRED_FIELDS = {
    "AMT_INCOME_TOTAL": "double",
    "AMT_CREDIT": "double",
    "AMT_ANNUITY": "double",
    "DAYS_EMPLOYED": "bigint",
    "NAME_CONTRACT_TYPE": "string",
}
BODY_ERROR = "BODY"

_REQUIRED_NUMERIC_FIELDS = [
    name for name, dtype in REQUIRED_FIELDS.items() if dtype != "string"
]


def with_parsed_fields(requests: DataFrame) -> DataFrame:
    """Add ``fields``, a map of field name to JSON token. It is null unless the body is a strict JSON object."""
    body = col("body")
    parsed_df = requests.withColumn("fields", json_fields.parse_wrapped_json(body))
    return parsed_df.withColumn(
        "fields", json_fields.extract_object_tokens(col("fields"), body)
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate requests, adding ``errors`` and the ``numbers`` and ``texts`` maps keyed by field name.

    Booleans are converted to 1 and 0. Numeric strings are converted to numbers only in the required
    numeric fields. ``errors`` is a sorted list of the invalid fields and is empty for a valid request.
    """
    return validate_fields(with_parsed_fields(requests))


def extract_applicant_id() -> Column:
    """Extract ``SK_ID_CURR`` from ``fields`` if it is an integral JSON number that fits in 64 bits."""
    token = try_element_at("fields", lit(KEY.upper()))
    return when(
        csv_fields.is_castable(token, lit("bigint")),
        token.try_cast("decimal(20, 0)").try_cast("bigint"),
    )


def validate_fields(parsed_df: DataFrame) -> DataFrame:
    """Validate requests whose ``fields`` are already parsed. See ``check_requests`` for the output."""
    fields = col("fields")
    numbers = map_filter(fields, lambda name, token: ~_is_text(name, token))
    texts = map_filter(fields, _is_text)
    nested_fields = map_filter(fields, lambda _, token: json_fields.is_nested(token))
    may_have_nested = expr("contains(body, '[') OR locate('{', body, 2) > 0")
    typed_df = parsed_df.withColumns(
        {
            "numbers": transform_values(
                numbers, lambda _, token: json_fields.to_number(token)
            ),
            "texts": transform_values(
                texts, lambda _, token: json_fields.to_text(token)
            ),
            "nested": when(may_have_nested, map_keys(nested_fields)).otherwise(array()),
        }
    )
    invalid_fields = array(
        *(when(~_is_present(name), name) for name in REQUIRED_FIELDS)
    )
    errors = when(isnull("numbers"), array(lit(BODY_ERROR))).otherwise(
        sort_array(array_except(concat("nested", invalid_fields), array(lit(None))))
    )
    return block_filter_pushdown(
        typed_df.withColumn("errors", errors).drop("fields", "nested")
    )


def _is_text(name: Column, token: Column) -> Column:
    is_number = name.isin(_REQUIRED_NUMERIC_FIELDS) & is_decimal_literal(
        json_fields.to_text(token)
    )
    return when(json_fields.is_string(token), ~is_number).when(token.isNotNull(), False)


def number_field(name: str) -> Column:
    """Return the named numeric field of a validated request, or null if it is missing."""
    return try_element_at("numbers", lit(name))


def text_field(name: str) -> Column:
    """Return the named string field of a validated request, or null if it is missing."""
    return try_element_at("texts", lit(name))


def _required_field(name: str) -> Column:
    return text_field(name) if REQUIRED_FIELDS[name] == "string" else number_field(name)


def _is_present(name: str) -> Column:
    if REQUIRED_FIELDS[name] == "bigint":
        return (_required_field(name) % 1).eqNullSafe(0)
    return _required_field(name).isNotNull()


def is_valid() -> Column:
    return size("errors") == 0


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests with their ``numbers`` and ``texts``."""
    return check_requests(requests).filter(is_valid())


def drop_valid_bodies(validated_df: DataFrame) -> DataFrame:
    """Set ``body`` to null for valid requests. After parsing, only quarantined requests need it."""
    return validated_df.withColumn("body", when(~is_valid(), col("body")))


def to_typed_requests(validated_df: DataFrame) -> DataFrame:
    """Project validated requests to one typed column per required field, keeping the other fields in maps."""

    def get_extra_fields(map_col: str) -> Column:
        return map_filter(map_col, lambda name, _: ~name.isin(*REQUIRED_FIELDS))

    return validated_df.select(
        "request_id",
        "requested_at",
        KEY,
        *(
            _required_field(name).try_cast(dtype).alias(name.lower())
            for name, dtype in REQUIRED_FIELDS.items()
        ),
        get_extra_fields("numbers").alias("extra_numbers"),
        get_extra_fields("texts").alias("extra_texts"),
        "body",
        "errors",
    )
