"""Column expressions for parsing CSV lines and validating field types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from riskloom.functions.numeric import is_decimal_literal

# Strings treated as null in raw input files.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches a quoted (inner quotes doubled) or unquoted field and its trailing comma.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'
# Matches zero or more complete fields followed by a field with an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)


def split_lines(content: Column) -> Column:
    """Split file content into non-empty lines on LF or CRLF, stripping any leading BOM."""
    without_bom = ltrim(content, lit("\N{BYTE ORDER MARK}"))
    return array_remove(split(replace(without_bom, lit("\r\n"), lit("\n")), "\n"), "")


def split_fields(line: Column) -> Column:
    """Split a line into a variable-length array of fields, removing quotes but preserving whitespace.

    ``from_csv`` needs the field count up front and cannot distinguish too few fields from too many.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field. Quotes within an unquoted field are treated as literals."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def null_token_to_null(field: Column) -> Column:
    return when(~field.isin(*NULL_TOKENS), field)


def is_double_literal(field: Column) -> Column:
    return is_decimal_literal(field) | field.isin("inf", "-inf")


def is_bigint_literal(field: Column) -> Column:
    """Check whether a field is an optionally signed integer that fits in 64 bits."""
    return field.rlike(r"\A[+-]?\d++\z") & field.try_cast("bigint").isNotNull()


def is_castable(field: Column, data_type: Column) -> Column:
    """Check whether a non-null field casts losslessly to ``data_type`` (string, double, bigint or int)."""
    as_decimal = field.try_cast("decimal(38,18)")
    # The decimal cast rounds tiny fractions such as 1e-30 to zero, so check the double as well.
    is_integral = (as_decimal % 1 == 0) & (field.try_cast("double") % 1 == 0)
    as_integer = when(data_type == "int", as_decimal.try_cast("int")).otherwise(
        as_decimal.try_cast("bigint")
    )
    return (
        when(data_type == "string", True)
        .when(data_type == "double", is_double_literal(field))
        .when(field.rlike(r"\A-?\d{1,9}\z"), True)
        .otherwise(is_decimal_literal(field) & as_integer.isNotNull() & is_integral)
    )
