"""SQL string builders for expressions applied across a hundred or so columns.

Parsing one SQL string is much faster than building the same expression tree through the Python Column API.
"""

from __future__ import annotations

from collections.abc import Sequence

FLOATING_TYPES = ("float", "double")


def name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def nan_to_null_sql(column: str, data_type: str) -> str:
    """Build SQL that replaces NaN in the column with null."""
    return (
        f"nanvl({name(column)}, NULL)" if data_type in FLOATING_TYPES else name(column)
    )


def finite_or_null_sql(column: str) -> str:
    """Build SQL that casts the column to double and replaces NaN and infinite values with null."""
    double_expr = f"double({name(column)})"
    return f"if(abs({double_expr}) < double('inf'), {double_expr}, NULL)"


def total(terms: Sequence[str]) -> str:
    """Build SQL that sums the terms pairwise to keep the expression tree shallow."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})"
