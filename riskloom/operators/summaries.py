"""Per-applicant statistics of the five loan history tables.

Every statistic is derived from counts, sums, minima and maxima. These partial aggregates combine
map-side, so even a hot key with a third of a table's rows shuffles only one row per task. They can
also be merged across loads and accumulated over time, as the incremental and point-in-time jobs do.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.functions import lending
from riskloom.operators.cleaning import infinite_to_null, nan_to_null
from riskloom.operators.frames import require_columns
from riskloom.schemas import BUREAU, CREDIT_CARD, INSTALLMENTS, KEY, POS_CASH, PREVIOUS


class PartialAggregate(NamedTuple):
    """A mergeable aggregate, defined by its column name, SQL aggregate expression and merge function."""

    name: str
    aggregate: str
    merge: str


@dataclass(frozen=True)
class SummarySpec:
    """The statistics (count, min, max, mean or sum) to compute for each column."""

    prefix: str
    statistics: Mapping[str, Sequence[str]]

    def name(self, column: str, statistic: str) -> str:
        return f"{self.prefix}_{column}_{statistic}"

    @property
    def columns(self) -> list[str]:
        """The output column names, ``prefix_column_statistic``, in order."""
        return [self.name(*output) for output in self._outputs()]

    @property
    def parts(self) -> list[PartialAggregate]:
        partials = {}
        for column, statistic in self._outputs():
            # Cast to double to avoid overflow when the sum is only needed for a mean.
            sum_input = (
                column if "sum" in self.statistics[column] else f"double({column})"
            )
            definitions = {
                "count": (f"count({column})", "sum"),
                "sum": (f"coalesce(sum({sum_input}), 0)", "sum"),
                "min": (f"min({column})", "min"),
                "max": (f"max({column})", "max"),
            }
            for agg_name in ("sum", "count") if statistic == "mean" else (statistic,):
                partials[column, agg_name] = PartialAggregate(
                    self.name(column, agg_name), *definitions[agg_name]
                )
        return list(partials.values())

    @property
    def from_parts(self) -> list[str]:
        """The SQL expressions that derive each output from the partial aggregates."""
        return [
            (
                f"try_divide({self.name(column, 'sum')}, {self.name(column, 'count')})"
                f" AS {self.name(column, 'mean')}"
                if statistic == "mean"
                else self.name(column, statistic)
            )
            for column, statistic in self._outputs()
        ]

    def _outputs(self) -> list[tuple[str, str]]:
        return [
            (column, statistic)
            for column, statistics in self.statistics.items()
            for statistic in statistics
        ]


# The statistics computed for each history table, in the order of the feature table's columns.
SUMMARY_SPECS = {
    BUREAU: SummarySpec(
        "bureau",
        {
            "sk_id_bureau": ["count"],
            "days_credit": ["min", "max", "mean"],
            "amt_credit_sum": ["sum", "mean"],
            "amt_credit_sum_debt": ["sum", "mean"],
        },
    ),
    PREVIOUS: SummarySpec(
        "prev",
        {
            "sk_id_prev": ["count"],
            "amt_application": ["mean", "max"],
            "cnt_payment": ["mean", "sum"],
        },
    ),
    INSTALLMENTS: SummarySpec(
        "instal",
        {
            "sk_id_prev": ["count"],
            "days_past_due": ["max", "mean", "sum"],
            "payment_fraction": ["mean", "min"],
            "amt_payment": ["mean", "sum"],
        },
    ),
    CREDIT_CARD: SummarySpec(
        "cc",
        {
            "amt_balance": ["mean", "max"],
            "amt_drawings_current": ["sum", "max"],
            "sk_dpd": ["max", "sum"],
        },
    ),
    POS_CASH: SummarySpec(
        "pos", {"sk_dpd": ["max", "mean"], "cnt_instalment_future": ["mean", "max"]}
    ),
}

HISTORY_COLUMNS = [column for spec in SUMMARY_SPECS.values() for column in spec.columns]


def compute_partials(
    df: DataFrame,
    keys: Sequence[str],
    spec: SummarySpec,
    extra_aggs: Iterable[PartialAggregate] = (),
) -> DataFrame:
    """Compute the partial aggregates of ``spec`` per key. Rows with a null key are dropped."""
    require_columns(df, [*keys, *spec.statistics], f"the {spec.prefix} history")
    agg_exprs = [
        F.expr(f"{agg.aggregate} AS {agg.name}") for agg in (*extra_aggs, *spec.parts)
    ]
    filtered_df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return nan_to_null(filtered_df).groupBy(*keys).agg(*agg_exprs)


def merge_partials(
    dfs: Iterable[DataFrame], keys: Sequence[str], aggs: Iterable[PartialAggregate]
) -> DataFrame:
    """Merge partial aggregates per key. An aggregate missing from every input for a key stays null."""
    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    merge_exprs = [F.expr(f"{agg.merge}({agg.name}) AS {agg.name}") for agg in aggs]
    return unioned_df.groupBy(*keys).agg(*merge_exprs)


def finalize_partials(
    partials_df: DataFrame, keep_cols: Sequence[str], specs: Iterable[SummarySpec]
) -> DataFrame:
    """Derive the final statistics from partial aggregates. A sum of opposite infinities becomes null."""
    output_exprs = [expr for spec in specs for expr in spec.from_parts]
    return nan_to_null(partials_df.selectExpr(*keep_cols, *output_exprs))


def summarize(df: DataFrame, keys: Sequence[str], spec: SummarySpec) -> DataFrame:
    """Aggregate to one row per key, ignoring null and NaN. Counts and sums are 0 if there are no values."""
    return finalize_partials(compute_partials(df, keys, spec), keys, [spec])


def with_payment_behaviour(installments: DataFrame) -> DataFrame:
    """Add each payment's delay, days past due and paid fraction.

    Infinities are replaced with null only afterwards, so a finite payment against an infinite
    amount due has a fraction of 0 rather than null.
    """
    day_cols = ("days_entry_payment", "days_instalment")
    amount_cols = ("amt_payment", "amt_instalment")
    require_columns(installments, day_cols + amount_cols, INSTALLMENTS)
    delay = lending.payment_delay(*map(col, day_cols))
    derived_cols = {
        "payment_delay": delay,
        "days_past_due": lending.days_past_due(delay),
        "payment_fraction": lending.payment_fraction(*map(col, amount_cols)),
    }
    return infinite_to_null(installments.withColumns(derived_cols))


def prepare_history(table: str, rows: DataFrame) -> DataFrame:
    """Add the derived columns that a history table's summary needs."""
    return with_payment_behaviour(rows) if table == INSTALLMENTS else rows


def summarize_history(
    table: str, rows: DataFrame, keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Compute the standard summary of one history table. Supports batch and streaming input."""
    return summarize(prepare_history(table, rows), keys, SUMMARY_SPECS[table])


def compute_history_partials(
    tables: Mapping[str, DataFrame], extra_aggs: Sequence[PartialAggregate] = ()
) -> DataFrame:
    """Compute the partial aggregates of all five summaries for every applicant in any history table."""
    partial_dfs = [
        compute_partials(prepare_history(table, tables[table]), [KEY], spec, extra_aggs)
        for table, spec in SUMMARY_SPECS.items()
    ]
    return merge_partials(partial_dfs, [KEY], list_partial_aggregates(extra_aggs))


def list_partial_aggregates(
    extra_aggs: Sequence[PartialAggregate] = (),
) -> list[PartialAggregate]:
    return [
        *extra_aggs,
        *(agg for spec in SUMMARY_SPECS.values() for agg in spec.parts),
    ]


def history_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute all history statistics for every applicant in any history table."""
    return finalize_partials(
        compute_history_partials(tables), [KEY], SUMMARY_SPECS.values()
    )
