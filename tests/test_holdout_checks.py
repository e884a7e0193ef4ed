"""Tests for range partition sizing in holdout AUC.

The partition count matters because Spark collects a sample per range partition,
and early stopping sorts the holdout scores repeatedly.
"""

import re

import pytest
from riskloom.operators import metrics


def get_range_partition_count(df, capsys):
    df.explain()
    return int(re.search(r"rangepartitioning\(.*, (\d+)\)", capsys.readouterr().out)[1])


def test_range_partitions_scale_with_row_count_without_changing_auc(
    spark, monkeypatch, capsys
):
    scored_df = spark.range(900).selectExpr(
        "int(id % 97 + id % 13 > 70) AS target", "double(id % 97) AS score"
    )
    monkeypatch.setattr(metrics, "MAX_SCORES_PER_RANGE", 100)
    auc_df = metrics.roc_auc(scored_df, "score", size=900)
    assert get_range_partition_count(auc_df, capsys) == 9
    assert auc_df.first().auc == metrics.roc_auc(scored_df, "score").first().auc
