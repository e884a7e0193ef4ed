"""Read and write model artifacts: the feature manifest, scaler, logistic weights and tree node table.

A directory written by this module can be passed to any job as its ``model_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession

from riskloom import storage
from riskloom.models.levels import Levels
from riskloom.models.linear import MAX_FEATURES, LinearModel, Scaler
from riskloom.models.trees import MAX_NODES, Ensemble, Node, Tree, TreeModel
from riskloom.operators.frames import collect_bounded, create_small_df
from riskloom.session import run_concurrently
from riskloom.sources.tables import read_table, table_path, write_table

MANIFEST = "model_manifest"
SCALER = "model_scaler"
WEIGHTS = "model_weights"
TREES = "model_trees"
CATEGORY_LEVELS = "category_levels"

_SCHEMAS = {
    MANIFEST: "ordinal bigint, feature string",
    SCALER: "feature string, center double, scale double",
    WEIGHTS: "feature string, weight double, intercept double",
    TREES: (
        "tree_no bigint, node_no bigint, left_no bigint, right_no bigint, feature string,"
        " threshold double, left_levels array<string>, missing_left boolean, leaf_value double"
    ),
}


def _collect_artifact(
    spark: SparkSession, folder: str, table: str, limit: int = MAX_FEATURES
) -> list[Row]:
    artifact_df = spark.read.schema(_SCHEMAS[table]).parquet(table_path(folder, table))
    rows = collect_bounded(artifact_df, limit, table)
    if not rows or any(None in row for row in rows):
        raise ValueError(f"{table} must have rows of {_SCHEMAS[table]} without nulls")
    return rows


def _write_artifact(
    spark: SparkSession, rows: Sequence[Sequence], folder: str, table: str
) -> DataFrame:
    return write_table(
        create_small_df(spark, rows, _SCHEMAS[table]).coalesce(1), folder, table
    )


def write_manifest(spark: SparkSession, features: Sequence[str], folder: str) -> None:
    """Write the ordered feature names as a JSON array."""
    storage.write_json(spark, f"{folder}/{MANIFEST}.json", list(features))


def read_manifest(spark: SparkSession, folder: str) -> list[str]:
    """Read the ordered feature names from a JSON array, falling back to an (ordinal, feature) table."""
    path = f"{folder}/{MANIFEST}.json"
    if storage.exists(spark, path):
        features = storage.read_json(spark, path)
    else:
        features = [
            row.feature for row in sorted(_collect_artifact(spark, folder, MANIFEST))
        ]
    if len(set(features)) < len(features):
        raise ValueError(f"{MANIFEST} lists a feature twice")
    return features


def _sort_by_manifest(
    rows: Sequence[Row], features: Sequence[str], table: str
) -> list[Row]:
    rows_by_feature = {row.feature: row for row in rows}
    mismatched_features = sorted(rows_by_feature.keys() ^ set(features))
    if mismatched_features:
        raise ValueError(
            f"{table} and {MANIFEST} differ in the features {mismatched_features}"
        )
    if len(rows) > len(rows_by_feature):
        raise ValueError(f"{table} lists a feature twice")
    return [rows_by_feature[feature] for feature in features]


def _to_scaler(features: Sequence[str], rows: Sequence[Row]) -> Scaler:
    _, centers, scales = zip(*_sort_by_manifest(rows, features, SCALER))
    if not all(scale > 0 for scale in scales):
        raise ValueError(f"{SCALER} has a scale that is not positive")
    return Scaler(tuple(features), centers, scales)


def read_scaler(spark: SparkSession, folder: str) -> Scaler:
    """Load the manifest and scaler, and validate that they list the same features."""
    read_actions = [
        partial(read_manifest, spark, folder),
        partial(_collect_artifact, spark, folder, SCALER),
    ]
    return _to_scaler(*run_concurrently(spark, read_actions))


def write_scaler(spark: SparkSession, scaler: Scaler, folder: str) -> DataFrame:
    return _write_artifact(
        spark, list(zip(scaler.features, scaler.centers, scaler.scales)), folder, SCALER
    )


def read_linear_model(spark: SparkSession, folder: str) -> LinearModel:
    """Load the manifest, scaler and weights, and validate that they list the same features."""
    read_actions = [
        partial(read_scaler, spark, folder),
        partial(_collect_artifact, spark, folder, WEIGHTS),
    ]
    scaler, weight_rows = run_concurrently(spark, read_actions)
    _, weights, intercepts = zip(
        *_sort_by_manifest(weight_rows, scaler.features, WEIGHTS)
    )
    if len(set(intercepts)) > 1:
        raise ValueError(f"{WEIGHTS} has more than one intercept")
    return LinearModel(scaler, weights, intercepts[0])


def write_linear_model(spark: SparkSession, model: LinearModel, folder: str) -> None:
    weight_rows = [
        (*pair, model.intercept) for pair in zip(model.features, model.weights)
    ]
    run_concurrently(
        spark,
        [
            partial(write_manifest, spark, model.features, folder),
            partial(write_scaler, spark, model.scaler, folder),
            partial(_write_artifact, spark, weight_rows, folder, WEIGHTS),
        ],
    )


def version_folder(registry: str, version: int) -> str:
    return f"{registry}/version={version}"


def get_latest_version(spark: SparkSession, registry: str) -> int:
    """Return the latest published version in the model registry, or 0 if there is none."""
    return max(map(int, storage.list_names(spark, f"{registry}/published")), default=0)


def mark_published(spark: SparkSession, registry: str, version: int) -> None:
    """Mark a fully written version as published. The marker file is empty, so the write is atomic."""
    storage.write_bytes(spark, f"{registry}/published/{version}", b"")


def publish_version(
    spark: SparkSession, model: LinearModel, registry: str, version: int
) -> None:
    """Publish a logistic model to the registry, unless this version or a later one is already published."""
    if get_latest_version(spark, registry) < version:
        write_linear_model(spark, model, version_folder(registry, version))
        mark_published(spark, registry, version)


def read_latest_version(spark: SparkSession, registry: str) -> tuple[int, LinearModel]:
    if not (version := get_latest_version(spark, registry)):
        raise FileNotFoundError(f"no model is published in {registry}")
    return version, read_linear_model(spark, version_folder(registry, version))


def read_trees(spark: SparkSession, folder: str) -> Ensemble:
    rows = sorted(_collect_artifact(spark, folder, TREES, MAX_NODES))
    return [
        Tree([Node(*row[1:]) for row in node_rows])
        for _, node_rows in groupby(rows, key=lambda row: row.tree_no)
    ]


def write_trees(spark: SparkSession, ensemble: Ensemble, folder: str) -> DataFrame:
    """Write an ensemble as a table with one row per node, and return that table."""
    rows = [
        (tree_index, *node)
        for tree_index, tree in enumerate(ensemble)
        for node in tree.nodes
    ]
    return _write_artifact(spark, rows, folder, TREES)


def write_tree_model(spark: SparkSession, model: TreeModel, folder: str) -> None:
    """Write a trained ensemble with its feature manifest, category levels and settings."""
    write_trees(spark, model.ensemble, folder)
    write_manifest(spark, model.features, folder)
    write_table(model.levels.table, folder, CATEGORY_LEVELS)
    storage.write_json(spark, f"{folder}/settings.json", model.settings)


def read_tree_model(spark: SparkSession, folder: str) -> TreeModel:
    return TreeModel(
        ensemble=read_trees(spark, folder),
        features=read_manifest(spark, folder),
        levels=Levels.of(read_table(spark, folder, CATEGORY_LEVELS)),
        settings=storage.read_json(spark, f"{folder}/settings.json"),
    )
