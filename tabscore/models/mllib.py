"""Adapters that expose fitted MLlib models through the common classifier interface."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    MultilayerPerceptronClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tabscore.models.classifier import (
    with_predictions_from_probability,
    with_feature_vector,
)
from tabscore.models.forest import (
    NODE_COLUMNS,
    NODES_IN_MEMORY,
    AnyForest,
    Forest,
    LargeForest,
)
from tabscore.sources.workspace import passing_folder, stage

_MODEL_FOLDER = "saved_mllib_model"
_SAVED_NODES_SCHEMA = """treeID int, nodeData struct<id: int, impurityStats: array<double>, leftChild: int,
    rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""
_NODES_SCHEMA = """tree_no bigint, node_no bigint, is_leaf boolean, feature string, threshold double,
    n_rows bigint, n_positive bigint"""


@dataclass(frozen=True)
class MllibClassifier:
    """A model that is saved in MLlib's native format and scored by MLlib."""

    model: Model
    features: tuple[str, ...]
    model_class: ClassVar[type]

    @classmethod
    def load(cls, spark: SparkSession, folder: str, features: Sequence[str]) -> Self:
        reader = cls.model_class.read().session(spark)
        return cls(reader.load(f"{folder}/{_MODEL_FOLDER}"), tuple(features))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.model.write().session(spark).overwrite().save(f"{folder}/{_MODEL_FOLDER}")

    def transform(self, df: DataFrame) -> DataFrame:
        param_map = {
            self.model.featuresCol: "_vector",
            self.model.probabilityCol: "_chances",
            self.model.rawPredictionCol: "",
            self.model.predictionCol: "",
        }
        scored_df = self.model.transform(
            with_feature_vector(df, self.features, "_vector"), param_map
        )
        probabilities = vector_to_array(scored_df["_chances"])
        return with_predictions_from_probability(scored_df, probabilities[1]).drop(
            "_vector", "_chances"
        )


class BoostedTreesModel(MllibClassifier):
    model_class = GBTClassificationModel


class NetworkModel(MllibClassifier):
    model_class = MultilayerPerceptronClassificationModel


def export_forest(
    spark: SparkSession, model: RandomForestRegressionModel, features: Sequence[str]
) -> AnyForest:
    """Extract the trees from an MLlib forest fitted to a 0/1 label.

    MLlib only exposes nodes in its saved format, so the model is written to a temporary folder.
    """

    def reindex_nodes(trees: pa.Table) -> pa.Table:
        return _assign_heap_indices(trees, features)

    with passing_folder(spark, "forest") as folder:
        model.write().session(spark).save(folder)
        nodes_df = _read_saved_nodes(spark, folder)
        if model.totalNumNodes <= NODES_IN_MEMORY:
            return Forest(features, reindex_nodes(nodes_df.toArrow()))
        reindexed_df = nodes_df.groupBy("tree_no").applyInArrow(
            reindex_nodes, _NODES_SCHEMA
        )
        return LargeForest(tuple(features), stage(reindexed_df))


def _read_saved_nodes(spark: SparkSession, folder: str) -> DataFrame:
    raw_df = spark.read.schema(_SAVED_NODES_SCHEMA).parquet(f"{folder}/data")
    return raw_df.selectExpr(
        "bigint(treeID + 1) AS tree_no",
        "nodeData.id AS id",
        "nodeData.leftChild AS left_id",
        "nodeData.rightChild AS right_id",
        "nodeData.leftChild < 0 AS is_leaf",
        "greatest(nodeData.split.featureIndex, 0) AS feature_no",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "bigint(round(nodeData.impurityStats[0])) AS n_rows",
        "bigint(round(nodeData.impurityStats[1])) AS n_positive",
    )


def _assign_heap_indices(trees: pa.Table, features: Sequence[str]) -> pa.Table:
    """Replace MLlib's 0-based per-tree node IDs with binary heap indices, level by level."""
    nodes = trees.sort_by([("tree_no", "ascending"), ("id", "ascending")])
    ids, left, right = (
        nodes[name].to_numpy() for name in ("id", "left_id", "right_id")
    )
    heap_indices = np.ones(len(nodes), dtype=np.int64)
    parents = np.flatnonzero((ids == 0) & (left >= 0))
    while len(parents):
        tree_offsets = parents - ids[parents]
        children = np.stack(
            [tree_offsets + left[parents], tree_offsets + right[parents]]
        )
        heap_indices[children] = 2 * heap_indices[parents] + [[0], [1]]
        parents = children[left[children] >= 0]

    feature_names = pa.array(features).take(nodes["feature_no"])
    indexed_nodes = nodes.append_column("node_no", [heap_indices])
    return indexed_nodes.append_column("feature", feature_names).select(NODE_COLUMNS)
