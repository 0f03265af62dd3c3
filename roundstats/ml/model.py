"""The persisted points model: a random forest and the category vocabulary it was trained with.

    <model>/model-<id>/nodes/         the nodes of all trees, as Parquet
    <model>/model-<id>/categories/    the vocabulary table
    <model>/_versions/<number>.json   the active folder, its training summary and the transliteration setting

Saving writes a new folder and then publishes a manifest pointing to it, so scoring never reads a
partially written model, or mixes the trees and categories of different training runs.
"""

import uuid
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.functions.literals import typed_literal
from roundstats.ml.encoding import LABEL, Vocabulary, learn_categories
from roundstats.ml.forest import ForestSettings, PointsForest, TrainingSummary
from roundstats.ml.splitting import get_training_rows
from roundstats.ml.trees import LEAF, NODE_DTYPE, Trees
from roundstats.operators.curation import curate_round
from roundstats.operators.joins import Lookup, join_lookup
from roundstats.operators.panel import standardize_current_round
from roundstats.schema import CURRENT_SEASON, get_row_key
from roundstats.sources.folders import HadoopFolder, ManifestLog


@dataclass(frozen=True)
class PointsModel:
    """`transliterate` records whether nicknames were transliterated to ASCII in training; scoring must match it."""

    forest: PointsForest
    categories: DataFrame
    transliterate: bool = False

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        settings: ForestSettings = ForestSettings(),
        transliterate: bool = False,
    ) -> "PointsModel":
        """Learn the categories from all splits of `examples`, and fit the forest on the training split."""
        categories = learn_categories(examples)
        forest = PointsForest.fit(
            get_training_rows(examples),
            settings=settings,
            vocabulary=Vocabulary.of(categories),
        )
        return cls(forest, categories, transliterate)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PointsModel":
        folder = HadoopFolder(spark, path)
        manifest = ManifestLog(folder).newest
        if "first_places" not in manifest:
            raise FileNotFoundError(
                f"No model that this version can read has been saved at {path}"
            )
        model_dir = folder / manifest["folder"]
        table = spark.read.parquet(f"{model_dir}/nodes").toArrow().sort_by("node")
        nodes = np.zeros(len(table), NODE_DTYPE)
        for name in NODE_DTYPE.names:
            nodes[name] = table[name].to_numpy()
        categories = spark.read.parquet(f"{model_dir}/categories")
        trees = Trees(nodes, manifest["first_places"])
        summary = TrainingSummary(**manifest["summary"])
        return cls(
            PointsForest(trees, summary, Vocabulary.of(categories)),
            categories,
            manifest["transliterate"],
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return ManifestLog(HadoopFolder(spark, path)).number > 0

    def save(self, path: str) -> None:
        """Save the model to `path`, superseding any previous version."""
        spark = self.categories.sparkSession
        trees = self.forest.trees
        folder = HadoopFolder(spark, path)
        dir_name = f"model-{uuid.uuid4().hex}"
        nodes = pa.table(
            {"node": np.arange(len(trees.nodes))}
            | {field: trees.nodes[field] for field in NODE_DTYPE.names}
        )
        spark.createDataFrame(nodes).coalesce(1).write.parquet(
            f"{folder / dir_name}/nodes"
        )
        self.categories.write.parquet(f"{folder / dir_name}/categories")
        ManifestLog(folder).publish(
            folder=dir_name,
            first_places=trees.first_places,
            summary=asdict(self.forest.summary),
            transliterate=self.transliterate,
        )

    def score(self, appearances: DataFrame) -> DataFrame:
        """Add `prediction` and `unseen`, which flags an out-of-vocabulary nickname, club or position."""
        score_cols = (F.col("n_unseen") > 0).alias(
            "unseen"
        ), self.forest.prediction().alias("prediction")
        return self.forest.vocabulary.locate(appearances).select(
            *appearances.columns, *score_cols
        )

    def node_table(self) -> DataFrame:
        """Return all nodes with their feature names, which is enough to evaluate the forest in SQL.

        Trees are numbered from 1, and each tree's nodes from 0 (the root). Rows whose feature is at most
        `threshold` go left. `weight` is the number of samples that reach a node, and `value` is their mean label.
        """
        nodes = self.forest.trees.nodes
        tree_order = np.argsort(nodes["tree"], kind="stable")
        node_ids = np.empty(len(nodes), np.int64)
        node_ids[tree_order] = np.arange(len(nodes)) - np.searchsorted(
            nodes["tree"][tree_order], nodes["tree"][tree_order]
        )
        is_leaf = nodes["place"] == LEAF
        columns = {
            "tree_no": nodes["tree"] + 1,
            "node_no": node_ids,
            "feature_index": pa.array(nodes["place"], mask=is_leaf),
            "threshold": pa.array(nodes["threshold"], mask=is_leaf),
            "left_node": pa.array(node_ids[nodes["left"]], mask=is_leaf),
            "right_node": pa.array(node_ids[nodes["left"]] + 1, mask=is_leaf),
            "weight": nodes["weight"].astype(np.int64),
            "value": nodes["total"] / nodes["weight"],
        }
        nodes_df = self.categories.sparkSession.createDataFrame(pa.table(columns))
        # Broadcast the nodes: their count is bounded by the settings, while the categories grow with the data.
        used_categories = self.categories.join(
            F.broadcast(nodes_df.select("feature_index")), "feature_index", "left_semi"
        )
        name_lookup = Lookup.of(used_categories.select("feature_index", "feature_name"))
        numeric_name = F.get(
            typed_literal(self.forest.summary.numeric, "array<string>"),
            F.col("feature_index"),
        )
        feature_name = F.coalesce("feature_name", numeric_name).alias("feature_name")
        return join_lookup(nodes_df, name_lookup, ["feature_index"], "left").select(
            *nodes_df.columns[:3], feature_name, *nodes_df.columns[3:]
        )


def score_round(
    round_df: DataFrame, model_path: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Curate a single round in isolation and score it with the saved model and its vocabulary."""
    model = PointsModel.load(round_df.sparkSession, model_path)
    scored = model.score(
        curate_round(standardize_current_round(round_df, season), model.transliterate)
    )
    return scored.select(
        *get_row_key(scored), "apelido", "atleta_id", LABEL, "unseen", "prediction"
    )
