"""The growth of trees, checked against a dense search of every split."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roundstats.ml import forest as forests
from roundstats.ml import growing
from roundstats.ml.batches import staged_batches
from roundstats.ml.encoding import (
    LABEL,
    NUMERIC_FEATURES,
    PLACE_COLUMNS,
    learn_categories,
)
from roundstats.ml.forest import NO_FOLD, ForestSettings, PointsForest, fit_forests
from roundstats.ml.model import PointsModel
from roundstats.ml.trees import LEAF, ColumnarRows
from roundstats.operators.joins import join_lookup
from roundstats.plans import training
from roundstats.plans.features_sql import ENCODE_FEATURES_SQL, ONE_HOT_VOCABULARY_SQL
from roundstats.plans.inputs import read_examples
from roundstats.schema import TRAINING_SEASONS
from tests.support import run_sql

SMALL_FOREST_SETTINGS = ForestSettings(trees=3, max_depth=5, min_leaf_rows=3)


def to_dense_matrix(rows: pd.DataFrame, width: int) -> np.ndarray:
    features = np.zeros((len(rows), width))
    features[:, : len(NUMERIC_FEATURES)] = rows[list(NUMERIC_FEATURES)]
    for place in PLACE_COLUMNS.values():
        features[np.arange(len(rows)), rows[place]] = 1
    return features


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows in which numbers, players and clubs all matter. No feature has more values than there are bins."""
    return spark.range(1200).selectExpr(
        "id AS row_id",
        "int(id % 5) + 1 AS fold",
        "concat('p', id % 61) AS apelido",
        "nullif(id % 7, 0) AS clube_id",
        "string(id % 3) AS posicao_id",
        *(f"pmod(hash(id, '{name}'), 12) - 4D AS {name}" for name in NUMERIC_FEATURES),
        f"round(media_num / 3 + pow(sin(id % 61), 9) * 8 + id % 7 + sin(id), 1) AS {LABEL}",
    )


@pytest.fixture(scope="module")
def forest(rows):
    return PointsForest.fit(rows, settings=SMALL_FOREST_SETTINGS)


def test_every_split_is_the_best_of_all_features_and_thresholds(rows, forest):
    table = (
        forest.vocabulary.locate(rows)
        .withColumn("draw", F.xxhash64(F.lit("bootstrap/42"), "row_id"))
        .toPandas()
    )
    features = to_dense_matrix(table, forest.vocabulary.width)
    labels = table[LABEL].to_numpy()
    nodes = forest.trees.nodes
    sides = np.array(
        [column <= value for column in features.T for value in np.unique(column)[:-1]]
    )

    def check(node: int, weights: np.ndarray, depth: int) -> None:
        all_weight = weights.sum()
        all_total = weights @ labels
        assert (nodes[node]["weight"], nodes[node]["total"]) == pytest.approx(
            (all_weight, all_total), abs=1e-3
        )
        halves = [
            (side @ weights, side @ (weights * labels)) for side in (sides, ~sides)
        ]
        allowed = (
            np.minimum(halves[0][0], halves[1][0])
            >= SMALL_FOREST_SETTINGS.min_leaf_rows
        )
        gains = (
            sum(total[allowed] ** 2 / weight[allowed] for weight, total in halves)
            - all_total**2 / all_weight
        )
        best = gains.max(initial=0) if depth < SMALL_FOREST_SETTINGS.max_depth else 0
        assert forest.trees.gains[node] == pytest.approx(best, abs=1e-3)
        if nodes[node]["place"] != LEAF:
            goes_left = features[:, nodes[node]["place"]] <= nodes[node]["threshold"]
            check(nodes[node]["left"], weights * goes_left, depth + 1)
            check(nodes[node]["left"] + 1, weights * ~goes_left, depth + 1)

    for tree, draws in enumerate(
        growing.iter_bootstrap_weights(table.draw.to_numpy(), SMALL_FOREST_SETTINGS)
    ):
        assert (draws.mean(), draws.var()) == pytest.approx((1, 1), abs=0.2)
        check(tree, draws, 0)
    assert {5, 6} < set(forest.trees.columns)


def test_the_trees_do_not_depend_on_tasks_slices_or_broadcasts(
    rows, forest, like_a_large_run
):
    with mock.patch.object(forests, "_MOST_ROWS_PER_TASK", 200), mock.patch.object(
        growing, "_ROWS_PER_SLICE", 300
    ):
        again = PointsForest.fit(rows.repartition(3), settings=SMALL_FOREST_SETTINGS)
    assert (again.trees.nodes == forest.trees.nodes).all()


@pytest.mark.parametrize(("expected_gain", "scale"), [(1 / 32, 1), (1e6, 1), (1, 1e5)])
def test_summing_by_region_grows_the_same_trees_whatever_the_floors(
    rows, forest, expected_gain, scale
):
    scaled = rows.withColumn(LABEL, F.col(LABEL) * scale)
    options = {"settings": SMALL_FOREST_SETTINGS, "vocabulary": forest.vocabulary}
    by_tree = fit_forests(scaled, [NO_FOLD, 2], **options)
    limits = {
        "_LEAST_DRAWS_FOR_REGIONS": 0,
        "_LEAST_DRAWS_FOR_FLOOR": 0,
        "_EXPECTED_GAIN": expected_gain,
    }
    with mock.patch.multiple(growing, _worth_regions=lambda *_: True, **limits):
        by_region = fit_forests(scaled, [NO_FOLD, 2], **options)
    assert all(
        (by_region[fold].trees.nodes == by_tree[fold].trees.nodes).all()
        for fold in (NO_FOLD, 2)
    )


@pytest.mark.parametrize(("max_bins", "bits"), [(32, 8), (300, 16)])
def test_workers_get_narrow_bin_numbers_which_grow_the_same_trees_as_the_values(
    rows, max_bins, bits
):
    fine = rows.withColumn("media_num", F.col(LABEL) + F.sin("row_id"))
    settings = replace(SMALL_FOREST_SETTINGS, max_bins=max_bins)
    grow, widths = growing.ForestGrower.grow, []

    def note_width(growth, batches, *others):
        widths.append(
            pa.ipc.open_stream(batches.table.first().batch)
            .schema.field("media_num")
            .type.bit_width
        )
        return grow(growth, batches, *others)

    with mock.patch.object(growing.ForestGrower, "grow", note_width):
        from_bins = PointsForest.fit(fine, settings=settings)
        with mock.patch.object(
            forests, "staged_batches", lambda examples, *_: staged_batches(examples)
        ):
            from_values = PointsForest.fit(
                fine, settings=settings, vocabulary=from_bins.vocabulary
            )
    assert widths == [bits, 64]
    assert (from_bins.trees.nodes == from_values.trees.nodes).all()


def test_one_number_sorts_the_rows_by_copy_and_category_and_spreads_a_large_category(
    rows, forest
):
    located = forest.vocabulary.locate(rows).withColumn(
        "apelido_index", F.lit(2**31 - 1)
    )
    with mock.patch.object(forests, "_MOST_ROWS_PER_TASK", 200):
        examples = forests._prepare_training_examples(
            located, NUMERIC_FEATURES, 1200, SMALL_FOREST_SETTINGS.seed
        )
    plan = examples._jdf.queryExecution().executedPlan().toString()
    assert [line.count(" ASC") for line in plan.splitlines() if "Sort [" in line] == [1]
    table = (
        examples.withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("position")
    )
    order = list(
        zip(
            table["copy"],
            table.apelido_index.where(table["copy"] == 0, table.clube_index),
        )
    )
    assert (
        len(order) == 2400
        and order == sorted(order)
        and table.task.value_counts().max() < 600
    )


def test_many_rows_are_cut_into_equally_many_tasks_for_every_core(spark, rows, forest):
    cores = spark.sparkContext.defaultParallelism
    n_rows = cores * forests._MOST_ROWS_PER_TASK + 1
    examples = forests._prepare_training_examples(
        forest.vocabulary.locate(rows),
        NUMERIC_FEATURES,
        n_rows,
        SMALL_FOREST_SETTINGS.seed,
    )
    assert examples.rdd.getNumPartitions() == 2 * cores


def test_forests_grown_together_equal_those_grown_alone_and_never_see_their_fold(
    rows, forest
):
    spoiled = rows.withColumn(
        LABEL, F.when(F.col("fold") == 2, 1e4).otherwise(F.col(LABEL))
    )
    together = fit_forests(rows, [1, NO_FOLD, 2], settings=SMALL_FOREST_SETTINGS)
    alone = fit_forests(spoiled, [2], settings=SMALL_FOREST_SETTINGS)[2]
    assert (together[NO_FOLD].trees.nodes == forest.trees.nodes).all()
    assert (
        together[2].trees.nodes == alone.trees.nodes
    ).all() and alone.summary.max_label < 100


def test_the_upper_levels_of_a_deep_forest_are_a_shallow_one(rows, forest):
    deep = PointsForest.fit(
        rows, settings=ForestSettings(trees=3, max_depth=9, min_leaf_rows=3)
    )
    both = (
        deep.vocabulary.locate(rows)
        .select(deep.prediction(depth=5), forest.prediction())
        .collect()
    )
    assert all(cut == shallow for cut, shallow in both)


def test_bitmaps_lead_every_row_to_the_node_that_walking_does(rows):
    deep = PointsForest.fit(rows, settings=ForestSettings(trees=2, max_depth=10))
    table = (
        deep.vocabulary.locate(rows)
        .select(*NUMERIC_FEATURES, *PLACE_COLUMNS.values())
        .toPandas()[:-3]
    )
    columns = ColumnarRows(
        [table[name].to_numpy() for name in table], len(NUMERIC_FEATURES)
    )
    for steps in range(11):
        reached, groups = deep.trees.group(1, columns, steps)
        assert (
            reached[groups]
            == deep.trees.route(1, table.to_numpy(float), len(NUMERIC_FEATURES), steps)
        ).all()


def test_the_export_looks_up_only_the_names_of_categories_that_are_split_on(
    rows, forest
):
    with mock.patch("roundstats.ml.model.join_lookup", wraps=join_lookup) as join:
        splits = (
            PointsModel(forest, learn_categories(rows))
            .node_table()
            .dropna(subset="feature_index")
            .collect()
        )
    tested = {
        split.feature_index
        for split in splits
        if split.feature_name not in NUMERIC_FEATURES
    }
    assert all(split.feature_name for split in splits) and join.call_args.args[
        1
    ].n_rows == len(tested)


def test_the_exported_nodes_know_rare_players_and_predict_like_the_model(
    spark, medium_data, tmp_path
):
    nodes = training.export_forest_nodes(
        spark, medium_data, output=str(tmp_path)
    ).toPandas()
    vocabulary = pd.DataFrame(run_sql(ONE_HOT_VOCABULARY_SQL, medium_data))
    encoded = pd.DataFrame(run_sql(ENCODE_FEATURES_SQL, medium_data))
    used = vocabulary.merge(nodes[["feature_index", "feature_name"]].drop_duplicates())
    assert (
        (used.column_name == "apelido") & (used.n_rows < len(encoded) / 100)
    ).sum() >= 10
    assert (
        sorted(set(nodes.tree_no)) == list(range(1, 101))
        and nodes.left_node.isna().sum() > 100 * 128
    )

    some = encoded.dropna().sort_values("row_id").head(30)
    predictions = np.zeros(len(some))
    for _, tree in nodes.groupby("tree_no"):
        by_number = {node.node_no: node for node in tree.itertuples()}
        for number, features in enumerate(to_dense_matrix(some, some.width.iloc[0])):
            node = by_number[0]
            while pd.notna(node.feature_index):
                left = by_number[node.left_node]
                right = by_number[node.right_node]
                assert node.weight == left.weight + right.weight
                node = (
                    left
                    if features[int(node.feature_index)] <= node.threshold
                    else right
                )
            predictions[number] += node.value / 100
    examples = read_examples(spark, medium_data, TRAINING_SEASONS).where(
        F.col("row_id").isin(some.row_id.tolist())
    )
    scored = (
        PointsModel.load(spark, f"{tmp_path}/model")
        .score(examples)
        .toPandas()
        .sort_values("row_id")
    )
    assert predictions == pytest.approx(scored.prediction.to_numpy())
