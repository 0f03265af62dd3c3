import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roundstats.ml.encoding import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from roundstats.ml.evaluation import compute_metrics_by_position
from roundstats.ml.forest import ForestSettings, NoTrainingRowsError, PointsForest
from roundstats.ml.model import PointsModel
from roundstats.ml.splitting import assign_split
from roundstats.plans import scoring, training
from roundstats.plans.curation_sql import CURATE_APPEARANCES_SQL
from roundstats.plans.inputs_sql import ROUND_APPEARANCES_CTES
from tests import by_hand
from tests.made_up import lines
from tests.support import assert_same_rows, collect_rows, run_sql, write_tables

NUMERIC_FEATURE_NAMES = list(NUMERIC_FEATURES)


def appearances(data_dir) -> pd.DataFrame:
    return pd.DataFrame(run_sql(CURATE_APPEARANCES_SQL, data_dir))


def r2(pdf: pd.DataFrame) -> float:
    pdf = pdf.dropna(subset=[LABEL, "prediction"])
    return 1 - ((pdf[LABEL] - pdf.prediction) ** 2).mean() / pdf[LABEL].var(ddof=0)


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic data whose label depends only on one frequent nickname and a null club; other nicknames are unique."""
    df = spark.range(30_000).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, 'craque', concat('atleta_', id)) AS apelido",
        "nullif(id % 5, 0) AS clube_id",
        "'mei' AS posicao_id",
        "if(id % 3 = 0, 10D, 0D) + if(id % 5 = 0, 2D, 0D) AS pontos_num",
        *(
            f"double(pmod(hash(id, '{name}'), 10)) AS {name}"
            for name in NUMERIC_FEATURE_NAMES
        ),
    )
    return assign_split(df)


def test_forest_finds_signal_in_high_cardinality_features(planted):
    forest = PointsForest.fit(planted, settings=ForestSettings(trees=21, max_depth=3))
    assert forest.n_trees == 21 and forest.vocabulary.width == 5 + 20_001 + 5 + 1
    assert r2(forest.predict(planted).toPandas()) > 0.999
    importance = forest.importance_by_column()
    assert importance["apelido"] > 0.9 and importance["apelido"] + importance[
        "clube_id"
    ] == pytest.approx(1)


def test_model_is_independent_of_test_split_and_partitioning(planted):
    noisy_df = planted.where("row_id < 2000").withColumn(
        LABEL, F.col(LABEL) + F.sin("row_id")
    )
    corrupted_df = noisy_df.withColumn(
        LABEL, F.when(F.col("split") == "test", 1e6).otherwise(F.col(LABEL))
    ).repartition(3)
    forest_a, forest_b = (
        PointsModel.fit(df, ForestSettings(trees=3, max_depth=4)).forest
        for df in (noisy_df, corrupted_df)
    )
    assert_same_rows(
        forest_a.predict(noisy_df), collect_rows(forest_b.predict(noisy_df))
    )


def test_save_overwrites_previous_model_and_preserves_predictions(
    spark, planted, tmp_path
):
    noisy_df = planted.withColumn(LABEL, F.col(LABEL) + F.sin("row_id"))
    PointsModel.fit(planted.limit(100), ForestSettings(trees=1, max_depth=1)).save(
        str(tmp_path)
    )
    model = PointsModel.fit(noisy_df, ForestSettings(trees=30, max_depth=4))
    model.save(str(tmp_path))
    sample_df = noisy_df.where("row_id < 500")
    assert_same_rows(
        PointsModel.load(spark, str(tmp_path)).score(sample_df),
        collect_rows(model.score(sample_df)),
        tolerance=0,
    )


def test_fit_raises_without_usable_rows(planted):
    with pytest.raises(NoTrainingRowsError):
        PointsForest.fit(planted.withColumn("media_num", F.lit(None).cast("double")))


def test_training_from_round_files(spark, medium_data, tmp_path):
    metrics = training.train_points_model(spark, medium_data, output=f"{tmp_path}/out")
    metrics = metrics.toPandas().set_index("evaluation")
    records = [
        record | {"row_id": i}
        for i, record in enumerate(by_hand.read_file_records(medium_data))
    ]
    curated_pdf = appearances(write_tables(tmp_path / "panel", player_rounds=records))
    n_usable = len(curated_pdf.dropna(subset=[LABEL, *NUMERIC_FEATURE_NAMES]))
    holdout = metrics.loc["holdout"]
    folds = metrics.drop("holdout")
    assert sorted(folds.index) == [f"fold_{fold_no}" for fold_no in range(1, 6)]
    assert set(metrics.n_usable) == {n_usable} and set(metrics.n_unusable) == {
        len(curated_pdf) - n_usable
    }
    assert holdout.n_fit + holdout.n_scored == n_usable
    assert abs(holdout.n_scored / n_usable - 0.3) <= 2 / np.sqrt(n_usable)
    assert (
        set(folds.n_fit + folds.n_scored) == {holdout.n_fit} == {folds.n_scored.sum()}
    )
    assert (metrics.r2 > 0.85).all()
    assert PointsModel.load(spark, f"{tmp_path}/out/model").forest.n_trees == 100


def test_feature_importance_reveals_target_leakage(spark, medium_data):
    result = (
        training.feature_importance(spark, medium_data)
        .toPandas()
        .set_index("column_name")
    )
    curated_pdf = appearances(medium_data)
    feature_counts = dict.fromkeys(NUMERIC_FEATURE_NAMES, 1) | {
        name: curated_pdf[name].nunique(dropna=False) for name in CATEGORICAL_FEATURES
    }
    assert result.n_features.to_dict() == feature_counts
    assert (
        result.importance.sum() == pytest.approx(1) and (result.importance >= 0).all()
    )
    assert (
        result.importance[["benefit_ratio", "preco_inicial", "variacao_num"]].sum()
        > 0.6
    )
    assert result.importance["rodada_id"] < 0.05


def test_forecast_outperforms_mean_baseline(spark, medium_data):
    result = training.forecast_current_season(spark, medium_data).toPandas()
    usable_pdf = appearances(medium_data).dropna(
        subset=[LABEL, "rodada_id", "preco_inicial"]
    )
    assert (
        sorted(result.row_id) == sorted(usable_pdf[usable_pdf.year == 2024].row_id)
        and result.prediction.notna().all()
    )
    assert result.baseline.to_numpy() == pytest.approx(
        usable_pdf[usable_pdf.year < 2024][LABEL].mean()
    )
    assert ((result.prediction - result[LABEL]) ** 2).mean() < 0.9 * (
        (result.baseline - result[LABEL]) ** 2
    ).mean()


def test_forecast_identifies_top_scorers_among_equally_frequent_players(
    spark, tmp_path
):
    records = [
        {
            "year": year,
            "apelido": f"p{athlete_id}",
            "atleta_id": athlete_id,
            "rodada_id": round_no,
            "pontos_num": 20.0 if athlete_id < 4 else 2.0,
        }
        for year in (2022, 2023, 2024)
        for athlete_id in range(100)
        for round_no in range(1, 31)
    ]
    result = training.forecast_current_season(
        spark, write_tables(tmp_path, player_rounds=lines(*records))
    ).toPandas()
    assert ((result.prediction - result[LABEL]) ** 2).mean() < 0.01 * (
        (result.baseline - result[LABEL]) ** 2
    ).mean()


def test_form_features_capture_signal_missing_from_price(spark, tmp_path):
    rng = np.random.default_rng(2)
    records = [
        {
            "year": year,
            "atleta_id": athlete_id,
            "rodada_id": round_no,
            "pontos_num": athlete_id % 10 + rng.normal(),
        }
        for year in (2023, 2024)
        for athlete_id in range(60)
        for round_no in range(1, 11)
    ]
    data_dir = write_tables(
        tmp_path, player_rounds=lines(*records, *records[-5:], {"atleta_id": None})
    )
    metrics = (
        training.forecast_with_form(spark, data_dir).toPandas().set_index("features")
    )
    assert set(metrics.n_fit) == {540} and set(metrics.n_scored) == {545}
    # Label noise caps r2 near 0.89, so a higher score would mean a round's points leaked into its own features.
    assert (
        metrics.r2["price"] < 0.05
        and metrics.r2[["form", "both"]].between(0.75, 0.9).all()
    )


def test_forecast_is_empty_without_prior_seasons(spark, tmp_path):
    assert training.forecast_current_season(
        spark, write_tables(tmp_path, player_rounds=lines({}, {}))
    ).isEmpty()


def test_forecast_with_single_training_row(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, player_rounds=lines({"year": 2023, "pontos_num": 0.1}, {})
    )
    expected = [{"row_id": 2, "pontos_num": 5.0, "baseline": 0.1, "prediction": 0.1}]
    assert collect_rows(training.forecast_current_season(spark, data_dir)) == expected


def test_current_round_scoring_meets_r2_threshold(spark, medium_data):
    assert r2(scoring.score_current_round(spark, medium_data).toPandas()) > 0.85


def test_scoring_flags_unseen_categories_and_skips_incomplete_rows(
    spark, awkward_data, saved_model
):
    curated_rows = run_sql(CURATE_APPEARANCES_SQL, awkward_data)
    categories = {
        name: {row[name] for row in curated_rows} for name in CATEGORICAL_FEATURES
    }
    expected = [
        {name: row[name] for name in ("row_id", "apelido", "atleta_id", LABEL)}
        | {"unseen": any(row[name] not in seen for name, seen in categories.items())}
        | {"prediction": all(row[name] is not None for name in NUMERIC_FEATURE_NAMES)}
        for row in run_sql(
            f"WITH {ROUND_APPEARANCES_CTES} FROM round_appearances", awkward_data
        )
    ]
    assert (
        {row["unseen"] for row in expected}
        == {row["prediction"] for row in expected}
        == {True, False}
    )
    scored_df = scoring.score_current_round(spark, awkward_data, model=saved_model)
    assert_same_rows(
        scored_df.withColumn("prediction", F.col("prediction").isNotNull()), expected
    )


def test_market_forecasts_correlate_with_price(spark, medium_data):
    result = scoring.score_market(spark, medium_data)
    expected = [
        {
            "atleta_id": record["atleta_id"],
            "posicao_id": by_hand.label(record["posicao_id"]),
            "next_round": (
                None if record["rodada_id"] is None else record["rodada_id"] + 1
            ),
            "preco_inicial": record["preco_num"],
            "prediction": None not in (record["rodada_id"], record["preco_num"]),
        }
        for record in by_hand.newest_records(medium_data)
    ]
    assert_same_rows(
        result.drop("apelido").withColumn(
            "prediction", F.col("prediction").isNotNull()
        ),
        expected,
    )
    forecasts = result.toPandas()
    assert forecasts.prediction.corr(forecasts.preco_inicial) > 0.5
    assert abs(forecasts.prediction.mean() - appearances(medium_data)[LABEL].mean()) < 1


def test_category_effects_match_closed_form_ridge_solution(spark, data_dir):
    rows = [
        row
        for row in run_sql(CURATE_APPEARANCES_SQL, data_dir)
        if None not in map(row.get, (LABEL, *CATEGORICAL_FEATURES))
    ]
    terms = sorted(
        {(name, str(row[name])) for row in rows for name in CATEGORICAL_FEATURES}
    )
    term_index = {term: i for i, term in enumerate(terms)}
    design = np.zeros((len(rows), len(terms)))
    for i, row in enumerate(rows):
        design[
            i, [term_index[name, str(row[name])] for name in CATEGORICAL_FEATURES]
        ] = 1
    points = np.array([row[LABEL] for row in rows])
    effects = np.linalg.solve(
        design.T @ design + 15 * np.eye(len(terms)), design.T @ (points - points.mean())
    )
    expected = [
        {
            "column_name": name,
            "category": category,
            "n_rows": int(count),
            "adjusted_points": float(points.mean() + effect),
        }
        for (name, category), count, effect in zip(terms, design.sum(axis=0), effects)
    ]
    assert_same_rows(
        training.category_point_effects(spark, data_dir), expected, tolerance=0.002
    )


@pytest.mark.parametrize(
    ("predictions", "expected"), [((0.1, 0.1, 0.1), 1.0), ((0.1, 0.1, 0.2), 0.0)]
)
def test_r2_with_constant_label(spark, predictions, expected):
    df = spark.createDataFrame(
        [("7", 0.1, value) for value in predictions],
        f"posicao_id string, {LABEL} double, guess double",
    )
    assert [
        (row["scope"], row["r2"])
        for row in collect_rows(compute_metrics_by_position(df, "guess"))
    ] == [("all", expected)]
