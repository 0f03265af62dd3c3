import math

import pytest
from pyspark.sql import functions as F

from roundstats.functions.values import benefit_ratio
from roundstats.operators.curation import curate, curate_round
from roundstats.operators.panel import standardize_current_round, union_rounds
from roundstats.plans.curation import curate_appearances, curation_rejects
from roundstats.plans.value import value_ranking
from roundstats.schema import FEED_COLUMNS, MissingColumnsError
from roundstats.sources.stored import read_versioned_table
from roundstats.sources.tables import read_panel
from tests.made_up import lines
from tests.support import collect_rows, write_tables

ZERO_SUM_ATHLETE = {"apelido": "Gonçalo", "atleta_id": 4}
PANEL = lines(
    {"apelido": "João Pedro"},
    {
        "apelido": "João Pedro",
        "year": 2023,
        "posicao_id": "ata",
        "preco_num": 7.0,
        "variacao_num": -1.0,
        "pontos_num": -2.0,
    },
    {
        "apelido": "João Pedro",
        "year": 2023,
        "atleta_id": 2,
        "clube_id": 263,
        "posicao_id": "3",
        "pontos_num": 2.5,
    },
    {"apelido": "João Pedro", "year": 2023, "clube_id": 999},
    {"apelido": "Joao Pedro", "year": 2023},
    {"apelido": "ANDRÉ", "atleta_id": 3, "clube_id": 263, "entrou_em_campo": False},
    {"apelido": "ANDRÉ", "atleta_id": 3, "clube_id": 263, "entrou_em_campo": None},
    ZERO_SUM_ATHLETE | {"media_num": 0.1},
    ZERO_SUM_ATHLETE | {"media_num": 0.2, "apelido": "GONCALO"},
    ZERO_SUM_ATHLETE | {"media_num": -0.3},
    ZERO_SUM_ATHLETE | {"media_num": math.nan},
    {"apelido": "Søren", "atleta_id": 5, "posicao_id": "7", "preco_num": 2.0},
    {"apelido": "Ñico", "atleta_id": 6, "media_num": None, "preco_num": math.inf},
    {"apelido": "Zé", "atleta_id": None, "media_num": 0.0},
    {"apelido": None, "atleta_id": 7, "clube_id": None, "media_num": 0.0},
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("panel"), player_rounds=PANEL)


def test_curation_keeps_and_normalizes_valid_rows(spark, data_dir, tmp_path):
    curate_appearances(spark, data_dir, output=str(tmp_path))
    curated_df = read_versioned_table(spark, f"{tmp_path}/appearances").select(
        "row_id", "apelido", "posicao_id", "preco_inicial", "benefit_ratio"
    )
    assert sorted(map(tuple, curated_df.collect())) == [
        (1, "joao_pedro", "ata", 10.0, 0.5),
        (2, "joao_pedro", "ata", 8.0, -0.25),
        (3, "joao_pedro", "zag", 10.0, 0.25),
        (12, "soren", "7", 0.0, None),
        (13, "nico", "ata", None, None),
        (14, "ze", "ata", 10.0, 0.5),
        (15, None, "ata", 10.0, 0.5),
    ]


def test_curation_reports_reject_reasons(spark, data_dir):
    assert {
        row["row_id"]: row["reason"]
        for row in collect_rows(curation_rejects(spark, data_dir))
    } == {
        4: "club_not_current",
        5: "player_not_current",
        6: "not_played",
        7: "flag_missing",
        **dict.fromkeys([8, 9, 10, 11], "zero_mean"),
    }


def test_current_season_is_configurable(spark, data_dir):
    curated_df = curate_appearances(
        spark, data_dir, seasons=[2023, 2024], current_season=2023
    )
    assert sorted(row["row_id"] for row in collect_rows(curated_df)) == [1, 2, 3, 4, 5]


def test_output_is_empty_without_current_season(spark, data_dir):
    assert curate_appearances(spark, data_dir, seasons=[2023]).isEmpty()


def test_transliteration_converts_non_latin_names(spark, tmp_path):
    panel_dir = write_tables(
        tmp_path,
        player_rounds=lines(
            {"apelido": "Жуков"}, {"apelido": "Zhukov"}, {"apelido": None}
        ),
    )
    curated_df = curate_appearances(spark, panel_dir, transliterate=True).orderBy(
        "row_id"
    )
    assert [row["apelido"] for row in collect_rows(curated_df)] == [
        "zhukov",
        "zhukov",
        None,
    ]


def test_error_lists_missing_columns(spark, data_dir):
    with pytest.raises(MissingColumnsError, match="preco_num, jogos_num"):
        curate(read_panel(spark, data_dir).drop("jogos_num", "preco_num"))


def test_ranking_groups_by_name_and_threshold_is_exclusive(spark, data_dir):
    [top_row] = collect_rows(value_ranking(spark, data_dir, threshold=2))
    assert tuple(top_row.values()) == (
        1,
        "joao_pedro",
        3,
        pytest.approx(0.5 / 3),
        pytest.approx(5.5 / 3),
    )
    assert value_ranking(spark, data_dir, threshold=3).isEmpty()


def test_ranking_sorts_nulls_last_and_breaks_ties_by_name(spark, data_dir):
    ranked_rows = collect_rows(
        value_ranking(spark, data_dir, threshold=0, length=3).orderBy("rank")
    )
    assert [row["apelido"] for row in ranked_rows] == ["ze", "joao_pedro", "nico"]


def test_curates_round_with_prefixed_column_names(spark, data_dir):
    prefixed_df = (
        read_panel(spark, data_dir)
        .filter("row_id = 5")
        .select(*(F.col(name).alias(f"atletas.{name}") for name in FEED_COLUMNS))
    )
    [row] = collect_rows(
        curate_round(
            standardize_current_round(
                prefixed_df.withColumn("atletas.clube.nota", F.lit(1.5)), 2031
            )
        )
    )
    assert (row["year"], row["apelido"], row["benefit_ratio"]) == (
        2031,
        "joao_pedro",
        0.5,
    )


def test_union_rounds_matches_columns_by_name(spark):
    first_df = spark.sql("SELECT 1 AS a, 2 AS b")
    second_df = spark.sql("SELECT 3 AS c, 4 AS a")
    assert list(
        map(tuple, union_rounds([first_df, second_df, first_df]).collect())
    ) == [
        (1, 2, None),
        (4, None, 3),
        (1, 2, None),
    ]


def test_benefit_ratio_can_be_infinite_for_zero_price(spark):
    ratios = (
        benefit_ratio(F.lit(points), F.lit(0.0), infinite_when_free=True)
        for points in (3.0, -3.0, 0.0)
    )
    assert tuple(spark.range(1).select(*ratios).first()) == (math.inf, -math.inf, None)
