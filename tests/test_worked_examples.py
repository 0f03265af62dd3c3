"""Report tests on small panels with hand-computed expected values."""

import itertools
import math
from datetime import timedelta

import pytest

from roundstats.catalog import JOBS
from tests.made_up import START_TIME, lines
from tests.support import write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given rows and returns a set of tuples with floats rounded."""
    run_counter = itertools.count()

    def run_job(
        job_name: str,
        panel_rows: list[dict],
        current_round_rows: list[dict] = (),
        **options
    ) -> set[tuple]:
        run_dir = tmp_path / str(next(run_counter))
        data_dir = write_tables(
            run_dir,
            player_rounds=lines(*panel_rows),
            current_round=lines(*current_round_rows),
        )
        return {
            round_floats(*row)
            for row in JOBS[job_name](spark, data_dir, **options).collect()
        }

    return run_job


def round_floats(*values) -> tuple:
    return tuple(
        round(value, 9) if isinstance(value, float) else value for value in values
    )


def make_game_row(
    name: str, round_no: int, points: float | None, price: float = 10.0, **overrides
) -> dict:
    """Build a game row for a forward with no price change. The athlete ID comes from the name's first letter (a = 1)."""
    base_fields = {
        "apelido": name,
        "atleta_id": ord(name[0].lower()) - 96,
        "rodada_id": round_no,
        "pontos_num": points,
    }
    return base_fields | {"preco_num": price, "variacao_num": 0.0} | overrides


# Prices 1, 2, 3 and points 1, 3, 2 give Sxx = Syy = 2 and Sxy = 1. The average (media_num) is twice the price.
THREE_PLAYER_ROWS = [
    make_game_row(name, 1, points, price, media_num=2 * price)
    for name, price, points in (("a", 1, 1), ("b", 2, 3), ("c", 3, 2))
]


def test_correlations_use_pairwise_complete_rows(run):
    actual = run(
        "correlation_matrix",
        [*THREE_PLAYER_ROWS, make_game_row("d", 1, None, 4, media_num=8.0)],
    )
    assert len(actual) == 16 and actual >= {
        ("pontos_num", "preco_inicial", 3, 0.5),
        ("preco_inicial", "pontos_num", 3, 0.5),
        ("media_num", "preco_inicial", 4, 1),
        ("pontos_num", "pontos_num", 3, 1),
        ("rodada_id", "rodada_id", 4, None),
    }
    corr_by_factor = {
        "rodada_id": None,
        "media_num": 0.5,
        "preco_inicial": 0.5,
        "variacao_num": None,
    }
    expected = {
        (2024, "ata", factor, 3, corr) for factor, corr in corr_by_factor.items()
    }
    assert run("correlations_by_season_position", THREE_PLAYER_ROWS) == expected


def test_linear_fits_by_position_and_overall(run):
    actual = run("position_fits", THREE_PLAYER_ROWS)
    assert len(actual) == 18 and {row for row in actual if row[3]} == {
        ("ata", "pontos_num", "preco_inicial", 3, 0.5, 1, 0.25),
        ("ata", "media_num", "preco_inicial", 3, 2, 0, 1),
        ("ata", "variacao_num", "pontos_num", 3, 0, 0, None),
    }
    assert run("price_average_fit", THREE_PLAYER_ROWS) == {
        ("all", 3, 2, 0, 1),
        ("gol", 0, None, None, None),
    }


def test_confidence_band_at_regression_line_endpoints(run):
    # The residuals are -0.5, 1 and -0.5, so the residual variance is 1.5.
    margin = 1.96 * math.sqrt(1.5 * (1 / 3 + 1 / 2))
    endpoints = [(0, 1, 1.5), (99, 3, 2.5)]
    expected = {
        round_floats(
            "ata", "pontos_num", "preco_inicial", n, x, y, y - margin, y + margin
        )
        for n, x, y in endpoints
    }
    assert run("fit_bands", THREE_PLAYER_ROWS) >= expected


def test_only_athlete_above_regression_line_is_underpriced(run):
    assert run("underpriced_players", THREE_PLAYER_ROWS, threshold=0) == {
        ("ata", 2, 1, 3, 2, 1)
    }


def test_baseline_r2_can_be_negative(run):
    # The baseline's absolute errors are 1, 1 and 4.
    assert run("baseline_r2", THREE_PLAYER_ROWS) == {
        round_floats(scope, 3, 1 - 18 / 2, math.sqrt(6), 2) for scope in ("all", "ata")
    }


def test_scatter_density_cell_indices_round_down(run):
    actual = run(
        "scatter_density",
        [
            make_game_row("a", 1, -0.1, 7.5),
            make_game_row("b", 1, -0.5, 7.9),
            make_game_row("c", 1, 0, 7.4999999999),
        ],
    )
    assert {row[3:] for row in actual if row[1] == "pontos_num"} == {
        (15, -1, 2),
        (15, 0, 1),
    }


def test_ranking_by_round_is_cumulative_and_includes_previous_season(run):
    games = [
        make_game_row("a", 9, 8, year=2023),
        make_game_row("a", 1, 4),
        make_game_row("b", 1, 10),
        make_game_row("b", 3, 6),
        make_game_row("a", 4, 18),
    ]
    assert run("value_ranking_by_round", games, threshold=1) == {
        (1, 1, "a", 2, 0.6),
        (3, 1, "b", 2, 0.8),
        (3, 2, "a", 2, 0.6),
        (4, 1, "a", 3, 1.0),
        (4, 2, "b", 2, 0.8),
    }


def test_zero_price_yields_infinite_mean_only_when_enabled(run):
    games = [
        make_game_row("a", 1, 2),
        make_game_row("a", 2, 2, 0.0),
        make_game_row("b", 1, 5),
        make_game_row("c", 1, 1, 0.0),
        make_game_row("c", 2, -1, 0.0),
    ]
    assert run("value_ranking", games, threshold=0, length=2) == {
        (1, "b", 1, 0.5, 5),
        (2, "a", 2, 0.2, 2),
    }
    ranking_with_inf = run(
        "value_ranking", games, threshold=0, length=2, infinite_when_free=True
    )
    assert ranking_with_inf == {(1, "a", 2, math.inf, 2), (2, "b", 1, 0.5, 5)}


def test_same_name_athletes_merge_in_leaderboard_but_not_in_position_ranking(run):
    games = [
        make_game_row("a", 1, 2),
        make_game_row("A", 1, 8, atleta_id=9),
        make_game_row("b", 1, 5),
        make_game_row("c", 1, None),
    ]
    expected_leaderboard = {
        (1, "a", 2, 0.5, 5, True),
        (2, "b", 1, 0.5, 5, False),
        (3, "c", 1, None, None, False),
    }
    assert run("value_leaderboard", games, threshold=1) == expected_leaderboard
    expected_by_position = {
        ("ata", 1, 9, "a", 1, 0.8, 8),
        ("ata", 2, 2, "b", 1, 0.5, 5),
    }
    assert (
        run("value_ranking_by_position", games, threshold=0, length=2)
        == expected_by_position
    )
    assert run("namesake_collisions", games) == {("a", 2, 2, 2, 1, 0.5)}


def test_season_value_change_is_null_after_skipped_season(run):
    games = [
        make_game_row("a", 1, points, year=year)
        for year, points in ((2021, 2), (2022, 4), (2022, 6), (2024, 1))
    ]
    expected = {
        (1, 2021, 1, 0.2, None, None),
        (1, 2022, 2, 0.5, 0.2, 0.3),
        (1, 2024, 1, 0.1, None, None),
    }
    assert run("season_value_change", games) == expected


def test_rollup_counts_athlete_at_two_clubs_once_per_season(run):
    assert run(
        "club_position_rollup",
        [make_game_row("a", 1, 2), make_game_row("a", 2, 4, clube_id=None)],
    ) == {
        ("position", 2024, 262, "ata", 1, 1, 2, 0.2),
        ("position", 2024, None, "ata", 1, 1, 4, 0.4),
        ("club", 2024, 262, None, 1, 1, 2, 0.2),
        ("club", 2024, None, None, 1, 1, 4, 0.4),
        ("season", 2024, None, None, 2, 1, 6, 0.3),
    }


def test_reports_duplicate_keys_corrections_and_price_discontinuities(run):
    corrected_at = START_TIME + timedelta(days=1)
    games = [
        make_game_row("a", 1, 5, 11, published_at=corrected_at),
        *[make_game_row("a", 1, 5)] * 2,
        make_game_row("a", 2, 5),
        make_game_row("a", 4, 5, 3),
    ]
    assert run("repeated_round_keys", games) == {
        (2024, 1, 1, 3, 2, START_TIME, corrected_at, 1)
    }
    assert run("price_continuity_breaks", games) == {(2024, 2, 1, 10, 11, -1)}


def test_reports_rows_dropped_by_curation(run):
    games = [
        make_game_row("Ana", 1, 5),
        make_game_row("b", 1, 5, media_num=0.0),
        make_game_row("Ana", 2, 5, entrou_em_campo=None),
    ]
    games += [
        make_game_row("Ana", 1, 5, year=2023),
        make_game_row("ANA", 2, 5, year=2023),
    ]
    games += [make_game_row("Ana", 3, 5, year=2023, clube_id=1)] * 2
    steps_with_drops = {row for row in run("curation_funnel", games) if row[3]}
    assert steps_with_drops == {
        (2023, 1, "club_not_current", 2, 2, 0.5),
        (2023, 2, "player_not_current", 1, 1, 0.25),
        round_floats(2024, 4, "flag_missing", 1, 2, 2 / 3),
        round_floats(2024, 5, "zero_mean", 1, 1, 1 / 3),
    }
    assert run("current_keys", games) == {
        ("apelido", "Ana", 2, 3),
        ("apelido", "b", 1, 0),
        ("clube_id", "262", 3, 2),
    }
    assert run("history_lost_to_spelling", games) == {(1, "ANA", "Ana", 1, True)}


# Player a is picked after round 1 but misses round 3. Player c was the best in 2023 but has no current-season row yet.
SEASON_ROWS = [
    make_game_row("a", 1, 8),
    make_game_row("b", 1, 2),
    make_game_row("a", 2, 6),
    make_game_row("b", 2, 2),
    make_game_row("b", 3, 3),
]
SEASON_ROWS += [make_game_row("c", 1, 90, year=2023)]
EXPECTED_BACKTEST_ROWS = {(2, 1, 0.8, 0.6, 0.4, 0.2), (3, 0, None, None, 0.3, None)}


@pytest.mark.parametrize(
    ("later", "its_round"),
    [
        ([], set()),
        (
            [make_game_row("c", 13, 0, entrou_em_campo=False)],
            {(13, 0, None, None, None, None)},
        ),
        ([make_game_row("a", 13, 1, media_num=-10.0)], {(13, 1, 0.7, 0.1, 0.1, 0)}),
    ],
)
def test_backtest_has_no_lookahead_bias(run, later, its_round):
    assert (
        run("value_pick_backtest", SEASON_ROWS + later, threshold=0, length=1)
        == EXPECTED_BACKTEST_ROWS | its_round
    )
