import pytest

from roundstats import cli
from roundstats.catalog import JOBS
from roundstats.sources.stored import read_versioned_table


def run(spark, *argv: str) -> None:
    cli.run(spark, cli.build_parser().parse_args(argv))


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--save-to" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, small_data, tmp_path):
    run(
        spark,
        "value_ranking",
        small_data,
        "--seasons",
        "2022",
        "2023",
        "--length",
        "3",
        "--save-to",
        str(tmp_path),
    )
    assert read_versioned_table(spark, str(tmp_path)).count() == 3


def test_settings_fields_are_exposed_as_options(spark, small_data, capsys):
    run(spark, "feature_importance", small_data, "--trees", "1", "--max-depth", "0")
    assert capsys.readouterr().out.count(" 0.0|") == 8


def test_job_that_writes_tables_requires_output_option(small_data, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["load_seasons", small_data])
    assert "--output" in capsys.readouterr().err


def test_nullable_options_accept_none():
    args = cli.build_parser().parse_args(
        [
            "resume_season_load",
            "in",
            "--output",
            "out",
            "--cutoffs",
            "2024-01-01",
            "none",
        ]
    )
    assert args.cutoffs == ["2024-01-01", None]


def test_boolean_options_are_flags():
    command = ["curate_appearances", "in", "--output", "out"]
    assert cli.build_parser().parse_args([*command, "--transliterate"]).transliterate
    assert not cli.build_parser().parse_args(command).transliterate
