import pytest

from roundstats import cli
from roundstats.llm.__main__ import PARSER, REPORTS
from roundstats.sources.stored import read_versioned_table
from tests.support import read_table_rows


@pytest.mark.parametrize("report", REPORTS)
def test_every_report_prints_help(report, capsys):
    with pytest.raises(SystemExit):
        PARSER.parse_args([report.__name__, "--help"])
    assert "--save-to" in capsys.readouterr().out


def test_keyword_arguments_are_exposed_as_cli_options():
    assert (
        PARSER.parse_args(["near_copies", "in", "--threshold", "0.9"]).threshold == 0.9
    )


def test_save_to_writes_report_as_versioned_table(spark, small_data, tmp_path):
    cli.run(
        spark,
        PARSER.parse_args(
            ["conversation_digests", small_data, "--save-to", str(tmp_path)]
        ),
    )
    [(n_turns,)] = (
        read_versioned_table(spark, str(tmp_path)).groupBy().sum("n_turns").collect()
    )
    assert n_turns == len(read_table_rows(small_data, "conversations"))
