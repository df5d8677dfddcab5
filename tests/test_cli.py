"""Test the command-line interface end to end."""

from __future__ import annotations

import pytest

from kerbline import cli
from kerbline.model.events import current_state, parse_reports
from kerbline.sources.tables import read_table


@pytest.fixture
def run(lake, capsys):
    """Provide a function that runs a CLI command against the lake, checks its exit status and returns its stdout."""

    def run_command(command: str, *args: str, status: int = 0) -> str:
        assert (
            cli.main([command, "--root", lake.root, "--database", lake.database, *args])
            == status
        )
        return capsys.readouterr().out

    return run_command


def test_reports_run_by_name(spark, small_sample, capsys):
    assert cli.main(["report", "hourly_poll_outcomes", "--data", small_sample]) == 0
    assert "malformed" in capsys.readouterr().out


def test_help_prints_usage_and_exits_successfully(capsys):
    for args in (["--help"], ["report", "--help"], ["stream", "--help"]):
        with pytest.raises(SystemExit, match="0"):
            cli.main(args)
    assert "nearest_vacant_to_point" in capsys.readouterr().out
