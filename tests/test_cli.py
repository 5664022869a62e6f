"""Tests for the command-line interface."""

import subprocess
import sys
from datetime import timedelta
from pathlib import Path

import pytest

from feedgauge import cli
from feedgauge.operators.monitoring.bands import BandRule
from feedgauge.plans.settings import PAIRS, HISTORICAL_PERIOD, TEST_PERIOD
from tests.building import view
from tests.comparing import collect_sorted_tuples


def parse_cli_args(command_line):
    return cli.build_parser().parse_args(
        f"{command_line} --data in --warehouse out".split()
    )


def test_parses_options_into_typed_values():
    options = parse_cli_args(
        "linearized-test --period 2022-09-03..2022-09-09 --pairs 1v2 0v3"
    )
    assert (options.period, tuple(options.pairs)) == (TEST_PERIOD, PAIRS)
    assert (
        parse_cli_args("slices-backfill --period ..2022-09-18").period
        == HISTORICAL_PERIOD
    )

    options = parse_cli_args(
        "stream-alerts --dashboard-link https://example.com --interval 1.5 --rule 4,12"
    )
    assert (options.interval, options.rule) == (timedelta(seconds=90), BandRule(4, 12))
    assert not hasattr(options, "grace")


@pytest.mark.parametrize(
    "line",
    ["slices", "slices --run-date monday", "slices-backfill --period 2022-09-03"],
)
def test_rejects_missing_or_malformed_date(line):
    with pytest.raises(SystemExit):
        parse_cli_args(line)


@pytest.mark.parametrize("command", ["query", *cli.COMMANDS])
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "--data" in capsys.readouterr().out
