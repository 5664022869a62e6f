"""Command-line interface that runs a corpus query on a data directory and writes the result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedgauge.llm import queries
from feedgauge.session import build_session

Query = Callable[[SparkSession, str], DataFrame]

COMMANDS: dict[str, Query] = {
    "substrings": queries.repeated_substrings,
    "lines": queries.repeated_lines,
    "near-duplicates": queries.near_duplicates,
    "benchmark-overlap": queries.benchmark_overlap,
    "language-model": queries.language_model_scores,
    "quality": queries.quality_verdicts,
    "toxicity": queries.toxicity_scores,
    "licenses": queries.license_report,
    "pseudonymize": queries.pseudonymized_texts,
    "mix": queries.source_mix,
}


def run_and_write(
    commands: Mapping[str, Query], argv: Sequence[str] | None = None
) -> None:
    """Run the command named in ``argv`` and write Parquet. Fails if the output directory exists."""
    parser = argparse.ArgumentParser()
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in commands.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--out", required=True, help="a new folder for the Parquet result"
        )
    args = parser.parse_args(argv)
    spark = build_session(f"feedgauge corpus {args.command}")
    commands[args.command](spark, args.data).write.parquet(args.out)
