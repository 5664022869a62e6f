"""Command-line interface: one subcommand per job or stream, plus ``query`` for built-in queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from feedgauge.functions.periods import Period
from feedgauge.jobs import (
    alerts,
    dashboards,
    delivery,
    experiments,
    ingest,
    report,
    slices,
    upkeep,
)
from feedgauge.operators.experiments.comparisons import ArmPair
from feedgauge.operators.monitoring.bands import BandRule
from feedgauge.plans.catalog import PLANS
from feedgauge.session import build_session
from feedgauge.sources.inputs import CatalogInputs, Inputs
from feedgauge.sources.warehouse import Warehouse
from feedgauge.streaming import audience, etl, monitoring
from feedgauge.streaming.batches import await_queries
from feedgauge.streaming.experiments import start_experiment_monitor

# Each function takes the inputs and the warehouse; its remaining parameters become CLI options.
COMMANDS: dict[str, Callable] = {
    "ingest-feed": ingest.ingest_feed_exports,
    "ingest-messages": ingest.ingest_message_exports,
    "log-quality": upkeep.check_log_quality,
    "compact-feed": upkeep.compact_feed,
    "first-seen": upkeep.update_first_seen,
    "attribute-history": upkeep.update_attribute_history,
    "slices": slices.load_daily_slices,
    "slices-backfill": slices.backfill_slices,
    "slices-name": slices.name_slices,
    "slices-merge": slices.merge_arrivals,
    "slices-replay": slices.replay_slice_runs,
    "slices-reconcile": slices.reconcile_slices,
    "report": report.run_daily_report,
    "alerts": alerts.run_anomaly_alerts,
    "outbox": alerts.fill_outbox,
    "delivery-log": delivery.update_delivery_log,
    "delivery-due": delivery.list_parts_due,
    "dashboard-today": dashboards.refresh_today,
    "dashboard-history": dashboards.refresh_history,
    "dashboard-retention": dashboards.refresh_retention,
    "dashboard-campaigns": dashboards.refresh_campaigns,
    "audience-sketches": dashboards.refresh_audience_sketches,
    "split-check": experiments.run_split_check,
    "power-check": experiments.run_power_check,
    "ab-test": experiments.run_ab_test,
    "linearized-test": experiments.run_linearized_test,
    "stream-metrics": monitoring.start_live_metrics,
    "stream-closed-buckets": monitoring.start_closed_feed_buckets,
    "stream-alerts": monitoring.start_alerts,
    "stream-slices": etl.start_daily_slices,
    "stream-clean-messages": etl.start_clean_messages,
    "stream-shared-audience": audience.start_shared_audience,
    "stream-cohorts": audience.start_live_cohorts,
    "stream-experiments": start_experiment_monitor,
}


def period(text: str) -> Period:
    """Parse an inclusive date range such as ``2022-09-03..2022-09-09``."""
    first_day, last_day = (
        date.fromisoformat(day) if day else None for day in text.split("..")
    )
    return Period.days(first_day, last_day)


def arm_pair(text: str) -> ArmPair:
    """Parse a control and treatment pair such as ``1v2``."""
    return ArmPair(*map(int, text.split("v")))


def band_rule(text: str) -> BandRule:
    """Parse a ``SIGMAS,WINDOW`` alert rule such as ``3,6``."""
    sigmas, window = text.split(",")
    return BandRule(float(sigmas), int(window))


def minutes(text: str) -> timedelta:
    """Parse a duration in minutes."""
    return timedelta(minutes=float(text))


def assignment(text: str) -> tuple[str, str]:
    """Parse a ``key=value`` pair."""
    key, value = text.split("=", 1)
    return key, value


_PERIOD_ARG = {
    "type": period,
    "metavar": "FIRST..LAST",
    "help": "UTC days; either end may be left out",
}
_TIMESTAMP_ARG = {
    "type": datetime.fromisoformat,
    "metavar": "TIME",
    "help": "ISO time, UTC by default",
}
_ARM_PAIR_ARG = {
    "type": arm_pair,
    "metavar": "CONTROLvTREATMENT",
    "help": "two arms, such as 1v2",
}
_MINUTES_ARG = {"type": minutes, "metavar": "MINUTES"}
_KEY_VALUE_ARG = {"type": assignment, "action": "append", "default": []}

_OPTIONS = {
    "run_date": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "the day of the run",
    },
    "run_time": _TIMESTAMP_ARG,
    "since": _TIMESTAMP_ARG,
    "until": _TIMESTAMP_ARG,
    "period": _PERIOD_ARG,
    "pre_period": _PERIOD_ARG,
    "test_period": _PERIOD_ARG,
    "arms": _ARM_PAIR_ARG,
    "pairs": _ARM_PAIR_ARG | {"nargs": "+"},
    "seed": {"type": int, "help": "the same seed gives the same draws"},
    "losses": {
        "type": int,
        "nargs": "+",
        "metavar": "PERCENT",
        "help": "shares of likes to drop",
    },
    "sql_name": {
        "metavar": "NAME",
        "help": "the name under which SQL users see the table",
    },
    "rule": {
        "type": band_rule,
        "metavar": "SIGMAS,WINDOW",
        "help": "the alert band; default 3,6",
    },
    "fill_gaps": {"action": "store_true", "help": "judge empty quarter-hours as zero"},
    "dashboard_link": {"metavar": "URL", "help": "the link that alert texts end with"},
    "interval": _MINUTES_ARG
    | {"help": "keep running at this interval instead of catching up once"},
    "grace": _MINUTES_ARG
    | {"help": "how long a finished quarter-hour still takes events"},
    "late_limit": _MINUTES_ARG
    | {"help": "free state, and ignore events, older than this"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="feedgauge")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    common_parser.add_argument(
        "--conf", **_KEY_VALUE_ARG, metavar="KEY=VALUE", help="override a Spark setting"
    )

    query_parser = subparsers.add_parser(
        "query",
        parents=[common_parser],
        help="Run a ready-made query.",
        epilog="\n".join(
            f"{name:30}{inspect.getdoc(plan)}" for name, plan in PLANS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=PLANS, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )

    for name, handler in COMMANDS.items():
        description = inspect.getdoc(handler)
        command_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        source_group = command_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--data", help="the folder of input tables")
        source_group.add_argument(
            "--database", help="the catalog database of input tables"
        )
        command_parser.add_argument(
            "--table",
            **_KEY_VALUE_ARG,
            metavar="NAME=PLACE",
            help="read one input from elsewhere",
        )
        command_parser.add_argument(
            "--warehouse", required=True, help="the folder of stored results"
        )
        for parameter in list(inspect.signature(handler).parameters.values())[2:]:
            command_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, then print its first result rows or await its streaming queries."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedgauge").setLevel(logging.INFO)
    spark = build_session(f"feedgauge {args.command}", settings=dict(args.conf))
    if args.command == "query":
        result = PLANS[args.name](spark, args.data)
    else:
        inputs_cls = CatalogInputs if args.database else Inputs
        inputs = inputs_cls(
            spark, args.database or args.data, elsewhere=dict(args.table)
        )
        warehouse = Warehouse(spark, args.warehouse)
        command_kwargs = {
            name: value for name, value in vars(args).items() if name in _OPTIONS
        }
        result = COMMANDS[args.command](inputs, warehouse, **command_kwargs)

    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=60)
    else:
        await_queries(result)
