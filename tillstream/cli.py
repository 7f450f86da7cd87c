"""The command line: run streaming jobs or a plan, list both, and refill or compact a table."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from tillstream.config import ConfigError, Deployment, load_secret_key
from tillstream.operators.maintenance import backfill
from tillstream.plans.catalog import PLANS
from tillstream.session import build_session
from tillstream.sinks.daily import DEFAULT_ROWS_PER_FILE, DailyTable
from tillstream.streaming.app import start_all
from tillstream.streaming.catalog import JOB_GROUPS, JOBS, start_job
from tillstream.streaming.monitor import ProgressMonitor


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Plan-specific options, as name -> (argument type, help text).
_PLAN_OPTIONS = {
    "target": (str, "where the plan keeps its tables"),
    "first_day": (date.fromisoformat, "first day to backfill"),
    "last_day": (date.fromisoformat, "last day to backfill"),
    "min_items": (int, "different items that raise a cart alert"),
    "cut": (_parse_timestamp, "learn only from events before this time"),
    "test_from": (_parse_timestamp, "hold out the verdicts from this time on"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(args)
    except ConfigError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_plan_option(
        subparser: argparse.ArgumentParser, name: str, **kwargs
    ) -> None:
        arg_type, help_text = _PLAN_OPTIONS[name]
        subparser.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, help=help_text, **kwargs
        )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument(
        "jobs", nargs="+", choices=[*JOB_GROUPS, *JOBS], metavar="JOB"
    )
    stream_parser.add_argument(
        "--config", required=True, help="a TOML file like examples/shop.toml"
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="stop at the topic's present end"
    )
    stream_parser.add_argument(
        "--drain",
        action="store_true",
        help="like --once, then release all that waits for late records; final for the checkpoint",
    )

    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument(
        "--config", required=True, help="a TOML file that names the topic"
    )
    add_plan_option(backfill_parser, "target", required=True)
    add_plan_option(backfill_parser, "first_day")
    add_plan_option(backfill_parser, "last_day")

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument(
        "--table", required=True, help="the folder of an output stored by_day"
    )
    compact_parser.add_argument(
        "--file-rows", type=int, default=DEFAULT_ROWS_PER_FILE, help="rows per file"
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument("plan", choices=PLANS, metavar="PLAN")
    run_parser.add_argument(
        "--data", required=True, help="the folder of the shop's tables"
    )
    run_parser.add_argument(
        "--output", help="a new folder for the result; otherwise some rows are shown"
    )
    for name in _PLAN_OPTIONS:
        add_plan_option(run_parser, name)

    add_command("list", _list)
    return parser


def _stream(args: argparse.Namespace) -> None:
    """Run streaming jobs as one application. 'core' and 'prompt' each stand for four of them."""
    deployment = Deployment(build_session(), args.config)
    requested_jobs = (name for job in args.jobs for name in JOB_GROUPS.get(job, [job]))
    job_names = list(dict.fromkeys(requested_jobs))
    once = args.once or args.drain
    app = deployment.app(job_names[0], once)

    def run_jobs() -> None:
        progress_sink = deployment.optional_sink("progress")
        queries = start_all(
            partial(start_job, deployment, name, once) for name in job_names
        )
        ProgressMonitor(app, queries, progress_sink).watch()

    run_jobs()
    if args.drain:
        app.close_input()
        run_jobs()


def _backfill(args: argparse.Namespace) -> None:
    """Load the topic, or some days of it, into a redacted events table stored by day."""
    deployment = Deployment(build_session(), args.config)
    backfill(
        deployment.topic().read(deployment.spark),
        args.target,
        args.first_day,
        args.last_day,
    )


def _compact(args: argparse.Namespace) -> None:
    """Merge the small files of a table stored by day, and print the folders that can then go."""
    for obsolete_dir in DailyTable(build_session(), args.table).compact(args.file_rows):
        print(obsolete_dir)


def _run(args: argparse.Namespace) -> None:
    """Run a plan over a folder of the shop's tables."""
    plan = PLANS[args.plan]
    plan_params = inspect.signature(plan).parameters
    options = {
        name: value
        for name in _PLAN_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := sorted(options.keys() - plan_params.keys()):
        raise ConfigError(f"{args.plan} does not take {', '.join(unsupported)}")
    if "key" in plan_params:
        options["key"] = load_secret_key()
    result_df = plan(build_session(), args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _list(args: argparse.Namespace) -> None:
    """List the streaming jobs and the plans."""
    for title, registry in (("Streaming jobs", JOBS), ("Plans", PLANS)):
        print(f"{title}:")
        for name, function in registry.items():
            print(f"  {name:33}{inspect.getdoc(function).splitlines()[0]}")
