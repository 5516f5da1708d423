"""Command-line interface: one subcommand per job, plus `query` to run named queries on a dataset or workspace."""

import argparse
import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import maintenance
from gaugeline.jobs.audit import audit_workspace, get_latest_records
from gaugeline.jobs.compaction import compact_landing
from gaugeline.jobs.dashboard import refresh_dashboard
from gaugeline.jobs.layers import run_bronze, run_gold, run_silver
from gaugeline.jobs.load_test import land_burst
from gaugeline.jobs.pipeline import run_cycle, run_pipeline
from gaugeline.jobs.risk import score_risk, train_risk
from gaugeline.jobs.setup import describe_views, set_up_workspace
from gaugeline.operators.explore import build_readings_overview
from gaugeline.operators.landed_files import build_file_inventory
from gaugeline.operators.synthetic import BurstConfig, generate_burst
from gaugeline.plans.catalog import QUERIES
from gaugeline.schemas import BREAKDOWNS, MINUTE_KEY, SENSORS
from gaugeline.session import build_session
from gaugeline.settings import Rules, Settings
from gaugeline.sources.dataset import StoredLayers
from gaugeline.sources.storage import file_stream_reader
from gaugeline.sources.table import ALL_DATES, DateRange
from gaugeline.sources.workspace import Workspace
from gaugeline.streaming import tickets
from gaugeline.streaming.followers import MONITORS


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        _print_report({name: inspect.getdoc(query) for name, query in QUERIES.items()})
        return
    spark = build_session(args.master)
    if args.command == "query":
        result = _run_query(spark, args)
    else:
        result = args.job(Workspace(spark, args.root, _build_settings(args)), args)
    if getattr(args, "output", None):
        result.write.parquet(args.output)
    else:
        _print_report(result)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="gaugeline",
        description="Machine telemetry pipelines and analytics on Apache Spark.",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as 'local[8]'; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_job(
        name: str, description: str, handler: Callable[[Workspace, Namespace], object]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=description,
            description=description,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(job=handler)
        _add_workspace_options(subparser)
        return subparser

    setup_parser = add_job(
        "setup", "create missing folders and tables, and the SQL views", _setup
    )
    setup_parser.add_argument(
        "--database",
        help="keep the views in this existing database instead of the session",
    )
    _add_burst_options(
        add_job(
            "burst",
            "land generated readings",
            lambda ws, args: land_burst(ws, _build_burst(args)),
        )
    )
    add_job("explore", "count, preview and summarise what has landed", _explore)
    add_job("bronze", "ingest newly landed files", lambda ws, _: run_bronze(ws))
    add_job("silver", "validate new bronze rows", lambda ws, _: run_silver(ws))
    add_job(
        "gold", "write the machine-minutes that have closed", lambda ws, _: run_gold(ws)
    )
    add_job(
        "run", "update all three layers and show their health and newest rows", _run
    )
    add_job(
        "audit",
        "account for every reading and file, and check the run log",
        lambda ws, _: audit_workspace(ws),
    )

    cycle_parser = add_job(
        "cycle", "update all three layers and log the run; schedule this one", _cycle
    )
    cycle_parser.add_argument("--run-id", help="the scheduler's id for this attempt")
    cycle_parser.add_argument(
        "--generate",
        action="store_true",
        help="land a burst of generated readings first",
    )
    _add_burst_options(cycle_parser)

    add_job(
        "dashboard",
        "publish the seven dashboard data sets",
        lambda ws, _: refresh_dashboard(ws),
    )
    add_job(
        "compact",
        "archive the loose landing files by hour",
        lambda ws, _: compact_landing(ws),
    )
    for name, description, maintenance_job in [
        ("backfill", "rebuild silver and gold in batch", maintenance.backfill),
        (
            "repair",
            "make gold's closed minutes agree with silver",
            maintenance.repair_gold,
        ),
        (
            "repack",
            "merge the small files of the layers",
            maintenance.merge_small_files,
        ),
        (
            "rollup",
            "rewrite the hourly table",
            lambda ws, dates: maintenance.roll_up_hourly_metrics(ws, dates).read(),
        ),
    ]:
        _add_date_options(
            add_job(name, description, partial(_run_for_date_range, maintenance_job))
        )
    expire_parser = add_job(
        "expire",
        "drop old bronze and silver rows and merge small files",
        _apply_retention,
    )
    expire_parser.add_argument(
        "landed_before",
        type=_parse_timestamp,
        help="ISO-8601 time; rows that landed earlier go",
    )
    restart_parser = add_job(
        "restart-gold",
        "start gold afresh from silver, without readings dated ahead",
        _restart_gold,
    )
    restart_parser.add_argument(
        "--max-clock-lead",
        type=int,
        default=120,
        help="seconds that a clock may run ahead",
    )

    monitor_parser = add_job(
        "monitor", "update a table that follows the layers", _monitor
    )
    monitor_parser.add_argument(
        "name", choices=[name.replace("_", "-") for name in MONITORS]
    )
    match_parser = add_job(
        "match-tickets",
        "attach recent readings to new breakdown tickets",
        _match_tickets,
    )
    train_parser = add_job(
        "train-risk", "train and save the breakdown risk model", _train_risk
    )
    for subparser in (match_parser, train_parser):
        subparser.add_argument("breakdowns", help="Parquet folder of breakdown tickets")
    score_parser = add_job(
        "score-risk",
        "score silver's minutes",
        lambda ws, _: score_risk(ws).select(*MINUTE_KEY, "risk"),
    )

    subparsers.add_parser("queries", help="list the named queries")
    query_parser = subparsers.add_parser(
        "query", help="run a named query on a data set or on a workspace's layers"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "data_dir",
        help="a workspace's root, or a folder with readings.parquet and the other tables",
    )
    _add_date_options(query_parser)
    query_parser.add_argument(
        "--cut",
        type=_parse_timestamp,
        help="where a model's training data ends, or old rows expire",
    )
    query_parser.add_argument(
        "--run-times",
        type=_parse_timestamp,
        nargs="+",
        help="when a replay's runs start",
    )
    for subparser in (score_parser, query_parser):
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    return parser


def _add_workspace_options(parser: ArgumentParser) -> None:
    parser.add_argument("root", help="the workspace's storage root")
    group = parser.add_argument_group("pipeline settings")
    for sensor in SENSORS:
        default_range = getattr(Rules, sensor)
        group.add_argument(
            f"--{sensor}",
            nargs=2,
            type=float,
            metavar=("MIN", "MAX"),
            default=default_range,
            help="if valid",
        )
    group.add_argument(
        "--rule",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "SQL"),
        help="a further rule",
    )
    group.add_argument(
        "--overheat-limit",
        type=float,
        default=Settings.overheat_limit,
        help="degrees Celsius",
    )
    group.add_argument(
        "--delay-seconds",
        type=int,
        default=Settings.delay_seconds,
        help="how long minutes stay open",
    )
    group.add_argument(
        "--max-files-per-batch", type=int, help="cut a backlog into micro-batches"
    )
    group.add_argument(
        "--quarantine",
        action="store_true",
        help="keep rejected readings in a table of their own",
    )
    group.add_argument(
        "--max-file-age-days",
        type=int,
        default=Settings.max_file_age_days,
        help="of landed files",
    )
    group.add_argument(
        "--archive-landing",
        action="store_true",
        help="move ingested loose files to ingested/",
    )
    group.add_argument(
        "--plain-landing",
        dest="compress_landing",
        action="store_false",
        help="land JSON without gzip",
    )


def _build_settings(args: Namespace) -> Settings:
    rules = Rules(
        **{sensor: tuple(getattr(args, sensor)) for sensor in SENSORS},
        extra=tuple(map(tuple, args.rule)),
    )
    return Settings(
        rules,
        **{field.name: getattr(args, field.name) for field in fields(Settings)[1:]},
    )


def _add_date_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--first-date", type=date.fromisoformat, help="first UTC event date"
    )
    parser.add_argument(
        "--last-date", type=date.fromisoformat, help="last UTC event date"
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    query = QUERIES[args.name]
    date_range = DateRange(args.first_date, args.last_date)
    options = {
        name: value for name in ("cut", "run_times") if (value := getattr(args, name))
    }
    if (
        unsupported_options := options.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{args.name} takes no {' or '.join(sorted(unsupported_options))}"
        )
    workspace = Workspace(spark, args.data_dir)
    if (workspace.root / "tables").exists():
        return query(spark, StoredLayers(workspace, date_range), **options)
    if date_range != ALL_DATES:
        raise SystemExit(
            f"dates can be chosen only in a workspace, and {args.data_dir} is none"
        )
    return query(spark, args.data_dir, **options)


def _add_burst_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("generated readings")
    group.add_argument(
        "--machines", type=int, default=BurstConfig.machines, help="size of the fleet"
    )
    group.add_argument(
        "--seconds",
        type=float,
        default=BurstConfig.seconds,
        help="event time covered, from now on",
    )
    group.add_argument(
        "--per-second",
        type=float,
        default=BurstConfig.per_second,
        help="readings per machine and second",
    )
    group.add_argument(
        "--fault-rate",
        type=float,
        default=BurstConfig.fault_rate,
        help="share of corrupt readings",
    )
    group.add_argument(
        "--seed",
        type=int,
        help="makes the values repeatable; otherwise taken from the clock",
    )


def _build_burst(args: Namespace) -> BurstConfig:
    now = datetime.now(UTC)
    seed = int(now.timestamp()) if args.seed is None else args.seed
    return BurstConfig(
        now, args.machines, args.seconds, args.per_second, args.fault_rate, seed
    )


def _run_for_date_range(
    upkeep: Callable[[Workspace, DateRange], object],
    workspace: Workspace,
    args: Namespace,
) -> object:
    return upkeep(workspace, DateRange(args.first_date, args.last_date))


def _setup(workspace: Workspace, args: Namespace) -> dict:
    return {
        "created": set_up_workspace(workspace, args.database),
        "views": describe_views(workspace, args.database),
    }


def _explore(workspace: Workspace, _: Namespace) -> dict:
    return {
        "files": build_file_inventory(workspace.landing.listing()),
        **build_readings_overview(workspace.landing.read())._asdict(),
    }


def _run(workspace: Workspace, _: Namespace) -> dict:
    return {"health": run_pipeline(workspace), "latest": get_latest_records(workspace)}


def _apply_retention(workspace: Workspace, args: Namespace) -> DataFrame:
    return maintenance.maintain_layers(workspace, args.landed_before)


def _restart_gold(workspace: Workspace, args: Namespace) -> dict:
    excluded_df = maintenance.restart_gold(workspace, args.max_clock_lead)
    return {"readings_set_aside": excluded_df.count(), "set_aside": excluded_df}


def _monitor(workspace: Workspace, args: Namespace) -> object:
    return MONITORS[args.name.replace("-", "_")](workspace)


def _cycle(workspace: Workspace, args: Namespace) -> DataFrame:
    return run_cycle(
        workspace,
        generate_burst(workspace.spark, _build_burst(args)) if args.generate else None,
        args.run_id,
    )


def _match_tickets(workspace: Workspace, args: Namespace) -> object:
    breakdowns = (
        file_stream_reader(workspace.spark).schema(BREAKDOWNS).parquet(args.breakdowns)
    )
    return tickets.stream_breakdown_context(workspace, breakdowns)


def _train_risk(workspace: Workspace, args: Namespace) -> DataFrame:
    breakdowns = workspace.spark.read.schema(BREAKDOWNS).parquet(args.breakdowns)
    return (
        train_risk(workspace, breakdowns, datetime.now(UTC))
        .groupBy("breaks_down")
        .count()
    )


def _print_report(result: object, label: str = "") -> None:
    """Print a report recursively, showing only the first rows of each DataFrame."""
    if is_dataclass(result):
        field_names = [
            "watermark" if field.name == "watermark_ms" else field.name
            for field in fields(result)
        ]
        result = {name: getattr(result, name) for name in field_names}
    if isinstance(result, dict):
        for name, value in result.items():
            _print_report(value, f"{name}: ")
    elif isinstance(result, DataFrame):
        print(label)
        result.show(truncate=60)
    elif result is not None:
        print(f"{label}{result}")
