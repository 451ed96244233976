"""Command-line interface for the jobs: `python -m roamtrace <command> --help`."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roamtrace import schemas
from roamtrace.config import DEFAULT_RULES, SiteRules
from roamtrace.ml.forests import ZoneBundle
from roamtrace.ml.samples import DEFAULT_SEED, read_samples
from roamtrace.plans.events import ZoneLookup, ZoneModel
from roamtrace.plans.incremental import IncrementalFlows
from roamtrace.queries.archive import audit_archive, load_week
from roamtrace.queries.catalog import QUERIES
from roamtrace.queries.learning import train_bundle, training_report
from roamtrace.queries.loading import (
    insert_saved_entries,
    read_registry,
    upsert_registry,
    write_event_table,
)
from roamtrace.queries.reconciling import reconcile_flows
from roamtrace.queries.reports import (
    backfill_weeks,
    export_report,
    publish_report,
    report_last_week,
)
from roamtrace.queries.visits import (
    flows_from_saved_pages,
    flows_from_text,
    write_flows,
)
from roamtrace.session import SETTINGS
from roamtrace.sources.log_store import HttpLogStore, IngestTimeRange, default_zones
from roamtrace.sources.saved_logs import read_export_folder
from roamtrace.storage.outputs import OutputFolder
from roamtrace.streaming.counts import (
    start_active_users,
    start_log_ingest,
    start_zone_congestion,
)
from roamtrace.streaming.events import start_events, start_last_positions
from roamtrace.streaming.inbox import Inbox, replay
from roamtrace.streaming.visits import LIVE_RULES, start_flows, start_zone_moves

# Streaming job name -> (start function, inputs required in addition to the stream).
_STREAMING_JOBS = {
    "ingest": (start_log_ingest, ()),
    "events": (start_events, ("registry", "model")),
    "positions": (start_last_positions, ("registry", "model")),
    "congestion": (start_zone_congestion, ("registry", "model")),
    "users": (start_active_users, ("registry",)),
    "moves": (start_zone_moves, ("registry", "model")),
    "flows": (start_flows, ("registry", "model")),
}
_POLL_SECONDS = 1.0

_OPTIONS: dict[str, dict[str, Any]] = {
    "log": {
        "help": "Parquet table of log lines; weekly-report also takes a log server's URL"
    },
    "pages": {"help": "Parquet table of saved log store responses"},
    "exports": {"help": "folder of exported CSV files"},
    "text": {"help": "plain text files with one log line per line"},
    "tables": {"help": "folder with the input tables, each as <name>.parquet"},
    "query": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "flows": {"help": "Parquet table of visits"},
    "live-flows": {"help": "Parquet table of the visits that live-flows has written"},
    "jobs": {"choices": _STREAMING_JOBS, "nargs": "+"},
    "samples": {"help": "labelled readings"},
    "registry": {
        "help": "device registry: a Parquet table, or the output of upsert-registry"
    },
    "zones": {
        "help": "Parquet table of zones, labels and entrances; else the default building's"
    },
    "access-points": {
        "help": "Parquet table of each access point's zones, as the zone model"
    },
    "bundle": {"help": "folder of a trained bundle, as the zone model"},
    "inbox": {"help": "folder into which log lines are delivered"},
    "output": {"help": "folder that the job keeps its tables in"},
    "name": {
        "help": "name of this load or delivery; a finished one is not applied again"
    },
    "as-of": {
        "type": dt.datetime.fromisoformat,
        "help": "time of the run; now by default",
    },
    "date": {"type": dt.date.fromisoformat, "help": "the local store date to take in"},
    "week-start": {
        "type": dt.date.fromisoformat,
        "help": "first date of the week to load",
    },
    "format": {"choices": ["parquet", "csv"], "default": "parquet"},
    "seed": {"type": int, "default": DEFAULT_SEED},
}
_RULE_OPTIONS: dict[str, dict[str, Any]] = {
    "job": {},
    "host-prefix": {},
    "utc-offset-hours": {"type": float},
    "min-rssi": {"type": float},
    "debounce-seconds": {"type": float},
    "session-gap-seconds": {"type": float},
    "attach-limit-seconds": {"type": float},
    "ignored-accounts": {"nargs": "+"},
    "max-delay-seconds": {"type": float},
}

# Each command's summary and arguments. Bracketed arguments are optional.
_MODEL = "[access-points] [bundle]"
_COMMANDS = {
    "flows": ("Turn a log into one row per visit.", f"log {_MODEL}"),
    "page-flows": (
        "Turn saved log store responses into one row per visit.",
        f"pages {_MODEL}",
    ),
    "text-flows": ("Turn plain syslog files into one row per visit.", f"text {_MODEL}"),
    "report": (
        "Write the space-usage report of a table of visits.",
        "flows [zones] [format]",
    ),
    "weekly-report": (
        "Report on the last seven whole days.",
        f"log [zones] [as-of] {_MODEL}",
    ),
    "export-report": ("Report on exported CSV files.", f"exports [zones] {_MODEL}"),
    "backfill": (
        "Report on every week that is not finished yet.",
        f"log [zones] {_MODEL}",
    ),
    "ingest": (
        "Validate raw lines into an event table and a quarantine.",
        "log [date]",
    ),
    "merge-pages": (
        "Add the entries of saved responses to a copy of the log.",
        "log pages",
    ),
    "upsert-registry": (
        "Apply a log's newest logins to the device registry.",
        "log registry",
    ),
    "load-week": (
        "Load one week's visits into the archive, which starts as a copy of --flows.",
        f"log flows week-start {_MODEL}",
    ),
    "load-lines": (
        "Bring a table of visits up to date with new lines.",
        f"log name {_MODEL}",
    ),
    "audit": (
        "Count and quarantine the defective rows of the archive.",
        "flows [zones]",
    ),
    "train": (
        "Train the zone forests and save their bundle.",
        "samples [zones] [format] [seed]",
    ),
    "query": (
        "Run a ready-made query, and store its result under its name.",
        "query tables",
    ),
    "deliver": (
        "Commit a table of new log lines to the live jobs' inbox.",
        "log inbox name",
    ),
    "live": (
        "Run several live jobs on one inbox.",
        f"jobs inbox registry [log] {_MODEL}",
    ),
    "live-ingest": (
        "Take lines in continuously, without resent copies.",
        "inbox [log]",
    ),
    "live-events": (
        "Append events with their person and zone.",
        f"inbox registry [log] {_MODEL}",
    ),
    "live-positions": (
        "Keep where each person was last seen.",
        f"inbox registry [log] {_MODEL}",
    ),
    "live-congestion": (
        "Count events and people per zone.",
        "inbox registry access-points [log]",
    ),
    "live-users": (
        "Count the people seen inside in the last 15 minutes.",
        "inbox registry [log]",
    ),
    "live-moves": (
        "Count the moves between zones per hour.",
        f"inbox registry [log] {_MODEL}",
    ),
    "live-flows": (
        "Append each visit once it is finished.",
        f"inbox registry [log] {_MODEL}",
    ),
    "reconcile": ("Show where live and batch visits disagree.", "live-flows flows"),
}
_COMMANDS_WITHOUT_RULES = ("report", "audit", "train", "query", "deliver", "reconcile")

_MAX_DISPLAY_ROWS = 50


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roamtrace")
    parser.set_defaults(
        **{name.replace("-", "_"): None for name in (*_OPTIONS, *_RULE_OPTIONS)}
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (summary, usage) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for token in usage.split() if name == "deliver" else (*usage.split(), "output"):
            option = token.strip("[]")
            subparser.add_argument(
                f"--{option}", required=option == token, **_OPTIONS[option]
            )
        if name not in _COMMANDS_WITHOUT_RULES:
            group = subparser.add_argument_group(
                "site rules", "see roamtrace.config.SiteRules"
            )
            for option, kwargs in _RULE_OPTIONS.items():
                group.add_argument(f"--{option}", **kwargs)
    return parser


def _load_zone_model(spark: SparkSession, args: argparse.Namespace) -> ZoneModel | None:
    """Load the zone model specified in `args`, or return None if the command does not use one."""
    if "access-points" not in _COMMANDS[args.command][1]:
        return None
    if (args.bundle is None) == (args.access_points is None):
        raise SystemExit("Give either --access-points or --bundle")
    if args.bundle:
        return ZoneBundle.load(spark, args.bundle)
    return ZoneLookup(
        spark.read.schema(schemas.ACCESS_POINTS_SCHEMA).parquet(args.access_points)
    )


def _run_batch(
    spark: SparkSession, args: argparse.Namespace, rules: SiteRules
) -> DataFrame | None:
    """Run a batch command and return its summary, if any."""
    output_dir = args.output
    model = _load_zone_model(spark, args)
    zones = default_zones(spark)
    if args.zones:
        zones = spark.read.schema(schemas.ZONES_SCHEMA).parquet(args.zones)
    if args.pages:
        pages = spark.read.schema(schemas.LOG_PAGES_SCHEMA).parquet(args.pages)
    if args.command == "weekly-report" and args.log.startswith(("http://", "https://")):
        log = HttpLogStore(args.log)
    elif args.log:
        log = spark.read.schema(schemas.LOG_LINES_SCHEMA).parquet(args.log)
        lines = log.where(F.col("job") == rules.job)

    match args.command:
        case "flows":
            write_flows(lines, model, output_dir, rules)
        case "page-flows":
            flows_from_saved_pages(pages, model, output_dir, rules)
        case "text-flows":
            flows_from_text(spark.read.text(args.text), model, output_dir, rules)
        case "report":
            flows = spark.read.load(args.flows, args.format, header=True, escape='"')
            publish_report(flows, zones, output_dir)
        case "weekly-report":
            as_of = args.as_of or dt.datetime.now(dt.timezone.utc)
            report_last_week(log, model, zones, as_of, output_dir, rules)
        case "export-report":
            export_report(
                read_export_folder(spark, args.exports), model, zones, output_dir, rules
            )
        case "backfill":
            return backfill_weeks(log, model, zones, output_dir, rules)
        case "ingest":
            if args.date:
                log = log.where(IngestTimeRange.of_days(args.date, 1, rules).condition)
            return write_event_table(log, output_dir, rules)
        case "merge-pages":
            return insert_saved_entries(log, pages, output_dir, rules)
        case "upsert-registry":
            registry = read_registry(spark, args.registry)
            if registry is None:
                registry = spark.read.schema(schemas.DEVICE_REGISTRY_SCHEMA).parquet(
                    args.registry
                )
            return (
                upsert_registry(lines, registry, output_dir, rules)
                .groupBy("action")
                .count()
            )
        case "load-week":
            initial_archive = spark.read.schema(schemas.FLOW_ARCHIVE_SCHEMA).parquet(
                args.flows
            )
            load_week(log, model, args.week_start, initial_archive, output_dir, rules)
        case "load-lines":
            IncrementalFlows(spark, output_dir, model, rules).load(args.name, lines)
        case "audit":
            archive = spark.read.schema(schemas.FLOW_ARCHIVE_SCHEMA).parquet(args.flows)
            return audit_archive(archive, zones, output_dir)
        case "train":
            samples = read_samples(spark, args.samples, args.format)
            return training_report(*train_bundle(samples, zones, output_dir, args.seed))
        case "deliver":
            Inbox(spark, args.inbox).deliver(args.name, log)
        case "reconcile":
            reader = spark.read.schema(schemas.FLOWS_SCHEMA)
            flow_dfs = reader.parquet(args.live_flows), reader.parquet(args.flows)
            return reconcile_flows(*flow_dfs, output_dir).groupBy("status").count()
        case "query":
            result_df = QUERIES[args.query](spark, args.tables)
            OutputFolder(spark, output_dir).replace(args.query, result_df)
    return None


def _run_streaming(
    spark: SparkSession, args: argparse.Namespace, rules: SiteRules
) -> None:
    """Stream from the inbox until stopped. With `--log`, replay that table through it and exit."""
    jobs = dict.fromkeys(args.jobs or [args.command.removeprefix("live-")])
    if "congestion" in jobs and args.bundle:
        raise SystemExit("The congestion job needs --access-points")
    inputs = {"model": _load_zone_model(spark, args)}

    def start_queries(stream: DataFrame) -> list[StreamingQuery]:
        if args.registry:
            registry = read_registry(spark, args.registry)
            if registry is None:
                registry = spark.read.schema(schemas.DEVICE_REGISTRY_SCHEMA).parquet(
                    args.registry
                )
            inputs["registry"] = registry
        queries = []
        for start_job, required_inputs in map(_STREAMING_JOBS.get, jobs):
            job_queries = start_job(
                stream, *map(inputs.get, required_inputs), args.output, rules
            )
            queries += job_queries if isinstance(job_queries, list) else [job_queries]
        return queries

    inbox = Inbox(spark, args.inbox)
    if args.log:
        replay(
            spark.read.schema(schemas.LOG_LINES_SCHEMA).parquet(args.log),
            inbox,
            start_queries,
        )
    else:
        inbox.follow(start_queries, _POLL_SECONDS)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("roamtrace").setLevel(logging.INFO)
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(SiteRules)
    }
    rules = replace(
        LIVE_RULES if args.command in ("live", "live-flows") else DEFAULT_RULES,
        **{name: value for name, value in overrides.items() if value is not None},
    )

    # The master, resource settings and `spark.checkpoint.dir` come from the Spark configuration.
    spark = SparkSession.builder.appName("roamtrace").config(map=SETTINGS).getOrCreate()
    if args.command.startswith("live"):
        _run_streaming(spark, args, rules)
    elif (summary_df := _run_batch(spark, args, rules)) is not None:
        table = f"summaries/{args.command}"
        saved_df = OutputFolder(spark, args.output).replace(table, summary_df)
        saved_df.orderBy(*saved_df.columns).show(_MAX_DISPLAY_ROWS, truncate=False)
        print(f"The whole summary is in {args.output}/{table}")
