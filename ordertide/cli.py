"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ordertide.config import (
    GUARDED,
    LENIENT,
    RULE_CHOICES,
    STRICT,
    TIME_FORMATS,
    UTC_ONLY,
    JobConfig,
    Windowing,
)
from ordertide.jobs.backfill import backfill_totals
from ordertide.jobs.corrections import redrive
from ordertide.jobs.drain import drain
from ordertide.jobs.replay import (
    ReplayPace,
    Replay,
    replay_and_aggregate,
    replay_and_aggregate_live,
)
from ordertide.operators.replay import EmptyReplayError
from ordertide.operators.screen import to_order_records
from ordertide.plans.catalog import PLANS, takes_output_dir
from ordertide.schemas import ARCHIVE_SCHEMAS, MESSAGE_SCHEMA
from ordertide.session import get_session
from ordertide.sources.archive import InputChangedError
from ordertide.sources.compaction import MAX_FILE_ROWS, CompactingTable
from ordertide.sources.topics import (
    PEEK_COUNT,
    JsonLinesFolder,
    KafkaTopic,
    ParquetFolder,
    Topic,
    orders_topic,
)
from ordertide.streaming import feeds
from ordertide.streaming.exact_totals import ExactTotalsJob
from ordertide.streaming.recorder import OrderRecorder
from ordertide.streaming.totals_job import TotalsJob
from ordertide.workspace import shared_folder

CliArgs = argparse.Namespace
CommandHandler = Callable[[SparkSession, CliArgs], DataFrame | None]

RULE_PRESETS = {
    "lenient": LENIENT,
    "strict": STRICT,
    "guarded": GUARDED,
    "utc-only": UTC_ONLY,
}

# Maps each feed name to its class and input type: an archive table name, or "text" for raw lines.
FEEDS = {
    "land-orders": (feeds.OrderIngestion, "order_messages"),
    "record-files": (OrderRecorder, "order_messages"),
    "message-quality": (feeds.MessageQuality, "order_messages"),
    "current-totals": (feeds.CurrentTotals, "aggregate_messages"),
    "file-totals": (feeds.FileTotals, "text"),
    "live-totals": (feeds.LiveTotals, "order_records"),
    "distinct-totals": (feeds.DeduplicatedTotals, "order_records"),
    "latest-orders": (feeds.LatestOrders, "order_records"),
    "sliding-totals": (feeds.SlidingTotals, "order_records"),
    "hourly-peaks": (feeds.HourlyPeaks, "order_records"),
}


def _get_trigger_seconds(args: CliArgs) -> float | None:
    return None if args.once else args.trigger_seconds


def _resolve_state_dir(spark: SparkSession, args: CliArgs, needed: bool) -> str:
    """Resolve the state directory, requiring a persistent location if ``needed`` is true.

    State in a temporary directory would be lost, causing the job to republish everything.
    """
    persistent_dir = args.folder or spark.conf.get("spark.checkpoint.dir", None)
    if args.state_dir or persistent_dir:
        return args.state_dir or f"{persistent_dir}/{args.group_id}"
    if needed:
        raise SystemExit(
            "Give --state-dir or set spark.checkpoint.dir: the job's state must last."
        )
    return f"{shared_folder(spark)}/{args.group_id}"


def build_job_config(spark: SparkSession, args: CliArgs) -> JobConfig:
    """Build the job configuration from the command-line arguments."""
    rule_args = {name: getattr(args, name) for name in (*RULE_CHOICES, "max_lead_ms")}
    overrides = {name: value for name, value in rule_args.items() if value is not None}
    return JobConfig(
        state_dir=_resolve_state_dir(
            spark,
            args,
            needed=args.run in (_run_totals, _run_drain, _run_flow, _show_progress),
        ),
        bootstrap_servers=args.bootstrap_servers,
        folder=args.folder,
        orders_topic=args.orders_topic,
        output_topic=args.output_topic,
        group_id=args.group_id,
        windowing=Windowing(args.window_ms, args.delay_ms),
        rules=replace(RULE_PRESETS[args.rules], **overrides),
        trigger_seconds=_get_trigger_seconds(args),
        max_batch_messages=args.max_batch_messages,
        state_partitions=args.state_partitions,
        kafka_options=dict(args.kafka_option),
        replay_writers=getattr(args, "writers", 1),
    )


def _build_job(spark: SparkSession, args: CliArgs) -> TotalsJob:
    job_class = ExactTotalsJob if args.exact else TotalsJob
    return job_class(spark, build_job_config(spark, args))


def _run_totals(spark: SparkSession, args: CliArgs) -> None:
    """Stream the orders topic and publish a total for each country and closed window."""
    _build_job(spark, args).start().wait()


def _run_drain(spark: SparkSession, args: CliArgs) -> DataFrame:
    """Publish the remaining windows after the totals job has been permanently stopped."""
    return drain(_build_job(spark, args))


def _run_backfill(spark: SparkSession, args: CliArgs) -> DataFrame:
    """Recompute all totals from the orders topic into a table partitioned by day."""
    config = build_job_config(spark, args)
    topic = orders_topic(spark, config)
    return backfill_totals(
        spark, topic, args.output_dir, config.rules, config.windowing
    )


def _build_replay(spark: SparkSession, args: CliArgs) -> Replay:
    zone = args.zone or spark.conf.get("spark.sql.session.timeZone")
    replay = Replay.from_files(spark, args.files, zone, args.file_times)
    rejected_df = replay.refused_files()
    if not rejected_df.isEmpty():
        report_path = f"{build_job_config(spark, args).state_dir}/refused_files"
        replay.report_refused(report_path)
        print(f"Refused files, all listed in {report_path}:")
        rejected_df.select("file_name", "verdict", "bad_lines").show(
            args.rows, truncate=False
        )
    return replay


def _run_replay(spark: SparkSession, args: CliArgs) -> None:
    """Replay files to the orders topic at their original intervals, from the next full minute."""
    replay = _build_replay(spark, args)
    topic = orders_topic(spark, build_job_config(spark, args))
    if args.at_once:
        replay.send(topic, args.at_once)
    else:
        replay.send_live(topic, ReplayPace(args.speed))


def _run_flow(spark: SparkSession, args: CliArgs) -> DataFrame:
    """Replay order files, aggregate them, and show the output topic."""
    replay = _build_replay(spark, args)
    config = build_job_config(spark, args)
    if args.at_once:
        totals_df = replay_and_aggregate(replay, config, args.at_once)
    else:
        totals_df = replay_and_aggregate_live(replay, config, ReplayPace(args.speed))
    return totals_df.orderBy("window_start", "country")


def _run_peek(spark: SparkSession, args: CliArgs) -> DataFrame:
    """Show the first messages of the orders topic."""
    return orders_topic(spark, build_job_config(spark, args)).peek(spark, args.rows)


def _show_published(spark: SparkSession, args: CliArgs) -> DataFrame:
    """Show the totals in the output topic."""
    return (
        TotalsJob(spark, build_job_config(spark, args))
        .published()
        .orderBy("window_start", "country")
    )


def _show_progress(spark: SparkSession, args: CliArgs) -> DataFrame:
    """Show the latest micro-batches of the totals job."""
    job = TotalsJob(spark, build_job_config(spark, args))
    return job.progress_report().orderBy("batch_no", ascending=False)


def _resolve_feed_source(spark: SparkSession, args: CliArgs, input_type: str) -> Topic:
    """Resolve the source to a Kafka topic, a folder topic written by a job, or an archive table."""
    if args.bootstrap_servers:
        return KafkaTopic(
            args.bootstrap_servers,
            args.source,
            max_batch_messages=args.max_batch_messages,
            options=dict(args.kafka_option),
        )
    is_archived = args.source.rstrip("/").endswith(".parquet")
    if input_type == "text" or (input_type == "aggregate_messages" and not is_archived):
        return JsonLinesFolder(args.source)
    schemas = [ARCHIVE_SCHEMAS[input_type]]
    if input_type == "order_records":
        schemas.insert(1 if is_archived else 0, MESSAGE_SCHEMA)
    return ParquetFolder.holding(spark, args.source, *schemas)


def _run_feed(spark: SparkSession, args: CliArgs) -> None:
    """Keep a table up to date from a stream."""
    feed_class, input_type = FEEDS[args.name]
    stream_df = _resolve_feed_source(spark, args, input_type).read_stream(spark)
    if input_type == "order_records" and "payload" in stream_df.columns:
        stream_df = to_order_records(stream_df)
    feed_class(spark, args.output_dir).start(
        stream_df, _get_trigger_seconds(args)
    ).wait()


def _run_redrive(spark: SparkSession, args: CliArgs) -> DataFrame:
    """Reprocess orders quarantined for invalid timestamps into the land-orders table."""
    ingestion = feeds.OrderIngestion(spark, args.output_dir)
    return redrive(ingestion.quarantine.read(), ingestion.table)


def _run_compact(spark: SparkSession, args: CliArgs) -> DataFrame | None:
    """Compact the small files in each daily partition of an orders table."""
    table = CompactingTable(spark, args.table)
    if not args.list_replaced:
        return table.compact(args.max_file_rows).orderBy("event_date", ascending=False)
    for folder in table.replaced_folders():
        print(folder)
    return None


def _run_plan(spark: SparkSession, args: CliArgs) -> DataFrame | None:
    """Run a job or report over an archive."""
    plan = PLANS[args.name]
    if args.output_dir is None:
        result_df = plan(spark, args.archive)
    elif takes_output_dir(plan):
        result_df = plan(spark, args.archive, args.output_dir)
    else:
        raise SystemExit(f"{args.name} keeps no tables. Use --result to save its rows.")
    if args.result is None:
        return result_df
    result_df.write.parquet(args.result)
    return None


def _parse_datetime(text: str) -> datetime:
    return (
        datetime.now(UTC)
        if text == "now"
        else datetime.fromisoformat(text).astimezone(UTC)
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--kafka-option",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for Spark's Kafka connector, such as kafka.security.protocol=SSL",
    )
    parser.add_argument(
        "--trigger-seconds", type=float, default=1.0, help="between micro-batches"
    )
    parser.add_argument(
        "--max-batch-messages", type=int, help="of a micro-batch from Kafka"
    )
    parser.add_argument(
        "--once", action="store_true", help="read what is there, then end"
    )


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    defaults = JobConfig(state_dir="")
    for name in ("bootstrap.servers", "orders.topic", "output.topic", "group.id"):
        field = name.replace(".", "_")
        default = getattr(defaults, field)
        parser.add_argument(
            f"--{name}", dest=field, default=default, help=f"default: {default}"
        )
    parser.add_argument(
        "--folder", help="keep the topics in this folder instead of on Kafka"
    )
    parser.add_argument(
        "--state-dir", help="default: <folder or spark.checkpoint.dir>/<group.id>"
    )
    parser.add_argument(
        "--state-partitions", type=int, help="default: at most one per core"
    )
    parser.add_argument("--window-ms", type=int, default=defaults.windowing.size_ms)
    parser.add_argument("--delay-ms", type=int, default=defaults.windowing.delay_ms)
    parser.add_argument(
        "--rules", choices=RULE_PRESETS, default="lenient", help="for unusable messages"
    )
    for name, choices in RULE_CHOICES.items():
        option = f"--{name.replace('_', '-')}"
        parser.add_argument(option, choices=choices, help="overrides --rules")
    parser.add_argument("--max-lead-ms", type=int, help="overrides --rules")
    _add_stream_options(parser)


def _add_replay_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "files", nargs="+", help="JSON-lines files, folders or patterns"
    )
    parser.add_argument("--zone", help="of the new timestamps; default: the session's")
    parser.add_argument(
        "--file-times", choices=TIME_FORMATS, default="any_iso", help="as recorded"
    )
    parser.add_argument(
        "--writers", type=int, default=1, help="tasks that send --at-once to Kafka"
    )
    pace_group = parser.add_mutually_exclusive_group()
    pace_group.add_argument(
        "--speed", type=float, default=1.0, help="60 plays an hour in a minute"
    )
    pace_group.add_argument(
        "--at-once",
        type=_parse_datetime,
        nargs="?",
        const="now",
        metavar="NOW",
        help="don't wait: stamp the planned send times, counted from this time or from now",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="ordertide", description="Order-stream jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: CommandHandler, *options: Callable, rows: int = 20
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--rows", type=int, default=rows, help="how many rows to show"
        )
        for add_options in options:
            add_options(subparser)
        return subparser

    totals_parser = add_command("totals", _run_totals, _add_job_options)
    totals_parser.add_argument(
        "--exact", action="store_true", help="drop every late order"
    )
    add_command("replay", _run_replay, _add_replay_options, _add_job_options)
    add_command("flow", _run_flow, _add_replay_options, _add_job_options)
    add_command("peek", _run_peek, _add_job_options, rows=PEEK_COUNT)
    add_command("published", _show_published, _add_job_options)
    add_command("progress", _show_progress, _add_job_options)
    drain_parser = add_command("drain", _run_drain, _add_job_options)
    drain_parser.add_argument(
        "--exact", action="store_true", help="if the totals job ran with it"
    )
    add_command("backfill", _run_backfill, _add_job_options).add_argument("output_dir")

    feed_parser = add_command("feed", _run_feed, _add_stream_options)
    feed_parser.add_argument("name", choices=FEEDS)
    feed_parser.add_argument(
        "source", help="a folder topic, a table NAME.parquet, or a Kafka topic"
    )
    feed_parser.add_argument("output_dir")
    feed_parser.add_argument("--bootstrap.servers", dest="bootstrap_servers")
    add_command("redrive", _run_redrive).add_argument(
        "output_dir", help="that of the land-orders feed"
    )
    compact_parser = add_command("compact", _run_compact)
    compact_parser.add_argument(
        "table", help="such as the folder 'table' of the land-orders feed"
    )
    compact_parser.add_argument("--max-file-rows", type=int, default=MAX_FILE_ROWS)
    compact_parser.add_argument(
        "--list-replaced", action="store_true", help="only name what may go"
    )

    plan_parser = add_command("plan", _run_plan)
    plan_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    plan_parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(plan).splitlines()[0]}"
        for name, plan in PLANS.items()
    )
    plan_parser.add_argument(
        "name", choices=PLANS, metavar="name", help="one of those listed below"
    )
    plan_parser.add_argument("archive", help="a folder of Parquet tables")
    plan_parser.add_argument(
        "--result", help="write all rows as Parquet to this new folder"
    )
    plan_parser.add_argument(
        "--output-dir", help="keep tables and checkpoints here, and resume from them"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit code."""
    args = build_parser().parse_args(argv)
    try:
        result_df = args.run(SparkSession.getActiveSession() or get_session(), args)
    except (EmptyReplayError, InputChangedError) as error:
        print(error, file=sys.stderr)
        return 1
    if result_df is not None:
        result_df.show(args.rows, truncate=False)
    return 0
