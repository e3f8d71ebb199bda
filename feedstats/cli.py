"""The command line: list the jobs, run one on retained tables, or run the main job live."""

import argparse
import inspect
import json
import logging
import shlex
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import replace

from feedstats.catalogue import JOBS, LIVE_TABLES, JOBS_BY_TOPIC
from feedstats.functions.clock import FIVE_MINUTES
from feedstats.operators.documents import Ids
from feedstats.operators.offsets import get_group_offsets
from feedstats.operators.summaries import Windowing
from feedstats.schemas import FEEDS
from feedstats.session import build_session, literal_frame
from feedstats.settings import JobSettings
from feedstats.sinks.store import ElasticsearchSink
from feedstats.sources.broker import Broker
from feedstats.streaming.live import build_live_job, get_live_window_spec
from feedstats.streaming.resume import GroupPositions, OffsetCommitter

_COMMON_PARAMETERS = ("spark", "data_dir", "settings", "folder")


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedstats").setLevel(logging.INFO)
    options.command(options)


def _list(_: argparse.Namespace) -> None:
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}")
            for name, default in _get_job_parameters(job).items():
                value = default if isinstance(default, str) else json.dumps(default)
                print(f"{'':36}--set {name}={shlex.quote(value)}")


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = dict(options.set)
    if unknown_params := job_kwargs.keys() - _get_job_parameters(job).keys():
        raise SystemExit(
            f"{options.job} has no parameter {', '.join(sorted(unknown_params))}"
        )
    replay_options = {
        name: getattr(options, name)
        for name in ("from_archive", "deliveries", "rows_per_delivery")
    }
    settings = replace(_settings(options), **replay_options)
    accepted_params = inspect.signature(job).parameters
    if "settings" in accepted_params:
        job_kwargs["settings"] = settings
    elif "folder" in accepted_params and settings == JobSettings(
        folder=settings.folder
    ):
        job_kwargs["folder"] = settings.folder
    elif settings != JobSettings():
        raise SystemExit(
            f"{options.job} takes no job settings{' but --folder' if 'folder' in accepted_params else ''}"
        )

    result_df = job(build_session(options.master), options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _live(options: argparse.Namespace) -> None:
    settings = _settings(options)
    topics = {feed: getattr(options, f"{feed}_topic") for feed in FEEDS}
    broker = Broker(options.servers, topics, dict(options.broker_option))
    spark = build_session(options.master)
    group_offsets = options.commits and GroupPositions(
        spark, options.commits, options.group
    )
    if group_offsets:
        counts = {feed: getattr(options, f"{feed}_partitions") for feed in FEEDS}
        partition_rows = [
            {"feed": feed, "msg_partition": index}
            for feed in FEEDS
            for index in range(counts[feed])
        ]
        partitions_df = literal_frame(
            spark, partition_rows, "feed string, msg_partition bigint"
        )
        start_offsets_df = get_group_offsets(
            partitions_df, group_offsets.commits.read(), options.group
        )
        broker = (
            broker
            if start_offsets_df.isEmpty()
            else broker.starting_at(start_offsets_df)
        )
    es_sink = options.search_nodes and ElasticsearchSink(
        options.search_nodes, dict(options.search_option), options.typed
    )
    job = build_live_job(
        broker.stream(spark), topics, settings.sink(spark, es_sink), settings
    )
    for table in dict.fromkeys(options.tables):
        LIVE_TABLES[table](job)
    stop_event = threading.Event()
    signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
    job.run_until(
        stop_event,
        options.interval,
        group_offsets
        and OffsetCommitter(job, group_offsets, get_live_window_spec(spark, settings)),
    )


def _get_job_parameters(job: Callable) -> dict[str, object]:
    """Return the job-specific parameters (those not covered by another CLI option) and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.name not in _COMMON_PARAMETERS
    }


def _settings(options: argparse.Namespace) -> JobSettings:
    return JobSettings(
        folder=options.folder,
        store=options.store,
        windowing=Windowing(options.window_seconds),
        ids=Ids(options.ids),
        parallelism=options.parallelism,
        echo=options.echo,
    )


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _typed_pair(text: str) -> tuple[str, object]:
    key, value = _pair(text)
    try:
        return key, json.loads(value)
    except ValueError:
        return key, value


def _add_settings_arguments(
    parser: argparse.ArgumentParser, needs_folder: bool
) -> None:
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, else local"
    )
    add = parser.add_argument_group("job settings").add_argument
    add(
        "--folder",
        required=needs_folder,
        help="checkpoints, quarantine and tables; name it again to continue a job",
    )
    add("--store", help="the document store of files; by default inside the folder")
    add(
        "--window-seconds",
        type=_positive,
        default=FIVE_MINUTES,
        help="length of the summaries' windows",
    )
    add(
        "--ids",
        choices=[strategy.value for strategy in Ids],
        default=Ids.SOURCE.value,
        help="how documents get their ids",
    )
    add(
        "--parallelism",
        type=_positive,
        help="shuffle and state partitions of a stream, fixed at its first start",
    )
    add("--echo", action="store_true", help="print a few documents of every batch")


def _build_parser() -> argparse.ArgumentParser:
    epilog = "An argument @FILE stands for the options in that file, where # starts a comment."
    parser = argparse.ArgumentParser(
        prog="feedstats", description=__doc__, epilog=epilog, fromfile_prefix_chars="@"
    )
    parser.convert_arg_line_to_args = lambda line: shlex.split(line, comments=True)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="show the jobs and what they do").set_defaults(
        command=_list
    )

    run = subparsers.add_parser("run", help="run a job on retained tables")
    run.set_defaults(command=_run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    run.add_argument(
        "--from-archive",
        action="store_true",
        help="the data folder is one that feed_archive wrote",
    )
    run.add_argument(
        "--deliveries",
        type=_positive,
        help="micro-batches of a replay; by default by its rows",
    )
    run.add_argument(
        "--rows-per-delivery", type=_positive, default=JobSettings.rows_per_delivery
    )
    run.add_argument(
        "--set",
        type=_typed_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="one of the job's own parameters, which the command list shows",
    )
    _add_settings_arguments(run, needs_folder=False)

    live = subparsers.add_parser(
        "live", help="run the main job without end, from Kafka"
    )
    live.set_defaults(command=_live)
    live.add_argument("--servers", required=True, help="Kafka's bootstrap servers")
    for feed in FEEDS:
        live.add_argument(f"--{feed}-topic", default=feed)
        live.add_argument(
            f"--{feed}-partitions",
            type=_positive,
            default=0,
            help="needed if some have no commit yet",
        )
    live.add_argument(
        "--commits",
        help="table of reader positions, to start from and to save new ones in",
    )
    live.add_argument("--group", default="stats", help="the reader group in that table")
    live.add_argument(
        "--broker-option", type=_pair, action="append", default=[], metavar="KEY=VALUE"
    )
    live.add_argument(
        "--search-nodes",
        help="Elasticsearch nodes to index into, in place of the store of files",
    )
    live.add_argument(
        "--search-option", type=_pair, action="append", default=[], metavar="KEY=VALUE"
    )
    live.add_argument(
        "--typed",
        action="store_true",
        help="send document types, for servers before version 7",
    )
    live.add_argument(
        "--interval", default="10 seconds", help="least time between two batches"
    )
    live.add_argument(
        "--tables",
        nargs="+",
        default=[],
        choices=LIVE_TABLES,
        metavar="TABLE",
        help="tables to keep in the folder as well: %(choices)s",
    )
    _add_settings_arguments(live, needs_folder=True)
    return parser
