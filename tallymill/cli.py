"""Command-line interface, with one subcommand per file-based or topic-based job."""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallymill import catalogue
from tallymill.functions.paths import VOTE_FILE_NAME
from tallymill.operators.events import parse_events
from tallymill.operators.records import BLOCK_LIMIT
from tallymill.plans import (
    cleaning,
    folder_flow,
    ingest,
    normalising,
    orchestration,
    progress,
    responses,
    topics,
    vote_totals,
)
from tallymill.plans.consolidation import ConsolidatedVotes
from tallymill.plans.crawl import Crawl
from tallymill.plans.incremental import IncrementalIngest
from tallymill.plans.landed import LandedTables
from tallymill.plans.shop import CLEAN_TOPIC, publish_events, quarantine_messages
from tallymill.session import build_session
from tallymill.sources.outputs import Output, open_file_source
from tallymill.sources.schemas import TABLES
from tallymill.sources.service import (
    ElectionServices,
    HttpService,
    RecordedService,
    Service,
)
from tallymill.sources.tables import read_table
from tallymill.sources.topics import read_topics, stream_topics
from tallymill.streaming import carts, consumers, fan_out, shop, tallies

# Streaming jobs that need only a source stream and an output.
STREAMS = {
    "orders": shop.pass_on_orders,
    "enrich": shop.enrich,
    "counts": shop.count_by_type,
    "views": shop.count_views,
    "hourly": shop.count_by_hour,
    "dedup": shop.drop_repeats,
    "carts": carts.track_carts,
    "tallies": tallies.total_reports,
}

_MAX_DISPLAY_ROWS = 50

Argument = tuple[str, dict]
Job = Callable[[Output, Namespace], DataFrame | dict]

_COMMANDS: dict[str, tuple[Job, Sequence[Argument]]] = {}


def _argument(name: str, help_text: str, **options) -> Argument:
    return name, {"help": help_text, **options}


def _flag(name: str, help_text: str) -> Argument:
    return _argument(name, help_text, action="store_true")


def _command(name: str, *arguments: Argument) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = job, arguments
        return job

    return register


_INPUT_ARG = _argument(
    "input", "a text file, a folder of them, or the output of another job"
)
_WORKERS_ARG = _argument("workers", "the folder that holds the workers' folders")
_TABLES_ARG = _argument("tables", "a folder of input tables")
_STRICT_ARG = _flag("--strict", "stop at the first invalid input")
_LANDING_ARGS = (
    _argument("--folders", "landed files, laid out as <election>/<worker>/raw/..."),
    _argument(
        "--election", "the election of workers' folders that name none", type=int
    ),
    _argument("--tables", "a folder of input tables"),
    _argument("--fetched", "the output of a crawl or of land-responses"),
)
_LAUNCH_ARGS = (
    _argument("--ubigeos", "department codes, separated by commas", default=""),
    _argument("--worker-id", "the name under which the work is published"),
    _argument(
        "--details", "whether to take the actas' details: yes or no", default="yes"
    ),
)
_SOURCE_ARGS = (
    _argument(
        "source", "kafka://host:port, or a Parquet file or folder of log records"
    ),
    _argument(
        "--topic", "a topic to read; by default all", action="append", default=[]
    ),
    _argument("--group", "the consumer group's id"),
)
_STREAM_ARGS = (
    *_SOURCE_ARGS,
    _argument("--every", "keep running, with a batch this often, such as '10 seconds'"),
    _argument(
        "--batch-bytes", "read a folder's backlog in batches of this size", type=int
    ),
)
_TARGET_ARG = _argument(
    "target", "kafka://host:port, or the folder of the topics' records"
)


def _load_landed_data(spark: SparkSession, args: Namespace) -> LandedTables:
    sources = [
        args.folders and LandedTables.from_folders(spark, args.folders, args.election),
        args.tables and LandedTables.from_tables(spark, args.tables),
        args.fetched and LandedTables.from_output(Output(spark, args.fetched)),
    ]
    if not any(sources):
        raise ValueError(
            "name the landed documents with --folders, --tables or --fetched"
        )
    return reduce(LandedTables.plus, filter(None, sources))


def _read_source_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_topics(spark, args.source, args.topic, args.batch_bytes, args.group)


def _create_elections_df(spark: SparkSession, ids: Sequence[int]) -> DataFrame:
    return spark.createDataFrame(
        [(election_id,) for election_id in set(ids)], "id_eleccion BIGINT"
    )


def _read_input_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the current records of a consolidated folder, or the lines of any other text source."""
    consolidated = ConsolidatedVotes(Output(spark, source))
    if consolidated.exists():
        return consolidated.records().withColumnRenamed("record", "line")
    return open_file_source(spark, source).lines()


@_command(
    "crawl",
    _argument(
        "services",
        "per election, a base URL or a Parquet recording; separated by commas",
    ),
    _argument(
        "--elections", "the ids of the elections", type=int, nargs="+", required=True
    ),
    _argument(
        "--connections", "requests in flight", type=int, default=HttpService.connections
    ),
    _argument(
        "--pause",
        "seconds after a request",
        type=float,
        default=HttpService.pause_seconds,
    ),
    _argument("--launches", "a Parquet table of launches, in place of --ubigeos"),
    *_LAUNCH_ARGS,
    *_LANDING_ARGS,
)
def _crawl(output: Output, args: Namespace) -> DataFrame:
    """Fetch the documents that haven't landed yet."""
    spark = output.spark
    addresses = args.services.split(",")
    if len(addresses) != len(args.elections):
        raise ValueError("each election needs a service of its own")

    def build_service(address: str) -> Service:
        if address.startswith(("http://", "https://")):
            return HttpService(address, args.connections, args.pause)
        return RecordedService(
            spark.read.schema(TABLES["service_responses"]).parquet(address)
        )

    if args.launches:
        launches_df = spark.read.schema(TABLES["worker_launches"]).parquet(
            args.launches
        )
    else:
        launches_df = ingest.single_launch(
            spark, args.ubigeos, args.worker_id, args.details
        )
    crawl = Crawl(
        ElectionServices(
            dict(zip(args.elections, map(build_service, addresses), strict=True))
        ),
        output,
        (
            _load_landed_data(spark, args)
            if args.folders or args.tables or args.fetched
            else None
        ),
        read_table(spark, args.tables, "page_checkpoints") if args.tables else None,
        args.worker_id or Crawl.worker_id,
        with_calendar=True,
    )
    return (
        crawl.run(_create_elections_df(spark, args.elections), launches_df)
        .groupBy("tipo", "outcome")
        .count()
    )


@_command("plan-crawl", *_LANDING_ARGS)
def _plan_crawl(output: Output, args: Namespace) -> DataFrame:
    """List the documents that a crawl still needs to fetch."""
    return (
        progress.plan_crawl(_load_landed_data(output.spark, args), output)
        .groupBy("tipo")
        .count()
    )


@_command("land-responses", _TABLES_ARG)
def _land_responses(output: Output, args: Namespace) -> DataFrame:
    """Land the JSON payloads from raw API responses and quarantine the rest."""
    raw_df = read_table(output.spark, args.tables, "api_responses")
    return responses.land_responses(raw_df, output).groupBy("id_eleccion").count()


@_command(
    "ingest",
    *_LAUNCH_ARGS,
    _argument("--storage", "the storage mode to note: local or hdfs", default="local"),
    _argument(
        "--format", "the tables' format", choices=["parquet", "json"], default="parquet"
    ),
    *_LANDING_ARGS,
)
def _ingest(output: Output, args: Namespace) -> DataFrame:
    """Write one worker's eight processed tables and its manifest."""
    elections_df = (
        None
        if args.election is None
        else _create_elections_df(output.spark, [args.election])
    )
    options = args.worker_id, args.details, args.storage, args.format, elections_df
    return ingest.ingest_worker(
        _load_landed_data(output.spark, args), args.ubigeos, output, *options
    )


@_command(
    "orchestrate",
    _argument(
        "--workers",
        "how many there are",
        type=int,
        default=orchestration.DEFAULT_WORKERS,
    ),
    _argument(
        "--elections", "their ids; by default all that have landed", type=int, nargs="+"
    ),
    *_LANDING_ARGS,
)
def _orchestrate(output: Output, args: Namespace) -> DataFrame:
    """Distribute departments evenly across workers and write their tables and manifests."""
    landed = _load_landed_data(output.spark, args)
    requested_df = args.elections and _create_elections_df(output.spark, args.elections)
    elections_df = requested_df or orchestration.known_elections(landed)
    return orchestration.orchestrate(landed, args.workers, elections_df, output)


@_command("ingest-new", *_LANDING_ARGS)
def _ingest_new(output: Output, args: Namespace) -> dict:
    """Incrementally update the processed tables for all departments from landed data."""
    return {
        "changed": IncrementalIngest(output).run(_load_landed_data(output.spark, args))
    }


@_command(
    "clean",
    _INPUT_ARG,
    _argument(
        "--required", "members that a record must have, separated by commas", default=""
    ),
    _flag(
        "--fill-missing", "add missing members as nulls instead of dropping the record"
    ),
    _argument(
        "--block-limit", "the most lines of one record", type=int, default=BLOCK_LIMIT
    ),
    _flag("--resync", "lose only a broken line, not the rest of its block"),
)
def _clean(output: Output, args: Namespace) -> DataFrame:
    """Reassemble multiline records in JSON Lines files and drop invalid records."""
    source = open_file_source(output.spark, args.input)
    options = args.required, args.fill_missing, args.block_limit, args.resync
    cleaned = cleaning.clean_files(
        source.numbered_lines(), output, *options, listed=source.files
    )
    return cleaned.counts


@_command("deep-clean", _argument("folder", "the folder to clean"), _STRICT_ARG)
def _deep_clean(output: Output, args: Namespace) -> dict:
    """Trim strings and remove null and blank values in all JSON files under a folder."""
    return normalising.normalise_folder(args.folder, output, args.strict)


@_command("consolidate", _WORKERS_ARG)
def _consolidate(output: Output, args: Namespace) -> DataFrame:
    """Clean the workers' vote files and consolidate them into one folder."""
    source = open_file_source(output.spark, args.workers, VOTE_FILE_NAME)
    consolidated = ConsolidatedVotes(output)
    consolidated.upload(source.numbered_lines(), source.files)
    return consolidated.report(open_file_source(output.spark, args.workers).files)


@_command("count", _INPUT_ARG)
def _count(output: Output, args: Namespace) -> DataFrame:
    """Sum the votes in JSON Lines input by department and party."""
    return vote_totals.count_votes(
        _read_input_lines(output.spark, args.input), output
    ).report


@_command("map-pairs", _INPUT_ARG)
def _map_pairs(output: Output, args: Namespace) -> dict:
    """Map vote records to text key-value pairs."""
    return {
        "pairs": vote_totals.map_pairs(
            _read_input_lines(output.spark, args.input), output
        ).count()
    }


@_command("reduce-pairs", _INPUT_ARG)
def _reduce_pairs(output: Output, args: Namespace) -> DataFrame:
    """Sum text key-value pairs by department and party."""
    return vote_totals.reduce_pairs(
        _read_input_lines(output.spark, args.input), output
    ).drop("line")


@_command("compact", _WORKERS_ARG)
def _compact(output: Output, args: Namespace) -> DataFrame:
    """Compact the workers' vote files into one typed, deduplicated table without PII."""
    lines_df = open_file_source(
        output.spark, args.workers, VOTE_FILE_NAME
    ).numbered_lines()
    return vote_totals.compact_votes(lines_df, output).groupBy("departamento").count()


@_command("vote-flow", _WORKERS_ARG)
def _vote_flow(output: Output, args: Namespace) -> DataFrame:
    """Clean, consolidate and aggregate the workers' vote files."""
    source = open_file_source(output.spark, args.workers, VOTE_FILE_NAME)
    return vote_totals.consolidate_and_count(
        source.numbered_lines(), output, source.files
    ).report


@_command("folder-flow", _WORKERS_ARG)
def _folder_flow(output: Output, args: Namespace) -> DataFrame:
    """Repair and normalise all JSON Lines files into a new folder, then aggregate the votes."""
    source = open_file_source(output.spark, args.workers, "*.jsonl")
    return folder_flow.publish_folder(source.numbered_lines(), output, source.files)


@_command("election-flow", *_LANDING_ARGS)
def _election_flow(output: Output, args: Namespace) -> DataFrame:
    """Compute and publish each election's vote totals from landed documents."""
    return vote_totals.count_landed(
        _load_landed_data(output.spark, args), output
    ).report


@_command("publish-tallies", _TABLES_ARG, _TARGET_ARG)
def _publish_tallies(output: Output, args: Namespace) -> DataFrame:
    """Publish pending tally reports to their topics."""
    feed_df = read_table(output.spark, args.tables, "tally_feed_lines")
    return topics.publish_keyed(feed_df, args.target, output).groupBy("topic").count()


@_command(
    "round-trip",
    _TABLES_ARG,
    _TARGET_ARG,
    _argument("--group", "the consumer group's id", required=True),
    _argument(
        "--limit", "messages per topic in run 1", type=int, default=topics.HEAD_RECORDS
    ),
)
def _round_trip(output: Output, args: Namespace) -> DataFrame:
    """Publish pending tally reports and read them with a consumer group that stops and resumes."""
    feed_df = read_table(output.spark, args.tables, "tally_feed_lines")
    return topics.round_trip(feed_df, args.target, args.group, output, args.limit)


@_command(
    "publish-events",
    *_SOURCE_ARGS,
    _TARGET_ARG,
    _argument("--to", "the target topic", default=CLEAN_TOPIC),
)
def _publish_events(output: Output, args: Namespace) -> DataFrame:
    """Publish valid events to the target topic as compact JSON and quarantine the rest."""
    messages_df = read_topics(output.spark, args.source, args.topic, args.group)
    publish_events(parse_events(messages_df), args.target, args.to)
    return quarantine_messages(messages_df, output).groupBy("reason").count()


@_command("consume", *_STREAM_ARGS)
def _consume(output: Output, args: Namespace) -> DataFrame:
    """Consume tally topics, resuming from the consumer group's last offsets."""
    if not args.group:
        raise ValueError("name the consumer group with --group")
    return consumers.consume(
        _read_source_stream(output.spark, args), args.group, output, args.every
    )


@_command("shop-events", *_STREAM_ARGS, _STRICT_ARG)
def _shop_events(output: Output, args: Namespace) -> DataFrame:
    """Fan out the shop event stream to its five sinks."""
    lines_df = fan_out.fan_out(
        _read_source_stream(output.spark, args), output, args.every, args.strict
    )
    return lines_df.groupBy("sink").count()


@_command(
    "stream", _argument("job", "the stream to run", choices=STREAMS), *_STREAM_ARGS
)
def _stream(output: Output, args: Namespace) -> DataFrame:
    """Run one of the single-purpose streaming jobs."""
    return STREAMS[args.job](
        _read_source_stream(output.spark, args), output, args.every
    )


@_command("report", _argument("name", "see the command reports"), _TABLES_ARG)
def _report(output: Output, args: Namespace) -> DataFrame:
    """Run a report over the input tables and publish the result."""
    report = catalogue.reports().get(args.name)
    if report is None:
        raise ValueError(f"there is no report named {args.name}")
    with output.publish() as version:
        return version.write(args.name, report(output.spark, args.tables))


@_command("where")
def _locate_tables(output: Output, args: Namespace) -> dict:
    """Show the table paths for an output's latest run."""
    return {"runs": len(output.versions())}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for argument, options in arguments:
            subparser.add_argument(argument, **options)
        subparser.add_argument("output", help="the folder in which the job publishes")
    subparsers.add_parser("reports", help="List the reports.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print its summary."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "reports":
        for name, report in sorted(catalogue.reports().items()):
            print(f"{name}: {inspect.getdoc(report).splitlines()[0]}")
        return
    job, _ = _COMMANDS[args.command]
    output = Output(SparkSession.getActiveSession() or build_session(), args.output)
    try:
        summary = job(output, args)
    except (ValueError, LookupError, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if isinstance(summary, DataFrame):
        summary.show(_MAX_DISPLAY_ROWS, truncate=80)
    else:
        print(summary)
    for table, path in output.current_paths().items():
        print(f"{table}: {path}")
