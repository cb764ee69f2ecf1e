"""Command-line interface. All paths are arguments and may use any file system Spark supports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.jobs import all_jobs
from tillroll.operators.latest import latest_per_key
from tillroll.plans.charts import daily_job
from tillroll.plans.charts.top_sellers import CHART_SIZE
from tillroll.plans.ingest.bucket import keep_up_folder
from tillroll.plans.ingest.dumps import DATASETS, load_dump, load_dumps
from tillroll.plans.ingest.incremental import merge_load, sales_table
from tillroll.plans.ingest.landing import DocumentStore, EventStore, Store
from tillroll.plans.revenue.royalties import (
    royalty_terms,
    settle,
    settle_from_bucket,
    settle_from_store,
)
from tillroll.plans.usage import monthly_job
from tillroll.plans.usage.restatement import restate
from tillroll.session import session_builder
from tillroll.sources import dimensions
from tillroll.sources.bucket import read_event_files
from tillroll.sources.envelopes import get_latest_categories, read_envelope_files
from tillroll.sources.requests import (
    RESOURCE_ENDPOINT,
    USER_ENDPOINT,
    read_inbox,
    stream_inbox,
    read_skipped_inbox_files,
)
from tillroll.sources.tables import read_with_schema, stream_with_schema
from tillroll.sql import DERIVED_VIEWS, register_sql
from tillroll.streaming.landing import start_landing
from tillroll.streaming.runner import await_all
from tillroll.workspace import materialize, temporary_results

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_OPTION_TYPES = {date: date.fromisoformat, int: int, str: str}


def _read_event_objects(spark: SparkSession, args: Arguments) -> DataFrame | None:
    if args.event_files:
        return read_event_files(spark, args.event_files)
    return (
        read_with_schema(spark, args.objects, "event_objects") if args.objects else None
    )


def _load_dump(
    spark: SparkSession, args: Arguments, dataset: str, path: str
) -> DataFrame:
    with_line_numbers = dataset != "usage_events"
    return load_dump(spark, dataset, path, f"{args.out}/quarantine", with_line_numbers)


def _read_usage_events(
    spark: SparkSession, args: Arguments, time_col: str, period: str | None
) -> DataFrame:
    if args.event_lines:
        return _load_dump(spark, args, "usage_events", args.event_lines)
    if args.store:
        return EventStore(spark, args.store).current_where(
            col(time_col).startswith(period or "")
        )
    return read_with_schema(spark, args.feed, "usage_events")


def _read_resources(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.resource_lines:
        resources_df = _load_dump(spark, args, "resource_docs", args.resource_lines)
        return latest_per_key(resources_df, ["id"], "line_no")
    if args.resource_store:
        return DocumentStore(spark, args.resource_store, RESOURCE_ENDPOINT).current()
    return read_with_schema(spark, args.resources, "resource_docs")


def _read_categories(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.category_lines:
        return _load_dump(spark, args, "categories", args.category_lines)
    if args.envelope:
        return get_latest_categories(read_envelope_files(spark, args.envelope))
    if args.responses:
        return get_latest_categories(
            read_with_schema(spark, args.responses, "category_responses")
        )
    return read_with_schema(spark, args.categories, "categories")


def _load_dimensions(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    catalog_df = dimensions.clean_catalog(_read_resources(spark, args))
    return catalog_df, dimensions.clean_categories(_read_categories(spark, args))


def _requests(spark: SparkSession, args: Arguments) -> DataFrame | None:
    if args.inbox:
        return materialize(read_inbox(spark, args.inbox), "inbox")
    return (
        read_with_schema(spark, args.requests, "event_requests")
        if args.requests
        else None
    )


def top_ten(spark: SparkSession, args: Arguments) -> None:
    """Publish the top sellers in each category as CSV, partitioned by day."""
    publish_args = *_load_dimensions(spark, args), args.out, args.day, args.k
    if (objects_df := _read_event_objects(spark, args)) is not None:
        daily_job.publish_from_bucket(objects_df, *publish_args)
    else:
        daily_job.publish_from_feed(
            _read_usage_events(spark, args, "process_time", args.day), *publish_args
        )


def usage(spark: SparkSession, args: Arguments) -> None:
    """Publish usage shares by country and by time zone as Parquet, partitioned by month."""
    if (objects_df := _read_event_objects(spark, args)) is not None:
        monthly_job.publish_from_bucket(objects_df, args.out, args.month)
    else:
        events_df = _read_usage_events(spark, args, "event_time", args.month)
        monthly_job.publish_from_feed(events_df, args.out, args.month)


def royalties(spark: SparkSession, args: Arguments) -> None:
    """Publish each provider's royalty statement as Parquet, partitioned by month."""
    settlement_args = (
        royalty_terms(*_load_dimensions(spark, args)),
        args.out,
        args.run_date,
    )
    if (objects_df := _read_event_objects(spark, args)) is not None:
        settle_from_bucket(objects_df, *settlement_args)
    elif args.store:
        settle_from_store(EventStore(spark, args.store), *settlement_args)
    else:
        settle(read_with_schema(spark, args.feed, "usage_events"), *settlement_args)


def stale_days(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the days whose published top ten would change on a rerun."""
    return daily_job.find_stale_days(spark, args.tables, args.out)


def upkeep(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge requests into a folder of event files, audit every file and compact the events."""
    audit_df = keep_up_folder(spark, args.bucket, args.out, _requests(spark, args))
    return audit_df.groupBy("status").count()


def _ingest_requests(store: Store, args: Arguments) -> None:
    spark = store.spark
    if not args.stream and args.every is None:
        store.land(_requests(spark, args))
    elif args.inbox:
        skipped_df = materialize(read_skipped_inbox_files(spark, args.inbox), "inbox")
        if not skipped_df.isEmpty():
            store.land(skipped_df)
        await_all(start_landing(stream_inbox(spark, args.inbox), store, args.every))
    else:
        requests_df = stream_with_schema(spark, args.requests, store.endpoint.table)
        await_all(start_landing(requests_df, store, args.every))


def land_events(spark: SparkSession, args: Arguments) -> None:
    """Validate event requests, store or quarantine them, and write acknowledgements."""
    _ingest_requests(EventStore(spark, args.store), args)


def compact_events(spark: SparkSession, args: Arguments) -> None:
    """Compact the batches of an event store. Do not run concurrently with ingestion."""
    EventStore(spark, args.store).compact()


def upsert(spark: SparkSession, args: Arguments) -> None:
    """Validate resource or user requests and upsert them into their table."""
    store = DocumentStore(
        spark,
        args.store,
        RESOURCE_ENDPOINT if args.table == "resources" else USER_ENDPOINT,
    )
    if args.start_as:
        store.start_as(spark.read.parquet(args.start_as))
    _ingest_requests(store, args)


def merge_sales(spark: SparkSession, args: Arguments) -> None:
    """Merge a named load of events into the daily sales table."""
    merge_load(
        sales_table(spark, args.out),
        args.name,
        read_with_schema(spark, args.feed, "usage_events"),
    )


def restate_usage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Republish the monthly resource totals affected by a named load and list the changes."""
    return restate(
        read_with_schema(spark, args.feed, "usage_events"), args.name, args.out
    )


def check_dumps(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load JSON Lines dumps, quarantine invalid records and report control totals."""
    return load_dumps(spark, dict(args.dump), args.quarantine)


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run Spark SQL over the views events, resources, categories, top_sellers and usage."""
    register_sql(
        spark,
        args.tables,
        [name for name in DERIVED_VIEWS if name in args.query.lower()],
    )
    return spark.sql(args.query)


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a registered job over a folder of tables."""
    job_func = all_jobs()[args.job]
    options = {
        option.name: getattr(args, option.name)
        for option in _get_option_parameters(job_func)
    }
    return job_func(spark, args.tables, **options)


def _get_option_parameters(job_func: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job_func).parameters.values())[2:]


def _add_subparser(subparsers, name: str, func: Callable) -> argparse.ArgumentParser:
    summary = inspect.getdoc(func).partition("\n")[0]
    return subparsers.add_parser(
        name, help=summary.replace("%", "%%"), description=summary
    )


def _add_command(subparsers, command: Command) -> argparse.ArgumentParser:
    parser = _add_subparser(subparsers, command.__name__.replace("_", "-"), command)
    parser.set_defaults(command=command)
    return parser


def _add_exclusive_path_options(
    parser: argparse.ArgumentParser, required: bool = True, **help_by_option: str
) -> None:
    group = parser.add_mutually_exclusive_group(required=required)
    for name, help_text in help_by_option.items():
        group.add_argument(
            "--" + name.replace("_", "-"), metavar="PATH", help=help_text
        )


def _add_result_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--result", help="new folder for the result as Parquet; else it is shown"
    )


def _add_report_commands(subparsers) -> None:
    top_ten_parser = _add_command(subparsers, top_ten)
    usage_parser = _add_command(subparsers, usage)
    royalties_parser = _add_command(subparsers, royalties)
    for parser in (top_ten_parser, usage_parser, royalties_parser):
        _add_exclusive_path_options(
            parser,
            event_files="folder with one JSON file per event",
            objects="Parquet table of bucket objects",
            feed="Parquet table of typed events",
            store="store that land-events keeps",
            **(
                {}
                if parser is royalties_parser
                else {"event_lines": "events as JSON lines"}
            ),
        )
        parser.add_argument(
            "--out", required=True, help="folder of the published reports"
        )
    for parser in (top_ten_parser, royalties_parser):
        _add_exclusive_path_options(
            parser,
            resources="Parquet table of resources",
            resource_lines="resources as JSON lines",
            resource_store="store that upsert keeps",
        )
        _add_exclusive_path_options(
            parser,
            categories="Parquet table of categories",
            category_lines="categories as JSON lines",
            envelope="saved answer of the category service",
            responses="Parquet table of such answers",
        )
    top_ten_parser.add_argument("--day", help="publish only this yyyy-MM-dd")
    top_ten_parser.add_argument(
        "--k", type=int, default=CHART_SIZE, help="positions in each chart"
    )
    usage_parser.add_argument("--month", help="publish only this yyyy-MM")
    royalties_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="settle only the month before this yyyy-MM-dd",
    )

    stale_days_parser = _add_command(subparsers, stale_days)
    stale_days_parser.add_argument(
        "--tables", required=True, help="folder of <table>.parquet"
    )
    stale_days_parser.add_argument(
        "--out", required=True, help="folder of the published reports"
    )
    _add_result_option(stale_days_parser)


def _add_ingest_commands(subparsers) -> None:
    events_parser = _add_command(subparsers, land_events)
    upsert_parser = _add_command(subparsers, upsert)
    upsert_parser.add_argument("table", choices=["resources", "users"])
    upsert_parser.add_argument(
        "--start-as", help="Parquet documents that a new table begins with"
    )
    request_options = {
        "requests": "Parquet table of requests",
        "inbox": "folder of <number>.json files",
    }
    for parser in (events_parser, upsert_parser):
        _add_exclusive_path_options(parser, **request_options)
        parser.add_argument("--store", required=True, help="folder of the store")
        parser.add_argument(
            "--stream", action="store_true", help="read only files not seen yet"
        )
        parser.add_argument(
            "--every", help="keep streaming at an interval such as '5 minutes'"
        )

    upkeep_parser = _add_command(subparsers, upkeep)
    upkeep_parser.add_argument(
        "--bucket", required=True, help="folder with the event files in events/"
    )
    upkeep_parser.add_argument(
        "--out", required=True, help="folder for the audit and the event table"
    )
    _add_exclusive_path_options(upkeep_parser, required=False, **request_options)
    _add_result_option(upkeep_parser)

    compact_parser = _add_command(subparsers, compact_events)
    compact_parser.add_argument("--store", required=True, help="folder of the store")

    restate_parser = _add_command(subparsers, restate_usage)
    _add_result_option(restate_parser)
    for parser in (_add_command(subparsers, merge_sales), restate_parser):
        parser.add_argument(
            "--feed", required=True, help="Parquet table of the load's events"
        )
        parser.add_argument(
            "--name", required=True, help="a load of the same name counts once"
        )
        parser.add_argument(
            "--out", required=True, help="folder that is kept between loads"
        )

    dumps_parser = _add_command(subparsers, check_dumps)
    dumps_parser.add_argument(
        "--dump",
        nargs=2,
        action="append",
        required=True,
        metavar=("DATASET", "PATH"),
        help=f"DATASET is one of {', '.join(DATASETS)}",
    )
    dumps_parser.add_argument(
        "--quarantine", required=True, help="folder for lines that do not fit"
    )
    _add_result_option(dumps_parser)


def _add_table_commands(subparsers) -> None:
    sql_parser = _add_command(subparsers, sql)
    sql_parser.add_argument("query")
    parsers = [sql_parser]
    job_subparsers = _add_command(subparsers, run).add_subparsers(
        dest="job", metavar="JOB", required=True
    )
    for name, job_func in all_jobs().items():
        parsers.append(_add_subparser(job_subparsers, name, job_func))
        for option in _get_option_parameters(job_func):
            option_type, *_ = get_args(option.annotation) or [option.annotation]
            parsers[-1].add_argument(
                "--" + option.name.replace("_", "-"),
                type=_OPTION_TYPES[option_type],
                default=option.default,
                help=None if option.default is None else f"default: {option.default}",
            )
    for parser in parsers:
        parser.add_argument("--tables", required=True, help="folder of <table>.parquet")
        _add_result_option(parser)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Marketplace analytics on Spark."
    )
    parser.add_argument(
        "--quiet", action="store_true", help="do not log what is written"
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    _add_report_commands(subparsers)
    _add_ingest_commands(subparsers)
    _add_table_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    spark = SparkSession.getActiveSession() or session_builder("tillroll").getOrCreate()
    with temporary_results(spark):
        result_df = args.command(spark, args)
        if result_df is None:
            return
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show(truncate=40)
