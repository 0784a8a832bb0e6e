"""Extract, clean, load, validate and analyse prescribing records on Apache Spark."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimloom import files
from claimloom.errors import JobError
from claimloom.jobs import (
    end_to_end,
    explore,
    extract,
    fanout,
    intake,
    load,
    marts,
    merge,
    open_schema,
    quarantine,
    repair,
    slice_refresh,
    warehouse,
    yearly_load,
)
from claimloom.operators.slices import Slice
from claimloom.plans import defaults
from claimloom.plans.catalog import get_plans
from claimloom.reports import totals
from claimloom.reports.sketches import estimate_prescriber_reach
from claimloom.schema import DRUG, RECORD_FIELDS, YEAR
from claimloom.session import build_session
from claimloom.sinks.catalog import replace_table
from claimloom.sinks.parquet import (
    get_current_version_path,
    write_and_read,
    write_dataset,
)
from claimloom.sources.endpoints import HttpEndpoint
from claimloom.sources.paged_api import Pace, fetch_runs, scan_slice
from claimloom.sources.tables import (
    read_table,
    read_tables,
    register_tables,
    stream_table,
    table_path,
)
from claimloom.streaming import pages, revisions

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame]


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return key, value


def _slice(text: str) -> Slice:
    return Slice(*_pair(text))


# Stream name -> (job, streaming source table, static lookup tables).
_STREAMS = {
    "page-ingest": (pages.ingest_pages, "api_pages", ["extract_runs"]),
    "run-completion": (pages.track_run_completion, "api_pages", ["extract_runs"]),
    "fetch-health": (pages.watch_fetch_health, "api_pages", []),
    "revision-upsert": (revisions.upsert_revisions, "record_revisions", []),
    "cost-by-state": (
        revisions.track_cost_by_state,
        "record_revisions",
        ["staged_records"],
    ),
    "revision-monitor": (revisions.monitor_revisions, "record_revisions", []),
    "price-alerts": (
        revisions.raise_price_alerts,
        "record_revisions",
        ["staged_records"],
    ),
}

_TABLE_REPORTS = {
    report.__name__: report
    for report in (
        totals.dataset_overview,
        totals.total_cost_and_claims,
        totals.avg_cost_per_claim,
        totals.brand_breakdown,
        totals.brand_claim_share,
        totals.cost_by_state,
        totals.claims_by_type,
        totals.top_records_by_claims,
    )
}

_SLICE_OPTION = {"type": _slice, "metavar": "FIELD=VALUE"}
_OPTIONS: dict[str, dict[str, Any]] = {
    "plan": {
        "choices": get_plans(),
        "metavar": "PLAN",
        "help": "a name that 'plans' lists",
    },
    "statement": {},
    "stream": {"choices": _STREAMS},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--output": {"required": True, "help": "folder that the job writes to"},
    "--save": {"help": "write the whole result here as Parquet"},
    "--slice": {
        **_SLICE_OPTION,
        "default": defaults.TRACKED_SLICE,
        "help": "raw filter (default: %(default)s)",
    },
    "--candidates": {
        **_SLICE_OPTION,
        "nargs": "+",
        "default": defaults.CANDIDATE_SLICES,
        "help": "slices to size",
    },
    "--sample-size": {"type": int, "default": 10, "help": "unfiltered rows to report"},
    "--fields": {
        "nargs": "+",
        "default": RECORD_FIELDS,
        "help": "keys of a record, as the API spells them",
    },
    "--drug": {
        "default": defaults.TRACKED_DRUG,
        "help": "clean drug name (default: %(default)s)",
    },
    "--clean": {"required": True, "help": "clean Parquet data set"},
    "--table": {"required": True, "help": "name of the warehouse table"},
    "--published": {
        "help": "the table's published versions, for a session whose catalog does not know it"
    },
    "--report": {
        "choices": _TABLE_REPORTS,
        "help": "one report in its own columns (default: the four analyses)",
    },
    "--source": {"required": True, "help": "raw Parquet data set with any columns"},
    "--expected-rows": {
        "type": int,
        "required": True,
        "help": "another count gives a warning",
    },
    "--url": {"required": True, "help": "address of one release in the paged API"},
    "--year": {"type": int, "required": True, "help": "year of that release"},
    "--runs": {
        "help": "Parquet list of runs, such as 'resume' writes (default: the extract_runs table)"
    },
    "--concurrency": {"type": int, "default": 8, "help": "most requests at once"},
}
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, options
        return command

    return register


@_register_command("run", "plan", "--data", "--save")
def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named plan: any report, audit or model."""
    result_df = get_plans()[args.plan](spark, args.data)
    return write_and_read(result_df, args.save) if args.save else result_df


@_register_command("sql", "statement", "--data", "--save")
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement over the input tables and the catalog."""
    register_tables(spark, args.data)
    result_df = spark.sql(args.statement)
    return write_and_read(result_df, args.save) if args.save else result_df


@_register_command("explore", "--data", "--candidates", "--sample-size")
def _explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the rows in the source and in each candidate slice."""
    return explore.explore(
        read_table(spark, args.data, "source_records"),
        args.candidates,
        args.sample_size,
    ).sizes


@_register_command(
    "explore-api", "--url", "--candidates", "--sample-size", "--concurrency"
)
def _explore_api(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the rows in each candidate slice by paging through the API."""
    endpoint = HttpEndpoint(args.url)
    limits = Pace(args.concurrency)
    return explore.explore_api(
        spark, endpoint, args.candidates, args.sample_size, limits
    ).sizes


@_register_command("fetch", "--data", "--url", "--year", "--runs", "--concurrency")
def _fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch the API pages for one release's runs and append the responses to api_pages."""
    runs_df = spark.read.parquet(
        args.runs or table_path(args.data, "extract_runs")
    ).filter(col(YEAR) == args.year)
    pages_df = fetch_runs(
        runs_df,
        HttpEndpoint(args.url),
        table_path(args.data, "api_pages"),
        Pace(args.concurrency),
    )
    return pages_df.drop("body")


@_register_command("resume", "--data", "--output")
def _resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the unfinished runs with the offsets at which 'fetch' should resume them."""
    inputs = read_tables(spark, args.data, "extract_runs", "api_pages")
    return extract.plan_resumption(*inputs, f"{args.output}/unfinished")


@_register_command("extract", "--data", "--output", "--slice", "--fields")
def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse a slice's saved responses into a raw snapshot and a clean dataset."""
    inputs = read_tables(spark, args.data, "extract_runs", "api_pages")
    output_dirs = f"{args.output}/raw", f"{args.output}/clean"
    return extract.extract_and_clean(
        *inputs, args.slice, *output_dirs, args.fields
    ).stored.clean


@_register_command("load", "--clean", "--output", "--table", "--expected-rows")
def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a clean dataset, replace the warehouse table with it and validate the table."""
    storage_path = f"{args.output}/published/{args.table}"
    return load.load_and_validate(
        spark, args.clean, storage_path, args.table, args.expected_rows
    ).checks


@_register_command("end-to-end", "--data", "--output", "--table", "--slice")
def _end_to_end(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a slice from source_records into a warehouse table and validate it."""
    config = end_to_end.SliceLoadConfig.under(args.output, args.slice, args.table)
    return end_to_end.load_slice(
        read_table(spark, args.data, "source_records"), config
    ).ledger


@_register_command(
    "pull", "--url", "--year", "--output", "--table", "--slice", "--concurrency"
)
def _pull(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a slice directly from the API into a warehouse table and validate it."""
    source_df = scan_slice(
        spark, HttpEndpoint(args.url), args.slice, pace=Pace(args.concurrency)
    )
    config = end_to_end.SliceLoadConfig.under(args.output, args.slice, args.table)
    return end_to_end.load_slice(
        source_df.withColumn(YEAR, lit(args.year)), config
    ).ledger


@_register_command("load-pages", "--data", "--output", "--table")
def _load_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the responses of all finished runs into a table with one column per JSON key (case-insensitive)."""
    inputs = read_tables(spark, args.data, "extract_runs", "api_pages")
    return open_schema.load_open_schema(
        *inputs, f"{args.output}/pooled", args.table
    ).table


@_register_command("refresh-slices", "--data", "--output")
def _refresh_slices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite each newly finished run's slice in the target table."""
    inputs = read_tables(spark, args.data, "extract_runs", "api_pages")
    result = slice_refresh.refresh_slices(*inputs, f"{args.output}/refreshed")
    write_dataset(result.idle_runs, f"{args.output}/idle_runs")
    return result.table


@_register_command("intake", "--source", "--output")
def _intake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile and clean a stored source with an arbitrary schema."""
    return intake.ingest_source(spark, args.source, f"{args.output}/intake").columns


@_register_command("analyse", "--table", "--published", "--report", "--save")
def _analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run reports on a previously loaded warehouse table."""
    if args.published and not spark.catalog.tableExists(args.table):
        replace_table(
            spark, args.table, get_current_version_path(spark, args.published)
        )
    report = _TABLE_REPORTS.get(args.report)
    result_df = (
        report(spark.table(args.table))
        if report
        else warehouse.analyse_table(spark, args.table)
    )
    return write_and_read(result_df, args.save) if args.save else result_df


@_register_command("fan-out", "--data", "--output")
def _fan_out(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean and write every slice in candidate_slices."""
    inputs = read_tables(spark, args.data, "source_records", "candidate_slices")
    return fanout.fan_out_slices(*inputs, f"{args.output}/slices")


@_register_command("load-years", "--data", "--output")
def _load_years(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the multi-year table's data for each year present in the source."""
    inputs = read_tables(spark, args.data, "source_records", "staged_records")
    table_df = yearly_load.load_years(*inputs, f"{args.output}/table")
    return yearly_load.year_state_summary(table_df)


@_register_command("screen", "--data", "--output")
def _screen(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the cleaned source, quarantining records that fail validation."""
    source_df = read_table(spark, args.data, "source_records")
    return quarantine.load_with_quarantine(
        source_df, f"{args.output}/screened"
    ).quarantine


@_register_command("merge", "--data", "--output")
def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge record_revisions into a table seeded from the 'load-years' output, falling back to staged_records."""
    revisions_df, initial_df = read_tables(
        spark, args.data, "record_revisions", "staged_records"
    )
    if files.exists(spark, f"{args.output}/table"):
        initial_df = (
            spark.read.schema(initial_df.schema)
            .parquet(f"{args.output}/table")
            .select(*initial_df.columns)
        )
    return merge.merge_revisions(
        revisions_df, initial_df, f"{args.output}/merged", f"{args.output}/quarantine"
    ).table


@_register_command("repair", "--data", "--output", "--drug")
def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reload the years and states in which a drug's table differs from staged_records."""
    staged_df, loaded_df = read_tables(
        spark, args.data, "staged_records", "loaded_slice"
    )
    return repair.repair_table(
        staged_df.filter(col(DRUG) == args.drug), loaded_df, f"{args.output}/repaired"
    )


@_register_command("refresh", "--data", "--output")
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the dashboard chart data, the prescriber history and the prescriber sketches."""
    staged_df = read_table(spark, args.data, "staged_records")
    marts.refresh_dashboard(staged_df, f"{args.output}/charts")
    marts.refresh_history(staged_df, f"{args.output}/history")
    return estimate_prescriber_reach(
        marts.refresh_prescriber_sketches(staged_df, f"{args.output}/sketches")
    )


@_register_command("stream", "stream", "--data", "--output")
def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job over the files that have arrived since its last run."""
    job, source_table, lookup_tables = _STREAMS[args.stream]
    stream_df = stream_table(spark, args.data, source_table)
    return job(
        stream_df,
        *read_tables(spark, args.data, *lookup_tables),
        f"{args.output}/{args.stream}",
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="claimloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("plans", help="List the named plans.")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--conf",
            type=_pair,
            action="append",
            default=[],
            help="Spark setting as KEY=VALUE",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in sorted(get_plans().items()):
            print(f"{name:28}{plan.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    command, _ = _COMMANDS[args.command]
    try:
        command(build_session(dict(args.conf)), args).show(args.show, truncate=40)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
