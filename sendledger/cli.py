"""Campaign reporting and revenue attribution on Spark."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sendledger.config import DEFAULT_CONFIG, ReportConfig
from sendledger.jobs.report import (
    export_report,
    publish_lineage,
    publish_report,
    refresh_report,
)
from sendledger.jobs.single_count import (
    ReconciliationError,
    publish_single_count_report,
)
from sendledger.jobs.uploads import merge_uploads
from sendledger.jobs.validation import validate_inputs
from sendledger.operators.currency import monthly_rates
from sendledger.plans.catalog import QUERIES
from sendledger.session import build_session
from sendledger.sources.inputs import InputError, Inputs
from sendledger.streaming import crm, report, sales, web
from sendledger.streaming.job import StreamJob
from sendledger.streaming.landing import read_landing

_STREAMS = (
    "crm-monthly",
    "web-monthly",
    "order-map",
    "traffic-waves",
    "daily-revenue",
    "attributed-lines",
    "report",
)
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except (InputError, ReconciliationError, FileExistsError) as error:
        print(f"sendledger: {error}", file=sys.stderr)
        return 1
    return 0


def _run_publish(args: argparse.Namespace) -> None:
    """Build the monthly campaign report and replace the published table."""
    publish_report(
        _get_spark_session(), args.input, args.output, _build_config(args), args.as_of
    )


def _run_refresh(args: argparse.Namespace) -> None:
    """Refresh a published report and show what changed."""
    changes = refresh_report(
        _get_spark_session(), args.input, args.output, _build_config(args)
    )
    _write_or_show(changes, args.changes)


def _run_export(args: argparse.Namespace) -> None:
    """Write the report as CSV files per storefront, with control totals."""
    _write_or_show(
        export_report(
            _get_spark_session(), args.input, args.output, _build_config(args)
        )
    )


def _run_lineage(args: argparse.Namespace) -> None:
    """Publish the lineage table that traces report revenue back to invoices."""
    publish_lineage(_get_spark_session(), args.input, args.output, _build_config(args))


def _run_single_count(args: argparse.Namespace) -> None:
    """Publish the campaign table that counts every sale once."""
    publish_single_count_report(
        _get_spark_session(), args.input, args.output, _build_config(args)
    )


def _run_validate(args: argparse.Namespace) -> None:
    """Validate the inputs and write the rows with unparseable values."""
    _write_or_show(
        validate_inputs(
            _get_spark_session(), args.input, args.output, args.strict
        ).orderBy("table_name", "column_name")
    )


def _run_merge_uploads(args: argparse.Namespace) -> None:
    """Upsert a batch of CRM uploads into the table of newest uploads."""
    merge_uploads(Inputs(_get_spark_session(), args.input)["crm_uploads"], args.output)


def _run_stream(args: argparse.Namespace) -> None:
    """Incrementally update a table from new files in the input directories."""
    job = _build_stream_job(_get_spark_session(), args)
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()


def _run_query(args: argparse.Namespace) -> None:
    """Run a query by name."""
    query = QUERIES[args.name]
    query_kwargs = (
        {"config": _build_config(args)}
        if "config" in inspect.signature(query).parameters
        else {}
    )
    _write_or_show(query(_get_spark_session(), args.input, **query_kwargs), args.output)


def _list_queries(_: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in QUERIES.items():
        print(f"{name:30} {_get_doc_summary(query)}")


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    static_inputs = Inputs(spark, args.input)
    output_dir = args.output
    config = _build_config(args)

    def read_stream(table: str) -> DataFrame:
        return read_landing(
            spark, f"{args.input}/{table}.parquet", table, args.files_per_batch
        )

    match args.table:
        case "crm-monthly":
            return crm.crm_monthly_job(read_stream("crm_uploads"), output_dir)
        case "web-monthly":
            return web.web_monthly_job(read_stream("web_traffic"), output_dir)
        case "order-map":
            return web.order_map_job(read_stream("web_traffic"), output_dir)
        case "traffic-waves":
            return web.traffic_waves_job(read_stream("web_traffic"), output_dir)
        case "daily-revenue":
            rates = monthly_rates(static_inputs["fx_monthly"])
            return sales.daily_revenue_job(
                read_stream("invoice_lines"), rates, output_dir, config.cutover
            )
        case "attributed-lines":
            return sales.attributed_lines_job(
                read_stream("invoice_lines"),
                read_stream("web_traffic"),
                output_dir,
                config.cutover,
            )
        case _:
            streams = map(read_stream, ("crm_uploads", "web_traffic", "invoice_lines"))
            return report.campaign_report_job(
                *streams, static_inputs, output_dir, config
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sendledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        configurable: bool = True,
        output_required: bool = True,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--input",
            required=True,
            help="folder of <table>.parquet inputs, or catalog:<database>",
        )
        subparser.add_argument(
            "--output", required=output_required, help="folder to write to"
        )
        if configurable:
            subparser.add_argument(
                "--cutover",
                type=date.fromisoformat,
                default=DEFAULT_CONFIG.cutover,
                help="first day of the current systems",
            )
            subparser.add_argument(
                "--rate-year",
                type=int,
                default=DEFAULT_CONFIG.rate_year,
                help="year of the exchange rates",
            )
        return subparser

    add_command("publish", _run_publish).add_argument(
        "--as-of", type=date.fromisoformat, help="leave out later input"
    )
    add_command("refresh", _run_refresh).add_argument(
        "--changes", help="new folder for the list of changes"
    )
    add_command("export", _run_export)
    add_command("lineage", _run_lineage)
    add_command("single-count", _run_single_count)
    validate_parser = add_command("validate", _run_validate, configurable=False)
    validate_parser.add_argument(
        "--strict", action="store_true", help="fail on any unreadable value"
    )
    add_command("merge-uploads", _run_merge_uploads, configurable=False)
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("table", choices=_STREAMS)
    stream_parser.add_argument(
        "--every",
        help='keep running at an interval such as "10 minutes" instead of stopping',
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="most files that a batch takes from each input",
    )
    add_command("query", _run_query, output_required=False).add_argument(
        "name", choices=QUERIES, metavar="name"
    )
    subparsers.add_parser("list", help=_get_doc_summary(_list_queries)).set_defaults(
        run=_list_queries
    )
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_config(args: argparse.Namespace) -> ReportConfig:
    return ReportConfig(cutover=args.cutover, rate_year=args.rate_year)


def _write_or_show(df: DataFrame, path: str | None = None) -> None:
    """Write the DataFrame to a new Parquet directory, or show its first rows if no path is given."""
    if path:
        df.write.parquet(path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
