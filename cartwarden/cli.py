"""Order-risk jobs: curate raw sources, rescore and report on the saved fact table, run any query, or run a stream."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cartwarden.catalog import find_queries
from cartwarden.jobs.curated import (
    build_curated_tables,
    compute_control_totals,
    parse_raw_folder,
    rescore_fact,
)
from cartwarden.jobs.report import build_report
from cartwarden.jobs.republish import publish_at_fixed_paths
from cartwarden.operators.profiling import value_counts
from cartwarden.plans.scoring import MODELS
from cartwarden.session import build_session
from cartwarden.sources.files import FileOptions
from cartwarden.sources.outputs import VersionedFolder, publish_parquet
from cartwarden.sources.publication import Publication
from cartwarden.sources.shop import Shop
from cartwarden.streaming.orders import CheckoutScoring, OrderIngest, OutcomeTracker
from cartwarden.streaming.payments import BlockAlerts, FailureRateMonitor
from cartwarden.streaming.sessions import ConversionMonitor, DeviceAlerts

STREAMS = {
    "order-ingest": OrderIngest,
    "checkout-scoring": CheckoutScoring,
    "outcomes": OutcomeTracker,
    "failure-windows": FailureRateMonitor,
    "block-alerts": BlockAlerts,
    "device-alerts": DeviceAlerts,
    "conversion": ConversionMonitor,
}

_MAX_DISPLAY_ROWS = 50


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _curate(options: argparse.Namespace) -> None:
    """Build the three curated tables from the nine raw sources."""
    read_options = FileOptions(
        options.text_ids, options.line_breaks, options.time_format
    )
    _show(
        build_curated_tables(
            build_session(), options.raw_dir, options.output_dir, read_options
        )
    )


def _publish(options: argparse.Namespace) -> None:
    """Build the curated tables and publish them at fixed paths that any CSV reader can open."""
    spark = build_session()
    read_options = FileOptions(
        options.text_ids, options.line_breaks, options.time_format
    )
    shop = parse_raw_folder(spark, options.raw_dir, read_options)
    _show(
        compute_control_totals(
            publish_at_fixed_paths(shop, Publication(spark, options.output_dir))
        )
    )


def _locate(options: argparse.Namespace) -> None:
    """Print the current or superseded version directories of a saved table."""
    table = VersionedFolder(build_session(), options.table)
    current_paths = [f"{table.path}/{version.name}" for version in table.current()]
    print("\n".join(table.superseded() if options.superseded else current_paths))


def _rescore(options: argparse.Namespace) -> None:
    """Recompute and replace the risk scores in a saved fact table."""
    rescored = rescore_fact(
        build_session(),
        options.fact,
        MODELS[options.model],
        FileOptions(options.text_ids),
    )
    _show(value_counts(rescored, "risk_band"))


def _report(options: argparse.Namespace) -> None:
    """Write the trend, pattern, segment and impact reports for a saved fact table."""
    summary = build_report(
        build_session(), options.fact, options.output_dir, FileOptions(options.text_ids)
    )
    _show(summary.orderBy("section", "item"))


def _list_queries(_: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query in find_queries().items():
        print(f"{name}: {query.__doc__}")


def _run_query(options: argparse.Namespace) -> None:
    """Run one query over raw Parquet tables."""
    result = find_queries()[options.name](build_session(), options.data_dir)
    _show(publish_parquet(result, options.save) if options.save else result)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in the inbox directory."""
    spark = build_session()
    shop = Shop.from_parquet(spark, options.data_dir)
    job = STREAMS[options.name](
        spark, options.inbox, options.output_dir, shop, options.max_files
    )
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()
        _show(job.result())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartwarden", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    curate = add_command("curate", _curate)
    publish = add_command("publish", _publish)
    for curation_parser in (curate, publish):
        curation_parser.add_argument(
            "raw_dir",
            help="folder with orders.csv, the other CSV sources and products.json",
        )
        curation_parser.add_argument("output_dir", help="folder for the curated tables")
        curation_parser.add_argument(
            "--line-breaks",
            action=argparse.BooleanOptionalAction,
            help="say whether values hold line breaks, instead of having each source checked for them",
        )
        curation_parser.add_argument(
            "--time-format",
            help="Spark datetime pattern of the times, if not yyyy-MM-dd HH:mm:ss",
        )

    locate = add_command("locate", _locate)
    locate.add_argument(
        "table", help="a table that curate, report, query or stream saved"
    )
    locate.add_argument(
        "--superseded",
        action="store_true",
        help="print the old and unfinished folders instead",
    )

    rescore = add_command("rescore", _rescore)
    rescore.add_argument("fact", help="the saved fact_orders_enriched table")
    rescore.add_argument("--model", choices=MODELS, default="second")

    report = add_command("report", _report)
    report.add_argument(
        "fact",
        help="the saved fact_orders_enriched table, or CSV files with its columns",
    )
    report.add_argument("output_dir", help="folder for the report tables")

    for csv_command_parser in (curate, publish, rescore, report):
        csv_command_parser.add_argument(
            "--text-ids",
            action="store_true",
            help="read identifiers as text instead of numbers",
        )

    add_command("list", _list_queries)

    query = add_command("query", _run_query)
    query.add_argument(
        "name",
        choices=find_queries(),
        metavar="name",
        help="one of those that `list` prints",
    )
    query.add_argument(
        "data_dir", help="folder with shop_orders.parquet and the other raw tables"
    )
    query.add_argument(
        "--save", metavar="PATH", help="save the whole result as a Parquet table"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "inbox", help="folder with a subfolder per streamed table, such as shop_orders"
    )
    stream.add_argument("output_dir", help="folder for the job's tables and checkpoint")
    stream.add_argument(
        "data_dir",
        help="folder with the raw Parquet tables that the job does not stream",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute'; else catch up and stop",
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files to take into one batch"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cartwarden").setLevel(logging.INFO)
    options.run(options)
