"""Build, check and query a weekly retail sales and forecast mart."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tillmart import queries
from tillmart.errors import MartError
from tillmart.functions.cleaning import clean_id
from tillmart.plans import publishing, restatement
from tillmart.plans.dashboard import write_dashboard
from tillmart.plans.mart import Mart
from tillmart.plans.runner import STAGES, MartRun
from tillmart.plans.views import VIEW_NAMESPACE, publish_views
from tillmart.quality import inputs
from tillmart.quality.star import validate_star
from tillmart.selection.strategies import STRATEGIES
from tillmart.session import build_session, tune_shuffle_partitions
from tillmart.settings import DEFAULTS, Settings
from tillmart.sources import files, schemas
from tillmart.sources.formats import FORMATS, read_table, write_table
from tillmart.sources.raw import Sources, read_catalog_csv
from tillmart.sources.workspace import Workspace
from tillmart.streaming.actuals import WeeklyActuals
from tillmart.streaming.intake import IntakeAuditStream
from tillmart.streaming.scenarios import CombinedForecastStream
from tillmart.streaming.weekly_sales import WeeklySalesStream

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments, Settings], None]

_STREAMS = {
    "weekly-sales": WeeklySalesStream,
    "scenarios": CombinedForecastStream,
    "intake-audit": IntakeAuditStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On invalid input or a failed check, print the error and return 1."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in sorted(queries.by_name().items()):
            print(f"{name:30}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillmart").setLevel(logging.INFO)
    try:
        settings = (
            Settings.from_file(arguments.settings) if arguments.settings else DEFAULTS
        )
        spark = build_session()
        if "sources" in arguments:
            tune_shuffle_partitions(spark, arguments.sources)
        arguments.run(spark, arguments, settings)
    except MartError as error:
        print(f"tillmart: {error}", file=sys.stderr)
        return 1
    return 0


def _run_stages(spark: SparkSession, arguments: Arguments, settings: Settings) -> None:
    """Run all nine stages, or a range of them, from raw sources to the published star schema."""
    products_df = None
    if arguments.products:
        product_list_df = schemas.PRODUCT_LIST.conform(
            read_table(spark, arguments.products, "csv")
        )
        products_df = product_list_df.selectExpr(
            f"{clean_id('product_id')} AS product_id"
        )
    MartRun(
        Sources.in_folder(spark, arguments.sources),
        Workspace(spark, arguments.output),
        settings,
        namespace=arguments.namespace,
        strategy=STRATEGIES[arguments.strategy],
        whole_catalog=arguments.whole_catalog,
        products=products_df,
        strict=arguments.strict,
        file_format=arguments.format,
    ).run(arguments.first, arguments.last)


def _publish_views(
    spark: SparkSession, arguments: Arguments, settings: Settings
) -> None:
    """Create or replace the dashboard views over the published star schema."""
    warehouse = publishing.get_star_warehouse(
        Workspace(spark, arguments.output), arguments.namespace
    )
    images_df = Sources.in_folder(spark, arguments.sources).product_images
    publish_views(warehouse, images_df, settings, arguments.view_namespace)
    if arguments.show:
        spark.sql(arguments.show).show(truncate=False)


def _write_dashboard(
    spark: SparkSession, arguments: Arguments, settings: Settings
) -> None:
    """Write the dashboard reports to <output>/dashboard, using only the published star schema."""
    workspace = Workspace(spark, arguments.output)
    star = publishing.get_star_warehouse(workspace, arguments.namespace).star()
    write_dashboard(star, workspace, settings)


def _validate_star(
    spark: SparkSession, arguments: Arguments, settings: Settings
) -> None:
    """Validate the published star schema's keys, prices and periods."""
    warehouse = publishing.get_star_warehouse(
        Workspace(spark, arguments.output), arguments.namespace
    )
    report_df = validate_star(warehouse.star(), settings.period, arguments.enforce)
    report_df.orderBy("table_name", "check_name").show(truncate=False)


def _restate_fact(
    spark: SparkSession, arguments: Arguments, settings: Settings
) -> None:
    """Write the weekly fact table as of a cut-off, its current version, and the diff between them."""
    sources = Sources.in_folder(spark, arguments.sources)
    workspace = Workspace(spark, arguments.output)
    restatement.restate_fact(sources, workspace, settings, arguments.cut_off)


def _compare_facts(
    spark: SparkSession, arguments: Arguments, settings: Settings
) -> None:
    """Write the diff between two stored weekly fact tables to <output>/fact_restatements."""
    fact_dfs = (read_table(spark, path) for path in (arguments.before, arguments.after))
    restatement.compare_facts(*fact_dfs, Workspace(spark, arguments.output), settings)


def _check_sources(
    spark: SparkSession, arguments: Arguments, settings: Settings
) -> None:
    """Write reports on raw source columns, duplicate keys, join cardinality and foreign keys."""
    mart = Mart.read(spark, arguments.sources, settings)
    reports = {
        "required_columns": inputs.check_required_columns(mart.sources),
        "duplicate_keys": inputs.check_duplicate_keys(mart.sources, arguments.enforce),
        "join_cardinality": inputs.check_join_cardinality(
            mart.sources, arguments.enforce
        ),
        "foreign_keys": inputs.check_foreign_keys(mart.sources, mart.catalog),
    }
    for name, report_df in reports.items():
        write_table(
            report_df, files.join(arguments.output, "check_sources", name), "csv"
        )


def _ingest_catalog(
    spark: SparkSession, arguments: Arguments, settings: Settings
) -> None:
    """Turn a catalog delivered as CSV into the typed source table product_catalog.parquet."""
    table_path = files.join(arguments.output, f"{schemas.CATALOG.name}.parquet")
    write_table(read_catalog_csv(spark, arguments.delivery), table_path)


def _run_query(spark: SparkSession, arguments: Arguments, settings: Settings) -> None:
    """Run a named query against the raw sources, and show or write the result."""
    result_df = queries.by_name()[arguments.name](spark, arguments.sources, settings)
    if arguments.output:
        write_table(
            result_df, files.join(arguments.output, arguments.name), arguments.format
        )
    else:
        result_df.show()


def _run_stream(spark: SparkSession, arguments: Arguments, settings: Settings) -> None:
    """Incrementally update the table <output>/<table> as source files arrive."""
    mart = Mart.read(spark, arguments.sources, settings)
    table_path = files.join(arguments.output, arguments.table)
    job = _STREAMS[arguments.table](table_path, mart.catalog, mart.period)
    job.start(
        arguments.sources, arguments.interval, arguments.files_per_batch
    ).awaitTermination()


def _apply_load(spark: SparkSession, arguments: Arguments, settings: Settings) -> None:
    """Merge one load of daily reports into the table <output>/weekly-actuals."""
    mart = Mart.read(spark, arguments.sources, settings)
    history_df = schemas.HISTORY.conform(read_table(spark, arguments.reports))
    table_path = files.join(arguments.output, "weekly-actuals")
    WeeklyActuals(table_path, mart.catalog, mart.period).apply_load(
        history_df, arguments.number
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def make_option(*flags: str, **kwargs) -> argparse.ArgumentParser:
        parent_parser = argparse.ArgumentParser(add_help=False)
        parent_parser.add_argument(*flags, **kwargs)
        return parent_parser

    settings = make_option(
        "--settings", type=Path, help="JSON file of settings to change"
    )
    sources = make_option("--sources", required=True, help="folder of the raw tables")
    output = make_option("--output", required=True, help="folder of the outputs")
    namespace = make_option(
        "--namespace", default=publishing.STAR_NAMESPACE, help="of the star"
    )
    file_format = make_option(
        "--format", choices=FORMATS, default=FORMATS[0], help="of large outputs"
    )
    enforce = make_option("--enforce", action="store_true", help="stop on a finding")

    def add_command(
        name: str, handler: Command, *options, help_text: str = ""
    ) -> argparse.ArgumentParser:
        help_text = help_text or handler.__doc__
        parents = [*options, settings]
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    build_options = make_option(
        "--strategy", choices=STRATEGIES, default="balanced", help="of the selection"
    )
    build_options.add_argument(
        "--strict", action="store_true", help="stop on repeated product-days"
    )
    scope_group = build_options.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--whole-catalog", action="store_true", help="put all products in the star"
    )
    scope_group.add_argument(
        "--products", help="CSV with the product_id of those to put in the star"
    )
    stage_options = (sources, output, namespace, file_format, build_options)

    run_parser = add_command("run", _run_stages, *stage_options)
    run_parser.add_argument(
        "--from", dest="first", choices=STAGES, default=STAGES[0], metavar="STAGE"
    )
    run_parser.add_argument(
        "--to", dest="last", choices=STAGES, default=STAGES[-1], metavar="STAGE"
    )
    for number, stage in enumerate(STAGES, start=1):
        help_text = f"Stage {number}. {getattr(MartRun, stage).__doc__}"
        stage_parser = add_command(
            stage, _run_stages, *stage_options, help_text=help_text
        )
        stage_parser.set_defaults(first=stage, last=stage)

    views_parser = add_command(
        "publish_views", _publish_views, sources, output, namespace
    )
    views_parser.add_argument("--view-namespace", default=VIEW_NAMESPACE)
    views_parser.add_argument(
        "--show", metavar="SQL", help="a query over the views to run afterwards"
    )
    add_command("dashboard", _write_dashboard, output, namespace)
    add_command("validate_star", _validate_star, output, namespace, enforce)
    add_command("check_sources", _check_sources, sources, output, enforce)

    add_command("restate_fact", _restate_fact, sources, output).add_argument(
        "--cut-off",
        type=datetime.fromisoformat,
        help="a load time; by default the history's end",
    )
    compare_parser = add_command("compare_facts", _compare_facts, output)
    compare_parser.add_argument(
        "before", help="Parquet folder of the earlier weekly fact"
    )
    compare_parser.add_argument("after", help="Parquet folder of the later one")

    ingest_parser = add_command("ingest_catalog", _ingest_catalog, output)
    ingest_parser.add_argument("delivery", help="CSV file, or folder of them")

    subparsers.add_parser("list", help="List the results that query can compute.")
    query_parser = add_command("query", _run_query, sources, file_format)
    query_parser.add_argument("name", choices=sorted(queries.by_name()), metavar="name")
    query_parser.add_argument(
        "--output", help="folder in which to write the result under its name"
    )

    stream_parser = add_command("stream", _run_stream, sources, output)
    stream_parser.add_argument("table", choices=_STREAMS)
    stream_parser.add_argument(
        "--interval", help="such as '10 minutes'; without it, end once caught up"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    load_parser = add_command("apply_load", _apply_load, sources, output)
    load_parser.add_argument(
        "number", type=int, help="the load's number, which identifies it"
    )
    load_parser.add_argument(
        "reports", help="Parquet file or folder with the load's history rows"
    )
    return parser
