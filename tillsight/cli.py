"""Run jobs and built-in queries from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from tillsight.jobs import ingest
from tillsight.jobs.analysis import run_sales_analysis
from tillsight.jobs.churn import run_churn_model
from tillsight.jobs.display import display_report
from tillsight.jobs.external import CsvLayout, run_external_csv
from tillsight.jobs.names import Inputs, Outputs
from tillsight.jobs.prepare import export_inputs, run_preparation
from tillsight.jobs.refresh import refresh_summary, run_full_refresh
from tillsight.models.forest import DEFAULT_FOREST, ForestSettings
from tillsight.plans.catalog import QUERIES
from tillsight.session import build_session
from tillsight.sources.csv_files import write_csv
from tillsight.sources.raw_files import read_file_lines
from tillsight.sources.tables import ShopTables, write_table


def _print_summary(summary: dict) -> None:
    print(json.dumps(summary, indent=2))


def _resolve_paths(
    paths_cls: type[Inputs | Outputs], base_dir: str, args: argparse.Namespace
) -> Inputs | Outputs:
    """Return the default paths under ``base_dir`` with any CLI overrides applied."""
    overrides = {
        name: path for name in paths_cls._fields if (path := getattr(args, name))
    }
    return paths_cls.of(base_dir)._replace(**overrides)


def _cmd_prepare(args: argparse.Namespace) -> None:
    """Price the checkout lines and export them and the customers as CSV."""
    _print_summary(run_preparation(build_session(), args.input, args.output))


def _cmd_export(args: argparse.Namespace) -> None:
    """Export the booked order lines and the customers as CSV."""
    tables = ShopTables(build_session(), args.input)
    export_inputs(tables.lines, tables.accounts, args.output)


def _cmd_analyse(args: argparse.Namespace) -> None:
    """Build the RFM file and dashboard report from the order line and customer CSVs."""
    paths = _resolve_paths(Inputs, args.input, args), _resolve_paths(
        Outputs, args.output, args
    )
    _print_summary(run_sales_analysis(build_session(), *paths, args.splittable))


def _cmd_churn(args: argparse.Namespace) -> None:
    """Train and evaluate the churn random forest and add the results to an existing report."""
    settings = ForestSettings(trees=args.trees)
    paths = _resolve_paths(Inputs, args.input, args), _resolve_paths(
        Outputs, args.output, args
    )
    _print_summary(
        run_churn_model(build_session(), *paths, settings, args.splittable)["metrics"]
    )


def _cmd_external(args: argparse.Namespace) -> None:
    """Run the analysis and the churn model on an external CSV file of order lines."""
    column_mapping = dict(pair.partition("=")[::2] for pair in args.columns)
    layout = CsvLayout(
        column_mapping, args.date_format, not args.text_ids, args.splittable
    )
    outputs = _resolve_paths(Outputs, args.output, args)
    settings = ForestSettings(trees=args.trees)
    metrics_df = run_external_csv(build_session(), args.file, layout, outputs, settings)
    _print_summary(
        dict(
            metrics_df.filter("section IN ('kpis', 'churn')")
            .select("label", "value")
            .collect()
        )
    )


def _cmd_display(args: argparse.Namespace) -> None:
    """Export a report's formatted dashboard metrics as CSV."""
    write_csv(display_report(build_session(), args.report), args.output)


def _cmd_refresh(args: argparse.Namespace) -> None:
    """Run the full pipeline from raw files to the merged report, resuming any interrupted run."""
    spark = build_session()
    orders = read_file_lines(spark, args.orders)
    customers = read_file_lines(spark, args.customers)
    run_full_refresh(orders, customers, args.output, ForestSettings(trees=args.trees))
    _print_summary(refresh_summary(spark, args.output).first().asDict())


def _cmd_load_orders(args: argparse.Namespace) -> None:
    """Ingest raw order files into a data store, quarantining invalid records."""
    ingest.ingest_files(
        ingest.ORDER_FEED, read_file_lines(build_session(), args.files), args.store
    )


def _cmd_load_customers(args: argparse.Namespace) -> None:
    """Upsert raw customer files into a data store's accounts, quarantining invalid records."""
    ingest.upsert_accounts(read_file_lines(build_session(), args.files), args.store)


def _cmd_query(args: argparse.Namespace) -> None:
    """Run a built-in query and show its first rows or save the full result."""
    query = QUERIES[args.name]
    directories = [args.input, args.output] if args.output else [args.input]
    if len(directories) >= len(inspect.signature(query).parameters):
        raise SystemExit(
            f"{args.name} publishes nothing, so it takes no --output; use --save"
        )
    result = query(build_session(), *directories)
    if args.save:
        write_table(result, args.save)
    else:
        result.show()


def _cmd_list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillsight", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    tables_help = "folder with the Parquet tables"
    inputs_help = "folder with order_lines.csv and customers.csv"
    output_help = "folder to publish in"
    raw_help = "a raw CSV file, a folder of them or a glob pattern"
    store_help = "folder of the store"

    add_command("prepare", _cmd_prepare, input=tables_help, output=output_help)
    add_command("export", _cmd_export, input=tables_help, output=output_help)
    analyse = add_command(
        "analyse", _cmd_analyse, input=inputs_help, output=output_help
    )
    churn = add_command("churn", _cmd_churn, input=inputs_help, output=output_help)
    refresh = add_command(
        "refresh", _cmd_refresh, orders=raw_help, customers=raw_help, output=output_help
    )
    external = add_command(
        "external", _cmd_external, file="the shop's CSV file", output=output_help
    )
    external.add_argument("--columns", nargs="+", required=True, metavar="FIELD=HEADER")
    external.add_argument(
        "--date-format", default=CsvLayout.date_format, help="a Spark pattern"
    )
    external.add_argument(
        "--text-ids", action="store_true", help="ids are not whole numbers"
    )
    add_command(
        "display",
        _cmd_display,
        report="the merged report",
        output="path of the CSV to publish",
    )
    io_classes = [Inputs, Outputs]
    for job_parser, path_classes in (
        (analyse, io_classes),
        (churn, io_classes),
        (external, [Outputs]),
    ):
        job_parser.add_argument(
            "--splittable", action="store_true", help="no record spans several lines"
        )
        for name in (name for paths_cls in path_classes for name in paths_cls._fields):
            job_parser.add_argument(
                f"--{name.replace('_', '-')}", help="another path for this file"
            )
    for training_parser in (churn, refresh, external):
        training_parser.add_argument("--trees", type=int, default=DEFAULT_FOREST.trees)
    add_command("load-orders", _cmd_load_orders, files=raw_help, store=store_help)
    add_command("load-customers", _cmd_load_customers, files=raw_help, store=store_help)
    query = add_command("query", _cmd_query, input=tables_help)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument(
        "--output", help="where a query that publishes or keeps a store does so"
    )
    query.add_argument("--save", help="write the result there as Parquet")
    add_command("list", _cmd_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point for ``python -m tillsight``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    args.run(args)
