"""Run one training-data operator over whole tables, and publish its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm import queries
from tillsight.llm.fixity import audit_folders
from tillsight.session import build_session
from tillsight.sources.tables import write_table

TABLE_QUERIES = (
    queries.page_main_text,
    queries.quality_verdicts,
    queries.resampled_documents,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.training_chats,
    queries.token_digests,
    queries.document_shards,
)


def damaged_records(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Find WARC records where a replica differs from the majority."""
    return audit_folders(spark, {folder: folder for folder in folders})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tillsight.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    input_options = dict.fromkeys(
        TABLE_QUERIES, {"help": "folder of the Parquet tables"}
    )
    input_options[damaged_records] = {
        "nargs": "+",
        "help": "each replica's folder of archives",
    }
    for query, input_kwargs in input_options.items():
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("--input", required=True, **input_kwargs)
        subparser.add_argument(
            "--output", required=True, help="where the result is published"
        )
        subparser.set_defaults(query=query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    write_table(args.query(build_session("tillsight-llm"), args.input), args.output)
