"""From raw documents to token ids: select, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve the input columns.
Nulls, empty texts, duplicate rows and empty tables are handled as documented by each operator.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.bpe import encode_documents
from tillsight.llm.decontamination import drop_contaminated
from tillsight.llm.importance import keep_resampled
from tillsight.llm.ngram_model import select_toxic_documents, select_trusted_documents
from tillsight.llm.queries import read_table
from tillsight.llm.repeats import remove_repeats
from tillsight.llm.simhash import drop_near_duplicates
from tillsight.session import build_session
from tillsight.sources.files import join_path, exists, read_json, write_json
from tillsight.sources.scratch import stage
from tillsight.sources.tables import get_table_path, write_table

# About 50 words of prose at 5 bytes per word.
MIN_DUPLICATE_BYTES = 250

PROGRESS_FILE = "stages.json"


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling. Keep all of them if there are no good labels."""
    labels = read_table(spark, sf_dir, "labels")
    trusted = select_trusted_documents(docs, labels)
    toxic = select_toxic_documents(docs, labels)
    return keep_resampled(docs, trusted, shunned=toxic)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop documents that consist entirely of them."""
    deduplicated = remove_repeats(docs, MIN_DUPLICATE_BYTES)
    if "n_chars" not in docs.columns:
        return deduplicated
    char_count = F.coalesce(
        F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"
    )
    return deduplicated.withColumn("n_chars", char_count)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, n_tokens and token_ids for each document. Null text yields no tokens."""
    return encode_documents(docs)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def publish(
    spark: SparkSession, sf_dir: str, output_dir: str, resume: bool = False
) -> dict[str, int]:
    """Like :func:`run`, but save each stage's result as a table in ``output_dir``.

    Returns each stage's output row count, also recorded in ``PROGRESS_FILE`` as stages complete.
    With ``resume``, stages listed in that file are skipped, so the input must not have changed.
    """
    progress_path = join_path(output_dir, PROGRESS_FILE)
    row_counts = (
        read_json(spark, progress_path)
        if resume and exists(spark, progress_path)
        else {}
    )
    write_json(spark, row_counts, progress_path)
    source = sf_dir, "documents"
    for name, transform in STAGES:
        if name not in row_counts:
            result = transform(spark, read_table(spark, *source), sf_dir)
            write_table(result, get_table_path(output_dir, name))
            row_counts[name] = read_table(spark, output_dir, name).count()
            write_json(spark, row_counts, progress_path)
        source = output_dir, name
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    """Run :func:`publish` from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for one table per stage"
    )
    parser.add_argument(
        "--resume", action="store_true", help="go on after the last finished stage"
    )
    args = parser.parse_args(argv)
    row_counts = publish(
        build_session("corpus-pipeline"), args.input, args.output, args.resume
    )
    for name, row_count in row_counts.items():
        print(f"{name}: {row_count} documents")


if __name__ == "__main__":
    main()
