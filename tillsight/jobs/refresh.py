"""Full refresh: build the merged report from the shops' raw files in one restartable run.

Each run has its own working directory and checkpoints its progress after every stage. If the last
run did not finish, the next call resumes it at the first unfinished stage; otherwise it starts a
new run. Results are published to the output directory only in the final stage, the report last.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs import names
from tillsight.jobs.analysis import publish_analysis
from tillsight.jobs.churn import publish_churn
from tillsight.jobs.ingest import ACCOUNTS, ORDER_FEED, ingest_files, upsert_accounts
from tillsight.models.forest import DEFAULT_FOREST, ForestSettings
from tillsight.operators.sales import row_count
from tillsight.schemas import CUSTOMERS, ORDER_LINES
from tillsight.sources.csv_files import read_rfm, write_csv
from tillsight.sources.files import (
    join_path,
    exists,
    read_json,
    generate_unique_name,
    write_json,
)
from tillsight.sources.reports import read_report
from tillsight.sources.store import Store

log = logging.getLogger(__name__)

PROGRESS_JSON = "refresh.json"


@dataclass(frozen=True)
class _Run:
    """The stages of one run. They are idempotent and share data only through persisted output."""

    spark: SparkSession
    order_files: DataFrame
    customer_files: DataFrame
    folder: str
    output_dir: str
    settings: ForestSettings

    def _typed_inputs(self) -> tuple[DataFrame, DataFrame]:
        store = Store(self.spark, self.folder)
        lines = store.read(ORDER_FEED.accepted).select(ORDER_LINES.names)
        return lines, store.read(ACCOUNTS).select(CUSTOMERS.names)

    def load_orders(self) -> None:
        ingest_files(ORDER_FEED, self.order_files, self.folder)

    def load_customers(self) -> None:
        upsert_accounts(self.customer_files, self.folder)

    def analyse(self) -> None:
        publish_analysis(*self._typed_inputs(), self.folder)

    def model_churn(self) -> None:
        publish_churn(*self._typed_inputs(), self.folder, self.settings)

    def publish(self) -> None:
        rfm = read_rfm(self.spark, join_path(self.folder, names.RFM_CSV))
        write_csv(rfm, join_path(self.output_dir, names.RFM_CSV))
        for name in (names.CHURN_JSON, names.REPORT_JSON):
            document = read_json(self.spark, join_path(self.folder, name))
            write_json(self.spark, document, join_path(self.output_dir, name))


_STAGES = (
    _Run.load_orders,
    _Run.load_customers,
    _Run.analyse,
    _Run.model_churn,
    _Run.publish,
)


def run_full_refresh(
    order_files: DataFrame,
    customer_files: DataFrame,
    output_dir: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> str:
    """Refresh ``output_dir`` from the lines of the raw files.

    Returns the run directory, a store containing the typed tables and the quarantined lines.
    """
    spark = order_files.sparkSession
    progress_path = join_path(output_dir, PROGRESS_JSON)
    progress = read_json(spark, progress_path) if exists(spark, progress_path) else None
    if progress is None or len(progress["finished"]) == len(_STAGES):
        progress = {"run": generate_unique_name("run"), "finished": []}
    run_dir = join_path(output_dir, "runs", progress["run"])
    run = _Run(spark, order_files, customer_files, run_dir, output_dir, settings)
    for stage in _STAGES[len(progress["finished"]) :]:
        log.info("%s: %s", progress["run"], stage.__name__)
        stage(run)
        progress["finished"].append(stage.__name__)
        write_json(spark, progress, progress_path)
    return run_dir


def refresh_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return a single row with the key metrics published by a refresh."""
    rfm = read_rfm(spark, join_path(output_dir, names.RFM_CSV))
    return read_report(spark, join_path(output_dir, names.REPORT_JSON)).select(
        "kpis.*",
        row_count(rfm).alias("rfm_rows"),
        "churn.n_eligible",
        "churn.churn_rate_overall",
        "churn.metrics.roc_auc",
    )
