"""Run queries with settings that simulate a large cluster and save the Spark event log.

Usage: ``python -m tests.skewed_run DATA_DIR LOG_DIR QUERY...``. Automatic broadcast joins and
partition coalescing are disabled, and skew thresholds are scaled down to the test data. Stateful
queries run a second time against the store populated by the first run. Finally, the streams in
``INCREMENTAL_QUERIES`` process one new line; their tables are not read back after that run.
"""

import inspect
import sys
from datetime import date

from pyspark.sql import DataFrame
from tillsight.jobs.names import MODEL
from tillsight.schemas import LOADED_LINES

QUERY_PROPERTY = "tillsight.query"
INCREMENTAL_QUERIES = (
    "stream_customer_totals",
    "stream_lapse_alerts",
    "stream_churn_scoring",
)

LARGE_SCALE_CONF = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.minPartitionNum": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.shuffle.compress": "false",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


def incremental_run_label(query_name: str) -> str:
    return f"{query_name}, one more line"
