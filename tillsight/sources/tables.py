"""Read and write the shop's Parquet tables, stored as ``<folder>/<name>.parquet``."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight import schemas
from tillsight.sources.files import join_path, publishing


def get_table_path(base_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a directory."""
    return join_path(base_dir, f"{name}.parquet")


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to ``path``, overwriting any existing output."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)


def get_file_modification_time(df: DataFrame) -> Column:
    """Return each row's file modification time, or 0 if ``df`` is not read directly from files.

    Spark cannot prune Parquet files on a timestamp without a time zone, but it can on this value.
    One narrow scan can find the modification times of the required rows, so that later scans read
    only those files.
    """
    modification_time = F.unix_micros("_metadata.file_modification_time")
    try:
        df.agg(F.min(modification_time))
    except AnalysisException:
        return F.lit(0)
    return modification_time


@dataclass(frozen=True)
class ShopTables:
    """Lazily loaded shop tables. Loading fails on a missing column or a type mismatch."""

    spark: SparkSession
    folder: str

    def _open(self, name: str, schema: StructType) -> DataFrame:
        path = get_table_path(self.folder, name)
        return schemas.require_schema(self.spark.read.parquet(path), schema, path)

    @cached_property
    def lines(self) -> DataFrame:
        """Booked order lines. There is no primary key, so duplicate lines are counted."""
        return self._open("order_lines", schemas.LOADED_LINES)

    @cached_property
    def accounts(self) -> DataFrame:
        """One row per customer account."""
        return self._open("customer_accounts", schemas.CUSTOMERS)

    @cached_property
    def categories(self) -> DataFrame:
        """List price range and margin rate of each product category."""
        return self._open("product_categories", schemas.CATEGORIES)

    @cached_property
    def checkouts(self) -> DataFrame:
        """Checkout lines that are not priced yet."""
        return self._open("checkout_lines", schemas.CHECKOUT_LINES)

    @cached_property
    def order_files(self) -> DataFrame:
        """Raw text lines of the order files delivered by the stores."""
        return self._open("order_file_lines", schemas.FILE_LINES)

    @cached_property
    def customer_files(self) -> DataFrame:
        """Raw text lines of the customer files delivered by the stores."""
        return self._open("customer_file_lines", schemas.FILE_LINES)

    @cached_property
    def risk_scores(self) -> DataFrame:
        """Churn risk scores reported by external scorers, per customer and day."""
        return self._open("risk_scores", schemas.RISK_SCORES)
