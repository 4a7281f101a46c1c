"""Publish the two CSV inputs that the analysis jobs read: order lines and customers."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.numbers import cast_decimals_to_double
from tillsight.jobs import names
from tillsight.operators.pricing import price_checkouts
from tillsight.operators.sales import dataset_profile
from tillsight.schemas import CUSTOMERS, ORDER_LINES
from tillsight.session import run_concurrently
from tillsight.sources.csv_files import (
    read_customers,
    read_transactions,
    sort_transactions,
    write_csv,
)
from tillsight.sources.files import join_path, write_json
from tillsight.sources.tables import ShopTables

log = logging.getLogger(__name__)


def export_order_lines(
    lines: DataFrame, output_dir: str, by_date: bool = True
) -> DataFrame:
    """Write the order lines to CSV and read them back. The analyses do not need sorted input."""
    path = join_path(output_dir, names.ORDER_LINES_CSV)
    exported = lines.select(ORDER_LINES.names)
    write_csv(sort_transactions(exported) if by_date else exported, path)
    return read_transactions(lines.sparkSession, path)


def export_customers(accounts: DataFrame, output_dir: str) -> DataFrame:
    """Write the accounts to CSV and read them back."""
    path = join_path(output_dir, names.CUSTOMERS_CSV)
    write_csv(accounts.select(CUSTOMERS.names), path)
    return read_customers(accounts.sparkSession, path)


def export_inputs(
    lines: DataFrame, accounts: DataFrame, output_dir: str, by_date: bool = True
) -> list[DataFrame]:
    """Write both inputs to CSV concurrently and read them back."""
    return run_concurrently(
        lines.sparkSession,
        lambda: export_order_lines(lines, output_dir, by_date),
        lambda: export_customers(accounts, output_dir),
    )


def run_preparation(spark: SparkSession, input_dir: str, output_dir: str) -> dict:
    """Price the checkout lines in ``input_dir`` and publish them with the customers.

    Returns a profile of the published data, which is also saved in ``output_dir``.
    """
    shop = ShopTables(spark, input_dir)
    lines = price_checkouts(shop.checkouts, shop.accounts, shop.categories)
    published = export_inputs(lines, shop.accounts, output_dir)
    profile = {
        name: value.isoformat() if isinstance(value, date) else value
        for name, value in cast_decimals_to_double(dataset_profile(*published))
        .first()
        .asDict()
        .items()
    }
    write_json(spark, profile, join_path(output_dir, names.PROFILE_JSON))
    log.info("published %s: %s", output_dir, profile)
    return profile
