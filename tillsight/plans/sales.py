"""Revenue queries: totals, trends, breakdowns, seasonality and forecasting."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.numbers import cast_decimals_to_double
from tillsight.operators import (
    dashboard,
    drilldown,
    estimates,
    forecast,
    orders,
    sales,
    seasons,
)
from tillsight.sources.tables import ShopTables


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input row counts, the date range and the snapshot date used to compute recency."""
    tables = ShopTables(spark, data_dir)
    return cast_decimals_to_double(sales.dataset_profile(tables.lines, tables.accounts))


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders, customers and average order value, with dashboard display text."""
    tables = ShopTables(spark, data_dir)
    kpis_df = sales.kpis(
        tables.lines, orders.order_rollup(tables.lines), tables.accounts
    )
    return cast_decimals_to_double(dashboard.kpi_tiles(kpis_df))


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its value, category count and mean discount."""
    return cast_decimals_to_double(
        orders.order_baskets(ShopTables(spark, data_dir).lines)
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count per calendar month, including months without sales."""
    lines_df = ShopTables(spark, data_dir).lines
    return cast_decimals_to_double(
        sales.monthly_trend(lines_df, orders.order_rollup(lines_df))
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories separately by revenue and by margin."""
    return cast_decimals_to_double(
        sales.category_performance(ShopTables(spark, data_dir).lines)
    )


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales regions separately by revenue and by order count."""
    lines_df = ShopTables(spark, data_dir).lines
    return cast_decimals_to_double(
        sales.region_performance(lines_df, orders.order_rollup(lines_df))
    )


def revenue_mix_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of revenue, margin, orders and buyers by month, region and category."""
    return cast_decimals_to_double(
        drilldown.revenue_mix(ShopTables(spark, data_dir).lines)
    )


def seasonal_line_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with its day of year, festive flag, seasonal index and price factor."""
    lines_df = ShopTables(spark, data_dir).lines.select(
        "order_id", "order_date", "revenue"
    )
    return cast_decimals_to_double(seasons.with_seasonal_index(lines_df))


def season_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue and discounts per category in festive, New Year and regular seasons."""
    return cast_decimals_to_double(
        seasons.season_comparison(ShopTables(spark, data_dir).lines)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper order value quantiles by month and region (robust to outliers)."""
    orders_df = orders.order_rollup(ShopTables(spark, data_dir).lines)
    return cast_decimals_to_double(estimates.order_value_quantiles(orders_df))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next quarter's monthly revenue by region and category; backtest on last quarter."""
    return cast_decimals_to_double(
        forecast.revenue_forecast(ShopTables(spark, data_dir).lines)
    )
