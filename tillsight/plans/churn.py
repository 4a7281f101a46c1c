"""Queries for historical churn and model training datasets."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.numbers import cast_decimals_to_double
from tillsight.models.splits import stratified_split
from tillsight.operators import (
    churn,
    estimates,
    features,
    purchase_gaps,
    risk,
    survival,
)
from tillsight.operators.orders import order_rollup, rfm_base, snapshot_date_col
from tillsight.sources.tables import ShopTables


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days between purchases, to validate the 90-day churn threshold."""
    return purchase_gaps.gap_distribution(
        order_rollup(ShopTables(spark, data_dir).lines)
    )


def revenue_by_buyer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue by new, returning and won-back customers."""
    orders = order_rollup(ShopTables(spark, data_dir).lines)
    return cast_decimals_to_double(purchase_gaps.revenue_by_buyer_status(orders))


def customer_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate buyer survival curves by home region, using a 90-day inactivity threshold."""
    shop = ShopTables(spark, data_dir)
    buyers = survival.lifetimes(order_rollup(shop.lines), snapshot_date_col(shop.lines))
    return survival.survival_curves(buyers.join(shop.accounts, "customer_id"), "region")


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over a rolling 90-day window, by day and region."""
    return estimates.active_buyers(ShopTables(spark, data_dir).lines)


def churn_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate overall and by home region, signup cohort and recorded buyer type."""
    shop = ShopTables(spark, data_dir)
    return churn.churn_rate_breakdown(churn.churn_status(shop.lines, shop.accounts))


def churn_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the eligible population and churn rate across inactivity thresholds."""
    shop = ShopTables(spark, data_dir)
    buyers = rfm_base(order_rollup(shop.lines))
    return churn.threshold_sensitivity(
        churn.join_account_features(
            buyers, shop.accounts, snapshot_date_col(shop.lines)
        )
    )


def monthly_churn_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn rate after each month, with newly churned and won-back customer counts."""
    shop = ShopTables(spark, data_dir)
    return churn.monthly_churn_history(
        shop.lines, order_rollup(shop.lines), shop.accounts
    )


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order, spend, category, discount, recency and tenure features per buying account."""
    shop = ShopTables(spark, data_dir)
    buyers = features.customer_features(features.stage_baskets(shop.lines))
    profiles = churn.join_account_features(
        buyers, shop.accounts, snapshot_date_col(shop.lines)
    )
    return cast_decimals_to_double(
        profiles.select(
            "customer_id",
            *features.BEHAVIOUR_FEATURES,
            "last_order",
            "recency",
            "region",
            "signup_date"
        )
    )


def churn_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible customers with the seven features and the 90-day inactivity label."""
    shop = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        features.build_training_table(shop.lines, shop.accounts)
    )


def churn_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split eligible customers 75/25, stratified by churn label, and add class weights."""
    shop = ShopTables(spark, data_dir)
    labelled = churn.churn_status(shop.lines, shop.accounts)
    return stratified_split(labelled.select("customer_id", "churned"))


def churn_forward_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features as of 90 days before the snapshot, labelled by churn in the next 90 days."""
    shop = ShopTables(spark, data_dir)
    inputs = (
        features.stage_baskets(shop.lines),
        shop.accounts,
        snapshot_date_col(shop.lines),
    )
    return cast_decimals_to_double(features.build_forward_table(*inputs))


def churn_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the forward model's training data and current customers."""
    shop = ShopTables(spark, data_dir)
    inputs = (
        features.stage_baskets(shop.lines),
        shop.accounts,
        snapshot_date_col(shop.lines),
    )
    return risk.feature_drift(
        features.build_forward_table(*inputs),
        features.current_profiles(*inputs),
        [*features.BEHAVIOUR_FEATURES, "recency"],
    )
