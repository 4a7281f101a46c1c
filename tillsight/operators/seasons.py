"""Season definitions and seasonal effects on prices, discounts and revenue."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import mean, safe_divide, total

# Each season's inclusive day-of-year range and seasonal index multiplier. Because the ranges use
# day of year, the festive season starts one calendar day earlier in leap years.
FESTIVE_DAYS, FESTIVE_LIFT = (278, 319), 2.4
NEW_YEAR_DAYS, NEW_YEAR_LIFT = (1, 10), 1.6

# Baseline annual sine wave: its amplitude and phase offset (the day it crosses 1 upward).
WAVE_HEIGHT, WAVE_START_DAY = 0.15, 80

# The price factor is the capped seasonal index, damped where PRICE_DAMPING * index exceeds 1.
PRICE_FACTOR_CAP, PRICE_DAMPING = 1.8, 0.3


def season_of(date_col: Column | str) -> Column:
    """Classify a date as ``festive``, ``new_year`` or ``regular``."""
    day_of_year = F.dayofyear(date_col)
    return (
        F.when(day_of_year.between(*FESTIVE_DAYS), "festive")
        .when(day_of_year.between(*NEW_YEAR_DAYS), "new_year")
        .otherwise("regular")
    )


def with_seasonal_index(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add day_of_year, is_festive, seasonal_index and price_factor (all null for a null date)."""
    day = F.col("day_of_year")
    index = F.col("seasonal_index")
    baseline = 1 + WAVE_HEIGHT * F.sin(math.tau * (day - WAVE_START_DAY) / 365)
    lift = (
        F.when(F.col("is_festive"), FESTIVE_LIFT)
        .when(day.between(*NEW_YEAR_DAYS), NEW_YEAR_LIFT)
        .otherwise(1.0)
    )
    factor = F.least(index, F.lit(PRICE_FACTOR_CAP)) / F.greatest(
        PRICE_DAMPING * index, F.lit(1.0)
    )
    return (
        df.withColumn("day_of_year", F.dayofyear(date_col))
        .withColumn("is_festive", day.between(*FESTIVE_DAYS))
        .withColumn("seasonal_index", baseline * lift)
        .withColumn("price_factor", F.when(day.isNotNull(), factor))
    )


def _season_keys() -> list[Column]:
    return [
        F.year("order_date").alias("order_year"),
        season_of("order_date").alias("season"),
    ]


def _season_lengths(lines: DataFrame) -> DataFrame:
    """Count calendar days per year and season between the first and last order dates."""
    return (
        lines.agg(
            F.sequence(F.min("order_date"), F.max("order_date")).alias("calendar")
        )
        .select(F.explode("calendar").alias("order_date"))
        .groupBy(_season_keys())
        .agg(F.count("*").cast("int").alias("days"))
    )


def season_comparison(lines: DataFrame) -> DataFrame:
    """Compute revenue per day and mean discount by year, season and category.

    ``lift`` is the ratio of revenue per day to the regular season's in the same year and category.
    """
    sales = (
        lines.filter(all_not_null("order_date", "category"))
        .groupBy(*_season_keys(), "category")
        .agg(
            total("revenue").alias("revenue"),
            mean("discount_pct").alias("avg_discount"),
        )
    )
    daily_revenue = safe_divide("revenue", "days")
    regular_daily_revenue = F.max(
        F.when(F.col("season") == "regular", daily_revenue)
    ).over(Window.partitionBy("order_year", "category"))
    return sales.join(_season_lengths(lines), ["order_year", "season"]).select(
        "order_year",
        "season",
        "category",
        "days",
        "revenue",
        daily_revenue.alias("revenue_per_day"),
        "avg_discount",
        safe_divide(daily_revenue, regular_daily_revenue).alias("lift"),
    )
