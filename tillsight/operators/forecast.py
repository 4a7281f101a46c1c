"""Forecast next quarter's monthly revenue for each region and category.

Individual series are too noisy to estimate seasonality, so the forecast is top-down:

* the baseline is the shop's mean monthly revenue over the last quarter;
* a month's seasonal factor is the ratio of that month to the baseline, both taken a year earlier;
* the result is allocated to each series by its revenue share over the last twelve months.

With less than fifteen months of history, the baseline is carried forward unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.months import month_start, month_diff
from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import as_double, safe_divide, total
from tillsight.sources.scratch import materialize

QUARTER, YEAR = 3, 12

# Clamp seasonal factors so that an outlier month last year cannot distort the forecast.
SEASONAL_FACTOR_BOUNDS = (0.25, 4.0)


def _revenue_between(start_offset: int, end_offset: int) -> Column:
    """Sum revenue over an inclusive range of month offsets, where 0 is the forecast origin."""
    return total(
        F.when(F.col("offset").between(start_offset, end_offset), F.col("revenue"))
    )


def _monthly_history(lines: DataFrame) -> DataFrame:
    """Return monthly revenue per series and prediction kind, with offsets from its origin."""
    monthly = materialize(
        lines.filter(all_not_null("order_date"))
        .groupBy("region", "category", month_start("order_date").alias("month"))
        .agg(total("revenue").alias("revenue"))
    )
    last_month = monthly.agg(F.max("month")).scalar()
    origins = {"backtest": F.add_months(last_month, -QUARTER), "forecast": last_month}
    return (
        monthly.filter(all_not_null("region", "category"))
        .withColumns(origins)
        .unpivot(monthly.columns, list(origins), "kind", "origin")
        .withColumn("offset", month_diff("origin", "month"))
    )


def _shop_forecast_factors(history: DataFrame) -> DataFrame:
    """Return shop-wide trailing quarter and year revenue and monthly seasonal factors per kind."""
    prior_year_quarter = _revenue_between(1 - QUARTER - YEAR, -YEAR)
    has_baseline = (F.min("offset") <= 1 - QUARTER - YEAR) & (prior_year_quarter > 0)
    min_factor, max_factor = map(F.lit, SEASONAL_FACTOR_BOUNDS)

    def seasonal_factor(offset: int) -> Column:
        factor = (
            safe_divide(
                _revenue_between(offset - YEAR, offset - YEAR), prior_year_quarter
            )
            * QUARTER
        )
        return F.when(
            has_baseline, F.least(F.greatest(factor, min_factor), max_factor)
        ).otherwise(1.0)

    return history.groupBy("kind").agg(
        _revenue_between(1 - QUARTER, 0).alias("shop_quarter"),
        _revenue_between(1 - YEAR, 0).alias("shop_year"),
        F.array(*map(seasonal_factor, range(1, QUARTER + 1))).alias("seasons"),
    )


def revenue_forecast(lines: DataFrame) -> DataFrame:
    """Return three ``forecast`` months per series, plus three ``backtest`` months with actuals.

    The backtest predicts the last quarter from the months before it.
    """
    history = _monthly_history(lines)
    series = history.groupBy("region", "category", "kind", "origin").agg(
        _revenue_between(1 - QUARTER, 0).alias("quarter"),
        _revenue_between(1 - YEAR, 0).alias("year"),
        F.array(*(_revenue_between(m, m) for m in range(1, QUARTER + 1))).alias(
            "actuals"
        ),
    )
    allocated_revenue = safe_divide("year", "shop_year") * as_double("shop_quarter")
    base_quarter = F.when(F.col("shop_year") > 0, allocated_revenue).otherwise(
        as_double("quarter")
    )
    return (
        series.join(_shop_forecast_factors(history), "kind")
        .select("*", F.posexplode("actuals").alias("step", "actual"))
        .select(
            "region",
            "category",
            F.last_day(F.add_months("origin", F.col("step") + 1)).alias("month_end"),
            "kind",
            F.when(F.col("kind") == "backtest", F.col("actual")).alias("actual"),
            (base_quarter / QUARTER * F.col("seasons")[F.col("step")]).alias(
                "predicted"
            ),
        )
    )
