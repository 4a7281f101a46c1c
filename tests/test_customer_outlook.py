"""Test segment history, survival and the spend forecast against pandas and hand-computed values."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from tillsight.operators.orders import order_rollup
from tillsight.operators.survival import lifetimes, survival_curves
from tillsight.plans import churn, customers


def reference_segment_history(orders: pd.DataFrame) -> list[tuple]:
    def assign_quintile(values: pd.Series, rank_method: str = "min") -> pd.Series:
        return np.ceil(
            5 * (values.rank(method=rank_method) - 1) / max(len(values) - 1, 1)
        ).clip(lower=1)

    rows, current_rows = [], {}
    for month in pd.period_range(
        orders.order_date.min(), orders.order_date.max(), freq="M"
    ):
        month_end = month.end_time.date()
        orders_to_date = orders[orders.order_date <= month_end].groupby("customer_id")
        recency = orders_to_date.order_date.max().map(
            lambda last_date, as_of=month_end: (as_of - last_date).days + 1
        )
        frequency = orders_to_date.size()
        monetary = orders_to_date.order_value.sum().astype(float)
        r = 6 - assign_quintile(recency)
        f = assign_quintile(frequency, "first")
        m = assign_quintile(monetary)
        rules = {
            "Champions": (r >= 4) & (f >= 4) & (m >= 4),
            "Loyal Customers": (r >= 3) & (f >= 3),
            "New / Promising": (r >= 4) & (f <= 2),
            "At Risk": (r <= 2) & (f >= 3),
            "Lost": (r <= 2) & (f <= 2) & (m <= 2),
        }
        segments = np.select(list(rules.values()), list(rules), "Needs Attention")
        snapshot = zip(r.index, segments, recency, frequency, monetary, strict=True)
        for customer_id, segment, *metrics in snapshot:
            previous = current_rows.get(customer_id, [None] * 4)
            if segment != previous[3]:
                previous[2] = month_end
                current_rows[customer_id] = [
                    customer_id,
                    month_end,
                    None,
                    segment,
                    previous[3],
                    *metrics,
                ]
                rows.append(current_rows[customer_id])
    return sorted(map(tuple, rows))


def test_backtest_is_calibrated_and_beats_past_spend_baseline(spark, medium_dir):
    predictions = (
        customers.customer_value_forecast(spark, medium_dir)
        .orderBy("customer_id")
        .toPandas()
    )
    backtest = predictions[predictions.kind == "backtest"]
    assert 0.5 < backtest.predicted.sum() / backtest.actual.sum() < 2
    quintile_size = math.ceil(len(backtest) / 5)
    top_quintile_spend = {
        column: backtest.nlargest(quintile_size, column).actual.sum()
        for column in ("predicted", "monetary")
    }
    assert top_quintile_spend["predicted"] > top_quintile_spend["monetary"]
    assert predictions[predictions.kind == "forecast"].actual.isna().all()
