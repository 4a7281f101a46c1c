"""Tests for RFM quintile scores and segmentation rules."""

import math
from itertools import product

import pandas as pd
import pytest
from hypothesis import settings
from tillsight.operators import ranking, rfm
from tillsight.plans import customers

RFM_INPUT_SCHEMA = (
    "customer_id long, recency int, frequency long, monetary decimal(38,2)"
)


def compute_scores(rfm_df, cuts) -> pd.DataFrame:
    scores = {
        "recency": 6 - rfm.recency_score(cuts),
        "frequency": rfm.frequency_score(cuts),
        "monetary": rfm.monetary_score(cuts),
    }
    return rfm_df.withColumns(scores).toPandas().set_index("customer_id").sort_index()


def test_estimated_cuts_have_at_most_one_percent_rank_error(spark):
    num_customers = 400_000
    rfm_df = spark.range(num_customers).selectExpr(
        "id AS customer_id",
        "CAST(id / 500 AS int) AS recency",
        "CAST(if(id % 3 = 0, 1, 1 + pmod(hash(id), 6)) AS long) AS frequency",
        "CAST(if(id % 3 = 1, 0, exp(pmod(hash(id), 100000) / 5000)) AS decimal(38,2)) AS monetary",
    )
    scores = compute_scores(rfm_df, rfm.estimated_cuts(rfm_df))
    values = rfm_df.toPandas().set_index("customer_id").sort_index().astype(float)
    for measure, tie_method in (
        ("recency", "min"),
        ("frequency", "first"),
        ("monetary", "min"),
    ):
        percent_rank = (values[measure].rank(method=tie_method) - 1) / (
            num_customers - 1
        )
        assert percent_rank.between(
            (scores[measure] - 1) / 5 - 0.01, scores[measure] / 5 + 0.01
        ).all()


def test_exact_cuts_search_only_values_near_cut_points(spark, monkeypatch):
    rfm_df = spark.range(5_001).selectExpr(
        "id AS customer_id",
        "int(id) AS recency",
        "id div 3 AS frequency",
        "CAST(if(id < 10, NULL, id - 2500) AS decimal(38,2)) AS monetary",
    )
    original_rows_at, row_counts = ranking.rows_at, []
    monkeypatch.setattr(
        ranking,
        "rows_at",
        lambda df, *args: row_counts.append(df.count()) or original_rows_at(df, *args),
    )
    cuts = rfm.exact_cuts(rfm_df)
    assert 0 < sum(row_counts) < 1_500
    for measure in rfm.MEASURES:
        assert [cut.customer_id for cut in cuts[measure]] == [
            1_000,
            2_000,
            3_000,
            4_000,
        ]
