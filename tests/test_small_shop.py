"""Tests on a seven-customer dataset with hand-calculated expected values."""

import json
from datetime import date

import pytest
from tillsight.jobs import names
from tillsight.jobs.analysis import run_sales_analysis
from tillsight.operators import churn, cohorts, features, rfm
from tillsight.operators.orders import order_rollup
from tillsight.sources.csv_files import read_customers, read_transactions

CUSTOMERS = """\
customer_id,segment_true,region,signup_date
C1,Loyal,North,2024-01-05
C2,Regular,South,2024-01-20
C3,Occasional,North,2024-01-31
C4,One-time,West,2024-02-10
C5,Regular,South,2024-04-02
C6,Regular,West,2024-04-03
C7,One-time,North,2024-03-01
"""

ORDER_LINES = """\
order_id,customer_id,order_date,region,category,unit_price,quantity,discount_pct,revenue,margin_pct
O1,C1,2024-01-10,North,A,100.00,1,0.00,100.00,0.10
O1,C1,2024-01-10,North,B,50.00,2,0.20,80.00,0.50
O2,C1,2024-02-29,North,C,40.00,1,0.40,24.00,0.25
O3,C1,2024-06-30,North,A,300.00,1,0.00,300.00,0.10
O4,C2,2024-02-05,South,B,60.00,1,0.00,60.00,0.50
O5,C2,2024-04-01,South,A,200.00,1,0.10,180.00,0.10
O6,C3,2024-02-01,North,C,20.00,1,0.00,20.00,0.25
O7,C4,2024-04-20,West,B,30.00,3,0.00,90.00,0.50
O8,C5,2024-04-02,South,A,150.00,1,0.00,150.00,0.10
O9,C6,2024-06-01,West,C,48.00,1,0.00,48.00,0.25
O9,C6,2024-06-01,West,C,48.00,1,0.00,48.00,0.25
"""


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("small-shop")
    (path / names.CUSTOMERS_CSV).write_text(CUSTOMERS)
    (path / names.ORDER_LINES_CSV).write_text(ORDER_LINES)
    return path


@pytest.fixture(scope="module")
def lines(spark, folder):
    return read_transactions(spark, str(folder / names.ORDER_LINES_CSV))


@pytest.fixture(scope="module")
def accounts(spark, folder):
    return read_customers(spark, str(folder / names.CUSTOMERS_CSV))


@pytest.fixture(scope="module")
def report(spark, folder):
    run_sales_analysis(spark, str(folder), str(folder))
    return json.loads((folder / names.REPORT_JSON).read_text())


def test_kpis_count_orders_and_all_accounts(report):
    assert report["kpis"] == {
        "total_revenue": 1100.0,
        "total_orders": 9,
        "total_customers": 7,
        "avg_order_value": 122.22,
    }


def test_trends_include_empty_months(report):
    labels = ["Jan 2024", "Feb 2024", "Mar 2024", "Apr 2024", "May 2024", "Jun 2024"]
    assert report["monthly_revenue"] == {
        "labels": labels,
        "values": [180, 104, 0, 420, 0, 396],
    }
    assert report["monthly_orders"] == {"labels": labels, "values": [1, 3, 0, 3, 0, 2]}


def test_breakdowns_are_sorted_descending(report):
    assert report["category_revenue"] == {
        "labels": ["A", "B", "C"],
        "values": [730, 230, 140],
    }
    assert report["category_margin"] == {
        "labels": ["B", "A", "C"],
        "values": [115, 73, 35],
    }
    assert report["region_revenue"] == {
        "labels": ["North", "South", "West"],
        "values": [524, 390, 186],
    }


def test_cohort_matrix_includes_only_observed_cohorts_and_ages(report):
    assert report["cohort_retention"] == {
        "cohorts": ["2024-01", "2024-02", "2024-04"],
        "months": [0, 1, 2, 3, 5],
        "matrix": [[1, 3, 0, 1, 1], [0, 0, 0, 0, 0], [1, 0, 1, 0, 0]],
    }


def test_features_use_max_categories_per_order_and_mean_order_discount(lines, accounts):
    row = (
        features.build_training_table(lines, accounts)
        .filter("customer_id = 'C1'")
        .first()
    )
    assert row.distinct_categories == 2
    assert row.avg_discount_used == pytest.approx(0.5 / 3, abs=1e-14)
