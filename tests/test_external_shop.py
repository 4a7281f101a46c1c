"""End-to-end tests on a synthetic external CSV file, from ingestion to dashboard metrics."""

import json
from datetime import date

import pytest
from tillsight.cli import main
from tillsight.jobs.display import display_report
from tillsight.jobs.external import CsvLayout, read_external_lines
from tillsight.schemas import SchemaError

HEADER = "Qty,Invoice No.,Buyer,Day,Land,Kind,Each,Note"
COLUMN_MAPPING = {
    "order_id": "Invoice No.",
    "customer_id": "Buyer",
    "order_date": "Day",
    "region": "Land",
    "category": "Kind",
    "unit_price": "Each",
    "quantity": "Qty",
}
REPORT = {
    "kpis": {
        "total_revenue": 735510392.16,
        "total_orders": 1234567,
        "total_customers": 3,
        "avg_order_value": None,
    },
    "monthly_revenue": {"labels": [], "values": []},
    "monthly_orders": {"labels": [], "values": []},
    "category_revenue": {"labels": ["Toys", "Tea"], "values": [100500.0, -5.0]},
    "category_margin": {"labels": [], "values": []},
    "region_revenue": {"labels": ["North"], "values": [1050.0]},
    "rfm_segments": {"labels": ["Champions", "Lost"], "avg_monetary": [800.0, 100.0]},
    "cohort_retention": {
        "cohorts": ["2022-03"],
        "months": [-1, 0, 1],
        "matrix": [[2.0, 0.125, 0]],
    },
    "churn": {
        "metrics": {
            "accuracy": 0.85,
            "precision": 1,
            "recall": 0,
            "f1": 0.0001,
            "roc_auc": None,
        },
        "confusion_matrix": [[1200, 0], [3, 40]],
        "churn_rate_overall": 0.1205,
    },
}


def test_external_csv_runs_through_external_and_display_jobs(spark, tmp_path, capsys):
    records = [
        "2,1,10,7/3/1996,UK,Toys,1.25,x",
        "1,1,9,7/3/1996,UK,Tea,4,",
        ",2,10,1/12/1996,,,4,",
    ]
    (tmp_path / "shop.csv").write_text("\n".join([HEADER, *records]))
    path_args = [f"--file={tmp_path}/shop.csv", f"--output={tmp_path}"]
    path_args += [f"--report={tmp_path}/mine.json"]
    layout_args = [
        "--date-format=d/M/yyyy",
        "--columns",
        *map("=".join, COLUMN_MAPPING.items()),
    ]
    main(["external", "--trees=3", *path_args, *layout_args])
    # Order 1 is assigned to the numerically smaller ID, customer 9, who has no later orders.
    assert json.loads(capsys.readouterr().out) == {
        "total_revenue": 6.5,
        "total_orders": 2,
        "total_customers": 2,
        "avg_order_value": 3.25,
        "n_eligible": 2,
        "churn_rate_overall": 0.5,
        "held_out": 1,
    }
    main(["display", f"--report={tmp_path}/mine.json", f"--output={tmp_path}/figures"])
    ticker = (
        spark.read.csv(f"{tmp_path}/figures", header=True)
        .filter("panel = 'ticker'")
        .collect()
    )
    assert [row.display for row in ticker] == ["₹4", "₹2", "₹6", "50.0%", None]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (f"{HEADER}\n1,1,1,1996-03-07,,,1,", "unreadable Day: 1996-03-07"),
        (f'{HEADER}\n1,1,1,7/3/1996,,,"1,5",', "unreadable Each: 1,5"),
        (HEADER.replace("Land", "Country"), "lacks column.*Land"),
    ],
)
def test_unparseable_value_or_missing_column_raises(spark, tmp_path, text, complaint):
    (tmp_path / "shop.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_external_lines(
            spark, f"{tmp_path}/shop.csv", CsvLayout(COLUMN_MAPPING, "d/M/yyyy")
        )


def test_display_report_formats_all_metrics(spark, tmp_path):
    (tmp_path / "report.json").write_text(json.dumps(REPORT))
    assert display_report(spark, f"{tmp_path}/report.json").collect() == [
        ("kpi", 1, "total_revenue", 735510392.16, "₹73.55Cr", None),
        ("kpi", 2, "total_orders", 1234567, "12,34,567", None),
        ("kpi", 3, "total_customers", 3, "3", None),
        ("kpi", 4, "avg_order_value", None, None, None),
        ("ticker", 1, "Toys", 100500, "₹1.01L", None),
        ("ticker", 2, "Tea", -5, "₹-5", None),
        ("ticker", 3, "North", 1050, "₹1.1K", None),
        ("ticker", 4, "CHURN RISK", 0.1205, "12.1%", None),
        ("ticker", 5, "MODEL ROC-AUC", None, None, None),
        ("segment", 1, "Champions", 800, "₹800", 100),
        ("segment", 2, "Lost", 100, "₹100", 13),
        ("cohort", 1, "2022-03 M-1", 2, "200%", pytest.approx(0.8)),
        ("cohort", 2, "2022-03 M0", 0.125, "13%", pytest.approx(0.23125)),
        ("cohort", 3, "2022-03 M1", 0, "–", None),
        ("metric", 1, "Accuracy", 0.85, "0.85", None),
        ("metric", 2, "Precision", 1, "1", None),
        ("metric", 3, "Recall", 0, "0", None),
        ("metric", 4, "F1 Score", 0.0001, "0.0001", None),
        ("metric", 5, "ROC-AUC", None, None, None),
        ("confusion", 1, "tn", 1200, "1200", None),
        ("confusion", 2, "fp", 0, "0", None),
        ("confusion", 3, "fn", 3, "3", None),
        ("confusion", 4, "tp", 40, "40", None),
    ]


def test_display_report_rejects_missing_or_incomplete_report(spark, tmp_path):
    path = tmp_path / "report.json"
    with pytest.raises(FileNotFoundError):
        display_report(spark, str(path))
    path.write_text(json.dumps(REPORT | {"churn": None}))
    with pytest.raises(SchemaError, match="churn"):
        display_report(spark, str(path))
