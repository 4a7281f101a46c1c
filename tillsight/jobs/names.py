"""Standard file names within the jobs' input and output directories."""

from typing import NamedTuple, Self

from tillsight.sources.files import join_path

# A CSV name may refer to a single file or a directory of part files. The jobs write directories.
ORDER_LINES_CSV = "order_lines.csv"
CUSTOMERS_CSV = "customers.csv"
RFM_CSV = "rfm.csv"
COHORT_TABLE_CSV = "cohort_table.csv"
FLAGGED_CSV = "flagged_customers.csv"

PROFILE_JSON = "profile.json"
REPORT_JSON = "report.json"
CHURN_JSON = "churn.json"
COMPARISON_JSON = "model_comparison.json"

AUDIENCES = "audiences"
MODEL = "model"
FAILING_LINES = "failing_lines"
FAILING_ACCOUNTS = "failing_accounts"
SEGMENT_HISTORY = "segment_history"


class Inputs(NamedTuple):
    """Paths of the two CSV inputs to the analysis."""

    order_lines: str
    customers: str

    @classmethod
    def of(cls, paths_or_dir: Self | str) -> Self:
        """Return explicit paths unchanged, or build the default paths under a directory."""
        if isinstance(paths_or_dir, cls):
            return paths_or_dir
        return cls(
            join_path(paths_or_dir, ORDER_LINES_CSV),
            join_path(paths_or_dir, CUSTOMERS_CSV),
        )


class Outputs(NamedTuple):
    """Output paths of the analysis and churn jobs."""

    rfm: str
    report: str
    churn: str

    @classmethod
    def of(cls, paths_or_dir: Self | str) -> Self:
        """Return explicit paths unchanged, or build the default paths under a directory."""
        if isinstance(paths_or_dir, cls):
            return paths_or_dir
        return cls(
            join_path(paths_or_dir, RFM_CSV),
            join_path(paths_or_dir, REPORT_JSON),
            join_path(paths_or_dir, CHURN_JSON),
        )
