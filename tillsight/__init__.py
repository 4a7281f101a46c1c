"""Sales, segmentation, cohort and churn analytics for order data on Apache Spark."""

__version__ = "0.1.0"
