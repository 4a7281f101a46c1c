"""Publish customer lists and tables for marketing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.jobs import names
from tillsight.models.forest import ChurnModel
from tillsight.operators.cohorts import cohort_pivot
from tillsight.operators.evaluation import CHURN_THRESHOLD
from tillsight.operators.ranking import range_partition, with_position
from tillsight.operators.segments import AUDIENCES, campaign_audiences
from tillsight.sources.csv_files import read_csv, write_csv
from tillsight.sources.files import join_path, publishing
from tillsight.sources.scratch import materialize


def publish_audiences(rfm: DataFrame, output_dir: str) -> DataFrame:
    """Publish one CSV per audience, replacing them together so no customer is in two lists."""
    members = materialize(campaign_audiences(rfm))
    with publishing(
        rfm.sparkSession, join_path(output_dir, names.AUDIENCES)
    ) as staging_dir:
        for audience in AUDIENCES.values():
            audience_members = members.filter(F.col("audience") == audience).drop(
                "audience"
            )
            write_csv(audience_members, join_path(staging_dir, f"{audience}.csv"))
    return members


def publish_risk_list(
    customers: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Rank customers by churn risk using the model in ``model_dir``, and publish those flagged."""
    model = ChurnModel.load(customers.sparkSession, model_dir)
    scored = model.score(customers).select("customer_id", "recency", "probability")
    ranked = materialize(
        with_position(
            range_partition(scored, [-F.col("probability"), "customer_id"])
        ).select(
            *scored.columns,
            (F.col("probability") > CHURN_THRESHOLD).alias("flagged"),
            F.col("position").alias("risk_position"),
        )
    )
    flagged = ranked.filter("flagged").drop("flagged").orderBy("risk_position")
    write_csv(flagged, join_path(output_dir, names.FLAGGED_CSV))
    return ranked


def publish_cohort_table(counts: DataFrame, output_dir: str) -> DataFrame:
    """Publish buyer counts as a CSV with a row per cohort and a column per age; read it back."""
    pivoted = cohort_pivot(counts)
    path = join_path(output_dir, names.COHORT_TABLE_CSV)
    write_csv(pivoted.orderBy("cohort_month"), path)
    return read_csv(counts.sparkSession, path, pivoted.schema)
