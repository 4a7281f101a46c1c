"""Logistic regression churn baseline; coefficients show the direction of each feature's effect."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tillsight.functions.numbers import as_double
from tillsight.models.scaling import standardise
from tillsight.models.splits import LABELS, class_weights, label_counts
from tillsight.operators.features import TRAINING_FEATURES
from tillsight.schemas import DOUBLE, TEXT, build_schema
from tillsight.sources.scratch import materialize
from tillsight.sources.small_tables import create_literal_df

_TERMS_SCHEMA = build_schema(
    term=TEXT, mean=DOUBLE, deviation=DOUBLE, coefficient=DOUBLE
)


def fit_logistic_baseline(
    customers: DataFrame,
    features: Sequence[str] = TRAINING_FEATURES,
    penalty: float = 0.0005,
) -> DataFrame:
    """Fit the model and return one row per standardised feature and one for the intercept.

    The fit minimises the class-balanced mean log loss plus ``penalty`` times the sum of the
    squared coefficients. Coefficients are null unless both labels occur.
    """
    customers = materialize(customers.select(*features, "churned"))
    scaled_features, scales = standardise(
        customers, {name: as_double(name) for name in features}
    )
    counts = label_counts(customers)
    coefficients, intercept = [None] * len(features), None
    if len(counts) == len(LABELS):
        training_data = customers.select(
            array_to_vector(scaled_features).alias("features"),
            as_double("churned").alias("label"),
            class_weights(counts).alias("weight"),
        )
        # Double the penalty because MLlib halves its L2 term.
        model = LogisticRegression(
            regParam=2 * penalty, standardization=False, weightCol="weight", tol=1e-7
        ).fit(training_data)
        coefficients, intercept = model.coefficients.toArray().tolist(), model.intercept
    terms = [
        (name, *scales[name], coef)
        for name, coef in zip(features, coefficients, strict=True)
    ]
    terms.append(("intercept", None, None, intercept))
    return create_literal_df(customers.sparkSession, terms, _TERMS_SCHEMA)
