"""Feature standardisation for scale-sensitive models."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Scale(NamedTuple):
    """Mean and population standard deviation of a feature; both None if it is always null."""

    mean: float | None
    deviation: float | None


def standardise(
    df: DataFrame, features: Mapping[str, Column]
) -> tuple[Column, dict[str, Scale]]:
    """Return an array column of standardised features and the scale used for each.

    Nulls and constant features become 0.
    """
    moments = df.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in features.values())
    )
    scales = {
        name: Scale(*pair) for name, pair in zip(features, moments.first(), strict=True)
    }
    standardised = (
        F.zeroifnull((features[name] - mean) / stddev) if stddev else F.lit(0.0)
        for name, (mean, stddev) in scales.items()
    )
    return F.array(*standardised), scales
