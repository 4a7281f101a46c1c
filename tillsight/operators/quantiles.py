"""Approximate order statistics from mergeable sketches, with support for string id tie-breakers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillsight.functions.numbers import as_double

# The rank error is at most half a quantile step plus 1 / ACCURACY of the rows.
QUANTILE_STEPS = 1_000
ACCURACY = 10_000

# Hex digits per id chunk, few enough for a double to represent exactly.
_DIGITS = 12


def quantile_grid(value: Column | str) -> Column:
    """Return an aggregate of evenly spaced approximate quantiles, from minimum to maximum."""
    probabilities = F.expr(
        f"array({', '.join(f'{step / QUANTILE_STEPS}D' for step in range(QUANTILE_STEPS + 1))})"
    )
    return F.percentile_approx(as_double(value), probabilities, ACCURACY)


def approx_value_at_rank(grid: Sequence[float], rank: int, row_count: int) -> float:
    """Estimate the value at a zero-based rank in ``row_count`` rows, clamped to the grid bounds."""
    return grid[
        min(max(round(QUANTILE_STEPS * (rank + 0.5) / row_count), 0), QUANTILE_STEPS)
    ]


def approx_ids_at_ranks(
    df: DataFrame,
    measure: str,
    id_col: str,
    targets: Sequence[tuple[int, float]],
    row_count: int,
) -> list:
    """For each (rank, value) target, return an id near that rank when sorted by measure and id.

    Sketches only accept numbers, so ids are encoded as order-preserving numeric chunks. Each pass
    sketches the next chunk among the rows still tied, until at most one quantile step of the
    ``row_count`` rows remains. It also counts preceding rows exactly, so errors do not accumulate.
    """
    ids = F.col(id_col)
    hex_id = F.hex(ids)
    if isinstance(df.schema[id_col].dataType, IntegralType):
        hex_id = F.lpad(F.hex(ids.cast("long").bitwiseXOR(-(2**63))), 16, "0")

    def summarize_ties(
        keys: list[Column], next_chunk: Column, prefix: list[float]
    ) -> Column:
        key, target = F.array(*keys), F.lit(prefix)
        is_tied = key == target
        return F.struct(
            F.count_if(key < target).alias("below"),
            F.count_if(is_tied).alias("tied"),
            F.max(F.when(is_tied, ids)).alias("id"),
            F.max(F.when(is_tied, F.length(hex_id))).alias("digits"),
            quantile_grid(F.when(is_tied, next_chunk)).alias("grid"),
        )

    keys, resolved_ids = [as_double(measure)], {}
    pending = {index: [value] for index, (_, value) in enumerate(targets)}
    while pending:
        offset = (len(keys) - 1) * _DIGITS
        next_chunk = as_double(
            F.conv(F.rpad(hex_id.substr(offset + 1, _DIGITS), _DIGITS, "0"), 16, 10)
        )
        tie_stats = df.agg(
            *(summarize_ties(keys, next_chunk, prefix) for prefix in pending.values())
        ).first()
        for index, stats in zip(list(pending), tie_stats, strict=True):
            if (
                stats.tied <= max(row_count / QUANTILE_STEPS, 1)
                or stats.digits <= offset
            ):
                resolved_ids[index] = stats.id
                del pending[index]
            else:
                local_rank = targets[index][0] - stats.below
                pending[index].append(
                    approx_value_at_rank(stats.grid, local_rank, stats.tied)
                )
        keys.append(next_chunk)
    return [resolved_ids[index] for index in range(len(targets))]
