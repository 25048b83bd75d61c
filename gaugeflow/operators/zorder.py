"""Z-order sort key for clustering rows by multiple columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, getbit, lit, shiftleft, when

# Number of rows sampled per rank to estimate the quantile boundaries.
SAMPLES_PER_RANK = 32


def with_z_value(df: DataFrame, columns: Sequence[str], bits: int) -> DataFrame:
    """Add `z_value`, which interleaves the bits of each row's rank in the given columns.

    Each column is bucketed into 2 ** `bits` quantile ranks of roughly equal size. Using ranks
    instead of raw values supports any orderable type and any distribution.
    """
    sample_size = SAMPLES_PER_RANK << bits
    fraction = sample_size / max(df.count(), sample_size)
    sample = df.select(*columns).sample(fraction, seed=0).collect()

    ranked, z_value = df, lit(0).cast("bigint")
    for column_idx, column in enumerate(columns):
        values = sorted(row[column] for row in sample if row[column] is not None)
        if not values:
            continue
        boundaries = [values[len(values) * rank >> bits] for rank in range(1 << bits)]
        ranked = _with_rank(ranked, column, boundaries, f"rank_{column_idx}")
        for bit in range(bits):
            bit_value = getbit(f"rank_{column_idx}", lit(bit)).cast("bigint")
            z_value += shiftleft(bit_value, bit * len(columns) + column_idx)
    return ranked.select(*df.columns, z_value.alias("z_value"))


def _with_rank(
    df: DataFrame, column: str, boundaries: list, rank_column: str
) -> DataFrame:
    """Add the index of the last boundary <= the column's value, using an unrolled binary search."""
    lower_bounds = lit(boundaries)
    rank = col(rank_column)
    df = df.withColumn(rank_column, lit(0))
    step = len(boundaries) // 2
    while step:
        in_upper_half = col(column) >= get(lower_bounds, rank + step)
        df = df.withColumn(
            rank_column, when(in_upper_half, rank + step).otherwise(rank)
        )
        step //= 2
    return df
