"""Salted aggregations and joins for skewed data, where one hot key may cover many of the rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, xxhash64

SALT_COLUMN = "_salt"


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, **values: tuple[Callable, Column | str]
) -> DataFrame:
    """Add per-key aggregates to each row without shuffling a key's rows into one partition.

    Each value is an (aggregate function, column) pair. The function must also be able to merge its
    own partial results (`min`, `max` or `sum`). Rows are salted by the `salt_by` column, so the
    final aggregation sees only one small row per key and salt. Rows with a null key are dropped.
    """
    salted_df = _with_salt(rows, salt_by)
    partial_df = salted_df.groupBy(key, SALT_COLUMN).agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in values.items())
    )
    key_window = Window.partitionBy(key)
    final_aggs = {
        name: agg_fn(col(name)).over(key_window) for name, (agg_fn, _) in values.items()
    }
    return salted_df.join(partial_df.withColumns(final_aggs), [key, SALT_COLUMN]).drop(
        SALT_COLUMN
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the join key by the `salt_by` column.

    Lookup rows are replicated only to the salts present for their key, so rare keys add no cost.
    """
    salted_df = _with_salt(rows, salt_by)
    replicated_df = salted_df.select(key, SALT_COLUMN).distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, SALT_COLUMN], how).drop(SALT_COLUMN)


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn(
        SALT_COLUMN, pmod(xxhash64(salt_by), lit(num_salts)).cast("int")
    )
