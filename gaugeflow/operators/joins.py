"""Joins that handle skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, sequence

from gaugeflow.session import fits_broadcast

MIN_SALTS = 16


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str,
    bulky: bool = False,
) -> DataFrame:
    """Inner or left join a large DataFrame to a lookup table that has few rows per key.

    A lookup within the broadcast threshold is broadcast. A larger one is replicated once per salt,
    and `rows` is salted with a hash of the `spread_by` columns. Adaptive query execution can then
    split skewed partitions further, because no later step depends on the salted partitioning.

    If `bulky` is set, lookup rows are replicated only to the salts that need them, which evaluates
    `rows` a second time.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(key), how)
    # More salts shorten the longest task but add replication, so the count scales with sqrt(cores).
    # A power of two lets the salt be a bitmask of the hash. A modulo would be nullable, and the
    # filter that Spark then infers prevents shuffle reuse between the two sides.
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_salts = max(MIN_SALTS, 1 << math.isqrt(num_cores).bit_length())
    salted = rows.withColumn("salt", F.hash(*spread_by).bitwiseAND(num_salts - 1))
    if bulky:
        replicated = lookup.join(salted.select(*key, "salt").distinct(), list(key))
    else:
        replicated = lookup.withColumn(
            "salt", explode(sequence(lit(0), lit(num_salts - 1)))
        )
    return salted.join(replicated, [*key, "salt"], how).drop("salt")


def find_orphan_keys(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return foreign key values with no matching parent, with their child row counts."""
    counts = children.filter(col(key).isNotNull()).groupBy(key).count()
    orphans = counts.join(parents.select(key), key, "left_anti")
    return orphans.select(
        col(key).alias("missing_id"), col("count").alias("child_rows")
    )
