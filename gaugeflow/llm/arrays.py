"""Small SQL expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    greatest,
    lit,
    sequence,
    size,
    transform,
)

SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once, however often the body uses it, also inside other lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """0, followed by the running combination of an array of integers.

    Appending copies an array, so results are built in blocks to keep long arrays fast.
    """

    def extend(done: Column, value: Column) -> Column:
        return concat(done, array(combine(element_at(done, -1), value)))

    def scan(values: Column) -> Column:
        def add_block(done: Column, first: Column) -> Column:
            block = aggregate(
                F.slice(values, first, SCAN_BLOCK_SIZE), F.slice(done, -1, 1), extend
            )
            return concat(done, F.slice(block, 2, SCAN_BLOCK_SIZE))

        firsts = sequence(lit(1), greatest(size(values), lit(1)), lit(SCAN_BLOCK_SIZE))
        return aggregate(firsts, array(lit(0)), add_block)

    return let(values, scan)
