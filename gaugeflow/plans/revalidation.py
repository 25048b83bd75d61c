"""Revalidate stored silver tables after the field validation rules change."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, struct, when
from pyspark.sql.types import StructType

from gaugeflow.functions.numbers import total
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators import changes
from gaugeflow.operators.entities import ENTITIES, READINGS, Entity
from gaugeflow.plans import silver
from gaugeflow.schemas import DELIVERY_ORDER
from gaugeflow.session import run_concurrently, create_small_dataframe
from gaugeflow.sources.scratch import materialized
from gaugeflow.sources.tables import MONTH_PARTITION_COLUMNS, Table

REPORT_DDL = """
    table_name string, quarantined bigint, released bigint, newly_quarantined bigint,
    inserted bigint, updated bigint, deleted bigint, rows_out bigint"""


def revalidate_silver(
    lake: Lakehouse, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Run `revalidate` on the full bronze history and rebuild the reading features."""
    report = revalidate(
        lake, {entity: silver.unpack_all(lake, entity) for entity in entities}
    )
    if READINGS in entities:
        silver.write_features(lake, lake.silver(READINGS).read())
    return report


def revalidate(lake: Lakehouse, items_by_entity: dict[Entity, DataFrame]) -> DataFrame:
    """Reconcile the silver and quarantine tables with all delivered items under the current rules.

    Stored silver is not enough, because a superseded record can become the latest valid one again.
    Each table is compared with its own expected state and only changed partitions are rewritten,
    so the job is idempotent and a rerun completes an interrupted run.
    """

    def reconcile_entity(entity: Entity, items: DataFrame) -> dict:
        steps = (
            partial(step, lake, entity, items)
            for step in (_reconcile_quarantine, _reconcile_silver)
        )
        quarantine_counts, silver_counts = run_concurrently(lake.spark, *steps)
        return {"table_name": entity.name, **quarantine_counts, **silver_counts}

    reports = run_concurrently(
        lake.spark,
        *(partial(reconcile_entity, *args) for args in items_by_entity.items()),
    )
    return create_small_dataframe(lake.spark, reports, StructType.fromDDL(REPORT_DDL))


def _reconcile_silver(
    lake: Lakehouse, entity: Entity, items: DataFrame
) -> dict[str, int]:
    table = lake.silver(entity)
    table.recover()
    compare_columns = {"updated": entity.attributes, "redelivered": entity.version}
    current = lake.ruled(entity).current(items)
    diff_plan = changes.differences(
        table.read(), current, entity.key, **compare_columns
    )
    with materialized(diff_plan) as diff:
        expected = diff.filter("NOT deleted")
        count_exprs = {
            name: count_if(name) for name in ("inserted", "updated", "deleted")
        }
        count_exprs["rows_out"] = count_if(~col("deleted"))
        change_predicate = "inserted OR updated OR deleted OR redelivered"
        counts = _rewrite_changed_partitions(
            table, expected, diff, change_predicate, count_exprs
        )
    if entity is READINGS:
        lake.confirmations.clear()
    lake.catalog.refresh(table)
    return counts


def _reconcile_quarantine(
    lake: Lakehouse, entity: Entity, items: DataFrame
) -> dict[str, int]:
    table = lake.quarantine(entity)
    join_keys = [*DELIVERY_ORDER, *MONTH_PARTITION_COLUMNS]
    table.recover()

    def summarize_by_key(df: DataFrame, alias: str) -> DataFrame:
        summary = struct(
            count("*").alias("copies"), F.max("violations").alias("violations")
        )
        return df.groupBy(*join_keys).agg(summary.alias(alias))

    with materialized(silver.build_quarantine_rows(lake, entity, items)) as expected:
        diff = summarize_by_key(table.read(), "old").join(
            summarize_by_key(expected, "new"), join_keys, "full"
        )
        count_exprs = {
            "quarantined": total("new.copies"),
            "released": total(when(isnull("new"), col("old.copies"))),
            "newly_quarantined": total(when(isnull("old"), col("new.copies"))),
        }
        return _rewrite_changed_partitions(
            table, expected, diff, "old IS DISTINCT FROM new", count_exprs
        )


def _rewrite_changed_partitions(
    table: Table,
    expected: DataFrame,
    diff: DataFrame,
    change_predicate: str,
    count_exprs: dict[str, Column],
) -> dict[str, int]:
    """Overwrite changed partitions with `expected` and return the counts summed over all partitions.

    A partition has changed if any of its rows in `diff` matches `change_predicate`.
    """
    partition_stats = diff.groupBy(*table.partition_by).agg(
        bool_or(F.expr(change_predicate)).alias("differs"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    stats_rows = partition_stats.collect()
    changed_partitions = [
        row[: len(table.partition_by)] for row in stats_rows if row.differs
    ]
    table.rewrite(
        changed_partitions, lambda _: expected.filter(table.is_in(changed_partitions))
    )
    return {name: sum(row[name] for row in stats_rows) for name in count_exprs}
