"""Versioned, self-contained table backups.

A backup is a directory with a copy of each table and a manifest of their schemas and layouts. The
manifest is written last as a commit marker, so incomplete backups are ignored.
"""

import json
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from gaugeflow.lakehouse import Lakehouse
from gaugeflow.operators.entities import ENTITIES
from gaugeflow.session import run_concurrently
from gaugeflow.sources import files
from gaugeflow.sources.tables import Table, as_is

MANIFEST_FILE = "manifest.json"
LAYOUT_ATTRIBUTES = (
    "ddl",
    "partition_by",
    "sort_by",
    "dated_by",
    "format",
    "slice_hours",
)


def get_critical_tables(lake: Lakehouse) -> dict[str, Table]:
    """Return the tables that are slow or impossible to rebuild, keyed by root-relative path."""
    tables = (*map(lake.silver, ENTITIES), lake.confirmations, lake.catchment_regions)
    return {_name(lake, table): table for table in (*tables, *lake.star_tables)}


def create_backup(
    lake: Lakehouse, backup_dir: str, tables: Sequence[Table] | None = None
) -> int:
    """Back up the given tables (the critical ones by default) and return the backup version.

    Like any other job on these tables, it must not run while one of them is being written.
    """
    spark = lake.spark
    if files.is_subpath(spark, backup_dir, lake.root):
        raise ValueError("backups need a folder apart from the lakehouse")
    sources = (
        {_name(lake, table): table for table in tables}
        if tables
        else get_critical_tables(lake)
    )
    version = max(list_backups(spark, backup_dir), default=0) + 1
    backup_path = f"{backup_dir}/{version:06}-{uuid4().hex}"

    def back_up_table(name: str, table: Table) -> None:
        table.recover()
        replace(table, path=f"{backup_path}/{name}").create(table.read(), as_is)

    run_concurrently(
        spark, *(partial(back_up_table, *entry) for entry in sources.items())
    )
    manifest = {
        name: {key: getattr(sources[name], key) for key in LAYOUT_ATTRIBUTES}
        for name in sources
    }
    files.create_text(spark, f"{backup_path}/{MANIFEST_FILE}", json.dumps(manifest))
    return version


def list_backups(spark: SparkSession, backup_dir: str) -> dict[int, str]:
    """Return the paths of the complete backups in a directory, keyed by version."""
    return {
        int(path.rpartition("/")[2].partition("-")[0]): path
        for path in files.list_dir(spark, backup_dir)
        if files.exists(spark, f"{path}/{MANIFEST_FILE}")
    }


def restore_backup(
    lake: Lakehouse, backup_dir: str, version: int | None = None
) -> None:
    """Restore a backup (the latest by default) to a new lakehouse with the same storage settings.

    Restoring the same backup is idempotent, so an interrupted restore can be retried. Raises
    `FileExistsError` if any of the tables already exists and did not come from this backup.
    """
    spark = lake.spark
    backups = list_backups(spark, backup_dir)
    backup_path = backups.get(max(backups, default=0) if version is None else version)
    if backup_path is None:
        raise FileNotFoundError(
            f"{backup_dir} has no such complete backup, only {sorted(backups)}"
        )
    manifest = json.loads(files.read_text(spark, f"{backup_path}/{MANIFEST_FILE}"))
    backup_id = backup_path.rpartition("/")[2]
    for name, layout in manifest.items():
        if (
            files.exists(spark, f"{lake.root}/{name}")
            and lake.noted("restored_from") != backup_id
        ):
            raise FileExistsError(f"{lake.root} has a table {name} already")
        target = get_critical_tables(lake).get(name)
        if target and (target.format, target.slice_hours) != (
            layout["format"],
            layout["slice_hours"],
        ):
            raise ValueError(
                f"{name} was backed up with another format or other slice_hours"
            )
    lake.note("restored_from", backup_id)

    def restore_table(name: str, layout: dict) -> None:
        source = Table(spark, f"{backup_path}/{name}", **layout)
        replace(source, path=f"{lake.root}/{name}").overwrite(source.read(), as_is)

    run_concurrently(
        spark, *(partial(restore_table, *entry) for entry in manifest.items())
    )


def _name(lake: Lakehouse, table: Table) -> str:
    return table.path.removeprefix(f"{lake.root}/")
