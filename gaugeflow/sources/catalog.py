"""Catalog registration of tables and views, so that SQL clients can list and query them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.sources import files
from gaugeflow.sources.tables import Table, sql_literal


@dataclass(frozen=True)
class Catalog:
    """A database in the session catalog. Its tables are external, so it manages no data."""

    spark: SparkSession
    database: str
    location: str

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"`{self.database}`.`{name}`"

    def read(self, name: str) -> DataFrame:
        """Read a registered table or view."""
        return self.spark.table(self.qualified(name))

    def query(self, sql: str) -> DataFrame:
        """Run a SQL query, resolving unqualified table and view names against this database."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(sql)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def has(self, name: str) -> bool:
        """Return whether a table or view with this name is registered."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def register_table(self, table: Table) -> DataFrame:
        """Register an external table under its directory name, replacing any existing entry."""
        full_name, declared_cols, table = (
            self.qualified(table.name),
            table.schema.names,
            table.folders,
        )
        self._create_database()
        if self.has(table.name):
            # Dropping a managed table would delete its data.
            if self.spark.catalog.getTable(full_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{full_name} already exists and is not an external table"
                )
            self.spark.sql(f"DROP TABLE {full_name}")
        files.make_dirs(self.spark, table.path)
        partition_cols = ", ".join(table.partition_by)
        partition_sql = f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
        option_pairs = ", ".join(
            f"{key} {sql_literal(value)}" for key, value in table.options.items()
        )
        options_sql = f"OPTIONS ({option_pairs})" if option_pairs else ""
        self.spark.sql(
            f"CREATE TABLE {full_name} ({table.ddl}) USING {table.format} {options_sql} {partition_sql} "
            f"LOCATION {sql_literal(files.qualify_path(self.spark, table.path))}"
        )
        if table.partition_by:
            self.spark.catalog.recoverPartitions(full_name)
        return self.read(table.name).select(*declared_cols)

    def register_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view from a SQL query."""
        self._create_database()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.read(name)

    def refresh(self, table: Table) -> None:
        """Sync a table's partitions and refresh its file listing, if it is registered."""
        if not self.has(table.name):
            return
        if table.partition_by:
            self.spark.sql(f"REPAIR TABLE {self.qualified(table.name)} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.qualified(table.name))

    def _create_database(self) -> None:
        location = sql_literal(files.qualify_path(self.spark, self.location))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {location}"
        )
