"""An append-only table with additive schema evolution."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeflow.sources import files


class SchemaConflictError(ValueError):
    """Raised when an incoming column's type differs from its stored type."""


@dataclass(frozen=True)
class EvolvingTable:
    """A Parquet table that stores each schema version alongside the data.

    Reads do not need to scan file footers to merge schemas, and adding a column requires no
    rewrite: older files return null for it.
    """

    spark: SparkSession
    path: str

    def schema(self) -> StructType:
        """Return the latest merged schema, or an empty schema before the first append."""
        version_paths = self._versions()
        if not version_paths:
            return StructType()
        return StructType.fromJson(
            json.loads(files.read_text(self.spark, version_paths[-1]))
        )

    def read(self) -> DataFrame:
        """Read all rows using the latest schema."""
        return self.spark.read.schema(self.schema()).parquet(self.path)

    def append(self, batch_df: DataFrame) -> None:
        """Append a batch, adding new columns to the schema. A type conflict writes nothing."""
        stored_schema = self.schema()
        merged_schema = merge_schemas(stored_schema, batch_df.schema)
        if merged_schema != stored_schema:
            version_path = f"{self.path}/_schema/{len(self._versions()):06d}.json"
            files.create_text(self.spark, version_path, merged_schema.json())
        batch_df.write.mode("append").parquet(self.path)

    def _versions(self) -> list[str]:
        paths = files.list_dir(self.spark, f"{self.path}/_schema")
        return [path for path in paths if path.endswith(".json")]


def merge_schemas(stored_schema: StructType, incoming_schema: StructType) -> StructType:
    """Return the stored fields followed by any new ones. Names are case-insensitive, as in Spark."""
    stored_types = {
        field.name.lower(): field.dataType.simpleString() for field in stored_schema
    }
    new_fields = []
    for field in incoming_schema.toNullable():
        stored_type = stored_types.get(field.name.lower())
        new_type = field.dataType.simpleString()
        if stored_type is None:
            new_fields.append(field)
        elif stored_type != new_type:
            raise SchemaConflictError(
                f"{field.name} is stored as {stored_type}, not as {new_type}"
            )
    return StructType([*stored_schema, *new_fields])
