"""Tables stored as plain partitioned directories that any SQL engine can read.

There is no transaction log, so a table supports only one writer at a time. All changes go through
Spark's built-in append and overwrite modes.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime
from functools import cache, cached_property, partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, isnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType, TimestampType

from gaugeflow.functions.times import (
    DAY,
    DateRange,
    date_key,
    hour_of_month,
    start_of_day,
    months_in_range,
)
from gaugeflow.session import (
    get_broadcast_threshold,
    run_concurrently,
    fits_broadcast,
    with_setting,
)
from gaugeflow.sources import files
from gaugeflow.sources.scratch import materialized
from gaugeflow.sources.staging import StagingDir, staged, list_pending_stages

MONTH_PARTITION_COLUMNS = ("year", "month")
SLICE_COLUMN = "slice"

# Maximum number of distinct values of the leading sort column to push down as a scan filter.
MAX_PUSHDOWN_VALUES = 500

# Estimated on-disk size of a key. Spark also compares on-disk sizes to the broadcast threshold.
STORED_KEY_BYTES = 10

# Spark's partition directory naming: the placeholder for null and the characters it escapes.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

Transform = Callable[[DataFrame], DataFrame]


def monthly_partition_options(date_column: str, sort_by: tuple[str, ...] = ()) -> dict:
    """Return the `Table` arguments for partitioning by the year and month of `date_column`."""
    return {
        "partition_by": MONTH_PARTITION_COLUMNS,
        "dated_by": date_column,
        "sort_by": sort_by,
    }


def as_is(rows: DataFrame) -> DataFrame:
    """Return rows unchanged: a no-op layout for data that is already well partitioned."""
    return rows


def sql_literal(value: str | int | None) -> str:
    """Format a value as a SQL literal, for clauses that do not support parameters."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(value)


@dataclass(frozen=True)
class Table:
    """A directory of data files with a declared schema. It reads as empty until first written.

    A partition is identified by the tuple of its `partition_by` values. An unpartitioned table has
    the single partition `()`. A `layout` controls how rows are distributed across tasks, and thus
    files, overriding the default of evenly sized files. In a table partitioned by month, `dated_by`
    names the timestamp or date key column that determines the month.

    With `slice_hours`, each month is subpartitioned into slices of that many hours, so upserting a
    row rewrites at most one slice. Slices are derived from the timestamp and need no input column.
    """

    spark: SparkSession
    path: str
    ddl: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    dated_by: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    slice_hours: int | None = None

    @property
    def name(self) -> str:
        """The name of the table's directory."""
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from `ddl`."""
        return StructType.fromDDL(self.ddl)

    @cached_property
    def folders(self) -> "Table":
        """The physical view of the table, with the slice (if any) as an extra partition column."""
        if self.slice_hours is None:
            return self
        ddl = f"{self.ddl}, {SLICE_COLUMN} int"
        partition_by = (*self.partition_by, SLICE_COLUMN)
        return replace(self, ddl=ddl, partition_by=partition_by, slice_hours=None)

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return files.exists(self.spark, self.path)

    def read(self, partitions: Sequence[tuple] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        paths = self._existing_folders([()] if partitions is None else partitions)
        if not paths:
            return self.spark.sql(
                f"SELECT fields.* FROM (SELECT CAST(NULL AS struct<{self.ddl}>) AS fields) LIMIT 0"
            )
        options = (
            {**self.options, "basePath": self.path}
            if self.partition_by
            else self.options
        )
        return self._conform(
            self.spark.read.load(paths, self.format, self.ddl, **options)
        )

    def read_dates(self, date_range: DateRange | None) -> DataFrame:
        """Read the rows in a date range, or all rows if there is no range or `dated_by` column."""
        if date_range is None or self.dated_by is None:
            return self.read()
        return self.read(months_in_range(*date_range)).filter(self.is_on(date_range))

    def read_overlapping(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that `rows` fall into, limited to their `dated_by` range if set."""
        if self.dated_by is None:
            return self.read(self.partitions_of(rows) if self.partition_by else None)
        date_col = col(self.dated_by)
        date_type = self.schema[self.dated_by].dataType
        numeric_date = date_col.cast("bigint")
        bounds = (F.min(numeric_date).alias("first"), F.max(numeric_date).alias("last"))
        grouped = self._in_folders(rows.filter(date_col.isNotNull())).groupBy(
            *self.folders.partition_by
        )
        ranges = grouped.agg(*bounds).collect() if self.exists() else []
        lower_bound = lit(min((row.first for row in ranges), default=0)).cast(date_type)
        upper_bound = lit(max((row.last for row in ranges), default=0) + 1).cast(
            date_type
        )
        existing_df = self._conform(self.folders.read([row[:-2] for row in ranges]))
        return existing_df.filter((date_col >= lower_bound) & (date_col < upper_bound))

    def is_before(self, day: date) -> Column:
        """Return a predicate for rows dated before `day` that can be pushed down to the scan."""
        is_timestamp = isinstance(self.schema[self.dated_by].dataType, TimestampType)
        return col(self.dated_by) < (
            start_of_day(day) if is_timestamp else date_key(lit(day))
        )

    def is_on(self, date_range: DateRange) -> Column:
        """Return a predicate for rows dated within an inclusive date range."""
        start_date, end_date = date_range
        return ~self.is_before(start_date) & self.is_before(end_date + DAY)

    def is_in(self, partitions: Sequence[tuple]) -> Column:
        """Return a predicate for rows in any of the given partitions."""
        literals = (
            f"array({', '.join(map(sql_literal, values))})" for values in partitions
        )
        return expr(f"array({', '.join(self.partition_by)}) IN ({', '.join(literals)})")

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read an append-only table as a streaming file source."""
        reader = self.spark.readStream.options(
            **{**files.ALL_FILES_OPTIONS, **self.options}
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        files.make_dirs(self.spark, self.path)
        path = self.path
        if files.is_file(self.spark, path):
            # The file source rejects a path to a single file, but accepts a glob that matches it.
            path = f"{path.removesuffix(self.name)}{{{self.name}}}"
        return reader.load(path, self.format, self.ddl)

    def partitions_of(self, rows: DataFrame) -> list[tuple]:
        """Collect the distinct partition values in `rows`, one small tuple per partition."""
        return [
            tuple(row) for row in rows.select(*self.partition_by).distinct().collect()
        ]

    def sorted_layout(self, rows: DataFrame) -> DataFrame:
        """Apply the table's sort order, if any, within each task and without a shuffle."""
        if self.sort_by:
            return rows.sortWithinPartitions(*self.folders.partition_by, *self.sort_by)
        return rows

    def create(self, rows: DataFrame, layout: Transform | None = None) -> DataFrame:
        """Write a new table and read it back. Fails if the path already exists."""
        self._writer(rows, layout).save(mode="errorifexists")
        return self.read()

    def overwrite(self, rows: DataFrame, layout: Transform | None = None) -> DataFrame:
        """Overwrite the whole table and read it back. `rows` must not depend on this table."""
        self.recover()
        self._writer(rows, layout).option("partitionOverwriteMode", "static").save(
            mode="overwrite"
        )
        return self.read()

    def overwrite_partitions(
        self, rows: DataFrame, layout: Transform | None = None
    ) -> None:
        """Overwrite only the partitions present in `rows`, which must not depend on this table."""
        self.recover()
        self._overwrite_partitions(rows, layout)

    def append(self, rows: DataFrame, layout: Transform | None = None) -> None:
        """Append rows to the table."""
        self.recover()
        self._writer(rows, layout).save(mode="append")

    def append_new(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append only the rows whose key is not in the table yet, making the call idempotent.

        The key must determine the partition and `dated_by`. `rows` is evaluated more than once.
        """
        self.recover()
        if self.exists():
            existing_df = self.read_overlapping(rows)
            incoming_keys = rows.select(*key)
            if self.sort_by and self.sort_by[0] in set(key) - {self.dated_by}:
                values = (
                    rows.select(self.sort_by[0])
                    .distinct()
                    .take(MAX_PUSHDOWN_VALUES + 1)
                )
                if len(values) <= MAX_PUSHDOWN_VALUES:
                    existing_df = existing_df.filter(
                        col(self.sort_by[0]).isin([row[0] for row in values])
                    )
            if fits_broadcast(incoming_keys):
                # An anti join cannot broadcast its left side, and would shuffle all existing keys.
                existing_df = existing_df.join(
                    broadcast(incoming_keys), list(key), "left_semi"
                )
            rows = rows.join(existing_df, list(key), "left_anti")
        self.append(rows)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], is_new: Column | bool = False
    ) -> None:
        """Insert rows, replacing existing ones with the same key. Other partitions are untouched.

        `is_new` marks rows whose key is known not to exist. Only partitions with unmarked rows are
        rewritten. New rows are included in that rewrite if it is small, and appended otherwise. The
        key must determine the partition, and `rows` is evaluated more than once.
        """
        self.recover()
        if not self.exists():
            self.append(rows)
            return
        table, rows = self.folders, self._in_folders(rows)
        is_new = lit(is_new).eqNullSafe(True)
        counts = count_if(is_new).alias("added"), count_if(~is_new).alias("replaced")
        partition_stats = rows.groupBy(*table.partition_by).agg(*counts).collect()
        if rewrite_counts := {
            row[:-2]: row.replaced for row in partition_stats if row.replaced
        }:
            if fits_broadcast(table.read(list(rewrite_counts))):
                is_new &= ~table.is_in(list(rewrite_counts))
                rewrite_counts = {
                    row[:-2]: row.replaced + row.added
                    for row in partition_stats
                    if row.replaced
                }
                partition_stats = [row for row in partition_stats if not row.replaced]
            table._swap(table._conform(rows.filter(~is_new)), key, rewrite_counts)
        if any(row.added for row in partition_stats):
            table.append(rows.filter(is_new))

    def merge(
        self, rows: DataFrame, key: Sequence[str], ignoring: Sequence[str] = ()
    ) -> None:
        """Upsert only the rows that are new or differ in a column not listed in `ignoring`.

        Rows dated after all overlapping existing rows are treated as new without comparison. The
        key must determine the partition and `dated_by`. `rows` is evaluated more than once.
        """
        self.recover()
        overlapping_df = self.read_overlapping(rows)
        is_later = lit(False)
        if self.dated_by is not None:
            numeric_date = col(self.dated_by).cast("bigint")
            high_watermark = overlapping_df.agg(F.max(numeric_date)).first()[0]
            if high_watermark is None:
                self.append(rows)
                return
            is_later = numeric_date.isNotNull() & (numeric_date > high_watermark)
        values = struct(
            *(name for name in self.schema.names if name not in (*key, *ignoring))
        )
        existing_df = overlapping_df.select(*key, values.alias("stored"))
        joined_df = rows.filter(~is_later).join(existing_df, list(key), "left")
        with materialized(
            joined_df.filter(~values.eqNullSafe(col("stored")))
        ) as changed_df:
            upserts_df = changed_df.unionByName(
                rows.filter(is_later), allowMissingColumns=True
            )
            self.upsert(upserts_df, key, is_new=isnull("stored"))

    def rewrite(
        self,
        partitions: Sequence[tuple],
        transform: Transform,
        layout: Transform | None = None,
    ) -> None:
        """Rewrite the given partitions by applying `transform` to their rows."""
        self.recover()
        if partitions:
            rows = self._in_folders(transform(self.read(partitions)))
            self.folders._replace(rows, partitions, layout)

    def compact(self, file_counts: Mapping[tuple, int]) -> None:
        """Compact each given partition into at most its target number of files.

        A partition's rows are already colocated, so its files are coalesced without a shuffle.
        """
        self.recover()

        def compact_partition(partition: tuple, num_files: int) -> None:
            def coalesce_and_sort(rows: DataFrame) -> DataFrame:
                return self.sorted_layout(rows.coalesce(num_files))

            rows = self._in_folders(self.read([partition]))
            self.folders._replace(rows, layout=coalesce_and_sort)

        jobs = (partial(compact_partition, *item) for item in file_counts.items())
        # Without concurrent output writers, Spark sorts each task's rows by the partition columns.
        with with_setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", "2"):
            run_concurrently(
                self.spark, *jobs, at_most=self.spark.sparkContext.defaultParallelism
            )

    def recover(self) -> None:
        """Complete any upsert or rewrite that was interrupted after its rows were staged."""
        for staging_dir in list_pending_stages(self.spark, self._stages):
            self.folders._copy_in(staging_dir)

    def clear(self) -> None:
        """Delete all rows from the table."""
        if self.exists():
            self.overwrite(self.read([]), as_is)

    def truncate(self, partition: tuple) -> None:
        """Delete all rows from a partition. Also accepts a partition prefix, such as a year."""
        view = f"truncated_{uuid4().hex}"
        table = self.folders
        values = dict(zip(table.partition_by, partition))
        spec = ", ".join(
            f"{name} = {sql_literal(values[name])}" if name in values else name
            for name in table.partition_by
        )
        nulls = ", ".join("NULL" for name in table.schema.names if name not in values)
        self.spark.sql(
            f"CREATE TEMPORARY VIEW {view} ({table.ddl}) USING {self.format} "
            f"OPTIONS (path {sql_literal(self.path)}, partitionOverwriteMode 'static')"
        )
        try:
            self.spark.sql(
                f"INSERT OVERWRITE {view} PARTITION ({spec}) SELECT {nulls} LIMIT 0"
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def stream_writer(self, rows: DataFrame) -> DataStreamWriter:
        """Build an exactly-once file sink. Readers see a batch only after it is committed."""
        writer = self._conform(rows).writeStream.format(self.format)
        writer = writer.options(path=self.path, **self.options)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    @property
    def _stages(self) -> str:
        return f"{self.path.rstrip('/')}.staged"

    def _folder_of(self, partition: tuple) -> str:
        path = self.path
        for name, value in zip(self.partition_by, partition):
            text = NULL_PARTITION if value in (None, "") else str(value)
            escaped = PARTITION_ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", text
            )
            path += f"/{name}={escaped}"
        return path

    def _existing_folders(self, partitions: Sequence[tuple]) -> list[str]:
        """Return the partition paths that exist. Months under a missing year are not checked."""
        exists = cache(
            lambda partition: files.exists(self.spark, self._folder_of(partition))
        )
        return [
            self._folder_of(part)
            for part in partitions
            if exists(part[:1]) and exists(part)
        ]

    def _in_folders(self, rows: DataFrame) -> DataFrame:
        if self.slice_hours is None:
            return rows
        return rows.withColumn(
            SLICE_COLUMN, (hour_of_month(self.dated_by) / self.slice_hours).cast("int")
        )

    def _swap(
        self, rows: DataFrame, key: Sequence[str], row_counts: Mapping[tuple, int]
    ) -> None:
        """Replace existing rows by key. `row_counts` holds the incoming row count per partition."""
        existing_df = self.read(list(row_counts))
        incoming_keys = rows.select(*key)
        layout = None
        if sum(row_counts.values()) * STORED_KEY_BYTES <= get_broadcast_threshold(
            self.spark
        ):
            incoming_keys = broadcast(incoming_keys)
            if not fits_broadcast(existing_df):
                # The retained rows are already grouped by partition, so avoid shuffling them.
                rows = self._even_layout(rows)
                layout = self.sorted_layout
        self._replace(
            existing_df.join(incoming_keys, list(key), "left_anti").unionByName(rows),
            layout=layout,
        )

    def _replace(
        self,
        rows: DataFrame,
        partitions: Sequence[tuple] = (),
        layout: Transform | None = None,
    ) -> None:
        """Overwrite partitions via staging, so that `rows` can be derived from them.

        Any of the given `partitions` that receive no rows are truncated.
        """
        if files.exists(self.spark, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"{self.name} cannot be rewritten: a stream keeps a list of its files"
            )
        with staged(self._conform(rows), partitions, self._stages) as staging_dir:
            self._copy_in(staging_dir, layout)

    def _copy_in(
        self, staging_dir: StagingDir, layout: Transform | None = None
    ) -> None:
        rows = staging_dir.rows(self.ddl)
        requested = staging_dir.partitions()
        self._overwrite_partitions(rows, layout)
        if requested and self.partition_by:
            written = set(self.partitions_of(rows))
            for partition in (
                set(self.partitions_of(self.read(list(requested - written)))) - written
            ):
                self.truncate(partition)
        staging_dir.mark_done()

    def _overwrite_partitions(
        self, rows: DataFrame, layout: Transform | None = None
    ) -> None:
        writer = self._writer(rows, layout).option("partitionOverwriteMode", "dynamic")
        writer.save(mode="overwrite")

    def _writer(
        self, rows: DataFrame, layout: Transform | None = None
    ) -> DataFrameWriter:
        table = self.folders
        output_df = (layout or table._even_layout)(
            self._in_folders(self._conform(rows))
        )
        writer = output_df.write.format(self.format).options(
            path=self.path, **self.options
        )
        return writer.partitionBy(*table.partition_by)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*(f"`{name}`" for name in self.schema.names))

    def _even_layout(self, rows: DataFrame) -> DataFrame:
        """Rebalance for evenly sized files, splitting large partitions and combining small ones."""
        return self.sorted_layout(rows.hint("rebalance", *self.partition_by))


@dataclass(frozen=True)
class AppendOnlyTable(Table):
    """A table where each run writes its own directory, which allows concurrent writers."""

    # Files arrive in timestamp order, so a stream only needs to track the most recent ones.
    options: Mapping[str, str] = field(
        default_factory=lambda: {"recursiveFileLookup": "true", "maxFileAge": "7d"}
    )

    def read_since(self, start_date: date) -> DataFrame:
        """Read the rows added on or after `start_date`, without listing earlier directories."""
        paths = files.list_dir(self.spark, self.path)
        recent_paths = [
            path for path in paths if path.rpartition("/")[2] >= start_date.isoformat()
        ]
        if not recent_paths:
            return self.read([])
        return self.spark.read.load(recent_paths, self.format, self.ddl, **self.options)

    def clear_before(self, cutoff_date: date) -> None:
        """Delete the rows added before `cutoff_date`, leaving one small file per day."""
        for path in files.list_dir(self.spark, self.path):
            is_cleared = files.exists(self.spark, f"{path}/_SUCCESS")
            if path.rpartition("/")[2] < cutoff_date.isoformat() and not is_cleared:
                Table(self.spark, path, self.ddl, format=self.format).clear()

    def add(self, rows: DataFrame, layout: Transform | None = None) -> DataFrame:
        """Write one run's rows to a new directory and read back only those rows."""
        run_path = f"{self.path}/{datetime.now(UTC):%Y-%m-%d/%H%M%S}-{uuid4().hex}"
        return Table(self.spark, run_path, self.ddl, format=self.format).create(
            rows, layout
        )
