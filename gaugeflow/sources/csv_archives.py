"""Streaming reader and parser for uploaded CSV archives of readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    isnotnull,
    least,
    lit,
    nullif,
    trim,
    when,
)

from gaugeflow.functions.times import parse_instant
from gaugeflow.sources import files

FIELDS = ("station", "dateTime", "value", "remark")
HEADER = ",".join(FIELDS)
SCHEMA = ", ".join(f"{name} string" for name in FIELDS)
OPTIONS = {"escape": '"'}

# Matches a line with the expected field count, each field quoted or free of quotes and commas. Only
# matching lines reach Spark's CSV parser, which would fail the job on one with thousands of fields.
FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
RECORD_PATTERN = rf"^{','.join([FIELD_PATTERN] * len(FIELDS))}\z"

# Matches a water level: digits with an optional sign and fractional part.
LEVEL_PATTERN = r"^[+-]?\d+(\.\d+)?\z"


def stream_lines(
    spark: SparkSession, input_dir: str, line_separator: str | None = None
) -> DataFrame:
    """Stream the lines of all files under `input_dir`, processing each file once.

    Lines are read as text and parsed later so that rejected lines can be stored verbatim.
    By default, all standard line endings are recognized.
    """
    reader = spark.readStream.options(**files.ALL_FILES_OPTIONS)
    lines = reader.text(input_dir, lineSep=line_separator, recursiveFileLookup=True)
    return lines.selectExpr("value AS line", "_metadata.file_path AS source_file")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line` into typed columns and an `is_good` flag, skipping blank lines and headers.

    A valid line has exactly four fields, a station, a valid timestamp and a plain decimal level.
    """
    line, record = col("line"), col("record")
    raw_level = record["value"]
    parsed_df = (
        lines.filter((trim(line) != "") & (line != HEADER))
        .withColumn(
            "record", from_csv(when(line.rlike(RECORD_PATTERN), line), SCHEMA, OPTIONS)
        )
        .select(
            *lines.columns,
            nullif(record["station"], lit("")).alias("station_id"),
            parse_instant(record["dateTime"]).alias("reading_datetime"),
            when(raw_level.rlike(LEVEL_PATTERN), raw_level.cast("double")).alias(
                "water_level"
            ),
            nullif(record["remark"], lit("")).alias("remark"),
        )
    )
    not_null_checks = map(isnotnull, ("station_id", "reading_datetime", "water_level"))
    return parsed_df.withColumn("is_good", least(*not_null_checks))
