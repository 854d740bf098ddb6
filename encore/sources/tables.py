"""Readers and writers.

Raw feeds and stage tables are read with a declared schema and only the
columns a caller asks for, so Parquet scans prune columns and receive
pushed filters. Writes always replace the previous copy of a table.
CSV is supported for interchange with a header row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FloatType, IntegerType, LongType, StringType, StructField, StructType

from encore.functions import is_usable_id
from encore.sources.schemas import (
    CATALOG_SCHEMA,
    INTERACTIONS_SCHEMA,
    LISTENS_SCHEMA,
    MEMBERS_SCHEMA,
    REQUESTS_SCHEMA,
    SONGS_SCHEMA,
)

#: Null is an empty field and the empty text a quoted one; a backslash is an ordinary character; times are UTC.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
CSV_WRITE_OPTIONS = CSV_OPTIONS | {"nullValue": "", "emptyValue": '""', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: Spark reads an unquoted empty field as nullValue and then turns every field equal to it into null, so it
#: must be a text that no field holds.
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\ue000null\ue000", "emptyValue": ""}
#: Wide enough for every 64-bit integer, also when written with decimals.
CSV_INTEGER = DecimalType(38, 6)


def _csv_read_schema(schema: StructType) -> StructType:
    """Integer columns are read from CSV as decimals and cast afterwards,
    so an index written as '12.0' still reads as 12 under ANSI mode."""
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, (IntegerType, LongType)):
            fields.append(StructField(f.name, CSV_INTEGER, True))
        else:
            fields.append(f)
    return StructType(fields)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    format: str = "parquet",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a stored table with a declared schema."""
    if format == "csv":
        df = spark.read.schema(_csv_read_schema(schema)).options(**CSV_READ_OPTIONS).csv(path)
        df = df.select(
            *[
                F.col(f.name).cast(f.dataType).alias(f.name)
                if isinstance(f.dataType, (IntegerType, LongType, FloatType))
                else F.col(f.name)
                for f in schema.fields
            ]
        )
    else:
        df = spark.read.schema(schema).format(format).load(path)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_csv_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of schema from CSV files with a header, found by name.

    Their order doesn't matter and further columns are passed over; files in
    one folder share their header.
    """
    header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    if missing := set(schema.fieldNames()).difference(header):
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    known = {field.name: field for field in schema.fields}
    whole = StructType([known.get(name, StructField(name, StringType(), True)) for name in header])
    return read_table(spark, path, whole, "csv", schema.fieldNames())


def write_table(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    single_file: bool = False,
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write a table, replacing any previous copy at the path.

    single_file gathers the output into one file; use it only for small
    hand-off tables, since it funnels the table through one task.
    """
    if single_file:
        df = df.coalesce(1)
    writer = df.write.mode("overwrite").format(format)
    if format == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed table (its _SUCCESS marker) is at the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")))


def read_listens(spark: SparkSession, path: str, columns: Sequence[str] | None = None, format: str = "parquet") -> DataFrame:
    """The raw listen log, typed."""
    return read_table(spark, path, LISTENS_SCHEMA, format, columns)


def read_songs(spark: SparkSession, path: str, columns: Sequence[str] | None = None, format: str = "parquet") -> DataFrame:
    """The raw catalogue feed, typed."""
    return read_table(spark, path, SONGS_SCHEMA, format, columns)


def read_members(spark: SparkSession, path: str, columns: Sequence[str] | None = None, format: str = "parquet") -> DataFrame:
    """The member registry, typed."""
    return read_table(spark, path, MEMBERS_SCHEMA, format, columns)


def read_requests(spark: SparkSession, path: str, columns: Sequence[str] | None = None, format: str = "parquet") -> DataFrame:
    """The recommendation request log, typed."""
    return read_table(spark, path, REQUESTS_SCHEMA, format, columns)


def read_interactions(
    spark: SparkSession,
    path: str,
    user_col: str = "msno",
    item_col: str = "song_id",
    target_col: str | None = "target",
    format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Load an interaction log and project it to user, item and target.

    Rows with a missing user or item ID are dropped on read.
    """
    cols = [user_col, item_col] + ([target_col] if target_col else [])
    if schema is None:
        schema = LISTENS_SCHEMA if target_col == "target" else INTERACTIONS_SCHEMA
    df = read_table(spark, path, schema, format, cols)
    return df.where(is_usable_id(user_col) & is_usable_id(item_col))


def read_catalog(spark: SparkSession, path: str, format: str = "parquet", schema: StructType = CATALOG_SCHEMA) -> DataFrame:
    """Load a catalogue table projected to song_id and name."""
    return read_table(spark, path, schema, format, ["song_id", "name"])


def import_csv_feeds(spark: SparkSession, listens_csv: str, songs_csv: str, data_dir: str) -> DataFrame:
    """Read the listen log and the catalogue from CSV files with headers into
    the typed tables that all jobs read from data_dir; return the songs.

    Texts may hold line breaks, so a file is never split: deliver a large
    feed as many files. Existing tables are not replaced; they raise an error.
    """
    read_listens(spark, listens_csv, format="csv").write.parquet(f"{data_dir}/listens.parquet")
    read_songs(spark, songs_csv, format="csv").write.parquet(f"{data_dir}/songs.parquet")
    return read_songs(spark, f"{data_dir}/songs.parquet")
