"""Idempotent per-batch tables for foreachBatch streaming jobs.

A micro-batch may be replayed after a failure. Every table a batch
writes is therefore partitioned by ``batch_id`` and written with
dynamic partition overwrite, so a replay replaces exactly its own
earlier output. Readers that need "everything before this batch" read
the partitions with a smaller batch_id, which makes a replay see the
same inputs as the first attempt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


BATCH_COL = "batch_id"
EVENT_BLOCKS = 16


def with_batch_schema(schema: StructType, extra: Sequence[StructField] = ()) -> StructType:
    return StructType(list(schema.fields) + list(extra) + [StructField(BATCH_COL, LongType(), True)])


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one batch's rows, replacing that batch's earlier attempt."""
    (
        (df.repartition(*partition_by) if partition_by else df)
        .withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COL)
        .parquet(path)
    )


def read_batches(
    spark: SparkSession,
    path: str,
    schema: StructType,
    before: int | None = None,
    where: F.Column | None = None,
) -> DataFrame:
    """Rows of all committed batches (or of those before a batch id).

    Filters on partition columns prune whole folders, so a batch reads
    only the partitions it needs.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH_COL) < F.lit(before))
    if where is not None:
        df = df.where(where)
    return df


def _exists(spark: SparkSession, path: str) -> bool:
    # Dynamic partition overwrite commits partition folders without a
    # root _SUCCESS marker; uncommitted attempts stay in hidden staging
    # folders that readers skip.
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def event_block(col: str = "event_id") -> F.Column:
    """Partition key of an event: a hash of its ID into a few blocks,
    however the IDs are made. All copies of an event share it, so duplicate
    checks read only the blocks a batch touches."""
    return F.pmod(F.xxhash64(col), F.lit(EVENT_BLOCKS)).cast("bigint")


def blocks_of(df: DataFrame, block_col: str = "event_block") -> list[int]:
    """Distinct event blocks of a micro-batch, EVENT_BLOCKS at most."""
    return [r[0] for r in df.select(block_col).distinct().collect() if r[0] is not None]
