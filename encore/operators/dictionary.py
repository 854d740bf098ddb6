"""Dense integer dictionaries for IDs, built without a single-task step.

ALS needs 32-bit indices, and evaluation draws members by index. The
dictionary orders IDs by their row count descending, then by the ID in
binary order, and numbers them 0, 1, 2, ... The ordering is a
distributed range sort; each range partition is numbered locally and
shifted by the sizes of the partitions before it, so no task or the
driver ever holds all IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def build_dictionary(interactions: DataFrame, col: str) -> DataFrame:
    """One row per distinct ID: col, idx (int, dense from 0), n_rows.

    n_rows is the ID's number of rows in the input. The sorted table is
    checkpointed to the session's checkpoint directory so that the range
    boundaries stay fixed between the two passes that number it.
    """
    counts = interactions.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    return number_rows(counts, F.col("n_rows").desc(), F.col(col).asc()).select(col, "idx", "n_rows")


def number_rows(df: DataFrame, *order: Column) -> DataFrame:
    """Add idx (int), which numbers the rows 0, 1, 2, ... in the given order."""
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    pos = F.col("_mid") - F.shiftleft(part, _POSITION_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per range partition: small by construction.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ordered.withColumn("_part", part)
        .withColumn("_pos", pos)
        .join(F.broadcast(offsets), "_part")
        .select(*df.columns, (F.col("_offset") + F.col("_pos")).cast("int").alias("idx"))
    )


def encode(
    df: DataFrame,
    users: DataFrame,
    items: DataFrame,
    user_col: str = "msno",
    item_col: str = "song_id",
) -> DataFrame:
    """Attach user_index and song_index; IDs missing from a dictionary drop out."""
    u = users.select(F.col(user_col), F.col("idx").alias("user_index"))
    i = items.select(F.col(item_col), F.col("idx").alias("song_index"))
    return df.join(u, user_col, "inner").join(i, item_col, "inner")


def decode(df: DataFrame, dictionary: DataFrame, index_col: str, id_col: str) -> DataFrame:
    """Map an index column back to IDs; an unknown index gives a null ID."""
    d = dictionary.select(F.col("idx").alias(index_col), F.col(id_col))
    return df.join(d, index_col, "left")
