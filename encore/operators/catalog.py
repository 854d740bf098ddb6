"""The current catalogue and naming of recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def catalog_current(songs: DataFrame, key: str = "song_id", version_col: str = "updated_at") -> DataFrame:
    """The latest delivered version of each song, every column unchanged.

    Rows with equal key and version are identical, so the pick is never
    ambiguous. row_number() <= 1 lets Spark cut each song to one row on
    the map side before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(version_col).desc())
    return songs.withColumn("_v", F.row_number().over(w)).where(F.col("_v") <= 1).drop("_v")


def with_names(recs: DataFrame, catalog: DataFrame, how: str = "inner", key: str = "song_id") -> DataFrame:
    """Attach the catalogue name to each list row.

    With how='inner' a song missing from the catalogue drops out and the
    remaining rows keep their rank, leaving gaps; how='left' keeps it
    with a null name. A null name stays null.
    """
    names = catalog.select(key, "name")
    cols = [c for c in recs.columns if c not in ("score", "rank")]
    out = recs.join(names, key, how)
    return out.select(*cols, "name", *[c for c in ("score", "rank") if c in recs.columns])


def missing_from_catalog(recs: DataFrame, songs: DataFrame, key: str = "song_id") -> DataFrame:
    """List rows whose song has no row at all in the catalogue feed."""
    return recs.join(songs.select(key), key, "left_anti")
