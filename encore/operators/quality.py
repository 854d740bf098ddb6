"""Validation and de-duplication of the raw listen log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import is_usable_id


def listen_failure_reason(msno: str = "msno", song_id: str = "song_id", target: str = "target", event_time: str = "event_time") -> F.Column:
    """The first failed check of a listen row, or null when it passes."""
    return (
        F.when(~is_usable_id(msno), F.lit("missing_msno"))
        .when(~is_usable_id(song_id), F.lit("missing_song"))
        .when(F.col(target).isNull() | ~F.col(target).isin(0, 1), F.lit("bad_target"))
        .when(F.col(event_time).isNull(), F.lit("missing_event_time"))
    )


def validate_listens(listens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split listen rows into (clean, quarantine). Clean rows are
    unchanged; quarantined rows carry the reason of their first failed
    check. A row's reason depends on that row only, so this is a map-only
    step with no shuffle."""
    tagged = listens.withColumn("reason", listen_failure_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return clean, bad


def dedupe_listens(listens: DataFrame, key: str = "event_id", order_col: str = "arrival_time") -> DataFrame:
    """One row per event: the first-arriving copy, all columns unchanged."""
    w = Window.partitionBy(key).orderBy(F.col(order_col).asc())
    return listens.withColumn("_c", F.row_number().over(w)).where(F.col("_c") <= 1).drop("_c")
