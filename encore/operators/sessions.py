"""What members play one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_MINUTES = 30
#: Plays are ordered within spans of this length, so that the most active member's log needs no task of its own.
SPAN_HOURS = 6


def transitions(plays: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES, user_col: str = "msno", item_col: str = "song_id") -> DataFrame:
    """Every two different songs that a member plays in a row within a
    session: user_col, item_col, next_<item_col>.

    plays has user_col, item_col, event_id and event_time, all filled, each
    event once. A session ends where the next play starts more than
    gap_minutes after the last one. Equal times are ordered by event_id.

    Only plays at most gap_minutes apart can follow each other. A play near
    the end of its time span is therefore shown to the next one as well,
    where it serves as a predecessor only.
    """
    gap, span = gap_minutes * 60_000_000, max(SPAN_HOURS * 60, gap_minutes) * 60_000_000
    at = F.unix_micros("event_time")
    own = F.floor(at / span)
    spans = F.array_distinct(F.array(own, F.floor((at + gap) / span)))
    shown = plays.select(user_col, item_col, "event_id", at.alias("_at"), own.alias("_own"), F.explode(spans).alias("_span"))
    w = Window.partitionBy(user_col, "_span").orderBy("_at", "event_id")
    before = shown.select("*", F.lag("_at").over(w).alias("_last"), F.lag(item_col).over(w).alias("_from"))
    follows = (F.col("_span") == F.col("_own")) & (F.col("_at") - F.col("_last") <= gap) & (F.col("_from") != F.col(item_col))
    return before.where(follows).select(user_col, F.col("_from").alias(item_col), F.col(item_col).alias(f"next_{item_col}"))


def next_items(moves: DataFrame, n: int = 20, item_col: str = "song_id") -> DataFrame:
    """Each song's n most frequent next songs, ties by ID: item_col,
    next_<item_col>, transitions, rank."""
    counts = moves.groupBy(item_col, f"next_{item_col}").agg(F.count(F.lit(1)).alias("transitions"))
    best = Window.partitionBy(item_col).orderBy(F.col("transitions").desc(), F.col(f"next_{item_col}").asc())
    return counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
