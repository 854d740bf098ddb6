"""From a raw play log to the implicit-feedback matrix and its samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import SAMPLE_SEED, TRAIN_FRACTION, is_usable_id, sample_threshold, seeded_hash, valid_target


def usable_listens(listens: DataFrame, user_col: str = "msno", item_col: str = "song_id") -> DataFrame:
    """Rows whose member and song IDs are both present and non-empty."""
    return listens.where(is_usable_id(user_col) & is_usable_id(item_col))


def listen_interactions(
    listens: DataFrame,
    user_col: str = "msno",
    item_col: str = "song_id",
    event_col: str = "event_id",
) -> DataFrame:
    """Collapse a play log into one row per (member, song).

    target is the largest 0/1 target of the pair (0 when none is valid);
    plays counts distinct events, so a redelivered event counts once.
    Repeated rows change nothing.

    The log is hash-partitioned once on the pair. That one shuffle
    serves both levels of the distinct count; Spark's default plan would
    shuffle on (pair, event) and then again on the pair, moving nearly
    every row twice. Pair keys are never hot (one member's plays of one
    song), and the pair key spreads a chart song over all tasks.
    """
    usable = usable_listens(listens.select(user_col, item_col, "target", event_col), user_col, item_col)
    return usable.repartition(user_col, item_col).groupBy(user_col, item_col).agg(
        F.coalesce(F.max(valid_target("target")), F.lit(0)).cast("int").alias("target"),
        F.count_distinct(F.col(event_col)).alias("plays"),
    )


def in_train_sample(
    fraction: float = TRAIN_FRACTION,
    seed: int = SAMPLE_SEED,
    user_col: str = "msno",
    item_col: str = "song_id",
) -> Column:
    """Whether a pair (u, i) belongs to the seeded sample: h(seed, u, i) is
    below fraction * 2^32.

    Membership depends only on the pair itself, never on partitioning,
    row order or other rows, so it is reproducible and incremental.
    """
    return seeded_hash(seed, user_col, item_col) < F.lit(sample_threshold(fraction))


def train_sample(
    interactions: DataFrame,
    fraction: float = TRAIN_FRACTION,
    seed: int = SAMPLE_SEED,
    user_col: str = "msno",
    item_col: str = "song_id",
) -> DataFrame:
    """The pairs of the seeded sample (see in_train_sample)."""
    return interactions.where(in_train_sample(fraction, seed, user_col, item_col))


def binary_weights(interactions: DataFrame, user_col: str = "msno", item_col: str = "song_id") -> DataFrame:
    """One row per pair with weight 1.0, whatever its target or play count."""
    return interactions.select(user_col, item_col).distinct().withColumn("weight", F.lit(1.0))


def implicit_weights(
    train: DataFrame,
    users: DataFrame,
    items: DataFrame,
    user_col: str = "msno",
    item_col: str = "song_id",
) -> DataFrame:
    """ALS input: each training pair with confidence weight target + 1 and
    the dictionary indices of its member and song.

    train must hold one row per pair (as train_sample gives); the weight
    is then 1 or 2 and never grows with repeated plays.
    """
    from encore.operators.dictionary import encode

    weighted = train.select(
        user_col,
        item_col,
        (F.col("target").cast("float") + F.lit(1.0).cast("float")).alias("weight"),
    )
    encoded = encode(weighted, users, items, user_col, item_col)
    return encoded.select(user_col, item_col, "user_index", "song_index", "weight")
