"""Sparse song weights learned from the training pairs.

Similar songs are often similar to each other, and a sum of similarities
counts what they share again and again. A regression over a song's stored
neighbours gives each the weight it adds to the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.recommend import history
from encore.operators.similarity import cosine_pairs, ordinal_ids

L1, L2 = 0.1, 1.0


def non_negative_weights(gram: np.ndarray, target: np.ndarray, l1: float = L1, l2: float = L2) -> np.ndarray:
    """The weights w >= 0 that minimise w'Gw/2 - t'w + l1 * sum(w) + l2/2 * w'w, for many systems at once.

    Coordinate descent finds which weights are above zero; the equations of
    these are then solved exactly. Systems whose solution meets the
    conditions of the minimum are done, the others descend further.
    """
    n, k = target.shape
    left, right = gram + l2 * np.eye(k), target - l1
    weights, tolerance = np.zeros((n, k)), 1e-9 * (1 + np.abs(target).max(axis=1, initial=0))
    todo = np.arange(n)
    while todo.size:
        a, b, w = left[todo], right[todo], weights[todo]
        for _ in range(20):
            for i in range(k):
                rest = b[:, i] - (a[:, i] * w).sum(axis=1) + a[:, i, i] * w[:, i]
                w[:, i] = np.maximum(0, rest / a[:, i, i])
        weights[todo] = w
        used = w > 0
        exact = np.linalg.solve(np.where(used[:, :, None] & used[:, None], a, np.eye(k)), np.where(used, b, 0)[:, :, None])
        gain = np.where(used, 0, b - (a @ exact)[:, :, 0])
        done = (exact[:, :, 0] >= -1e-9).all(axis=1) & (gain <= tolerance[todo, None]).all(axis=1)
        weights[todo[done]] = np.maximum(exact[done, :, 0], 0)
        todo = todo[~done]
    return weights


def song_weights(train: DataFrame, neighbors: DataFrame, user_col: str = "msno", item_col: str = "song_id", l1: float = L1, l2: float = L2) -> DataFrame:
    """How strongly each song's stored neighbours predict it: item_col,
    neighbor_<item_col>, weight, for weights above zero.

    A song's weights are the non-negative w that minimise
    |a - sum(w_i a_i)|^2 / 2 + l1 * sum(w_i) + l2 / 2 * sum(w_i^2) over its
    neighbours i, where a and a_i are 1 for the members who have the song.
    They need only the numbers of members that these songs share.
    """
    nb_col = f"neighbor_{item_col}"
    ids = ordinal_ids(train, item_col)
    pairs = train.select(user_col, item_col).join(ids, item_col).select(F.col("_id").alias("_e"), user_col, "_d")
    shared = cosine_pairs(pairs, "_e", user_col, "_o", degree="_d").where(F.col("_e") <= F.col("_o")).select("_e", "_o", "shared")
    other = ids.select(F.col(item_col).alias(nb_col), F.col("_id").alias("_i"))
    listed = neighbors.where(F.col(item_col) != F.col(nb_col)).join(ids.select(item_col, F.col("_id").alias("_j")), item_col).join(other, nb_col)
    at = F.row_number().over(Window.partitionBy("_j").orderBy("rank"))
    # Place 0 is the song itself.
    lists = listed.select("_j", "_i", at.alias("_at"))
    lists = lists.unionByName(lists.select("_j", F.col("_j").alias("_i"), F.lit(0).alias("_at")).distinct()).checkpoint()
    both = lists.join(lists.select("_j", F.col("_i").alias("_i2"), F.col("_at").alias("_at2")), "_j").where(F.col("_i") <= F.col("_i2"))
    counted = both.join(shared, (F.col("_i") == F.col("_e")) & (F.col("_i2") == F.col("_o")))
    cells = counted.groupBy("_j").agg(*[F.collect_list(name).alias(name) for name in ("_at", "_at2", "shared")])

    @F.pandas_udf("array<double>")
    def solve(rows: pd.Series, columns: pd.Series, values: pd.Series) -> pd.Series:
        system = np.repeat(np.arange(len(rows)), rows.map(len))
        row, column, value = (np.concatenate(part.to_numpy()).astype(np.int64) for part in (rows, columns, values))
        k = max(row.max(), column.max()) + 1
        gram = np.zeros((len(rows), k, k))
        gram[system, row, column] = gram[system, column, row] = value
        return pd.Series(list(non_negative_weights(gram[:, 1:, 1:], gram[:, 0, 1:], l1, l2)))

    solved = cells.select("_j", F.posexplode(solve("_at", "_at2", "shared")).alias("_place", "weight")).where(F.col("weight") > 0)
    named = solved.select("_j", (F.col("_place") + 1).alias("_at"), "weight").join(lists, ["_j", "_at"]).join(other, "_i")
    return named.join(ids.select(item_col, F.col("_id").alias("_j")), "_j").select(item_col, nb_col, "weight")


def weighted_lists(train: DataFrame, weights: DataFrame, users: DataFrame | None = None, n: int = 20, user_col: str = "msno", item_col: str = "song_id") -> DataFrame:
    """Each member's n songs with the largest sum of weights for songs they
    have, without those: user_col, item_col, score, rank. Ties go to the
    smaller song ID."""
    held = history(train, users, user_col, item_col)
    scored = held.withColumnRenamed(item_col, f"neighbor_{item_col}").join(weights, f"neighbor_{item_col}").groupBy(user_col, item_col)
    unseen = scored.agg(F.sum("weight").alias("score")).join(held, [user_col, item_col], "left_anti")
    best = Window.partitionBy(user_col).orderBy(F.col("score").desc(), F.col(item_col).asc())
    return unseen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(user_col, item_col, "score", "rank")
