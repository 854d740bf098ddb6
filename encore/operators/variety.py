"""Lists that don't fill up with songs of one genre."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import similarity_from_q


def pick_varied(candidates: list[tuple[int, str, frozenset[str]]], n: int) -> list[int]:
    """Pick up to n of (score, ID, genres) one by one; return their positions.

    Next comes the largest score / (1 + c), where c counts the picked songs
    that share a genre with the candidate, then the smaller ID. A value can
    only fall, so a candidate is looked at again only when it leads.
    """
    scale = math.lcm(*range(1, n + 1))
    heap = [(-score * scale, name, at, 0) for at, (score, name, _) in enumerate(candidates)]
    heapq.heapify(heap)
    picked: list[int] = []
    while heap and len(picked) < n:
        _, name, at, counted = heap[0]
        score, _, genres = candidates[at]
        shared = sum(not genres.isdisjoint(candidates[i][2]) for i in picked)
        if shared == counted:
            picked.append(heapq.heappop(heap)[2])
        else:
            heapq.heapreplace(heap, (-score * scale // (1 + shared), name, at, shared))
    return picked


def varied_lists(candidates: DataFrame, catalog: DataFrame, n: int = 20, user_col: str = "msno", item_col: str = "song_id") -> DataFrame:
    """Each member's list, picked song by song with less weight for genres
    it already holds: user_col, item_col, score (undivided), rank.

    candidates has user_col, item_col and score_q; catalog has item_col and
    genre_ids, codes joined by '|'. Of the candidates with the same genres
    only the n best can be picked, so no more reach the choice.
    """
    codes = F.sort_array(F.array_distinct(F.filter(F.split("genre_ids", r"\|"), lambda code: code != "")))
    genres = F.coalesce(F.col("_genres"), F.array().cast("array<string>"))
    tagged = candidates.join(catalog.select(item_col, codes.alias("_genres")), item_col, "left").withColumn("_genres", genres)
    best = Window.partitionBy(user_col, "_genres").orderBy(F.col("score_q").desc(), F.col(item_col).asc())
    eligible = tagged.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= n)
    grouped = eligible.groupBy(user_col).agg(F.collect_list(F.struct("score_q", F.col(item_col).alias("id"), "_genres")).alias("_all"))

    @F.arrow_udf("array<int>")
    def pick(members: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in members:
            rows = ([(c["score_q"], c["id"], frozenset(c["_genres"])) for c in songs] for songs in lists.to_pylist())
            yield pa.array([pick_varied(songs, n) for songs in rows], pa.list_(pa.int32()))

    picked = grouped.select(user_col, "_all", F.posexplode(pick("_all")).alias("_place", "_at"))
    song = F.get("_all", F.col("_at"))
    return picked.select(user_col, song["id"].alias(item_col), similarity_from_q(song["score_q"]).alias("score"), (F.col("_place") + 1).alias("rank"))
