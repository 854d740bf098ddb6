"""Answering recommendation requests in batch.

A request asks for a list of length n for one member. Retried requests
repeat their whole row, so requests are first reduced to one row per
request_id. Lists are computed once per distinct (member, length), and
only for members that actually asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import is_usable_id, similarity_from_q

DEFAULT_LENGTH = 20


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (a retry repeats the whole row)."""
    return requests.dropDuplicates(["request_id"])


def answerable_requests(requests: DataFrame, default_length: int = DEFAULT_LENGTH) -> DataFrame:
    """Distinct requests with a usable member and a positive length m:
    request_id, msno, m. A null n means the default length."""
    m = F.coalesce(F.col("n"), F.lit(default_length))
    return (
        distinct_requests(requests)
        .select("request_id", "msno", m.alias("m"))
        .where(is_usable_id("msno") & (F.col("m") > 0))
    )


def request_histories(requests: DataFrame, train: DataFrame) -> DataFrame:
    """Training rows of every member who asked, each pair once."""
    askers = requests.select("msno").where(F.col("msno").isNotNull()).distinct()
    return train.select("msno", "song_id", "target").join(askers, "msno", "left_semi")


def cold_requests(requests: DataFrame, members: DataFrame, interactions: DataFrame, train: DataFrame) -> DataFrame:
    """Requests the neighbourhood models cannot answer, with the first
    reason that applies: missing_msno, unknown_member or no_history."""
    reqs = distinct_requests(requests).select("request_id", "msno")
    known = members.select("msno").unionByName(interactions.select("msno")).distinct().withColumn("_known", F.lit(True))
    trained = train.select("msno").distinct().withColumn("_trained", F.lit(True))
    # Requests without a member would all share one key of the joins.
    missing = reqs.where(~is_usable_id("msno")).select("request_id", "msno", F.lit("missing_msno").alias("reason"))
    tagged = reqs.where(is_usable_id("msno")).join(known, "msno", "left").join(trained, "msno", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_member")).when(F.col("_trained").isNull(), F.lit("no_history"))
    cold = tagged.select("request_id", "msno", reason.alias("reason")).where(F.col("reason").isNotNull())
    return missing.unionByName(cold)


def longest_length(requests: DataFrame) -> int:
    """Largest requested length among answerable requests (0 if none)."""
    v = requests.agg(F.max("m")).first()[0]
    return int(v or 0)


def rank_candidates(candidates: DataFrame, max_rank: int, user_col: str = "msno", item_col: str = "song_id") -> DataFrame:
    """Rank every member's candidates by score descending, song ID
    ascending, keeping ranks up to max_rank."""
    w = Window.partitionBy(user_col).orderBy(F.col("score_q").desc(), F.col(item_col).asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= max_rank)
        .select(user_col, item_col, similarity_from_q("score_q").alias("score"), F.col("rank").cast("int"))
    )


def answer_requests(requests: DataFrame, ranked: DataFrame, catalog: DataFrame, user_col: str = "msno") -> DataFrame:
    """Cut each member's ranked list at the request's length, then name
    it; unnamed songs drop out and the rest keep their rank:
    request_id, msno, song_id, name, score, rank."""
    from encore.operators.catalog import with_names

    lists = requests.select(user_col, "m").distinct().join(ranked, user_col).where(F.col("rank") <= F.col("m"))
    named = with_names(lists, catalog)
    return requests.select("request_id", user_col, "m").join(named, [user_col, "m"]).select(
        "request_id", user_col, "song_id", "name", "score", "rank"
    )


def popular_fallback(cold: DataFrame, interactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Answer cold requests with the most widely heard songs the member
    has not played: request_id, msno, song_id, name, score, rank.

    cold has request_id, msno (possibly null) and m > 0. Songs rank by
    listeners descending, then song ID ascending; score is the listener
    count. Only the K most-heard songs are ranked, K being the largest
    m plus that member's play history (or all songs, if fewer), since at most h of a member's
    first m + h songs can be songs it has heard. Each request is then
    expanded into its m + h rank slots and joined to the ranking on the
    slot, so no request is paired with every song.
    """
    heard = interactions.select("msno", "song_id")
    sizes = heard.join(cold.select("msno").distinct(), "msno", "left_semi").groupBy("msno").agg(F.count(F.lit(1)).alias("_h"))
    n_songs = heard.select("song_id").distinct().count()
    reach = F.least(F.col("m") + F.coalesce(F.col("_h"), F.lit(0)), F.lit(n_songs))
    need = cold.join(sizes, "msno", "left").select("request_id", "msno", "m", reach.alias("_k"))
    k = int(need.agg(F.max("_k")).first()[0] or 0)
    popular = interactions.groupBy("song_id").agg(F.count(F.lit(1)).alias("listeners"))
    order = [F.col("listeners").desc(), F.col("song_id").asc()]
    # The top k songs only: a bounded table, so one task may number it.
    top = popular.orderBy(*order).limit(max(k, 1)).withColumn("_slot", F.row_number().over(Window.orderBy(*order)))
    slots = need.select("request_id", "msno", "m", F.explode(F.sequence(F.lit(1), F.greatest(F.col("_k"), F.lit(1)))).alias("_slot"))
    cands = slots.join(top, "_slot").join(heard, ["msno", "song_id"], "left_anti")
    w = Window.partitionBy("request_id").orderBy(F.col("_slot").asc())
    ranked = cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("m"))
    from encore.operators.catalog import with_names

    named = with_names(ranked.select("request_id", "msno", "song_id", F.col("listeners").cast("double").alias("score"), "rank"), catalog)
    return named.select("request_id", "msno", "song_id", "name", "score", F.col("rank").cast("int"))
