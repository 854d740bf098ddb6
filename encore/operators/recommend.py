"""Neighbourhood recommenders over a whole table of members at once.

Scores are sums of quantised similarities, summed as exact integers and
divided by 1e9 at the end, so rankings and ties do not depend on the
order in which Spark adds partial sums.

A member has far more candidates than neighbours or songs, so candidates
are never shuffled. Whole lists of songs go to the member's partition,
the member's own songs among them. They are taken apart, added up and cut
to the best there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import q_from_similarity, similarity_from_q
from encore.operators.similarity import nearest_neighbors, ordinal_ids

#: Training rows whose members are scored in one task; each leads to as many candidates as a neighbour list is long.
HISTORY_ROWS_PER_TASK = 50_000
MOST_TASKS = 50_000


def history(train: DataFrame, users: DataFrame | None = None, user_col: str = "msno", item_col: str = "song_id") -> DataFrame:
    """The (member, song) pairs of the requested members, one row each.

    users is a DataFrame with a user_col column; None means everyone.
    """
    h = train.select(user_col, item_col)
    if users is not None:
        h = h.join(users.select(user_col).where(F.col(user_col).isNotNull()).distinct(), user_col, "left_semi")
    return h


def exclude_seen(candidates: DataFrame, train: DataFrame, user_col: str = "msno", item_col: str = "song_id") -> DataFrame:
    """Drop candidate pairs the member already has."""
    return candidates.join(train.select(user_col, item_col), [user_col, item_col], "left_anti")


def _by_member(lists: DataFrame, own: DataFrame, user_col: str) -> DataFrame:
    """Gather the lists of songs that members are scored from, each member's in one partition.

    own is the members' history, whose size says how many partitions are needed.
    """
    tasks = max(own.sparkSession.sparkContext.defaultParallelism, min(MOST_TASKS, -(-own.count() // HISTORY_ROWS_PER_TASK)))
    return lists.repartition(tasks, user_col)


def _unheard(found: DataFrame, user_col: str, item_col: str) -> DataFrame:
    """Add up _q for each member and song; a row without _q says that the member has the song, which drops it."""
    sums = found.groupBy(user_col, item_col).agg(F.sum("_q").alias("score_q"), F.bool_or(F.col("_q").isNull()).alias("_own"))
    return sums.where(~F.col("_own")).drop("_own")


def user_based_candidates(
    train: DataFrame,
    neighbors: DataFrame,
    users: DataFrame | None = None,
    user_col: str = "msno",
    item_col: str = "song_id",
) -> DataFrame:
    """score(u, s) = sum of sim(u, v) over neighbours v in u's stored list
    that hold s, for s not in u's history: user_col, item_col, score_q.

    neighbors has user_col, neighbor_<user_col>, similarity; the self
    row is harmless because its songs are all excluded.
    """
    nb_col = f"neighbor_{user_col}"
    nbr = neighbors.select(user_col, nb_col, q_from_similarity("similarity").alias("_q"))
    if users is not None:
        nbr = nbr.join(users.select(user_col).distinct(), user_col, "left_semi")
    songs = F.collect_list(item_col).alias("_songs")
    listed = nbr.join(train.groupBy(F.col(user_col).alias(nb_col)).agg(songs), nb_col).select(user_col, "_q", "_songs")
    own = history(train, users, user_col, item_col)
    lists = listed.unionByName(own.groupBy(user_col).agg(songs).withColumn("_q", F.lit(None).cast("bigint")))
    return _unheard(_by_member(lists, own, user_col).select(user_col, "_q", F.explode("_songs").alias(item_col)), user_col, item_col)


def item_based_candidates(
    train: DataFrame,
    neighbors: DataFrame,
    users: DataFrame | None = None,
    user_col: str = "msno",
    item_col: str = "song_id",
) -> DataFrame:
    """score(u, s) = sum of sim(i, s) over history songs i of u whose
    stored list holds s, for s not in u's history: user_col, item_col,
    score_q. The list used is that of the history song."""
    own = history(train, users, user_col, item_col)
    entry = F.struct(F.col(f"neighbor_{item_col}").alias("song"), q_from_similarity("similarity").alias("q"))
    listed = neighbors.groupBy(item_col).agg(F.collect_list(entry).alias("_list"))
    # Two plain arrays take a third of the space of one with structs.
    lists = own.join(listed.select(item_col, F.col("_list.song").alias("_songs"), F.col("_list.q").alias("_qs")), item_col, "left")
    # The history song stands behind its list, where no similarity is left for it.
    songs = F.coalesce(F.concat("_songs", F.array(item_col)), F.array(item_col)).alias("song")
    similarities = F.coalesce("_qs", F.array().cast("array<bigint>")).alias("q")
    each = _by_member(lists, own, user_col).select(user_col, songs, similarities).select(user_col, F.inline(F.arrays_zip("song", "q")))
    return _unheard(each.select(user_col, F.col("song").alias(item_col), F.col("q").alias("_q")), user_col, item_col)


def scored(candidates: DataFrame, user_col: str = "msno", item_col: str = "song_id") -> DataFrame:
    """Publish candidate scores as doubles."""
    return candidates.select(user_col, item_col, similarity_from_q("score_q").alias("score"))


def top_n(candidates: DataFrame, n: int = 20, user_col: str = "msno", item_col: str = "song_id") -> DataFrame:
    """Each member's n best candidates by score descending, then song ID
    ascending in binary order: user_col, item_col, score, rank."""
    w = Window.partitionBy(user_col).orderBy(F.col("score_q").desc(), F.col(item_col).asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(user_col, item_col, similarity_from_q("score_q").alias("score"), F.col("rank").cast("int"))
    )


def _numbered(df: DataFrame, ids: DataFrame, col: str) -> DataFrame:
    """Replace the IDs in a column by their numbers."""
    return df.join(ids.select(col, "_id"), col).drop(col).withColumnRenamed("_id", col)


def _named_again(lists: DataFrame, ids: DataFrame, user_col: str, item_col: str) -> DataFrame:
    """Replace the numbers of listed songs by their IDs."""
    return lists.withColumnRenamed(item_col, "_id").join(ids.select("_id", item_col), "_id").select(user_col, item_col, "score", "rank")


def recommend_user_based(
    train: DataFrame,
    neighbors: DataFrame,
    users: DataFrame | None = None,
    n: int = 20,
    k: int | None = None,
    user_col: str = "msno",
    item_col: str = "song_id",
) -> DataFrame:
    """User-based top-n lists. k=None uses every stored neighbour, self
    included; an integer first keeps the k nearest other members.

    Songs are scored by number, which takes a tenth of the space of an ID
    and sorts alike.
    """
    if k is not None:
        neighbors = nearest_neighbors(neighbors, user_col, k, users)
    ids = ordinal_ids(train, item_col)
    best = top_n(user_based_candidates(_numbered(train, ids, item_col), neighbors, users, user_col, item_col), n, user_col, item_col)
    return _named_again(best, ids, user_col, item_col)


def recommend_item_based(
    train: DataFrame,
    neighbors: DataFrame,
    users: DataFrame | None = None,
    n: int = 20,
    user_col: str = "msno",
    item_col: str = "song_id",
) -> DataFrame:
    """Item-based top-n lists, scored by song number as the user-based ones are."""
    nb_col = f"neighbor_{item_col}"
    ids = ordinal_ids(train.select(item_col).unionByName(neighbors.select(F.col(nb_col).alias(item_col))), item_col)
    near = _numbered(_numbered(neighbors.select(item_col, nb_col, "similarity"), ids, item_col), ids.withColumnRenamed(item_col, nb_col), nb_col)
    best = top_n(item_based_candidates(_numbered(train, ids, item_col), near, users, user_col, item_col), n, user_col, item_col)
    return _named_again(best, ids, user_col, item_col)


def popular_unheard(pairs: DataFrame, songs: DataFrame, users: DataFrame, n: int = 20, user_col: str = "msno", item_col: str = "song_id") -> DataFrame:
    """Each member's n most widely held songs among those not in pairs:
    user_col, item_col, rank.

    songs is the dictionary of pairs, whose idx is the order of
    popularity. A member's i-th held song (from 0) at position p has p - i
    unheard songs before it, so those with fewer than n say how far down
    the list has to reach; nothing beyond is looked at.
    """
    members = users.select(user_col).distinct()
    held = pairs.join(members, user_col, "left_semi").join(songs.select(item_col, "idx"), item_col)
    before = F.col("idx") - F.row_number().over(Window.partitionBy(user_col).orderBy("idx")) + 1
    top_held = held.withColumn("_before", before).where(F.col("_before") < n).groupBy(user_col).agg(F.collect_list("idx").alias("_held"))
    reach = members.join(top_held, user_col, "left").withColumn("_held", F.coalesce("_held", F.array().cast("array<bigint>")))
    positions = F.array_except(F.sequence(F.lit(0), F.size("_held") + F.lit(n - 1)), "_held")
    listed = reach.select(user_col, F.posexplode(positions).alias("_at", "idx"))
    return listed.join(songs.select("idx", item_col), "idx").select(user_col, item_col, (F.col("_at") + 1).alias("rank"))


def explain_item_based(recs: DataFrame, train: DataFrame, neighbors: DataFrame, user_col: str = "msno", item_col: str = "song_id") -> DataFrame:
    """The songs of a member's history behind each list row: user_col,
    item_col, reason_<item_col>, similarity, reason_rank.

    The similarities of a row's reasons add up to its score.
    """
    reason, nb_col = f"reason_{item_col}", f"neighbor_{item_col}"
    listed = neighbors.select(F.col(item_col).alias(reason), F.col(nb_col).alias(item_col), "similarity")
    held = history(train, recs, user_col, item_col).withColumnRenamed(item_col, reason)
    reasons = held.join(listed, reason).join(recs.select(user_col, item_col), [user_col, item_col])
    w = Window.partitionBy(user_col, item_col).orderBy(F.col("similarity").desc(), F.col(reason).asc())
    return reasons.select(user_col, item_col, reason, "similarity", F.row_number().over(w).alias("reason_rank"))
