"""Batch jobs of the recommender, each a function of (spark, data_dir).

data_dir holds the raw feeds as Parquet (listens, songs, members,
rec_requests). Every job reads the whole feeds it needs and returns a
DataFrame; jobs that hand tables to later jobs also write them to the
workspace (see encore.plans.workspace).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from encore.operators import (
    approx_song_listeners as _approx_song_listeners,
    capped_features,
    cold_requests as _cold_requests,
    compare_models,
    dedupe_listens as _dedupe_listens,
    degree_quantiles as _degree_quantiles,
    draw_users,
    explain_item_based,
    ground_truth,
    interaction_profile as _interaction_profile,
    item_based_candidates,
    l2_normalize,
    list_quality,
    missing_from_catalog,
    nearest_neighbors,
    popular_unheard,
    precision_all_members as _precision_all_members,
    precision_by_draw,
    recommend_item_based,
    recommend_user_based,
    request_histories as _request_histories,
    scored,
    song_popularity as _song_popularity,
    top_n,
    user_based_candidates,
    validate_listens as _validate_listens,
    with_names,
    history,
    answerable_requests,
    distinct_requests,
    rank_candidates,
    answer_requests,
)
from encore.operators import als as als_ops
from encore.operators.serving import longest_length
from encore.operators.similarity import approx_neighbor_table, neighbor_table, numbered_pairs
from encore.plans.pipeline import LIST_LENGTH, SONG_NEIGHBORS, USER_NEIGHBORS, Pipeline
from encore.sources import LISTENS_SCHEMA, NEIGHBOR_SCHEMAS, read_table, write_table


#: Where evaluations over time part the log: earlier arrivals train, later ones test.
SPLIT_AT = datetime(2026, 10, 1)


def _p(spark: SparkSession, data_dir: str) -> Pipeline:
    return Pipeline(spark, data_dir)


# Preparation -----------------------------------------------------------------


def listen_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member and song: target and distinct plays."""
    return _p(spark, data_dir).interactions


def train_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded 10% training sample of interactions."""
    return _p(spark, data_dir).train


def user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense member indices, most active member first."""
    return _p(spark, data_dir).user_dictionary


def song_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense song indices, most widely heard song first."""
    return _p(spark, data_dir).song_dictionary


def catalog_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the catalogue feed to its latest versions and store it."""
    return _p(spark, data_dir).stored_catalog()


def l2_normalize_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length binary song vectors of training members."""
    return l2_normalize(_p(spark, data_dir).train, "msno", "song_id")


def l2_normalize_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length binary member vectors of training songs."""
    return l2_normalize(_p(spark, data_dir).train, "song_id", "msno")


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untruncated member-member cosine over the training sample."""
    return _p(spark, data_dir).user_similarity().drop("q")


def song_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untruncated song-song cosine over the training sample."""
    return _p(spark, data_dir).song_similarity().drop("q")


def prepare_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the encoded interactions, training sample and dictionaries."""
    return _p(spark, data_dir).prepare()


def prepare_als_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ALS input: training pairs weighted target + 1."""
    return _p(spark, data_dir).stored_weighted_sample()


def build_user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each training member's 30 most similar members, self included."""
    return _p(spark, data_dir).stored_user_neighbors()


def build_song_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each training song's 20 most similar songs, self included."""
    return _p(spark, data_dir).stored_song_neighbors()


def neighbors_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the song neighbour table and read it back with its schema."""
    p = _p(spark, data_dir)
    path = p.ws.path("song_neighbors_handoff")
    write_table(p.compute_song_neighbors(), path)
    return read_table(spark, path, NEIGHBOR_SCHEMAS["song_id"])


def validate_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean listen rows and quarantine the rest with a reason;
    return the quarantined rows."""
    p = _p(spark, data_dir)
    clean, bad = _validate_listens(p.listens())
    write_table(clean, p.ws.path("validated_listens"))
    write_table(bad, p.ws.path("quarantined_listens"))
    return read_table(spark, p.ws.path("quarantined_listens"), StructType(LISTENS_SCHEMA.fields + [StructField("reason", StringType(), True)]))


def dedupe_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-arriving copy of every event."""
    return _dedupe_listens(_p(spark, data_dir).listens())


# Recommendation ----------------------------------------------------------------


def _user_cf_lists(p: Pipeline) -> DataFrame:
    return recommend_user_based(p.train, p.stored_user_neighbors(), n=LIST_LENGTH)


def _song_cf_lists(p: Pipeline) -> DataFrame:
    return recommend_item_based(p.train, p.stored_song_neighbors(), n=LIST_LENGTH)


def user_cf_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unheard candidate song of every member, user-based score."""
    p = _p(spark, data_dir)
    return scored(user_based_candidates(p.train, p.stored_user_neighbors()))


def user_cf_top20_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-based top-20 lists for every training member."""
    return _user_cf_lists(_p(spark, data_dir))


def song_cf_top20_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based top-20 lists for every training member."""
    return _song_cf_lists(_p(spark, data_dir))


def user_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's 20 nearest other members from the stored table."""
    return nearest_neighbors(_p(spark, data_dir).stored_user_neighbors(), "msno", 20)


def user_cf_top20_k20(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-based top-20 lists from the 20 nearest other members only."""
    p = _p(spark, data_dir)
    return recommend_user_based(p.train, p.stored_user_neighbors(), n=LIST_LENGTH, k=20)


def user_cf_named_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named user-based top-20 lists of every member."""
    p = _p(spark, data_dir)
    return with_names(_user_cf_lists(p), p.stored_catalog())


def song_cf_named_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named item-based top-20 lists of every member."""
    p = _p(spark, data_dir)
    return with_names(_song_cf_lists(p), p.stored_catalog())


def explain_song_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item-based list row with the member's own songs that led to it
    ("because you played ..."), named where the catalogue has a name."""
    p = _p(spark, data_dir)
    reasons = explain_item_based(p.stored_song_cf_lists(), p.stored_train(), p.stored_song_neighbors())
    names = p.stored_catalog().select("song_id", "name")
    reason_names = names.select(F.col("song_id").alias("reason_song_id"), F.col("name").alias("reason_name"))
    named = reasons.join(names, "song_id", "left").join(reason_names, "reason_song_id", "left")
    return named.select("msno", "song_id", "name", "reason_song_id", "reason_name", "similarity", "reason_rank")


def refresh_lists(spark: SparkSession, data_dir: str, last_refresh: datetime = datetime(2026, 12, 1)) -> DataFrame:
    """Store the sample, neighbour tables and lists of the present log and
    return the list entries that changed since last_refresh (UTC).

    An entry of only one of the two lists has a null rank in the other;
    score is the new one, null where the song left the list. The tables of
    each state of the log lie in a folder of their own.
    """
    new, old = Pipeline(spark, data_dir), Pipeline(spark, data_dir, until=last_refresh)
    new.stored_dictionaries()
    before = old.stored_lists()
    changes = None
    for model, now in new.stored_lists().items():
        was = before[model].select("msno", "song_id", F.col("rank").alias("old_rank"), F.col("score").alias("old_score"))
        both = now.withColumnRenamed("rank", "new_rank").join(was, ["msno", "song_id"], "full")
        same = F.col("old_rank").eqNullSafe(F.col("new_rank")) & F.col("old_score").eqNullSafe(F.col("score"))
        changed = both.where(~same).select(F.lit(model).alias("model"), "msno", "song_id", "old_rank", "new_rank", "score")
        changes = changed if changes is None else changes.unionByName(changed)
    return changes


def _check_user_index(user_index) -> int:
    if user_index is None:
        raise ValueError("user_index is required")
    if isinstance(user_index, bool) or not isinstance(user_index, int):
        raise TypeError(f"user_index must be an integer, got {type(user_index).__name__}")
    return user_index


def _member_by_index(p: Pipeline, user_index: int) -> DataFrame:
    users, _ = p.stored_dictionaries()
    return users.where(F.col("idx") == F.lit(user_index)).select("msno")


def _one_member_named(p: Pipeline, recs: DataFrame) -> DataFrame:
    catalog = p.stored_catalog()
    return with_names(recs, catalog).select("msno", "song_id", "name", "score", "rank").orderBy("rank")


def user_cf_for_user(spark: SparkSession, data_dir: str, user_index: int, n: int = LIST_LENGTH, k: int | None = None) -> DataFrame:
    """Named user-based top-n for the member with dictionary index
    user_index, from all stored neighbours or the k nearest others."""
    idx = _check_user_index(user_index)
    p = _p(spark, data_dir)
    nbr = p.stored_user_neighbors()
    if k is not None:
        nbr = nearest_neighbors(nbr, "msno", k)
    return _one_member_named(p, top_n(user_based_candidates(p.stored_train(), nbr, _member_by_index(p, idx)), n))


def song_cf_for_user(spark: SparkSession, data_dir: str, user_index: int, n: int = LIST_LENGTH) -> DataFrame:
    """Named item-based top-n for the member with dictionary index user_index."""
    idx = _check_user_index(user_index)
    p = _p(spark, data_dir)
    nbr = p.stored_song_neighbors()
    return _one_member_named(p, top_n(item_based_candidates(p.stored_train(), nbr, _member_by_index(p, idx)), n))


def unnamed_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows that naming drops because the catalogue lacks the song."""
    p = _p(spark, data_dir)
    songs = p.songs(["song_id"])
    u = missing_from_catalog(_user_cf_lists(p), songs).select(
        F.lit("user_cf").alias("model"), "msno", "song_id", "rank"
    )
    s = missing_from_catalog(_song_cf_lists(p), songs).select(
        F.lit("song_cf").alias("model"), "msno", "song_id", "rank"
    )
    return u.unionByName(s)


# Variants and benchmark workloads ------------------------------------------------


def song_neighbors_no_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 real neighbours per song, the self pair left out."""
    return _p(spark, data_dir).compute_song_neighbors(include_self=False)


def user_neighbors_capped(spark: SparkSession, data_dir: str, max_listeners: int = 1000) -> DataFrame:
    """User neighbours where songs with more than max_listeners training
    members do not count as shared; bounds the pairs chart hits create."""
    p = _p(spark, data_dir)
    train = p.train
    return neighbor_table(train, "msno", "song_id", USER_NEIGHBORS, pair_features=capped_features(train, "song_id", max_listeners))


def approx_song_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate song neighbour lists with exact similarities, at a
    cost linear in the training rows (see approx_neighbor_table)."""
    p = _p(spark, data_dir)
    return approx_neighbor_table(p.train, "song_id", "msno", SONG_NEIGHBORS)


def user_neighbors_full_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """User neighbour table over all interactions."""
    p = _p(spark, data_dir)
    return p.compute_user_neighbors(p.interactions.select("msno", "song_id"))


def song_neighbors_full_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song neighbour table over all interactions."""
    p = _p(spark, data_dir)
    return p.compute_song_neighbors(p.interactions.select("msno", "song_id"))


def user_cf_top20_full_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-based top-20 lists trained on all interactions."""
    p = _p(spark, data_dir)
    full = p.interactions.select("msno", "song_id")
    nbr = p.stored_user_neighbors(full_log=True)
    return recommend_user_based(full, nbr, n=LIST_LENGTH)


def song_cf_top20_full_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based top-20 lists trained on all interactions."""
    p = _p(spark, data_dir)
    full = p.interactions.select("msno", "song_id")
    nbr = p.stored_song_neighbors(full_log=True)
    return recommend_item_based(full, nbr, n=LIST_LENGTH)


def approx_user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate member neighbour lists with exact similarities, at a
    cost linear in the training rows (see approx_neighbor_table)."""
    return approx_neighbor_table(_p(spark, data_dir).train, "msno", "song_id", USER_NEIGHBORS)


# ALS -----------------------------------------------------------------------------


def train_als_model(spark: SparkSession, data_dir: str, retrain: bool = False) -> DataFrame:
    """Fit (or load) implicit ALS on the weighted sample; its factors."""
    model, users, songs = _p(spark, data_dir).als_model(retrain=retrain)
    return als_ops.factor_table(model, users, songs)


def train_als_full_log(spark: SparkSession, data_dir: str, retrain: bool = True) -> DataFrame:
    """Fit implicit ALS on all interactions; its factors."""
    model, users, songs = _p(spark, data_dir).als_model(retrain=retrain, name="als_full_log", full_log=True)
    return als_ops.factor_table(model, users, songs)


def als_top20_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS top-20 for every member with a factor vector, seen songs allowed."""
    model, users, songs = _p(spark, data_dir).als_model()
    return als_ops.recommend_als(model, users, songs, n=LIST_LENGTH)


def als_top20_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS top-20 excluding each member's training songs."""
    p = _p(spark, data_dir)
    model, users, songs = p.als_model()
    return als_ops.recommend_als_unseen(model, users, songs, p.train, n=LIST_LENGTH)


def als_named_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named ALS top-20 lists of every member."""
    p = _p(spark, data_dir)
    model, users, songs = p.als_model()
    return with_names(als_ops.recommend_als(model, users, songs, n=LIST_LENGTH), p.stored_catalog())


def als_for_user(spark: SparkSession, data_dir: str, user_index: int, n: int = LIST_LENGTH) -> DataFrame:
    """Named ALS top-n for the member with dictionary index user_index."""
    idx = _check_user_index(user_index)
    p = _p(spark, data_dir)
    model, users, songs = p.als_model()
    member = users.where(F.col("idx") == F.lit(idx)).select("msno")
    recs = als_ops.recommend_als(model, users, songs, members=member, n=n)
    return _one_member_named(p, recs)


def als_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved ALS model in a new session and recompute the top-20
    lists from it. Never fits or writes; fails without a complete model."""
    model, users, songs = _p(spark, data_dir).saved_als(spark=spark.newSession())
    return als_ops.recommend_als(model, users, songs, n=LIST_LENGTH)


def train_then_reload_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restart drill: train unless the present log has a model, then
    reload it as a restarted session would."""
    _p(spark, data_dir).als_model()
    return als_reload(spark, data_dir)


def als_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ALS vectors for the members without training rows, from their
    own listens, and return them beside the saved model's song vectors.
    Never fits or changes the model; fails where none is saved."""
    members, factors = _p(spark, data_dir).stored_new_members()
    return members.unionByName(factors.where(F.col("kind") == "song"))


def train_then_fold_in_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train unless the present log has a model, then fold in the others."""
    _p(spark, data_dir).als_model()
    return als_fold_in(spark, data_dir)


# Evaluation --------------------------------------------------------------------


def _draws(p: Pipeline) -> DataFrame:
    return draw_users(p.user_dictionary)


def eval_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 seeded evaluation draws."""
    return _draws(_p(spark, data_dir))


def eval_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of the drawn members."""
    p = _p(spark, data_dir)
    return ground_truth(p.interactions, _draws(p))


def _cf_precision(p: Pipeline, model: str) -> DataFrame:
    """Per-draw precision. Only the neighbour lists the drawn members'
    scores read are computed: theirs (user-based) or those of their
    training songs (item-based). Each equals its row in the full
    neighbour table, at a cost proportional to the draws."""
    draws = _draws(p)
    truth = ground_truth(p.interactions, draws)
    drawn = draws.select("msno").distinct()
    if model == "user_cf":
        nbr = neighbor_table(p.train, "msno", "song_id", USER_NEIGHBORS, left_entities=drawn)
        recs = top_n(user_based_candidates(p.train, nbr, drawn), LIST_LENGTH)
    else:
        songs = history(p.train, drawn).select("song_id").distinct()
        nbr = neighbor_table(p.train, "song_id", "msno", SONG_NEIGHBORS, left_entities=songs)
        recs = top_n(item_based_candidates(p.train, nbr, drawn), LIST_LENGTH)
    return precision_by_draw(recs, truth, draws, model)


def _als_precision(p: Pipeline, unseen: bool = False) -> DataFrame:
    draws = _draws(p)
    truth = ground_truth(p.interactions, draws)
    model, users, songs = p.als_model()
    if unseen:
        recs = als_ops.recommend_als_unseen(model, users.join(draws.select("msno"), "msno", "left_semi"), songs, p.train, n=LIST_LENGTH)
        return precision_by_draw(recs, truth, draws, "als_unseen")
    recs = als_ops.recommend_als(model, users, songs, members=draws.select("msno"), n=LIST_LENGTH)
    return precision_by_draw(recs, truth, draws, "als")


def user_cf_precision_by_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-draw precision of the user-based lists."""
    return _cf_precision(_p(spark, data_dir), "user_cf")


def song_cf_precision_by_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-draw precision of the item-based lists."""
    return _cf_precision(_p(spark, data_dir), "song_cf")


def als_precision_by_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-draw precision of the ALS lists, training songs counting."""
    return _als_precision(_p(spark, data_dir))


def evaluate_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean precision of both neighbourhood models over the 100 draws."""
    p = _p(spark, data_dir)
    return compare_models([_cf_precision(p, "user_cf"), _cf_precision(p, "song_cf")])


def evaluate_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean precision of the saved ALS model over the 100 draws."""
    return compare_models([_als_precision(_p(spark, data_dir))])


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean precision of all models on the same draws, ALS both ways."""
    p = _p(spark, data_dir)
    return compare_models(
        [_cf_precision(p, "user_cf"), _cf_precision(p, "song_cf"), _als_precision(p), _als_precision(p, unseen=True)]
    )


def precision_all_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean precision of both neighbourhood models over every member."""
    p = _p(spark, data_dir)
    users = p.user_dictionary
    u = _precision_all_members(users, _user_cf_lists(p), p.interactions, "user_cf")
    s = _precision_all_members(users, _song_cf_lists(p), p.interactions, "song_cf")
    return u.unionByName(s)


def als_precision_all_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean precision of the saved ALS model's lists over every member,
    with training songs allowed (als) and excluded (als_unseen)."""
    p = _p(spark, data_dir)
    model, users, songs = p.als_model()
    allowed = als_ops.recommend_als(model, users, songs, n=LIST_LENGTH)
    unseen = als_ops.recommend_als_unseen(model, users, songs, p.train, n=LIST_LENGTH)
    members, _ = p.stored_dictionaries()
    return _precision_all_members(members, allowed, p.interactions, "als").unionByName(
        _precision_all_members(members, unseen, p.interactions, "als_unseen")
    )


def time_split(spark: SparkSession, data_dir: str, split_at: datetime) -> tuple[Pipeline, DataFrame, DataFrame, DataFrame]:
    """The stages of the log before split_at, its pairs, the pairs first
    heard later, and the members who have both."""
    past = Pipeline(spark, data_dir, until=split_at)
    pairs = past.interactions.select("msno", "song_id", "target")
    everything = Pipeline(spark, data_dir).interactions.select("msno", "song_id")
    future = past.stored_future(everything)
    members = future.select("msno").distinct().join(past.stored_dictionaries()[0].select("msno"), "msno", "left_semi")
    return past, pairs, future, members


def evaluate_time_split(spark: SparkSession, data_dir: str, split_at: datetime = SPLIT_AT) -> DataFrame:
    """How well lists built on the listens before split_at (UTC) foresee the
    songs that members first play later: both neighbourhood models and, as
    a baseline, the most widely heard songs."""
    past, pairs, future, members = time_split(spark, data_dir, split_at)
    lists = {
        "user_cf": recommend_user_based(pairs, past.stored_user_neighbors(full_log=True), members, LIST_LENGTH),
        "song_cf": recommend_item_based(pairs, past.stored_song_neighbors(full_log=True), members, LIST_LENGTH),
        "popular": popular_unheard(pairs, past.stored_dictionaries()[1], members, LIST_LENGTH),
    }
    rows = [list_quality(recs, future, members).select(F.lit(model).alias("model"), "*") for model, recs in lists.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def tune_als(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = SPLIT_AT,
    num_factors: Sequence[int] = (10, 30),
    reg_params: Sequence[float] = (0.01, 0.1),
    alphas: Sequence[float] = (1.0, 10.0),
) -> DataFrame:
    """Fit ALS on the listens before split_at with every combination of
    settings, measure each on the songs that members first play later, and
    save the best model as als_tuned among the stages of the earlier log.

    Ties go to the fewest factors, then the smallest reg_param and alpha.
    """
    past, pairs, future, members = time_split(spark, data_dir, split_at)
    users, songs = past.stored_dictionaries()
    weighted = past.stored_weighted_log()
    blocks = als_ops.blocks_for(weighted.count())
    evaluated = users.join(members, "msno", "left_semi")
    best, rows = None, []
    for rank, reg_param, alpha in sorted(product(num_factors, reg_params, alphas)):
        model = als_ops.fit_als(weighted, rank=rank, reg_param=reg_param, alpha=alpha, num_blocks=blocks)
        recs = als_ops.recommend_als_unseen(model, evaluated, songs, pairs, n=LIST_LENGTH)
        quality = list_quality(recs, future, members).first()
        rows.append((rank, float(reg_param), float(alpha), *quality))
        if best is None or (quality["mean_precision"] or 0.0) > best[0]:
            best = (quality["mean_precision"] or 0.0, len(rows) - 1, model)
    als_ops.save_als(best[2], users, songs, past.stage_path("als_tuned"), overwrite=True)
    return spark.createDataFrame(
        [(*row, i == best[1]) for i, row in enumerate(rows)],
        "num_factors int, reg_param double, alpha double, n_members bigint, mean_precision double, mean_recall double, best boolean",
    )


# Serving -------------------------------------------------------------------------


def request_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training histories of every member who asked."""
    p = _p(spark, data_dir)
    return _request_histories(p.requests(["msno"]), p.train)


def cold_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests the neighbourhood models cannot answer, with the reason."""
    p = _p(spark, data_dir)
    return _cold_requests(p.requests(["request_id", "msno"]), p.members(["msno"]), p.interactions, p.train)


def _serve_cf(p: Pipeline, kind: str) -> DataFrame:
    reqs = answerable_requests(p.requests(["request_id", "msno", "n"]))
    askers = reqs.select("msno")
    train = p.stored_train()
    if kind == "user_cf":
        cands = user_based_candidates(train, p.stored_user_neighbors(), askers)
    else:
        cands = item_based_candidates(train, p.stored_song_neighbors(), askers)
    ranked = rank_candidates(cands, max(longest_length(reqs), 1))
    return answer_requests(reqs, ranked, p.stored_catalog())


def serve_requests_user_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named user-based lists of the requested length for every request."""
    return _serve_cf(_p(spark, data_dir), "user_cf")


def serve_requests_song_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named item-based lists of the requested length for every request."""
    return _serve_cf(_p(spark, data_dir), "song_cf")


def serve_requests_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named ALS lists of the requested length from the saved model; fails
    where training has not saved one for the present log."""
    p = _p(spark, data_dir)
    reqs = answerable_requests(p.requests(["request_id", "msno", "n"]))
    model, users, songs = p.saved_als()
    lists = als_ops.recommend_als_lengths(model, users, songs, reqs.select("msno", "m"))
    named = with_names(lists, p.stored_catalog())
    return reqs.join(named, ["msno", "m"]).select("request_id", "msno", "song_id", "name", "score", "rank")


def train_then_serve_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily ALS run: train unless the present log has a model, then
    answer all requests from the saved one."""
    _p(spark, data_dir).als_model()
    return serve_requests_als(spark, data_dir)


def serve_cold_requests_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the requests the neighbourhood models cannot answer with the
    most widely heard songs each member has not played, so every request
    with a positive length gets a named list."""
    from encore.operators.serving import popular_fallback

    p = _p(spark, data_dir)
    reqs = distinct_requests(p.requests(["request_id", "msno", "n"]))
    cold = _cold_requests(reqs.select("request_id", "msno"), p.members(["msno"]), p.interactions, p.train).select("request_id")
    lengths = reqs.select("request_id", "msno", F.coalesce(F.col("n"), F.lit(LIST_LENGTH)).alias("m")).where(F.col("m") > 0)
    return popular_fallback(lengths.join(cold, "request_id", "left_semi"), p.interactions, p.stored_catalog())


# Profiles --------------------------------------------------------------------------


def approx_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listeners per song."""
    return _approx_song_listeners(_p(spark, data_dir).listens(["msno", "song_id"]))


def degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate degree percentiles of members and songs."""
    return _degree_quantiles(_p(spark, data_dir).interactions)


def song_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-song reach, plays, repeat listeners and catalogue presence."""
    p = _p(spark, data_dir)
    return _song_popularity(p.listens(["msno", "song_id", "event_id"]), p.interactions, p.songs(["song_id"]))


def interaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and skew profile of the log and its sample."""
    p = _p(spark, data_dir)
    pairs = numbered_pairs(p.train, "msno", "song_id"), numbered_pairs(p.train, "song_id", "msno")
    return _interaction_profile(p.listens(["event_id", "msno", "song_id"]), p.interactions, p.train, *pairs)
