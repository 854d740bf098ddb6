"""Every batch and streaming job with a fixed answer equals its reference
SQL run in DuckDB over the same Parquet feeds."""

import os
from functools import partial

import pytest

from encore.plans import batch, streams
from encore.plans import reference_sql as sql
from tests.compare import compare

EXACT = {
    "listen_interactions": sql.LISTEN_INTERACTIONS_SQL,
    "train_sample": sql.TRAIN_SAMPLE_SQL,
    "user_dictionary": sql.USER_DICTIONARY_SQL,
    "song_dictionary": sql.SONG_DICTIONARY_SQL,
    "catalog_current": sql.CATALOG_CURRENT_SQL,
    "l2_normalize_users": sql.L2_NORMALIZE_USERS_SQL,
    "l2_normalize_songs": sql.L2_NORMALIZE_SONGS_SQL,
    "user_similarity": sql.USER_SIMILARITY_SQL,
    "song_similarity": sql.SONG_SIMILARITY_SQL,
    "neighbors_roundtrip": sql.BUILD_SONG_NEIGHBORS_SQL,
    "eval_draws": sql.EVAL_DRAWS_SQL,
    "eval_ground_truth": sql.EVAL_GROUND_TRUTH_SQL,
    "user_cf_precision_by_draw": sql.USER_CF_PRECISION_BY_DRAW_SQL,
    "song_cf_precision_by_draw": sql.SONG_CF_PRECISION_BY_DRAW_SQL,
    "precision_all_members": sql.PRECISION_ALL_MEMBERS_SQL,
    "validate_listens": sql.VALIDATE_LISTENS_SQL,
    "dedupe_listens": sql.DEDUPE_LISTENS_SQL,
    "prepare_listens": sql.PREPARE_LISTENS_SQL,
    "prepare_als_weights": sql.PREPARE_ALS_WEIGHTS_SQL,
    "build_user_neighbors": sql.BUILD_USER_NEIGHBORS_SQL,
    "build_song_neighbors": sql.BUILD_SONG_NEIGHBORS_SQL,
    "user_cf_for_user": sql.USER_CF_FOR_USER_SQL,
    "song_cf_for_user": sql.SONG_CF_FOR_USER_SQL,
    "evaluate_cf": sql.EVALUATE_CF_SQL,
    "user_knn": sql.USER_KNN_SQL,
    "request_histories": sql.REQUEST_HISTORIES_SQL,
    "user_cf_candidates": sql.USER_CF_CANDIDATES_SQL,
    "user_cf_top20_all": sql.USER_CF_TOP20_ALL_SQL,
    "song_cf_top20_all": sql.SONG_CF_TOP20_ALL_SQL,
    "user_cf_top20_k20": sql.USER_CF_TOP20_K20_SQL,
    "user_cf_named_all": sql.USER_CF_NAMED_ALL_SQL,
    "song_cf_named_all": sql.SONG_CF_NAMED_ALL_SQL,
    "user_neighbors_capped": sql.USER_NEIGHBORS_CAPPED_SQL,
    "serve_requests_user_cf": sql.SERVE_REQUESTS_USER_CF_SQL,
    "serve_requests_song_cf": sql.SERVE_REQUESTS_SONG_CF_SQL,
    "cold_requests": sql.COLD_REQUESTS_SQL,
    "user_neighbors_full_log": sql.USER_NEIGHBORS_FULL_LOG_SQL,
    "song_neighbors_full_log": sql.SONG_NEIGHBORS_FULL_LOG_SQL,
    "user_cf_top20_full_log": sql.USER_CF_TOP20_FULL_LOG_SQL,
    "song_cf_top20_full_log": sql.SONG_CF_TOP20_FULL_LOG_SQL,
    "interaction_profile": sql.INTERACTION_PROFILE_SQL,
    "song_popularity": sql.SONG_POPULARITY_SQL,
    "song_neighbors_no_self": sql.SONG_NEIGHBORS_NO_SELF_SQL,
    "unnamed_recommendations": sql.UNNAMED_RECOMMENDATIONS_SQL,
    "stream_ingest_listens": sql.STREAM_INGEST_LISTENS_SQL,
    "stream_song_plays_hourly": sql.STREAM_SONG_PLAYS_HOURLY_SQL,
    "stream_interactions_upsert": sql.STREAM_INTERACTIONS_UPSERT_SQL,
    "stream_serve_requests_song_cf": sql.STREAM_SERVE_REQUESTS_SONG_CF_SQL,
    "stream_song_neighbors": sql.STREAM_SONG_NEIGHBORS_SQL,
    "serve_cold_requests_popular": sql.SERVE_COLD_REQUESTS_POPULAR_SQL,
    "explain_song_cf": sql.EXPLAIN_SONG_CF_SQL,
    "refresh_lists": sql.REFRESH_LISTS_SQL,
    "evaluate_time_split": sql.EVALUATE_TIME_SPLIT_SQL,
}

# A fast core run on the dirty copy of the feeds as well.
CORE = [
    "listen_interactions",
    "user_dictionary",
    "catalog_current",
    "build_user_neighbors",
    "build_song_neighbors",
    "user_cf_top20_all",
    "song_cf_top20_all",
    "evaluate_cf",
    "serve_requests_song_cf",
    "cold_requests",
    "stream_ingest_listens",
    "stream_song_plays_hourly",
    "explain_song_cf",
    "refresh_lists",
    "evaluate_time_split",
]


def _job(name):
    job = getattr(batch, name, None) or getattr(streams, name)
    return partial(job, user_index=42) if name.endswith("_for_user") else job


@pytest.mark.parametrize("name", sorted(EXACT))
def test_matches_reference_sql(spark, sf001, name):
    rows = compare(_job(name)(spark, sf001), EXACT[name], sf001)
    assert rows > 0


@pytest.mark.parametrize("name", CORE)
def test_matches_reference_sql_on_dirty_feeds(spark, odd, name):
    compare(_job(name)(spark, odd), EXACT[name], odd)


@pytest.mark.parametrize("name", ["user_cf_top20_all", "song_cf_top20_all", "evaluate_cf"])
def test_matches_reference_sql_smallest(spark, sf0001, name):
    compare(_job(name)(spark, sf0001), EXACT[name], sf0001)


def test_every_reference_query_names_a_job():
    for name in EXACT:
        assert callable(_job(name))
    assert os.path.basename(sql.__file__) == "reference_sql.py"
