"""Stored stages follow the log: after it grows, every job equals one that starts afresh."""

import os
import shutil
import time

import pytest

from encore.plans import batch
from encore.plans.pipeline import Pipeline

JOBS = {
    "prepare_als_weights": {},
    "user_cf_for_user": {"user_index": 3},
    "song_cf_for_user": {"user_index": 3},
    "serve_requests_user_cf": {},
    "serve_requests_song_cf": {},
}


def run_all(spark, folder):
    return {name: sorted(map(str, getattr(batch, name)(spark, folder, **given).collect())) for name, given in JOBS.items()}


@pytest.fixture(scope="module")
def grown(spark, sf0001, tmp_path_factory):
    """A folder whose log held every fourth event while all jobs ran, and holds the rest since."""
    folder = str(tmp_path_factory.mktemp("grown"))
    for name in ("songs", "members", "rec_requests"):
        shutil.copy(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet")
    listens = spark.read.parquet(f"{sf0001}/listens.parquet")
    listens.where("event_id % 4 = 0").write.parquet(f"{folder}/listens.parquet")
    before = run_all(spark, folder)
    old_train = batch.train_als_full_log(spark, folder).count()
    listens.where("event_id % 4 != 0").write.mode("append").parquet(f"{folder}/listens.parquet")
    return folder, before, old_train


def test_jobs_use_the_whole_log_after_it_grew(spark, sf0001, grown):
    folder, before, old_train = grown
    after, fresh = run_all(spark, folder), run_all(spark, sf0001)
    assert after == fresh
    assert after["prepare_als_weights"] != before["prepare_als_weights"]
    interactions = Pipeline(spark, folder).interactions
    ids = interactions.select("msno").distinct().count() + interactions.select("song_id").distinct().count()
    assert batch.train_als_full_log(spark, folder).count() == ids > old_train


def test_serving_leaves_stored_tables_alone(spark, grown):
    folder = grown[0]
    batch.serve_requests_song_cf(spark, folder).collect()
    table = Pipeline(spark, folder).stage_path("song_neighbors").removeprefix("file:")
    files = {name: os.stat(f"{table}/{name}").st_mtime_ns for name in os.listdir(table)}
    time.sleep(0.01)
    batch.serve_requests_song_cf(spark, folder).collect()
    batch.song_cf_for_user(spark, folder, user_index=3).collect()
    assert {name: os.stat(f"{table}/{name}").st_mtime_ns for name in os.listdir(table)} == files


def test_the_workspace_does_not_depend_on_the_working_folder(spark, sf0001, tmp_path, monkeypatch):
    first = Pipeline(spark, sf0001).ws.root
    monkeypatch.chdir(tmp_path)
    assert Pipeline(spark, f"{sf0001}/").ws.root == first == Pipeline(spark, f"file://{sf0001}").ws.root
