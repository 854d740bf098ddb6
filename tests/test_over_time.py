"""Jobs that compare two times of the log, and members whom the ALS model was not fitted on."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators.recommend import popular_unheard
from encore.plans import batch
from encore.plans.pipeline import Pipeline


def test_changes_turn_the_old_lists_into_the_new(spark, sf0001):
    changes = batch.refresh_lists(spark, sf0001).collect()
    old = Pipeline(spark, sf0001, until=batch.datetime(2026, 12, 1)).stored_lists()
    new = Pipeline(spark, sf0001).stored_lists()
    for model in ("user_cf", "song_cf"):
        lists = {(r.msno, r.song_id): r["rank"] for r in old[model].collect()}
        for row in changes:
            if row.model == model:
                lists.pop((row.msno, row.song_id), None)
                if row.new_rank is not None:
                    lists[row.msno, row.song_id] = row.new_rank
        assert lists == {(r.msno, r.song_id): r["rank"] for r in new[model].collect()}
    assert batch.refresh_lists(spark, sf0001, last_refresh=batch.datetime(2100, 1, 1)).count() == 0


def test_popular_songs_skip_what_a_member_has(spark):
    held = {"a": {0, 1, 3, 9}, "b": {5}, "c": set(range(10))}
    pairs = spark.createDataFrame([(m, f"s{i}") for m, songs in held.items() for i in songs], "msno string, song_id string")
    songs = spark.createDataFrame([(f"s{i}", i) for i in range(10)], "song_id string, idx int")
    users = spark.createDataFrame([("a",), ("b",), ("c",), ("new",)], "msno string")
    found = defaultdict(list)
    for row in popular_unheard(pairs, songs, users, 3).orderBy("rank").collect():
        found[row.msno].append(row.song_id)
    assert found == {"a": ["s2", "s4", "s5"], "b": ["s0", "s1", "s2"], "new": ["s0", "s1", "s2"]}


def test_folded_members_solve_their_normal_equations(spark, sf0001):
    rows = batch.train_then_fold_in_als(spark, sf0001).collect()
    songs = {r.id: np.array(r.features, float) for r in rows if r.kind == "song"}
    members = {r.id: np.array(r.features, float) for r in rows if r.kind == "user"}
    p = Pipeline(spark, sf0001)
    trained = {r.msno for r in p.train.select("msno").distinct().collect()}
    pairs = defaultdict(dict)
    for r in p.interactions.collect():
        if r.msno not in trained and r.song_id in songs:
            pairs[r.msno][r.song_id] = r.target + 1
    assert members.keys() == pairs.keys() and members
    shared = sum(np.outer(y, y) for y in songs.values())
    for member, weights in pairs.items():
        left = shared + 0.01 * len(weights) * np.eye(10) + sum(w * np.outer(songs[s], songs[s]) for s, w in weights.items())
        right = sum((1 + w) * songs[s] for s, w in weights.items())
        assert np.allclose(members[member], np.linalg.solve(left, right), rtol=1e-3, atol=1e-5)


def test_tuning_saves_its_best_model(spark, sf0001):
    rows = batch.tune_als(spark, sf0001, num_factors=(4, 8), reg_params=(0.01,), alphas=(1.0,)).collect()
    best = [r for r in rows if r.best]
    assert len(rows) == 2 and len(best) == 1 and len({r.n_members for r in rows}) == 1
    assert best[0].mean_precision == max(r.mean_precision for r in rows)
    model, _, _ = Pipeline(spark, sf0001, until=batch.SPLIT_AT).saved_als("als_tuned")
    assert model.rank == best[0].num_factors


def test_als_precision_over_all_members(spark, sf0001):
    rows = {r.model: r for r in batch.als_precision_all_members(spark, sf0001).collect()}
    assert rows.keys() == {"als", "als_unseen"}
    assert rows["als"].n_with_list == Pipeline(spark, sf0001).train.select("msno").distinct().count()
    for r in rows.values():
        assert 0 <= r.mean_precision <= 1
        assert r.mean_precision * r.n_members == pytest.approx(r.mean_precision_with_list * r.n_with_list)


def test_approximate_member_lists_find_most_neighbours(spark, sf001):
    exact = batch.build_user_neighbors(spark, sf001).groupBy("msno", "similarity").agg(F.count("*").alias("n"))
    approx = batch.approx_user_neighbors(spark, sf001).groupBy("msno", "similarity").agg(F.count("*").alias("found"))
    both = exact.join(approx, ["msno", "similarity"], "left").agg(F.sum(F.least("n", F.coalesce("found", F.lit(0)))), F.sum("n")).first()
    assert both[0] >= 0.9 * both[1]


def test_explanations_need_no_user_based_lists(spark, sf0001, monkeypatch):
    asked, stage = [], Pipeline._stage
    monkeypatch.setattr(Pipeline, "_stage", lambda self, name, *rest: asked.append(name) or stage(self, name, *rest))
    assert batch.explain_song_cf(spark, sf0001).count()
    assert "song_cf_lists" in asked and not {"user_cf_lists", "user_neighbors"} & set(asked)
