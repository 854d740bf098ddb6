"""Randomised logs checked against the plain-Python statement of each
operator, plus invariants that hold for any input."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.functions import SIMILARITY_SCALE
from encore.operators import (
    build_dictionary,
    cosine_pairs,
    decode,
    encode,
    item_based_candidates,
    l2_normalize,
    recommend_item_based,
    recommend_user_based,
    top_neighbors,
    top_n,
    user_based_candidates,
)
from tests import brute

# Short IDs over a small alphabet so that pairs, ties and case
# differences are frequent; 'B' and 'b' are different members.
ids = st.text(alphabet="aAbB19+/", min_size=1, max_size=3)
logs = st.sets(st.tuples(ids, ids), min_size=1, max_size=40)


def _df(spark, pairs):
    return spark.createDataFrame(sorted(pairs), "msno string, song_id string")


def _as_lists(df, entity, other, value):
    out = {}
    for r in df.orderBy(entity, "rank").collect():
        out.setdefault(r[entity], []).append((r[other], r[value]))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=logs, k=st.integers(min_value=1, max_value=4))
def test_neighbours_and_lists_match_brute_force(spark, pairs, k):
    train = _df(spark, pairs)
    sim = brute.cosine(pairs)
    got = {(r.msno, r.other_msno): (r.shared, r.q) for r in cosine_pairs(train, "msno", "song_id", "other_msno", block_rows=2).collect()}
    assert got == sim
    nb = top_neighbors(cosine_pairs(train, "msno", "song_id", "other_msno", block_rows=2), "msno", "other_msno", k)
    nb_rows = {
        a: [(b, round(s * SIMILARITY_SCALE)) for b, s in lst] for a, lst in _as_lists(nb, "msno", "neighbor_msno", "similarity").items()
    }
    expected_nb = brute.top_lists(sim, k)
    assert nb_rows == expected_nb
    recs = recommend_user_based(train, nb, n=3)
    got_recs = {u: [(s, round(v * SIMILARITY_SCALE)) for s, v in lst] for u, lst in _as_lists(recs, "msno", "song_id", "score").items()}
    assert got_recs == brute.user_based(pairs, expected_nb, 3)
    ssim = brute.cosine(pairs, by_first=False)
    snb = top_neighbors(cosine_pairs(train, "song_id", "msno", "other_song_id", block_rows=3), "song_id", "other_song_id", k)
    srecs = recommend_item_based(train, snb, n=3)
    got_srecs = {u: [(s, round(v * SIMILARITY_SCALE)) for s, v in lst] for u, lst in _as_lists(srecs, "msno", "song_id", "score").items()}
    assert got_srecs == brute.item_based(pairs, brute.top_lists(ssim, k), 3)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=logs)
def test_dictionary_is_dense_and_round_trips(spark, pairs):
    df = _df(spark, pairs)
    d = build_dictionary(df, "msno")
    rows = d.orderBy("idx").collect()
    assert [r.idx for r in rows] == list(range(len(rows)))
    counts = {}
    for u, _ in pairs:
        counts[u] = counts.get(u, 0) + 1
    expected = sorted(counts, key=lambda u: (-counts[u], u.encode("utf-8")))
    assert [r.msno for r in rows] == expected
    songs = build_dictionary(df, "song_id")
    enc = encode(df, d, songs)
    back = decode(decode(enc.select("user_index", "song_index"), d, "user_index", "msno"), songs, "song_index", "song_id")
    assert sorted((r.msno, r.song_id) for r in back.collect()) == sorted(pairs)


def test_dictionary_spans_many_partitions(spark):
    rows = [(f"m{i % 997}", f"s{i}") for i in range(5000)]
    df = spark.createDataFrame(rows, "msno string, song_id string").repartition(13)
    d = build_dictionary(df, "msno").collect()
    assert sorted(r.idx for r in d) == list(range(997))
    order = sorted(d, key=lambda r: r.idx)
    assert all((a.n_rows, b.msno.encode()) >= (b.n_rows, a.msno.encode()) or a.n_rows > b.n_rows for a, b in zip(order, order[1:]))


def test_cosine_equals_dense_numpy_and_is_symmetric(spark, sf0001):
    from encore.plans.pipeline import Pipeline

    p = Pipeline(spark, sf0001)
    train = p.train.toPandas()
    users = sorted(train.msno.unique())
    songs = sorted(train.song_id.unique())
    m = np.zeros((len(users), len(songs)))
    for u, s in zip(train.msno, train.song_id):
        m[users.index(u), songs.index(s)] = 1.0
    norm = m / np.linalg.norm(m, axis=1, keepdims=True)
    dense = norm @ norm.T
    sim = {(r.msno, r.other_msno): r.similarity for r in p.user_similarity().collect()}
    for (a, b), v in sim.items():
        assert v == pytest.approx(dense[users.index(a), users.index(b)], abs=1e-9)
        assert sim[(b, a)] == v
        assert 0 < v <= 1
    assert len(sim) == int((dense > 1e-12).sum())


def test_normalised_vectors_have_unit_length(spark, sf0001):
    from encore.plans.pipeline import Pipeline

    train = Pipeline(spark, sf0001).train
    for by, other in (("msno", "song_id"), ("song_id", "msno")):
        sums = l2_normalize(train, by, other).groupBy(by).agg(F.sum(F.col("weight") ** 2).alias("s"), F.max("weight").alias("m"))
        for r in sums.collect():
            assert abs(r.s - 1.0) < 1e-12 and 0 < r.m <= 1


def test_single_member_equals_batch_slice(spark, sf001):
    from encore.plans.pipeline import Pipeline

    p = Pipeline(spark, sf001)
    nb = p.compute_user_neighbors()
    member = p.train.select("msno").distinct().orderBy("msno").limit(3)
    one = recommend_user_based(p.train, nb, users=member)
    all_ = recommend_user_based(p.train, nb).join(member, "msno", "left_semi")
    assert sorted(one.collect()) == sorted(all_.collect())
    snb = p.compute_song_neighbors()
    one = recommend_item_based(p.train, snb, users=member)
    all_ = recommend_item_based(p.train, snb).join(member, "msno", "left_semi")
    assert sorted(one.collect()) == sorted(all_.collect())


def test_partitioning_and_blocking_change_nothing(spark, sf001):
    from encore.plans.pipeline import Pipeline

    train = Pipeline(spark, sf001).train
    ref = sorted(top_neighbors(cosine_pairs(train, "song_id", "msno", "o"), "song_id", "o", 20).collect())
    shuffled = train.repartition(7, "target")
    tiny_blocks = cosine_pairs(shuffled, "song_id", "msno", "o", block_rows=3, partitions=5)
    assert sorted(top_neighbors(tiny_blocks, "song_id", "o", 20).collect()) == ref


def test_no_seen_song_is_recommended(spark, sf001):
    from encore.plans.pipeline import Pipeline

    p = Pipeline(spark, sf001)
    for recs in (recommend_user_based(p.train, p.compute_user_neighbors()), recommend_item_based(p.train, p.compute_song_neighbors())):
        assert recs.join(p.train, ["msno", "song_id"], "left_semi").count() == 0


def test_dictionary_equals_string_indexer(spark, sf001):
    from pyspark.ml.feature import StringIndexer

    from encore.plans.pipeline import Pipeline

    inter = Pipeline(spark, sf001).interactions
    for col in ("msno", "song_id"):
        labels = StringIndexer(inputCol=col, outputCol="_i").fit(inter).labels
        ours = [r[col] for r in build_dictionary(inter, col).orderBy("idx").collect()]
        assert ours == list(labels)


def test_candidates_stay_in_their_members_partition(spark):
    """Candidates outnumber all rows they come from, so nothing is shuffled once lists are taken apart."""
    train = _df(spark, {("a", "x"), ("a", "y"), ("b", "x"), ("b", "z")})
    users = spark.createDataFrame([("a", "b", 0.5)], "msno string, neighbor_msno string, similarity double")
    songs = spark.createDataFrame([("x", "z", 0.5)], "song_id string, neighbor_song_id string, similarity double")
    for candidates in (user_based_candidates(train, users), item_based_candidates(train, songs)):
        lists = top_n(candidates, 3)
        above, generate, _ = lists._jdf.queryExecution().executedPlan().toString().partition("Generate")
        assert generate and "Exchange" not in above
        assert [tuple(r) for r in lists.collect()] == [("a", "z", 0.5, 1)]


def test_songs_outside_the_training_rows_can_be_recommended(spark):
    songs = spark.createDataFrame([("x", "new", 0.5), ("unheard", "x", 0.5)], "song_id string, neighbor_song_id string, similarity double")
    assert [tuple(r) for r in recommend_item_based(_df(spark, {("a", "x")}), songs).collect()] == [("a", "new", 0.5, 1)]
