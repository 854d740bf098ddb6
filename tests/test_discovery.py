"""Learned weights, next songs, varied lists, intervals, reach and vector
search against plain statements of the same results."""

import hashlib
import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.operators import song_weights, transitions
from encore.operators.serving import popular_fallback
from encore.operators.similarity import neighbor_table
from encore.operators.song_weights import non_negative_weights
from encore.operators.variety import pick_varied
from encore.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def trained(spark, sf001):
    pipeline = Pipeline(spark, sf001)
    pipeline.als_model()
    return pipeline


# Learned weights


def best_subset(gram, target):
    """The minimum by trying every set of weights above zero."""
    k = len(target)
    best = (0.0, np.zeros(k))
    for size in range(1, k + 1):
        for chosen in map(list, combinations(range(k), size)):
            w = np.zeros(k)
            w[chosen] = np.linalg.solve(gram[np.ix_(chosen, chosen)] + np.eye(size), target[chosen] - 0.1)
            if (w >= 0).all():
                best = min(best, (w @ gram @ w / 2 - target @ w + 0.1 * w.sum() + w @ w / 2, w), key=lambda found: found[0])
    return best[1]


def test_weights_are_the_minimum():
    rng = np.random.default_rng(1)
    systems = []
    for n in (3, 30, 300):
        for density in (0.1, 0.5, 0.95):
            held = (rng.random((20, n, 6)) < density).astype(float)
            held[::3, :, 1] = held[::3, :, 2]
            systems.append(np.transpose(held, (0, 2, 1)) @ held)
    gram = np.concatenate(systems)
    found = non_negative_weights(gram[:, 1:, 1:], gram[:, 0, 1:])
    for system, weights in zip(gram, found):
        assert np.allclose(weights, best_subset(system[1:, 1:], system[0, 1:]), rtol=1e-6, atol=1e-9)


def test_repeated_neighbours_share_a_weight(spark):
    rows = [(f"u{u}", s) for u in range(6) for s in ("a", "b", "c")] + [("u9", "a"), ("u8", "d")]
    train = spark.createDataFrame(rows, "msno string, song_id string")
    weights = {(r["song_id"], r["neighbor_song_id"]): r["weight"] for r in song_weights(train, neighbor_table(train, "song_id", "msno", 5)).collect()}
    assert weights["a", "b"] == pytest.approx(weights["a", "c"]) == pytest.approx((6 - 0.1) / 13)
    assert not any("d" in pair for pair in weights)


# Next songs


def test_transitions_cross_time_spans(spark):
    """One busy member, whose plays lie around the ends of the spans."""
    rng = random.Random(3)
    times = sorted(rng.choice([0, 6 * 3600, 12 * 3600]) + rng.randrange(-5000, 5000) for _ in range(300))
    plays = [("u", f"s{rng.randrange(4)}", i, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(plays, "msno string, song_id string, event_id bigint, t bigint").withColumn("event_time", F.timestamp_seconds("t"))
    expected = sorted((a[1], b[1]) for a, b in zip(plays, plays[1:]) if a[1] != b[1] and b[3] - a[3] <= 1800)
    assert sorted((r["song_id"], r["next_song_id"]) for r in transitions(df).collect()) == expected


# Varied lists


def plain_picks(songs, n):
    picked, left = [], list(range(len(songs)))
    while left and len(picked) < n:
        value = lambda i: Fraction(songs[i][0], 1 + sum(bool(songs[i][2] & songs[j][2]) for j in picked))
        picked.append(min(left, key=lambda i: (-value(i), songs[i][1])))
        left.remove(picked[-1])
    return picked


@settings(max_examples=300, deadline=None)
@given(songs=st.lists(st.tuples(st.integers(1, 12), st.frozensets(st.sampled_from("abcd"), max_size=2)), max_size=25), n=st.integers(1, 20))
def test_picks_equal_a_plain_loop(songs, n):
    songs = [(score, f"s{i:02d}", genres) for i, (score, genres) in enumerate(songs)]
    assert pick_varied(songs, n) == plain_picks(songs, n)


# Intervals and reach


# Vector search


def test_a_request_for_more_songs_than_exist_gets_all(spark):
    heard = spark.createDataFrame([("u", "a"), ("v", "a"), ("v", "b"), ("v", "c")], "msno string, song_id string")
    cold = spark.createDataFrame([(1, "u", 2**31 - 1), (2, None, 2)], "request_id bigint, msno string, m int")
    catalog = spark.createDataFrame([(s, s.upper()) for s in "abc"], "song_id string, name string")
    rows = popular_fallback(cold, heard, catalog).collect()
    assert sorted((r["request_id"], r["rank"], r["song_id"]) for r in rows) == [(1, 1, "b"), (1, 2, "c"), (2, 1, "a"), (2, 2, "b")]
