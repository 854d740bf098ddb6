"""A 13-row hand-checked log: ties, self slots, edge direction, short
lists and cold members, with every expected value worked out by hand."""

import pytest

from encore.operators import (
    build_dictionary,
    cosine_pairs,
    recommend_item_based,
    recommend_user_based,
    top_neighbors,
)

TRAIN = {"ua": ["s1", "s2", "s3"], "ub": ["s1", "s2", "s4"], "uc": ["s1", "s5"], "ud": ["s6"]}
TRUTH_ONLY = {"ua": ["s4"], "ub": ["s6"], "uc": ["s2"], "ue": ["s2"]}


@pytest.fixture(scope="module")
def golden(spark):
    train = spark.createDataFrame([(u, s, 0) for u, ss in TRAIN.items() for s in ss], "msno string, song_id string, target int")
    rows = [(u, s, 0) for u, ss in TRAIN.items() for s in ss] + [(u, s, 0) for u, ss in TRUTH_ONLY.items() for s in ss]
    interactions = spark.createDataFrame(rows, "msno string, song_id string, target int")
    return train, interactions


def _lists(df):
    out = {}
    for r in df.orderBy("msno", "rank").collect():
        out.setdefault(r.msno, []).append((r.song_id, round(r.score, 9)))
    return out


def test_dictionaries(golden):
    _, inter = golden
    users = [r.msno for r in build_dictionary(inter, "msno").orderBy("idx").collect()]
    songs = [r.song_id for r in build_dictionary(inter, "song_id").orderBy("idx").collect()]
    assert users == ["ua", "ub", "uc", "ud", "ue"]
    assert songs == ["s2", "s1", "s4", "s6", "s3", "s5"]


def test_cosines(golden):
    train, _ = golden
    users = {(r.msno, r.other_msno): round(r.similarity, 9) for r in cosine_pairs(train, "msno", "song_id").collect()}
    assert users[("ua", "ub")] == users[("ub", "ua")] == 0.666666667
    assert users[("ua", "uc")] == users[("ub", "uc")] == 0.40824829
    assert all(users[(u, u)] == 1.0 for u in TRAIN)
    assert ("ua", "ud") not in users
    songs = {(r.song_id, r.other_song_id): round(r.similarity, 9) for r in cosine_pairs(train, "song_id", "msno").collect()}
    assert songs[("s1", "s2")] == 0.816496581
    assert songs[("s2", "s3")] == songs[("s2", "s4")] == 0.707106781
    assert songs[("s1", "s3")] == songs[("s1", "s4")] == songs[("s1", "s5")] == 0.577350269


def test_default_lists(golden):
    train, _ = golden
    unb = top_neighbors(cosine_pairs(train, "msno", "song_id", "other_msno"), "msno", "other_msno", 30)
    snb = top_neighbors(cosine_pairs(train, "song_id", "msno", "other_song_id"), "song_id", "other_song_id", 20)
    user = _lists(recommend_user_based(train, unb))
    item = _lists(recommend_item_based(train, snb))
    assert user == {
        "ua": [("s4", 0.666666667), ("s5", 0.40824829)],
        "ub": [("s3", 0.666666667), ("s5", 0.40824829)],
        # The sum of two quantised values, not the quantised sum.
        "uc": [("s2", 0.81649658), ("s3", 0.40824829), ("s4", 0.40824829)],
    }
    assert item == {
        "ua": [("s4", 1.28445705), ("s5", 0.577350269)],
        "ub": [("s3", 1.28445705), ("s5", 0.577350269)],
        "uc": [("s2", 0.816496581), ("s3", 0.577350269), ("s4", 0.577350269)],
    }


def test_lists_with_two_neighbours(golden):
    train, _ = golden
    unb = top_neighbors(cosine_pairs(train, "msno", "song_id", "other_msno"), "msno", "other_msno", 2)
    snb = top_neighbors(cosine_pairs(train, "song_id", "msno", "other_song_id"), "song_id", "other_song_id", 2)
    user = _lists(recommend_user_based(train, unb))
    item = _lists(recommend_item_based(train, snb))
    assert user == {
        "ua": [("s4", 0.666666667)],
        "ub": [("s3", 0.666666667)],
        "uc": [("s2", 0.40824829), ("s3", 0.40824829)],
    }
    assert item == {"uc": [("s2", 0.816496581)]}
