"""Edge cases of the data: repeats, nulls, ties, cold members, empty input."""

import pytest
from pyspark.sql import functions as F

from encore.functions import seeded_hash
from encore.operators import (
    approx_song_listeners,
    binary_weights,
    build_dictionary,
    cold_requests,
    cosine_pairs,
    dedupe_listens,
    degree_quantiles,
    implicit_weights,
    listen_interactions,
    recommend_item_based,
    recommend_user_based,
    top_neighbors,
    validate_listens,
    with_names,
)
from encore.sources.schemas import LISTENS_SCHEMA


def _listens(spark, rows):
    full = [(i, u, s, None, None, None, t, None, None) for i, (u, s, t) in enumerate(rows)]
    return spark.createDataFrame(full, LISTENS_SCHEMA)


def test_seeded_hash_known_value(spark):
    v = spark.range(1).select(seeded_hash(42, F.lit(7), F.lit(9)).alias("h")).first().h
    assert v == 272304778


def test_repeated_pair_collapses_to_one_row(spark):
    inter = listen_interactions(_listens(spark, [("u", "s", 0), ("u", "s", 1), ("u", "s", 2), ("u", "s", None)]))
    rows = inter.collect()
    assert len(rows) == 1 and rows[0].target == 1 and rows[0].plays == 4
    assert binary_weights(inter).first().weight == 1.0
    users, songs = build_dictionary(inter, "msno"), build_dictionary(inter, "song_id")
    assert implicit_weights(inter, users, songs).first().weight == 2.0


def test_missing_ids_are_dropped_but_case_and_spaces_kept(spark):
    inter = listen_interactions(_listens(spark, [(None, "s", 1), ("", "s", 1), ("u", None, 1), ("u", "", 1), ("U", "s", 1), ("u ", "s", 1)]))
    assert sorted(r.msno for r in inter.collect()) == ["U", "u "]


def test_identical_histories_rank_smaller_id_first(spark):
    # Made-up members with identical song sets.
    train = spark.createDataFrame([("b", "s1"), ("b", "s2"), ("a", "s1"), ("a", "s2")], "msno string, song_id string")
    nb = top_neighbors(cosine_pairs(train, "msno", "song_id", "o"), "msno", "o", 2).orderBy("msno", "rank").collect()
    assert [(r.msno, r.neighbor_msno, r.similarity, r.rank) for r in nb] == [
        ("a", "a", 1.0, 1),
        ("a", "b", 1.0, 2),
        ("b", "a", 1.0, 1),
        ("b", "b", 1.0, 2),
    ]


def test_empty_training_table_gives_empty_lists(spark):
    train = spark.createDataFrame([], "msno string, song_id string")
    unb = top_neighbors(cosine_pairs(train, "msno", "song_id", "o", partitions=2), "msno", "o", 30)
    snb = top_neighbors(cosine_pairs(train, "song_id", "msno", "o", partitions=2), "song_id", "o", 20)
    u = recommend_user_based(train, unb)
    s = recommend_item_based(train, snb)
    assert u.count() == 0 and s.count() == 0
    assert u.columns == s.columns == ["msno", "song_id", "score", "rank"]


def test_song_held_by_every_member_is_exact(spark):
    rows = [(f"m{i:03d}", "hit") for i in range(300)] + [(f"m{i:03d}", f"s{i % 7}") for i in range(300)]
    train = spark.createDataFrame(rows, "msno string, song_id string")
    small = sorted(cosine_pairs(train, "msno", "song_id", "o", block_rows=16).collect())
    large = sorted(cosine_pairs(train, "msno", "song_id", "o", block_rows=100000).collect())
    assert small == large
    assert len(small) == sum(1 for a in range(300) for b in range(300))


def test_naming_drops_missing_songs_and_keeps_rank_gaps(spark):
    recs = spark.createDataFrame([("u", "s1", 0.9, 1), ("u", "gone", 0.8, 2), ("u", "s3", 0.7, 3)], "msno string, song_id string, score double, rank int")
    catalog = spark.createDataFrame([("s1", "One"), ("s3", None)], "song_id string, name string")
    inner = sorted((r.song_id, r.name, r.rank) for r in with_names(recs, catalog).collect())
    assert inner == [("s1", "One", 1), ("s3", None, 3)]
    left = sorted((r.song_id, r.name, r.rank) for r in with_names(recs, catalog, how="left").collect())
    assert left == [("gone", None, 2), ("s1", "One", 1), ("s3", None, 3)]


def test_validation_reasons_follow_check_order(spark):
    rows = [(None, "", 5), ("u", "", 1), ("u", "s", -1), ("u", "s", None), ("u", "s", 1)]
    df = _listens(spark, rows).withColumn("event_time", F.when(F.col("event_id") == 4, F.current_timestamp()))
    clean, bad = validate_listens(df)
    reasons = [r.reason for r in bad.orderBy("event_id").collect()]
    assert reasons == ["missing_msno", "missing_song", "bad_target", "bad_target"]
    assert clean.count() == 1
    assert clean.count() + bad.count() == df.count()


def test_dedupe_keeps_first_arrival(spark):
    df = spark.createDataFrame(
        [(1, "u", "s", None, None, None, 1, None, "2026-01-01 10:00:00"), (1, "u", "s", None, None, None, 1, None, "2026-01-01 09:00:00")],
        "event_id bigint, msno string, song_id string, source_system_tab string, source_screen_name string, source_type string, "
        "target int, event_time timestamp, arrival_time string",
    ).withColumn("arrival_time", F.to_timestamp("arrival_time"))
    out = dedupe_listens(df).collect()
    assert len(out) == 1 and out[0].arrival_time.hour == 9
    assert dedupe_listens(dedupe_listens(df)).count() == 1


def test_cold_request_reasons(spark):
    reqs = spark.createDataFrame(
        [(1, None), (2, ""), (3, "stranger"), (4, "idle"), (5, "active"), (5, "active")], "request_id bigint, msno string"
    )
    members = spark.createDataFrame([("idle",), ("active",)], "msno string")
    inter = spark.createDataFrame([("active", "s", 1)], "msno string, song_id string, target int")
    out = {r.request_id: r.reason for r in cold_requests(reqs, members, inter, inter).collect()}
    assert out == {1: "missing_msno", 2: "missing_msno", 3: "unknown_member", 4: "no_history"}


def test_approximate_listeners_within_bounds(spark, sf001):
    from encore.plans.pipeline import Pipeline

    p = Pipeline(spark, sf001)
    exact = {r.song_id: r.listeners for r in p.interactions.groupBy("song_id").agg(F.count(F.lit(1)).alias("listeners")).collect()}
    approx = {r.song_id: r.listeners_approx for r in approx_song_listeners(p.listens()).collect()}
    assert set(approx) == set(exact)
    import math

    within5 = sum(1 for s, e in exact.items() if abs(approx[s] - e) <= math.ceil(0.05 * e))
    assert within5 >= 0.99 * len(exact)
    assert all(abs(approx[s] - e) <= math.ceil(0.10 * e) for s, e in exact.items())


def test_degree_quantiles_are_monotone_with_exact_max(spark, sf001):
    from encore.plans.pipeline import Pipeline

    inter = Pipeline(spark, sf001).interactions
    q = degree_quantiles(inter).orderBy("entity", "p").collect()
    for entity, col, other in (("member", "msno", "song_id"), ("song", "song_id", "msno")):
        vals = [r.value for r in q if r.entity == entity]
        assert vals == sorted(vals) and len(vals) == 5
        assert vals[-1] == inter.groupBy(col).count().agg(F.max("count")).first()[0]


def test_user_index_must_be_an_integer(spark, sf0001):
    from encore.plans import batch

    with pytest.raises(ValueError):
        batch.user_cf_for_user(spark, sf0001, user_index=None)
    with pytest.raises(TypeError):
        batch.song_cf_for_user(spark, sf0001, user_index="3")
    assert batch.user_cf_for_user(spark, sf0001, user_index=10**9).count() == 0


def test_hot_song_is_split_into_block_cells(spark):
    from encore.operators.similarity import _tag_blocks, pair_partitions

    # Made-up log: one song held by a third of all members, the rest a long tail.
    rows = [(f"m{i:05d}", "hit") for i in range(0, 3000, 3)] + [(f"m{i:05d}", f"t{i % 500}") for i in range(3000)]
    df = spark.createDataFrame(rows, "msno string, song_id string")
    tagged = _tag_blocks(df, "msno", "song_id", 64)
    hit = tagged.where(F.col("song_id") == "hit")
    assert hit.select("_nb").distinct().first()._nb == 16
    per_block = [r["count"] for r in hit.groupBy("_blk").count().collect()]
    assert len(per_block) == 16 and max(per_block) < 4 * 64
    cold = tagged.where(F.col("song_id") != "hit").agg(F.max("_nb")).first()[0]
    assert cold == 1
    # Partitions follow the pair volume, not the row count.
    assert pair_partitions(tagged, rows_per_task=10_000) >= 1000**2 // 20_000
    exact = sorted(cosine_pairs(df, "msno", "song_id", "o", block_rows=64).collect())
    assert exact == sorted(cosine_pairs(df, "msno", "song_id", "o", block_rows=10**6, partitions=8).collect())


def test_holders_of_a_hit_go_to_few_partitions(spark, monkeypatch):
    from encore.operators import similarity

    monkeypatch.setattr(similarity, "MOST_WHOLE_LISTS", 4)
    monkeypatch.setattr(similarity, "LIST_BYTES", 0)
    rows = [(u, 0) for u in range(2000)] + [(u, 1 + u % 40) for u in range(0, 2000, 3)]
    df = spark.createDataFrame(rows, "u int, s int")
    met, build = [], similarity._met_lists
    monkeypatch.setattr(similarity, "_met_lists", lambda *args: met.append(build(*args)) or met[-1])
    spread = sorted(similarity.cosine_pairs(df, "u", "s", "o", partitions=64).where("u < 50").collect())
    sent = met[0].selectExpr("sum(size(_as) + size(_bs))").first()[0]
    assert sent < 64 * 2000 / 2, "not every partition receives all holders"
    assert spread == sorted(similarity.cosine_pairs(df, "u", "s", "o", partitions=4).where("u < 50").collect())
