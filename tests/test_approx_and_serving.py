"""Approximate neighbours keep exact similarities and high recall;
served lists honour the requested length."""

from pyspark.sql import functions as F

from encore.operators.similarity import approx_neighbor_table, neighbor_table
from encore.plans import batch
from encore.plans.pipeline import Pipeline


def _recall(exact, approx):
    got = {(r.song_id, r.neighbor_song_id) for r in approx}
    sims = {}
    for r in approx:
        sims.setdefault(r.song_id, []).append(r.similarity)
    found = sum(
        1
        for r in exact
        if (r.song_id, r.neighbor_song_id) in got or any(abs(x - r.similarity) < 1e-12 for x in sims.get(r.song_id, []))
    )
    return found / len(exact)


def test_approx_song_neighbors_recall_and_exact_values(spark, sf001):
    p = Pipeline(spark, sf001)
    exact = p.compute_song_neighbors().collect()
    approx = batch.approx_song_neighbors(spark, sf001).collect()
    sim = {(r.song_id, r.other_song_id): r.similarity for r in p.song_similarity().collect()}
    assert all(sim.get((r.song_id, r.neighbor_song_id)) == r.similarity for r in approx)
    assert _recall(exact, approx) >= 0.99
    per = {}
    for r in approx:
        per.setdefault(r.song_id, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 20 for v in per.values())


def test_approx_lists_are_exact_where_one_feature_is_shared(spark):
    # 300 members hold the same song, every third of them one more of their own.
    rows = [(f"m{i:03}", "hit") for i in range(300)] + [(f"m{i:03}", f"own{i}") for i in range(0, 300, 3)]
    df = spark.createDataFrame(rows, "msno string, song_id string")
    assert set(approx_neighbor_table(df, "msno", "song_id", 5).collect()) == set(neighbor_table(df, "msno", "song_id", 5).collect())


def test_served_lists_honour_length(spark, sf001):
    p = Pipeline(spark, sf001)
    reqs = p.requests().dropDuplicates(["request_id"]).select("request_id", "msno", "n")
    lengths = {r.request_id: (20 if r.n is None else r.n) for r in reqs.collect()}
    for job in (batch.serve_requests_song_cf, batch.train_then_serve_als):
        out = job(spark, sf001)
        per = out.groupBy("request_id").agg(F.max("rank").alias("top"), F.count(F.lit(1)).alias("rows")).collect()
        for r in per:
            assert lengths[r.request_id] > 0
            assert r.top <= lengths[r.request_id] and r.rows <= lengths[r.request_id]
        assert out.select("request_id", "song_id").distinct().count() == out.count()
    als = batch.train_then_serve_als(spark, sf001)
    assert als.where(F.col("rank") > 20).count() > 0  # lengths above 20 are honoured


def _most_rows(plan) -> int:
    """The most rows that any step of an executed plan has made."""
    name = plan.getClass().getSimpleName()
    below = [plan.executedPlan()] if name == "AdaptiveSparkPlanExec" else [plan.plan()] if name.endswith("QueryStageExec") else []
    below += [plan.children().apply(i) for i in range(plan.children().size())]
    made = plan.metrics().get("numOutputRows")
    return max([made.get().value() if made.isDefined() else 0, *map(_most_rows, below)])


def test_approx_song_lists_never_list_the_listeners_of_a_hit_for_every_song(spark):
    # 400 members hold the same song and two more, which two members share.
    rows = [(f"m{i}", song) for i in range(400) for song in ("hit", f"a{i // 2}", f"b{i // 2}")]
    df = spark.createDataFrame(rows, "msno string, song_id string")
    lists = approx_neighbor_table(df, "song_id", "msno", 20)
    assert set(lists.collect()) == set(neighbor_table(df, "song_id", "msno", 20).collect())
    assert _most_rows(lists._jdf.queryExecution().executedPlan()) < 10 * len(rows)
