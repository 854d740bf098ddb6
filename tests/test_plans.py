"""Physical plans stay JVM-side, push filters to the scan, never pair
rows with a cartesian product and cut top-k lists per group."""

import pytest
from pyspark.sql import functions as F

from encore.operators import l2_normalize
from encore.operators.similarity import with_degrees
from encore.plans import batch
from encore.plans.pipeline import Pipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_and_no_cartesian_in_model_plans(spark, sf0001):
    for job in (
        batch.user_similarity,
        batch.build_user_neighbors,
        batch.user_cf_top20_all,
        batch.song_cf_top20_all,
        batch.user_cf_candidates,
        batch.evaluate_cf,
        batch.serve_requests_song_cf,
    ):
        plan = _plan(job(spark, sf0001))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, (job.__name__, node)


def test_top_k_is_cut_per_group(spark, sf0001):
    p = Pipeline(spark, sf0001)
    assert "WindowGroupLimit" in _plan(p.compute_song_neighbors())


def test_listen_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = Pipeline(spark, sf0001).listens(["msno", "song_id"]).where("msno is not null and msno <> ''")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(msno), Not(EqualTo(msno,))]" in text
    assert "ReadSchema: struct<msno:string,song_id:string>" in text


@pytest.fixture
def tiny_skew_limits(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("job", [lambda df: with_degrees(df, "song_id"), lambda df: l2_normalize(df, "song_id", "msno")])
def test_rows_of_a_frequent_song_are_split(spark, tiny_skew_limits, job):
    song = F.when(F.col("id") % 2 == 0, F.lit("hit")).otherwise(F.concat(F.lit("s"), F.col("id") % 5000))
    rows = spark.range(0, 200_000, 1, 8).select(F.concat(F.lit("m"), F.col("id")).alias("msno"), song.alias("song_id"))
    out = job(rows)
    assert len(out.collect()) == 200_000
    assert "skew=true" in _plan(out)


def test_pairs_are_counted_where_they_are_made(spark, sf0001):
    plan = _plan(batch.user_similarity(spark, sf0001))
    assert "Exchange" not in plan[: plan.rindex("Generate explode")]
