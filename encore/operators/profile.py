"""Size and skew profiles of the log, used to size joins and ALS."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.interactions import usable_listens

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_song_listeners(listens: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Approximate distinct listeners per song with HyperLogLog sketches:
    song_id, listeners_approx. Sketches merge map-side, so a chart song
    never gathers its listeners in one task, and the sketch of a song with
    few listeners stays small. The standard error is below 1%."""
    u = usable_listens(listens.select("msno", "song_id"))
    sketch = F.hll_sketch_agg("msno", log2_registers)
    return u.groupBy("song_id").agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("listeners_approx"))


def degree_quantiles(interactions: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of songs per member and members per song,
    plus the exact maximum as p = 1: entity, p, value."""
    member = interactions.groupBy("msno").agg(F.count(F.lit(1)).alias("deg")).select(F.lit("member").alias("entity"), "deg")
    song = interactions.groupBy("song_id").agg(F.count(F.lit(1)).alias("deg")).select(F.lit("song").alias("entity"), "deg")
    degs = member.unionByName(song)
    ps = [float(p) for p in quantiles]
    agg = degs.groupBy("entity").agg(
        F.percentile_approx("deg", ps, accuracy).alias("_q"),
        F.max("deg").alias("_max"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps] + [F.lit(1.0)]).alias("p"), F.concat(F.col("_q"), F.array(F.col("_max"))).alias("value"))
    return agg.select("entity", F.explode(pairs).alias("_pv")).select(
        "entity", F.col("_pv.p").cast("double").alias("p"), F.col("_pv.value").cast("bigint").alias("value")
    )


def song_popularity(listens: DataFrame, interactions: DataFrame, songs: DataFrame) -> DataFrame:
    """Per-song reach over the whole log: listeners, plays (distinct
    events), repeat_listeners (target 1), play_share and in_catalog."""
    u = usable_listens(listens.select("msno", "song_id", "event_id"))
    plays = u.groupBy("song_id").agg(F.count_distinct("event_id").alias("plays"))
    total = u.select(F.count_distinct("event_id")).scalar()
    reach = interactions.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).cast("bigint").alias("repeat_listeners"),
    )
    cat = songs.select("song_id").distinct().withColumn("_in", F.lit(True))
    return (
        reach.join(plays, "song_id", "left")
        .join(cat, "song_id", "left")
        .select(
            "song_id",
            "listeners",
            F.coalesce(F.col("plays"), F.lit(0)).cast("bigint").alias("plays"),
            "repeat_listeners",
            (F.col("plays").cast("double") / total.cast("double")).alias("play_share"),
            F.coalesce(F.col("_in"), F.lit(False)).alias("in_catalog"),
        )
    )


def interaction_profile(listens: DataFrame, interactions: DataFrame, train: DataFrame, user_pairs: DataFrame, song_pairs: DataFrame) -> DataFrame:
    """One row of counts describing the log, its sample and pair volumes."""
    spark = listens.sparkSession
    lst = listens.agg(
        F.count(F.lit(1)).alias("listen_rows"),
        F.count(F.when(F.col("msno").isNotNull() & (F.col("msno") != "") & F.col("song_id").isNotNull() & (F.col("song_id") != ""), 1)).alias("usable_rows"),
        F.count_distinct("event_id").alias("distinct_events"),
    )
    md = interactions.groupBy("msno").agg(F.count(F.lit(1)).alias("d")).agg(F.max("d"))
    sd = interactions.groupBy("song_id").agg(F.count(F.lit(1)).alias("d")).agg(F.max("d"))
    inter = interactions.agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_distinct("msno").alias("members"),
        F.count_distinct("song_id").alias("songs"),
    )
    tr = train.agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.count_distinct("msno").alias("train_members"),
        F.count_distinct("song_id").alias("train_songs"),
    )
    # One scalar subquery per aggregate; each struct is computed once and
    # reused for its fields.
    a = lst.select(F.struct(*lst.columns)).scalar()
    b = inter.select(F.struct(*inter.columns)).scalar()
    c = tr.select(F.struct(*tr.columns)).scalar()
    return spark.range(1).select(
        *[a.getField(n).alias(n) for n in lst.columns],
        *[b.getField(n).alias(n) for n in inter.columns],
        md.scalar().alias("max_songs_per_member"),
        sd.scalar().alias("max_members_per_song"),
        *[c.getField(n).alias(n) for n in tr.columns],
        user_pairs.select(F.count(F.lit(1))).scalar().alias("user_pairs"),
        song_pairs.select(F.count(F.lit(1))).scalar().alias("song_pairs"),
    )
