"""Structured Streaming jobs over the listen log and the request log.

Each job reads its feed with readStream and a declared schema and runs
a foreachBatch function. Progress lives in the stream's checkpoint
folder; side tables are written per batch (encore.streaming.batches),
so stopping and restarting a job at any point neither loses nor
repeats rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from encore.functions import hour_start, is_usable_id, valid_target
from encore.sources.schemas import LISTENS_SCHEMA, REQUESTS_SCHEMA
from encore.streaming.batches import BATCH_COL, blocks_of, event_block, read_batches, with_batch_schema, write_batch
from encore.streaming.blocks import BlockTable


@dataclass
class StreamSettings:
    """Where a streaming job keeps its output and progress.

    Each micro-batch takes new files up to max_files_per_trigger if that is
    given, else up to max_bytes_per_trigger; available_now runs until the
    current input is consumed and then stops. Tables that batches merge into
    have this many blocks; choose it so that a block fits a task.
    """

    root: str
    max_bytes_per_trigger: int = 16_000_000_000
    max_files_per_trigger: int | None = None
    available_now: bool = True
    blocks: int = 64

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def read_stream(spark: SparkSession, source: str, schema: StructType, settings: StreamSettings) -> DataFrame:
    """Stream Parquet files from a folder, or a single file by name.

    The file source watches folders; a path naming one file streams its
    folder filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if settings.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", settings.max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", settings.max_bytes_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(source)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        source = hpath.getParent().toString()
    return reader.parquet(source)


def _start(stream: DataFrame, fn, settings: StreamSettings, name: str) -> StreamingQuery:
    def each(batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times (checks, side tables, output).
        batch = batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", settings.path(f"_checkpoints/{name}"))
    writer = writer.trigger(availableNow=True) if settings.available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an availableNow query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def _first_copies(batch: DataFrame) -> DataFrame:
    """The earliest-arriving copy of each event within a micro-batch."""
    w = Window.partitionBy("event_id").orderBy(F.col("arrival_time").asc())
    return batch.withColumn("_c", F.row_number().over(w)).where(F.col("_c") <= 1).drop("_c")


_ARRIVALS_SCHEMA = StructType([StructField("event_id", LongType(), True), StructField("arrival_time", TimestampType(), True)])
_SEEN_SCHEMA = with_batch_schema(_ARRIVALS_SCHEMA, [StructField("event_block", LongType(), True)])


def _earliest_copies(spark: SparkSession, batch: DataFrame, settings: StreamSettings, batch_id: int) -> DataFrame:
    """The first-arriving copy of each event that is new, or that arrived
    before the copy known so far.

    Files may come out of order. The copy that an earlier one replaces is
    listed as superseded, and readers leave it out.
    """
    seen_path = settings.path("_seen_events")
    firsts = _first_copies(batch).withColumn("event_block", event_block("event_id"))
    blocks = blocks_of(firsts)
    seen = read_batches(spark, seen_path, _SEEN_SCHEMA, before=batch_id, where=F.col("event_block").isin(blocks) if blocks else F.lit(False))
    known = seen.groupBy("event_block", "event_id").agg(F.min("arrival_time").alias("known_arrival"))
    compared = firsts.join(known, ["event_block", "event_id"], "left")
    earlier = compared.where(F.col("arrival_time") < F.col("known_arrival"))
    write_batch(earlier.select("event_id", F.col("known_arrival").alias("arrival_time")), settings.path("_superseded"), batch_id)
    write_batch(firsts.select("event_id", "arrival_time", "event_block"), seen_path, batch_id, ["event_block"])
    return compared.where(F.col("known_arrival").isNull() | (F.col("arrival_time") < F.col("known_arrival")))


def _superseded(spark: SparkSession, settings: StreamSettings, batch_id: int | None = None) -> DataFrame:
    """Superseded copies as (event_id, arrival_time); with batch_id, those that this batch replaced."""
    where = None if batch_id is None else F.col(BATCH_COL) == batch_id
    return read_batches(spark, settings.path("_superseded"), with_batch_schema(_ARRIVALS_SCHEMA), where=where).select("event_id", "arrival_time")


# Ingest --------------------------------------------------------------------------------


def ingest_listens(spark: SparkSession, source: str, settings: StreamSettings) -> StreamingQuery:
    """Append each new event's first usable copy to the listen table and
    rows with a missing ID to the quarantine table."""

    def process(batch: DataFrame, batch_id: int) -> None:
        usable = is_usable_id("msno") & is_usable_id("song_id")
        write_batch(batch.where(~usable), settings.path("quarantine"), batch_id)
        fresh = _earliest_copies(spark, batch.where(usable), settings, batch_id)
        write_batch(fresh.select(*LISTENS_SCHEMA.fieldNames()), settings.path("listens"), batch_id)

    return _start(read_stream(spark, source, LISTENS_SCHEMA, settings), process, settings, "ingest_listens")


def ingested_listens(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """The listen table without superseded copies."""
    listens = read_batches(spark, settings.path("listens"), with_batch_schema(LISTENS_SCHEMA))
    return listens.join(_superseded(spark, settings), ["event_id", "arrival_time"], "left_anti").select(*LISTENS_SCHEMA.fieldNames())


# Hourly plays ------------------------------------------------------------------------------

_COUNTED_SCHEMA = with_batch_schema(
    StructType(
        [
            StructField("song_id", StringType(), True),
            StructField("window_start", TimestampType(), True),
            StructField("event_id", LongType(), True),
            StructField("msno", StringType(), True),
            StructField("arrival_time", TimestampType(), True),
        ]
    ),
    [StructField("day", DateType(), True)],
)
_HOURLY_SCHEMA = with_batch_schema(
    StructType(
        [
            StructField("song_id", StringType(), True),
            StructField("window_start", TimestampType(), True),
            StructField("plays", LongType(), True),
            StructField("listeners", LongType(), True),
        ]
    )
)
_PROGRESS_SCHEMA = with_batch_schema(StructType([StructField("max_arrival_us", LongType(), True)]))
LATENESS_HOURS = 2


def _hourly_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("song_id", "window_start").agg(
        F.count_distinct("event_id").alias("plays"),
        F.count_distinct(F.when(is_usable_id("msno"), F.col("msno"))).alias("listeners"),
    )


def _valid(spark: SparkSession, counted: DataFrame, settings: StreamSettings) -> DataFrame:
    return counted.join(_superseded(spark, settings), ["event_id", "arrival_time"], "left_anti")


def song_plays_hourly(spark: SparkSession, source: str, settings: StreamSettings) -> StreamingQuery:
    """Hourly plays and listeners per song by event time.

    An event counts from its first-arriving copy when that copy arrived
    before its hour closed plus two hours. Such copies are staged by day.
    Once the stream's arrival clock passes an hour's deadline, the hour's
    counts are emitted. If a later file still changes what had arrived in
    time, the counts of that song and hour are emitted again; the newest
    ones hold.
    """
    counted_path, hourly_path, progress_path = settings.path("_counted_events"), settings.path("hourly"), settings.path("_progress")
    lateness = F.expr(f"INTERVAL {LATENESS_HOURS + 1} HOURS")

    def process(batch: DataFrame, batch_id: int) -> None:
        counted = (
            _earliest_copies(spark, batch, settings, batch_id)
            .where(is_usable_id("song_id") & F.col("event_time").isNotNull())
            .withColumn("window_start", hour_start("event_time"))
            .where(F.col("arrival_time") < F.col("window_start") + lateness)
            .select("song_id", "window_start", "event_id", "msno", "arrival_time", F.to_date("window_start").alias("day"))
        )
        write_batch(counted, counted_path, batch_id, ["day"])
        # The arrival clock is kept in epoch microseconds, so it never passes
        # through a time zone on its way between Spark and Python.
        prev = read_batches(spark, progress_path, _PROGRESS_SCHEMA, before=batch_id).agg(F.max("max_arrival_us")).first()[0]
        now = batch.agg(F.max(F.unix_micros("arrival_time"))).first()[0]
        clock = max([t for t in (prev, now) if t is not None], default=None)
        write_batch(spark.createDataFrame([(clock,)], "max_arrival_us bigint"), progress_path, batch_id)
        if clock is None:
            return
        deadline = F.unix_micros("window_start") + F.lit((LATENESS_HOURS + 1) * 3_600_000_000)
        every = read_batches(spark, counted_path, _COUNTED_SCHEMA, before=batch_id + 1)
        staged = _valid(spark, every, settings).where(deadline <= F.lit(clock))
        if prev is None:
            write_batch(_hourly_counts(staged), hourly_path, batch_id)
            return
        # Partition pruning: no hour before the day of the last deadline closes now.
        last_closed = F.timestamp_micros(F.lit(prev - (LATENESS_HOURS + 1) * 3_600_000_000))
        closing = staged.where((F.col("day") >= F.to_date(last_closed)) & (deadline > F.lit(prev)))
        replaced = every.join(_superseded(spark, settings, batch_id), ["event_id", "arrival_time"], "left_semi")
        touched = every.where(F.col(BATCH_COL) == batch_id).unionByName(replaced).select("song_id", "window_start", "day").distinct().persist()
        days = [r[0] for r in touched.select("day").distinct().collect()]
        again = staged.where(F.col("day").isin(days) & (deadline <= F.lit(prev))).join(touched, ["song_id", "window_start"], "left_semi")
        # An hour whose only event was superseded is emitted with zero plays.
        emptied = touched.where(deadline <= F.lit(prev)).join(again, ["song_id", "window_start"], "left_anti")
        none = emptied.select("song_id", "window_start", F.lit(0).cast("bigint").alias("plays"), F.lit(0).cast("bigint").alias("listeners"))
        write_batch(_hourly_counts(closing.unionByName(again)).unionByName(none), hourly_path, batch_id)
        touched.unpersist()

    return _start(read_stream(spark, source, LISTENS_SCHEMA, settings), process, settings, "song_plays_hourly")


def hourly_song_plays(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """The newest emitted counts plus the hours still open at the end of the input."""
    newest = F.max(F.struct(BATCH_COL, "plays", "listeners")).alias("newest")
    hourly = read_batches(spark, settings.path("hourly"), _HOURLY_SCHEMA).groupBy("song_id", "window_start").agg(newest)
    emitted = hourly.select("song_id", "window_start", "newest.plays", "newest.listeners")
    counted = _valid(spark, read_batches(spark, settings.path("_counted_events"), _COUNTED_SCHEMA), settings)
    open_hours = _hourly_counts(counted.join(emitted.select("song_id", "window_start"), ["song_id", "window_start"], "left_anti"))
    return emitted.where("plays > 0").unionByName(open_hours)


# Interactions upsert ----------------------------------------------------------------------

_PAIR_EVENTS_SCHEMA = with_batch_schema(
    StructType(
        [
            StructField("msno", StringType(), True),
            StructField("song_id", StringType(), True),
            StructField("event_id", LongType(), True),
        ]
    ),
    [StructField("event_block", LongType(), True)],
)
_UPSERT_SCHEMA = StructType(
    [
        StructField("msno", StringType(), True),
        StructField("song_id", StringType(), True),
        StructField("target", LongType(), True),
        StructField("plays", LongType(), True),
        StructField("first_listen", TimestampType(), True),
        StructField("last_listen", TimestampType(), True),
    ]
)


def _one_row_per_pair(rows: DataFrame) -> DataFrame:
    return rows.groupBy("msno", "song_id").agg(
        F.max("target").alias("target"),
        F.sum("plays").alias("plays"),
        F.min("first_listen").alias("first_listen"),
        F.max("last_listen").alias("last_listen"),
    )


def _interactions_table(spark: SparkSession, settings: StreamSettings) -> BlockTable:
    return BlockTable(spark, settings.path("interactions"), _UPSERT_SCHEMA, "msno", _one_row_per_pair, settings.blocks)


def interactions_upsert(spark: SparkSession, source: str, settings: StreamSettings) -> StreamingQuery:
    """Merge each batch of listens into the interactions table.

    target and the listen-time range are idempotent (max, min, max), so
    they merge directly; plays counts (member, song, event) triples not
    seen in earlier batches. Only the blocks of the batch's members change.
    """
    pair_events, interactions = settings.path("_pair_events"), _interactions_table(spark, settings)

    def process(batch: DataFrame, batch_id: int) -> None:
        usable = batch.where(is_usable_id("msno") & is_usable_id("song_id"))
        triples = usable.select("msno", "song_id", "event_id").distinct().withColumn("event_block", event_block("event_id"))
        blocks = blocks_of(triples)
        seen = read_batches(
            spark, pair_events, _PAIR_EVENTS_SCHEMA, before=batch_id, where=F.col("event_block").isin(blocks) if blocks else F.lit(False)
        )
        fresh = triples.join(seen.select("event_block", "msno", "song_id", "event_id"), ["event_block", "msno", "song_id", "event_id"], "left_anti")
        write_batch(triples, pair_events, batch_id, ["event_block"])
        plays = fresh.groupBy("msno", "song_id").agg(F.count(F.lit(1)).alias("plays"))
        agg = usable.groupBy("msno", "song_id").agg(
            F.max(valid_target("target")).cast("bigint").alias("target"),
            F.min("event_time").alias("first_listen"),
            F.max("event_time").alias("last_listen"),
        ).join(plays, ["msno", "song_id"], "left")
        interactions.merge(batch_id, agg.fillna(0, ["plays"]))

    return _start(read_stream(spark, source, LISTENS_SCHEMA, settings), process, settings, "interactions_upsert")


def current_interactions(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """The interactions as the newest batch left them."""
    return _interactions_table(spark, settings).read().select(
        "msno", "song_id", F.coalesce(F.col("target"), F.lit(0)).cast("int").alias("target"), "plays", "first_listen", "last_listen"
    )


# Serving requests -----------------------------------------------------------------------

_ANSWERED_SCHEMA = with_batch_schema(
    StructType([StructField("request_id", LongType(), True)]), [StructField("event_block", LongType(), True)]
)
ANSWER_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("msno", StringType(), True),
        StructField("song_id", StringType(), True),
        StructField("name", StringType(), True),
        StructField("score", DoubleType(), True),
        StructField("rank", IntegerType(), True),
    ]
)


def serve_requests_song_cf(
    spark: SparkSession, source: str, train: DataFrame, neighbors: DataFrame, catalog: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Answer each new request with a named item-based list of its
    length; a request ID already answered (a retry) is skipped."""
    from encore.operators import answer_requests, answerable_requests, item_based_candidates, rank_candidates
    from encore.operators.serving import longest_length

    answered, answers = settings.path("_answered"), settings.path("answers")

    def process(batch: DataFrame, batch_id: int) -> None:
        reqs = batch.dropDuplicates(["request_id"]).withColumn("event_block", event_block("request_id"))
        blocks = blocks_of(reqs)
        done = read_batches(spark, answered, _ANSWERED_SCHEMA, before=batch_id, where=F.col("event_block").isin(blocks) if blocks else F.lit(False))
        fresh = reqs.join(done.select("event_block", "request_id"), ["event_block", "request_id"], "left_anti").drop("event_block")
        write_batch(reqs.select("request_id", "event_block"), answered, batch_id, ["event_block"])
        todo = answerable_requests(fresh).persist()
        longest = longest_length(todo)
        if longest > 0:
            cands = item_based_candidates(train, neighbors, todo.select("msno"))
            out = answer_requests(todo, rank_candidates(cands, longest), catalog)
        else:
            out = spark.createDataFrame([], ANSWER_SCHEMA)
        write_batch(out, answers, batch_id)
        todo.unpersist()

    return _start(read_stream(spark, source, REQUESTS_SCHEMA, settings), process, settings, "serve_requests_song_cf")


def streamed_answers(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    return read_batches(spark, settings.path("answers"), with_batch_schema(ANSWER_SCHEMA)).select(*ANSWER_SCHEMA.fieldNames())


# Song neighbours --------------------------------------------------------------------------

_TRAIN_PAIRS_SCHEMA = StructType([StructField("msno", StringType(), True), StructField("song_id", StringType(), True)])
_DEGREES_SCHEMA = StructType([StructField("song_id", StringType(), True), StructField("d", LongType(), True)])
_SHARED_SCHEMA = StructType(
    [StructField("song_id", StringType(), True), StructField("other_song_id", StringType(), True), StructField("shared", LongType(), True)]
)
NEIGHBOR_SCHEMA = StructType(
    [
        StructField("song_id", StringType(), True),
        StructField("neighbor_song_id", StringType(), True),
        StructField("similarity", DoubleType(), True),
        StructField("rank", IntegerType(), True),
    ]
)


def _newest_lists(rows: DataFrame) -> DataFrame:
    """Of each song's lists, the one that the latest batch ranked."""
    newest = F.max(BATCH_COL).over(Window.partitionBy("song_id"))
    return rows.withColumn("_newest", newest).where(F.col(BATCH_COL) == F.col("_newest")).drop("_newest")


def _neighbor_lists(spark: SparkSession, settings: StreamSettings) -> BlockTable:
    return BlockTable(spark, settings.path("song_neighbors"), with_batch_schema(NEIGHBOR_SCHEMA), "song_id", _newest_lists, settings.blocks)


def song_neighbors(spark: SparkSession, source: str, settings: StreamSettings, k: int = 20) -> StreamingQuery:
    """Keep the song neighbour table current as listens arrive.

    The number of members that two songs share, and each song's own, are
    kept. A batch joins only its new training pairs with the songs of their
    members and adds the result to the kept counts.

    A list is ranked again if one of its song's counts rose, or if it names
    a song with new members: that song's similarity fell, and another may
    take its place. Elsewhere, similarities that changed only fell below a
    list that they were not in.
    """
    from encore.operators import added_shared, degrees, top_neighbors, train_sample
    from encore.functions import quantized_cosine

    def table(name: str, schema: StructType, key: str, combine) -> BlockTable:
        return BlockTable(spark, settings.path(name), schema, key, combine, settings.blocks)

    pairs = table("_train_pairs", _TRAIN_PAIRS_SCHEMA, "msno", lambda rows: rows)
    held = table("_listeners", _DEGREES_SCHEMA, "song_id", lambda rows: rows.groupBy("song_id").agg(F.sum("d").alias("d")))
    counts = table("_shared", _SHARED_SCHEMA, "song_id", lambda rows: rows.groupBy("song_id", "other_song_id").agg(F.sum("shared").alias("shared")))
    lists = _neighbor_lists(spark, settings)

    def process(batch: DataFrame, batch_id: int) -> None:
        usable = batch.where(is_usable_id("msno") & is_usable_id("song_id"))
        sampled = train_sample(usable.select("msno", "song_id").distinct()).persist()
        known = pairs.read(batch_id, sampled).persist()
        fresh = sampled.join(known, ["msno", "song_id"], "left_anti").persist()
        added = added_shared(fresh, known, "song_id", "msno").persist()
        pairs.merge(batch_id, fresh)
        held.merge(batch_id, degrees(fresh, "song_id"))
        counts.merge(batch_id, added)
        changed = fresh.select(F.col("song_id").alias("neighbor_song_id")).distinct()
        naming = lists.read(batch_id).join(changed, "neighbor_song_id", "left_semi").select("song_id")
        again = added.select("song_id").unionByName(naming).distinct().persist()
        listeners = held.read(batch_id + 1).persist()
        others = listeners.select(F.col("song_id").alias("other_song_id"), F.col("d").alias("_do"))
        counted = counts.read(batch_id + 1, again).join(listeners, "song_id").join(others, "other_song_id")
        sim = counted.select("song_id", "other_song_id", quantized_cosine("shared", "d", "_do").alias("q"))
        lists.merge(batch_id, top_neighbors(sim, "song_id", "other_song_id", k).withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")))
        for done in (sampled, known, fresh, added, again, listeners):
            done.unpersist()

    return _start(read_stream(spark, source, LISTENS_SCHEMA, settings), process, settings, "song_neighbors")


def current_song_neighbors(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """The neighbour lists as the newest batch left them."""
    return _neighbor_lists(spark, settings).read().select(*NEIGHBOR_SCHEMA.fieldNames())
