"""Streaming jobs fed in several files, stopped and restarted, give the
same tables as the batch jobs over the whole feed."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from encore.operators import dedupe_listens, listen_interactions
from encore.plans import batch
from encore.sources import read_listens
from encore.streaming.jobs import (
    StreamSettings,
    current_interactions,
    current_song_neighbors,
    hourly_song_plays,
    ingest_listens,
    ingested_listens,
    interactions_upsert,
    run_to_end,
    song_neighbors,
    song_plays_hourly,
)


@pytest.fixture(scope="module")
def feed(spark, sf001):
    """The listen log cut into arrival-ordered parts, written as separate
    files into a fresh folder; half are exposed first, the rest later."""
    root = tempfile.mkdtemp(prefix="encore-stream-")
    src, later = os.path.join(root, "src"), os.path.join(root, "later")
    os.makedirs(src)
    os.makedirs(later)
    table = pq.read_table(os.path.join(sf001, "listens.parquet"))
    parts = [table.slice(i, 2500) for i in range(0, table.num_rows, 2500)]
    for i, part in enumerate(parts):
        target = src if i < len(parts) // 2 else later
        pq.write_table(part, os.path.join(target, f"part-{i:03d}.parquet"))
    return root, src, later


def _release(src, later):
    for name in sorted(os.listdir(later)):
        os.rename(os.path.join(later, name), os.path.join(src, name))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streams_survive_a_restart(spark, feed, sf001):
    root, src, later = feed
    starts = {
        "ingest": lambda s: ingest_listens(spark, src, s),
        "upsert": lambda s: interactions_upsert(spark, src, s),
        "hourly": lambda s: song_plays_hourly(spark, src, s),
        "neighbors": lambda s: song_neighbors(spark, src, s),
    }
    settings = {}
    first = {name: StreamSettings(os.path.join(root, name), max_files_per_trigger=1, blocks=4) for name in starts}
    for name, start in starts.items():
        run_to_end(start(first[name]))
    _release(src, later)
    # Each job restarts from its own checkpoint after the stop.
    for name, start in starts.items():
        run_to_end(start(first[name]))
        settings[name] = first[name]

    listens = read_listens(spark, os.path.join(sf001, "listens.parquet"))
    usable = listens.where("msno is not null and msno <> '' and song_id is not null and song_id <> ''")
    assert _rows(ingested_listens(spark, settings["ingest"])) == _rows(dedupe_listens(usable))

    up = current_interactions(spark, settings["upsert"]).select("msno", "song_id", "target", "plays")
    assert _rows(up) == _rows(listen_interactions(listens))

    nb = current_song_neighbors(spark, settings["neighbors"])
    assert _rows(nb) == _rows(batch.build_song_neighbors(spark, sf001))

    hourly = hourly_song_plays(spark, settings["hourly"])
    assert hourly.count() > 0
    assert hourly.where("listeners > plays or listeners < 0 or plays < 1").count() == 0
    assert hourly.select("song_id", "window_start").distinct().count() == hourly.count()


def test_hourly_counts_do_not_depend_on_batching(spark, sf001):
    root = tempfile.mkdtemp(prefix="encore-hourly-")
    one = StreamSettings(os.path.join(root, "one"))
    run_to_end(song_plays_hourly(spark, os.path.join(sf001, "listens.parquet"), one))
    whole = _rows(hourly_song_plays(spark, one))
    src = os.path.join(root, "src")
    os.makedirs(src)
    table = pq.read_table(os.path.join(sf001, "listens.parquet"))
    for i in range(0, table.num_rows, 4000):
        pq.write_table(table.slice(i, 4000), os.path.join(src, f"p{i:06d}.parquet"))
    many = StreamSettings(os.path.join(root, "many"), max_files_per_trigger=1, blocks=4)
    run_to_end(song_plays_hourly(spark, src, many))
    assert _rows(hourly_song_plays(spark, many)) == whole


def test_rerunning_a_stream_adds_nothing(spark, sf001):
    first = batch.dedupe_listens(spark, sf001)
    from encore.plans import streams

    a = streams.stream_ingest_listens(spark, sf001)
    n = a.count()
    b = streams.stream_ingest_listens(spark, sf001)
    assert b.count() == n
    assert n <= first.count()


def test_a_replayed_batch_changes_nothing(spark, sf001):
    """Remove the commit of the last batch, as a crash between writing and
    committing would leave it, and restart: Spark replays that batch and
    every output must stay the same."""
    root = tempfile.mkdtemp(prefix="encore-replay-")
    src = os.path.join(root, "src")
    os.makedirs(src)
    table = pq.read_table(os.path.join(sf001, "listens.parquet"))
    for i in range(0, table.num_rows, 5000):
        pq.write_table(table.slice(i, 5000), os.path.join(src, f"p{i:06d}.parquet"))
    jobs = {
        "ingest": (ingest_listens, ingested_listens, "ingest_listens"),
        "upsert": (interactions_upsert, current_interactions, "interactions_upsert"),
        "hourly": (song_plays_hourly, hourly_song_plays, "song_plays_hourly"),
        "neighbors": (song_neighbors, current_song_neighbors, "song_neighbors"),
    }
    for name, (start, result, ckpt) in jobs.items():
        s = StreamSettings(os.path.join(root, name), max_files_per_trigger=1, blocks=4)
        run_to_end(start(spark, src, s))
        before = _rows(result(spark, s))
        commits = os.path.join(s.path(f"_checkpoints/{ckpt}"), "commits")
        last = max(int(f) for f in os.listdir(commits) if f.isdigit())
        for leftover in (str(last), f".{last}.crc"):
            if os.path.exists(os.path.join(commits, leftover)):
                os.remove(os.path.join(commits, leftover))
        run_to_end(start(spark, src, s))
        assert os.path.exists(os.path.join(commits, str(last)))
        assert _rows(result(spark, s)) == before, name


def test_files_out_of_order_and_random_ids_give_the_batch_result(spark, sf001, tmp_path):
    """Files come newest first, and event IDs are spread over all 64 bits."""
    listens = read_listens(spark, os.path.join(sf001, "listens.parquet")).withColumn("event_id", F.xxhash64("event_id"))
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    listens.orderBy("arrival_time").coalesce(1).write.parquet(str(tmp_path / "whole"))
    spark.conf.unset("spark.sql.parquet.outputTimestampType")
    table = pq.read_table(str(tmp_path / "whole"))
    src = tmp_path / "src"
    src.mkdir()
    starts = range(0, table.num_rows, 5000)
    for age, start in enumerate(reversed(starts)):
        path = src / f"p{start:06d}.parquet"
        pq.write_table(table.slice(start, 5000), path)
        os.utime(path, (1_000_000_000 + age, 1_000_000_000 + age))
    one, many = StreamSettings(str(tmp_path / "one")), StreamSettings(str(tmp_path / "many"), max_files_per_trigger=1, blocks=4)
    run_to_end(song_plays_hourly(spark, str(tmp_path / "whole"), one))
    run_to_end(song_plays_hourly(spark, str(src), many))
    assert _rows(hourly_song_plays(spark, many)) == _rows(hourly_song_plays(spark, one))
    many = StreamSettings(str(tmp_path / "more"), max_files_per_trigger=1, blocks=4)
    run_to_end(ingest_listens(spark, str(src), many))
    usable = listens.where("msno is not null and msno <> '' and song_id is not null and song_id <> ''")
    assert _rows(ingested_listens(spark, many)) == _rows(dedupe_listens(usable))
    blocks = [name for name in os.listdir(many.path("_seen_events")) if name.startswith("event_block=")]
    assert len(blocks) <= 16
