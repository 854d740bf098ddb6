"""Streaming jobs over a data folder, each a function of (spark, data_dir).

Each job streams its feed from data_dir until the current input is
consumed and returns the resulting table. Output and progress live in
the workspace, so calling a job again resumes where it stopped: rows
already processed are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.plans.pipeline import Pipeline
from encore.streaming.jobs import (
    StreamSettings,
    current_interactions,
    current_song_neighbors,
    hourly_song_plays,
    ingest_listens,
    ingested_listens,
    interactions_upsert,
    run_to_end,
    serve_requests_song_cf,
    song_neighbors,
    song_plays_hourly,
    streamed_answers,
)


def _settings(p: Pipeline, name: str) -> StreamSettings:
    return StreamSettings(p.ws.path(f"streams/{name}"))


def stream_ingest_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listen log into a de-duplicated listen table."""
    p = Pipeline(spark, data_dir)
    s = _settings(p, "ingest_listens")
    run_to_end(ingest_listens(spark, p.feed_path("listens"), s))
    return ingested_listens(spark, s)


def stream_song_plays_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly play and listener counts per song."""
    p = Pipeline(spark, data_dir)
    s = _settings(p, "song_plays_hourly")
    run_to_end(song_plays_hourly(spark, p.feed_path("listens"), s))
    return hourly_song_plays(spark, s)


def stream_interactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listens into the interactions table, merging each batch."""
    p = Pipeline(spark, data_dir)
    s = _settings(p, "interactions_upsert")
    run_to_end(interactions_upsert(spark, p.feed_path("listens"), s))
    return current_interactions(spark, s)


def stream_serve_requests_song_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer streamed requests from the stored song neighbour table."""
    p = Pipeline(spark, data_dir)
    train = p.stored_train()
    neighbors = p.stored_song_neighbors()
    catalog = p.stored_catalog()
    s = _settings(p, "serve_requests_song_cf")
    run_to_end(serve_requests_song_cf(spark, p.feed_path("rec_requests"), train, neighbors, catalog, s))
    return streamed_answers(spark, s)


def stream_song_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the song neighbour table current from streamed listens."""
    p = Pipeline(spark, data_dir)
    s = _settings(p, "song_neighbors")
    run_to_end(song_neighbors(spark, p.feed_path("listens"), s))
    return current_song_neighbors(spark, s)
