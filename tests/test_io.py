"""Stored tables read back exactly, in Parquet and CSV."""

import os
import tempfile

from pyspark.sql import functions as F

from encore.sources import NEIGHBOR_SCHEMAS, read_table, write_table
from encore.sources.schemas import DICTIONARY_SCHEMAS


def _tmp(name):
    return os.path.join(tempfile.mkdtemp(prefix="encore-io-"), name)


def test_neighbour_table_round_trips_in_both_formats(spark):
    schema = NEIGHBOR_SCHEMAS["song_id"]
    rows = [("s1", "s2", 0.5, 1), ("s1", "s3", 9.5e-4, 2), ("s, \"quoted\"", "歌 名", 1.0, 1)]
    df = spark.createDataFrame(rows, schema)
    for fmt in ("parquet", "csv"):
        path = _tmp(f"nb.{fmt}")
        write_table(df, path, fmt)
        write_table(df, path, fmt)  # writing again replaces, never appends
        back = read_table(spark, path, schema, fmt)
        assert sorted(back.collect()) == sorted(df.collect())
        top = back.where(F.col("song_id") == "s1").orderBy(F.col("similarity").desc()).first()
        assert top.neighbor_song_id == "s2"


def test_csv_indices_written_as_doubles_read_as_integers(spark):
    path = _tmp("dict.csv")
    with open(path, "w") as f:
        f.write("msno,idx,n_rows\nm1,12.0,3.0\nm2,0.0,5\n")
    back = read_table(spark, path, DICTIONARY_SCHEMAS["msno"], "csv")
    assert sorted((r.msno, r.idx, r.n_rows) for r in back.collect()) == [("m1", 12, 3), ("m2", 0, 5)]


def test_names_with_commas_quotes_and_scripts_survive_csv(spark):
    from encore.sources.schemas import CATALOG_SCHEMA

    # Made-up catalogue rows for the test.
    rows = [("a", ' Intro, "live" ', None, None, None, None, None, None), ("b", "노래 / 歌 / うた", None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, CATALOG_SCHEMA)
    path = _tmp("cat.csv")
    write_table(df, path, "csv", single_file=True)
    back = read_table(spark, path, CATALOG_SCHEMA, "csv")
    assert sorted((r.song_id, r.name) for r in back.collect()) == [("a", ' Intro, "live" '), ("b", "노래 / 歌 / うた")]


def test_empty_table_keeps_its_columns(spark):
    schema = NEIGHBOR_SCHEMAS["msno"]
    path = _tmp("empty")
    write_table(spark.createDataFrame([], schema), path)
    back = read_table(spark, path, schema)
    assert back.count() == 0 and back.schema == schema


def test_neighbors_roundtrip_job_equals_computed_table(spark, sf0001):
    from encore.plans import batch
    from encore.plans.pipeline import Pipeline

    back = batch.neighbors_roundtrip(spark, sf0001)
    dtypes, first = dict(back.dtypes), sorted(back.collect())
    # Writing again replaces the stored copy instead of adding to it.
    again = sorted(batch.neighbors_roundtrip(spark, sf0001).collect())
    computed = Pipeline(spark, sf0001).compute_song_neighbors()
    assert first == sorted(computed.collect()) == again
    assert dtypes == {"song_id": "string", "neighbor_song_id": "string", "similarity": "double", "rank": "int"}


def test_jobs_store_their_tables(spark, sf0001):
    from encore.plans import batch
    from encore.plans.pipeline import Pipeline
    from encore.sources import DICTIONARY_SCHEMAS, LISTENS_SCHEMA, TRAIN_SCHEMA, WEIGHTED_SCHEMA
    from encore.sources.tables import table_exists

    p = Pipeline(spark, sf0001)
    encoded = batch.prepare_listens(spark, sf0001)
    n_train = encoded.where("in_train").count()
    assert read_table(spark, p.stage_path("train"), TRAIN_SCHEMA).count() == n_train
    users = read_table(spark, p.stage_path("user_dictionary"), DICTIONARY_SCHEMAS["msno"])
    assert sorted(r.idx for r in users.collect()) == list(range(users.count()))
    weighted = batch.prepare_als_weights(spark, sf0001)
    assert weighted.count() == n_train
    assert read_table(spark, p.stage_path("weighted_sample"), WEIGHTED_SCHEMA).count() == n_train
    bad = batch.validate_listens(spark, sf0001)
    clean = read_table(spark, p.ws.path("validated_listens"), LISTENS_SCHEMA)
    total = spark.read.parquet(f"{sf0001}/listens.parquet").count()
    assert clean.count() + bad.count() == total
    batch.catalog_current(spark, sf0001)
    batch.build_user_neighbors(spark, sf0001)
    batch.build_song_neighbors(spark, sf0001)
    for name, feed in (("catalog", "songs"), ("user_neighbors", "listens"), ("song_neighbors", "listens")):
        assert table_exists(spark, p.stage_path(name, feed))


def test_csv_feeds_import_without_any_change(spark):
    from datetime import datetime

    from encore.sources import LISTENS_SCHEMA, SONGS_SCHEMA, import_csv_feeds

    folder = _tmp("feeds")
    # Made-up feed rows for the test.
    at = datetime(2026, 3, 1, 12, 30, 15, 123456)
    names = ["", None, '""', '"', "\\", '\\"', " a ", "line\nbreak", "return\r\nhere", "a,b", "歌 노래", "null", "#"]
    songs = spark.createDataFrame([(f"s{i}", name, name, None, "", 2**62 + i, -1, at) for i, name in enumerate(names)] * 2, SONGS_SCHEMA)
    listens = spark.createDataFrame([(-(2**63) + i, name, "s1", None, "", name, 1, None, at) for i, name in enumerate(names)], LISTENS_SCHEMA)
    write_table(songs, f"{folder}/songs.csv", "csv")
    write_table(listens, f"{folder}/listens.csv", "csv")
    back = import_csv_feeds(spark, f"{folder}/listens.csv", f"{folder}/songs.csv", f"{folder}/data")
    assert back.schema == SONGS_SCHEMA
    assert sorted(map(str, back.collect())) == sorted(map(str, songs.collect()))
    assert sorted(map(str, spark.read.parquet(f"{folder}/data/listens.parquet").collect())) == sorted(map(str, listens.collect()))
