"""Stages of the recommender for one data folder, built lazily.

A Pipeline names the raw feeds of a data folder (listens, songs,
members, rec_requests as Parquet) and builds each stage on demand:
interactions, the training sample, dictionaries, the catalogue,
neighbour tables and ALS models. Stages that several jobs use are
written to the workspace, in a folder for the present content of their
feed, and read back with a declared schema, which also cuts the lineage
of the plans built on them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import (
    build_dictionary,
    catalog_current,
    cosine_pairs,
    encode,
    implicit_weights,
    in_train_sample,
    listen_interactions,
    neighbor_table,
    recommend_item_based,
    recommend_user_based,
    song_weights,
    train_sample,
)
from encore.operators import als as als_ops
from encore.plans.workspace import Workspace, feed_version
from encore.sources import (
    CATALOG_SCHEMA,
    DICTIONARY_SCHEMAS,
    ENCODED_SCHEMA,
    FACTORS_SCHEMA,
    INTERACTIONS_SCHEMA,
    LISTS_SCHEMA,
    NEIGHBOR_SCHEMAS,
    PAIRS_SCHEMA,
    SONG_WEIGHTS_SCHEMA,
    TRAIN_SCHEMA,
    WEIGHTED_SCHEMA,
    read_listens,
    read_members,
    read_requests,
    read_songs,
    read_table,
    write_table,
)
from encore.sources.tables import table_exists

USER_NEIGHBORS = 30
SONG_NEIGHBORS = 20
LIST_LENGTH = 20


class Pipeline:
    """Lazily built stages over the feeds in ``data_dir``.

    With ``until`` (UTC where it names no zone), the stages see only the
    listens that arrived before that time and are stored apart from those
    of the whole log.
    """

    def __init__(self, spark: SparkSession, data_dir: str, workspace: Workspace | None = None, until: datetime | None = None):
        self.spark = spark
        self.until = until if until is None or until.tzinfo else until.replace(tzinfo=timezone.utc)
        self.data_dir = data_dir.rstrip("/")
        self.ws = workspace or Workspace.for_data(spark, data_dir)
        self._versions: dict[str, str] = {}

    # Raw feeds -----------------------------------------------------------
    def feed_path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def listens(self, columns=None) -> DataFrame:
        listens = read_listens(self.spark, self.feed_path("listens"))
        if self.until is not None:
            listens = listens.where(F.col("arrival_time") < F.lit(self.until))
        return listens if columns is None else listens.select(*columns)

    def songs(self, columns=None) -> DataFrame:
        return read_songs(self.spark, self.feed_path("songs"), columns)

    def members(self, columns=None) -> DataFrame:
        return read_members(self.spark, self.feed_path("members"), columns)

    def requests(self, columns=None) -> DataFrame:
        return read_requests(self.spark, self.feed_path("rec_requests"), columns)

    # Derived stages (in-plan) ---------------------------------------------
    @cached_property
    def interactions(self) -> DataFrame:
        """Interactions, stored once for all jobs: nearly every later stage
        reads them, and the stored table keeps the listen log from being
        scanned and aggregated again."""
        return self._stage(
            "interactions",
            lambda: listen_interactions(self.listens(["event_id", "msno", "song_id", "target"])),
            INTERACTIONS_SCHEMA,
        )

    @cached_property
    def train(self) -> DataFrame:
        return train_sample(self.interactions).select("msno", "song_id", "target")

    @cached_property
    def user_dictionary(self) -> DataFrame:
        return build_dictionary(self.interactions, "msno")

    @cached_property
    def song_dictionary(self) -> DataFrame:
        return build_dictionary(self.interactions, "song_id")

    @cached_property
    def catalog(self) -> DataFrame:
        return catalog_current(self.songs())

    def user_similarity(self, source: DataFrame | None = None) -> DataFrame:
        df = self.train if source is None else source
        return cosine_pairs(df, "msno", "song_id", "other_msno")

    def song_similarity(self, source: DataFrame | None = None) -> DataFrame:
        df = self.train if source is None else source
        return cosine_pairs(df, "song_id", "msno", "other_song_id")

    def compute_user_neighbors(self, source: DataFrame | None = None, k: int = USER_NEIGHBORS) -> DataFrame:
        df = self.train if source is None else source
        return neighbor_table(df, "msno", "song_id", k)

    def compute_song_neighbors(self, source: DataFrame | None = None, k: int = SONG_NEIGHBORS, include_self: bool = True) -> DataFrame:
        df = self.train if source is None else source
        return neighbor_table(df, "song_id", "msno", k, include_self)

    # Stored stages ---------------------------------------------------------
    def _version(self, feed: str) -> str:
        if feed not in self._versions:
            self._versions[feed] = feed_version(self.spark, self.feed_path(feed))
        return self._versions[feed]

    def stage_path(self, name: str, feed: str = "listens") -> str:
        """Where a stage built from the present content of a feed lies."""
        until = f"-until-{self.until.astimezone(timezone.utc):%Y%m%dT%H%M%S.%f}" if feed == "listens" and self.until else ""
        return self.ws.path(f"{feed}-{self._version(feed)}{until}/{name}")

    def _stage(self, name: str, build: Callable[[], DataFrame], schema, feed: str = "listens") -> DataFrame:
        """The stored stage table of the feed's present content.

        It is built and written only where it is missing. A feed that has
        changed gives all its stages new folders, so they are rebuilt
        together, and readers of the older ones keep their files.
        """
        path = self.stage_path(name, feed)
        if not table_exists(self.spark, path):
            write_table(build(), path)
        return read_table(self.spark, path, schema)

    def stored_catalog(self) -> DataFrame:
        return self._stage("catalog", lambda: self.catalog, CATALOG_SCHEMA, "songs")

    def stored_dictionaries(self) -> tuple[DataFrame, DataFrame]:
        return (
            self._stage("user_dictionary", lambda: self.user_dictionary, DICTIONARY_SCHEMAS["msno"]),
            self._stage("song_dictionary", lambda: self.song_dictionary, DICTIONARY_SCHEMAS["song_id"]),
        )

    def stored_interactions(self) -> DataFrame:
        """The interactions with their dictionary indices, the training sample marked."""
        return self._stage(
            "encoded_interactions",
            lambda: encode(self.interactions.select("msno", "song_id", "target"), *self.stored_dictionaries()).select(
                "msno", "song_id", "user_index", "song_index", "target", in_train_sample().alias("in_train")
            ),
            ENCODED_SCHEMA,
        )

    def stored_train(self) -> DataFrame:
        return self._stage("train", lambda: self.train, TRAIN_SCHEMA)

    def prepare(self) -> DataFrame:
        """Store the encoded interactions, the training sample and both
        dictionaries; return the encoded table as stored."""
        self.stored_train()
        return self.stored_interactions()

    def stored_user_neighbors(self, full_log: bool = False) -> DataFrame:
        name, source = ("user_neighbors_full_log", self.interactions) if full_log else ("user_neighbors", None)
        return self._stage(name, lambda: self.compute_user_neighbors(source), NEIGHBOR_SCHEMAS["msno"])

    def stored_song_neighbors(self, full_log: bool = False) -> DataFrame:
        name, source = ("song_neighbors_full_log", self.interactions) if full_log else ("song_neighbors", None)
        return self._stage(name, lambda: self.compute_song_neighbors(source), NEIGHBOR_SCHEMAS["song_id"])

    def stored_song_weights(self, full_log: bool = False) -> DataFrame:
        """How strongly each song's stored neighbours predict it."""
        name, source = ("song_weights_full_log", lambda: self.interactions) if full_log else ("song_weights", self.stored_train)
        return self._stage(name, lambda: song_weights(source(), self.stored_song_neighbors(full_log)), SONG_WEIGHTS_SCHEMA)

    def stored_weighted_sample(self) -> DataFrame:
        return self._stage("weighted_sample", lambda: implicit_weights(self.train, *self.stored_dictionaries()), WEIGHTED_SCHEMA)

    def stored_user_cf_lists(self) -> DataFrame:
        """The user-based lists of every training member."""
        return self._stage(
            "user_cf_lists", lambda: recommend_user_based(self.stored_train(), self.stored_user_neighbors(), n=LIST_LENGTH), LISTS_SCHEMA
        )

    def stored_song_cf_lists(self) -> DataFrame:
        """The item-based lists of every training member."""
        return self._stage(
            "song_cf_lists", lambda: recommend_item_based(self.stored_train(), self.stored_song_neighbors(), n=LIST_LENGTH), LISTS_SCHEMA
        )

    def stored_lists(self) -> dict[str, DataFrame]:
        """Both neighbourhood models' lists for every training member, by model."""
        return {"user_cf": self.stored_user_cf_lists(), "song_cf": self.stored_song_cf_lists()}

    def stored_future(self, everything: DataFrame) -> DataFrame:
        """The pairs of a longer log that these stages' log does not hold."""
        own = self.interactions.select("msno", "song_id")
        return self._stage("future_pairs", lambda: everything.join(own, ["msno", "song_id"], "left_anti"), PAIRS_SCHEMA)

    def stored_weighted_log(self) -> DataFrame:
        """The ALS input over all interactions instead of the sample."""
        pairs = self.interactions.select("msno", "song_id", "target")
        return self._stage("weighted_log", lambda: implicit_weights(pairs, *self.stored_dictionaries()), WEIGHTED_SCHEMA)

    # ALS -------------------------------------------------------------------
    def saved_als(self, name: str = "als_sample", spark: SparkSession | None = None):
        """Load the model saved for the present log: (model, users, songs).
        Never fits; a missing or incomplete model is an error."""
        return als_ops.load_als(spark or self.spark, self.stage_path(name))

    def stored_new_members(self, name: str = "als_sample") -> tuple[DataFrame, DataFrame]:
        """Vectors for the members without training rows under the saved
        model, stored per saved version of it, and the model's own vectors."""
        model, users, songs = self.saved_als(name)
        version = als_ops.saved_version(self.spark, self.stage_path(name))

        def build() -> DataFrame:
            newcomers = self.interactions.join(self.train.select("msno").distinct(), "msno", "left_anti")
            return als_ops.fold_in(model, songs, newcomers.select("msno", "song_id", (F.col("target") + 1).alias("weight")))

        return self._stage(f"{name}_new_members-{version}", build, FACTORS_SCHEMA), als_ops.factor_table(model, users, songs)

    def als_model(self, retrain: bool = False, name: str = "als_sample", full_log: bool = False):
        """Load the model saved for the present log, or fit and save one
        when none exists or retraining is requested: (model, users, songs)."""
        if retrain or not als_ops.saved_model_exists(self.spark, self.stage_path(name)):
            users, songs = self.stored_dictionaries()
            pairs = self.interactions.select("msno", "song_id", "target") if full_log else self.train
            weighted = implicit_weights(pairs, users, songs)
            model = als_ops.fit_als(weighted, num_blocks=als_ops.blocks_for(pairs.count()))
            als_ops.save_als(model, users, songs, self.stage_path(name), overwrite=True)
        return self.saved_als(name)
