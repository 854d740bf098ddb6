"""Recommendation lists straight from CSV feeds, without tables in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from encore.operators import listen_interactions, neighbor_table, recommend_item_based, recommend_user_based, train_sample, with_names
from encore.plans.pipeline import LIST_LENGTH, SONG_NEIGHBORS, USER_NEIGHBORS
from encore.plans.workspace import checkpoint_dir
from encore.sources import read_csv_columns, read_table, write_table

LOG_SCHEMA = StructType([StructField("msno", StringType()), StructField("song_id", StringType()), StructField("target", IntegerType())])
NAMES_SCHEMA = StructType([StructField("song_id", StringType()), StructField("name", StringType())])
NAMED_LISTS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("model", "msno", "song_id", "name")] + [StructField("score", DoubleType()), StructField("rank", IntegerType())]
)


def recommend_from_csv(spark: SparkSession, log_csv: str, songs_csv: str, lists_csv: str) -> DataFrame:
    """Write named user-based and item-based lists of every member as CSV
    and return them as written.

    The log needs the columns msno, song_id and target, one row per play;
    the catalogue song_id and name, one row per song. Columns are found by
    their header. Lists that are already at lists_csv are replaced.
    """
    checkpoint_dir(spark)
    plays = read_csv_columns(spark, log_csv, LOG_SCHEMA).withColumn("event_id", F.lit(None).cast(LongType()))
    train = train_sample(listen_interactions(plays)).select("msno", "song_id").checkpoint()
    lists = {
        "user_cf": recommend_user_based(train, neighbor_table(train, "msno", "song_id", USER_NEIGHBORS), n=LIST_LENGTH),
        "song_cf": recommend_item_based(train, neighbor_table(train, "song_id", "msno", SONG_NEIGHBORS).checkpoint(), n=LIST_LENGTH),
    }
    names = read_csv_columns(spark, songs_csv, NAMES_SCHEMA)
    user_cf, song_cf = (with_names(found, names).select(F.lit(model).alias("model"), "*") for model, found in lists.items())
    write_table(user_cf.unionByName(song_cf), lists_csv, "csv")
    return read_table(spark, lists_csv, NAMED_LISTS_SCHEMA, "csv")
