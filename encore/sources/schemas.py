"""Declared schemas of every table encore reads or writes.

Tables are always read with one of these, never by inference, so a
stored similarity stays a double and a rank stays an integer whatever
the file format.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw feeds.
LISTENS_SCHEMA = _schema(
    ("event_id", LongType()),
    ("msno", StringType()),
    ("song_id", StringType()),
    ("source_system_tab", StringType()),
    ("source_screen_name", StringType()),
    ("source_type", StringType()),
    ("target", IntegerType()),
    ("event_time", TimestampType()),
    ("arrival_time", TimestampType()),
)

SONGS_SCHEMA = _schema(
    ("song_id", StringType()),
    ("name", StringType()),
    ("artist_name", StringType()),
    ("isrc", StringType()),
    ("genre_ids", StringType()),
    ("song_length_ms", LongType()),
    ("language", IntegerType()),
    ("updated_at", TimestampType()),
)

MEMBERS_SCHEMA = _schema(
    ("msno", StringType()),
    ("city", IntegerType()),
    ("bd", IntegerType()),
    ("gender", StringType()),
    ("registered_via", IntegerType()),
    ("registration_date", DateType()),
    ("expiration_date", DateType()),
)

REQUESTS_SCHEMA = _schema(
    ("request_id", LongType()),
    ("msno", StringType()),
    ("requested_at", TimestampType()),
    ("n", IntegerType()),
)

# Stage tables.
INTERACTIONS_SCHEMA = _schema(
    ("msno", StringType()),
    ("song_id", StringType()),
    ("target", IntegerType()),
    ("plays", LongType()),
)

TRAIN_SCHEMA = _schema(
    ("msno", StringType()),
    ("song_id", StringType()),
    ("target", IntegerType()),
)

ENCODED_SCHEMA = _schema(
    ("msno", StringType()),
    ("song_id", StringType()),
    ("user_index", IntegerType()),
    ("song_index", IntegerType()),
    ("target", IntegerType()),
    ("in_train", BooleanType()),
)

DICTIONARY_SCHEMAS = {
    "msno": _schema(("msno", StringType()), ("idx", IntegerType()), ("n_rows", LongType())),
    "song_id": _schema(("song_id", StringType()), ("idx", IntegerType()), ("n_rows", LongType())),
}

WEIGHTED_SCHEMA = _schema(
    ("msno", StringType()),
    ("song_id", StringType()),
    ("user_index", IntegerType()),
    ("song_index", IntegerType()),
    ("weight", FloatType()),
)

NEIGHBOR_SCHEMAS = {
    "msno": _schema(
        ("msno", StringType()),
        ("neighbor_msno", StringType()),
        ("similarity", DoubleType()),
        ("rank", IntegerType()),
    ),
    "song_id": _schema(
        ("song_id", StringType()),
        ("neighbor_song_id", StringType()),
        ("similarity", DoubleType()),
        ("rank", IntegerType()),
    ),
}

SONG_WEIGHTS_SCHEMA = _schema(
    ("song_id", StringType()),
    ("neighbor_song_id", StringType()),
    ("weight", DoubleType()),
)

PAIRS_SCHEMA = _schema(
    ("msno", StringType()),
    ("song_id", StringType()),
)

LISTS_SCHEMA = _schema(
    ("msno", StringType()),
    ("song_id", StringType()),
    ("score", DoubleType()),
    ("rank", IntegerType()),
)

CATALOG_SCHEMA = SONGS_SCHEMA

FACTORS_SCHEMA = _schema(
    ("kind", StringType()),
    ("id", StringType()),
    ("features", ArrayType(FloatType())),
)
