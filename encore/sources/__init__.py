"""Typed readers and writers for the raw feeds and the stored stage tables."""

from encore.sources.schemas import (
    LISTENS_SCHEMA,
    SONGS_SCHEMA,
    SONG_WEIGHTS_SCHEMA,
    MEMBERS_SCHEMA,
    REQUESTS_SCHEMA,
    INTERACTIONS_SCHEMA,
    TRAIN_SCHEMA,
    ENCODED_SCHEMA,
    DICTIONARY_SCHEMAS,
    WEIGHTED_SCHEMA,
    NEIGHBOR_SCHEMAS,
    CATALOG_SCHEMA,
    FACTORS_SCHEMA,
    LISTS_SCHEMA,
    PAIRS_SCHEMA,
)
from encore.sources.tables import (
    import_csv_feeds,
    read_listens,
    read_songs,
    read_members,
    read_requests,
    read_interactions,
    read_catalog,
    read_table,
    read_csv_columns,
    write_table,
    table_exists,
)

__all__ = [
    "LISTENS_SCHEMA",
    "SONGS_SCHEMA",
    "SONG_WEIGHTS_SCHEMA",
    "MEMBERS_SCHEMA",
    "REQUESTS_SCHEMA",
    "INTERACTIONS_SCHEMA",
    "TRAIN_SCHEMA",
    "ENCODED_SCHEMA",
    "DICTIONARY_SCHEMAS",
    "WEIGHTED_SCHEMA",
    "NEIGHBOR_SCHEMAS",
    "CATALOG_SCHEMA",
    "FACTORS_SCHEMA",
    "LISTS_SCHEMA",
    "PAIRS_SCHEMA",
    "import_csv_feeds",
    "read_listens",
    "read_songs",
    "read_members",
    "read_requests",
    "read_interactions",
    "read_catalog",
    "read_table",
    "read_csv_columns",
    "write_table",
    "table_exists",
]
