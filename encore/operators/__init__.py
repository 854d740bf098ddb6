"""DataFrame-in, DataFrame-out operators."""

from encore.operators.interactions import (
    binary_weights,
    implicit_weights,
    in_train_sample,
    listen_interactions,
    train_sample,
    usable_listens,
)
from encore.operators.dictionary import build_dictionary, decode, encode
from encore.operators.catalog import catalog_current, missing_from_catalog, with_names
from encore.operators.similarity import (
    added_shared,
    capped_features,
    cosine_pairs,
    degrees,
    l2_normalize,
    nearest_neighbors,
    neighbor_table,
    top_neighbors,
)
from encore.operators.recommend import (
    exclude_seen,
    explain_item_based,
    history,
    item_based_candidates,
    popular_unheard,
    recommend_item_based,
    recommend_user_based,
    scored,
    top_n,
    user_based_candidates,
)
from encore.operators.quality import dedupe_listens, validate_listens
from encore.operators.profile import approx_song_listeners, degree_quantiles, interaction_profile, song_popularity
from encore.operators.serving import (
    answer_requests,
    answerable_requests,
    cold_requests,
    distinct_requests,
    rank_candidates,
    request_histories,
)
from encore.operators.sessions import next_items, transitions
from encore.operators.song_weights import song_weights, weighted_lists
from encore.operators.variety import varied_lists

__all__ = [name for name in dir() if not name.startswith("_")]
