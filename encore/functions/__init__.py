"""Column expressions shared by the operators."""

from encore.functions.columns import (
    SIMILARITY_SCALE,
    SAMPLE_SEED,
    TRAIN_FRACTION,
    is_usable_id,
    quantized_cosine,
    sample_threshold,
    seeded_hash,
    similarity_from_q,
    q_from_similarity,
    valid_target,
    hour_start,
)

__all__ = [
    "SIMILARITY_SCALE",
    "SAMPLE_SEED",
    "TRAIN_FRACTION",
    "is_usable_id",
    "quantized_cosine",
    "sample_threshold",
    "seeded_hash",
    "similarity_from_q",
    "q_from_similarity",
    "valid_target",
    "hour_start",
]
