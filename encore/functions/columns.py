"""Deterministic column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and gives the same value on every executor,
under any partitioning and on every re-execution of a lost task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Similarities are published as integers of this scale divided back out,
# so sums of similarities are exact integer sums and ties are exact.
SIMILARITY_SCALE = 1_000_000_000

# The training sample keeps a pair when its hash is below 10% of 2^32.
SAMPLE_SEED = 42
TRAIN_FRACTION = 0.1


def sample_threshold(fraction: float = TRAIN_FRACTION) -> int:
    """Hash bound of a sample: floor(fraction * 2^32)."""
    return int(fraction * 2**32)


def seeded_hash(seed: int | str, *cols: Column | str) -> Column:
    """h(seed, a, b, ...): the first 8 hex digits of the MD5 of the
    arguments joined by '|', read as an unsigned 32-bit integer (bigint).

    h(42, 7, 9) hashes the text '42|7|9' and equals 272304778.
    """
    parts = [F.lit(str(seed))] + [F.col(c) if isinstance(c, str) else c for c in cols]
    text = F.concat_ws("|", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def is_usable_id(col: Column | str) -> Column:
    """An ID is usable when it is neither null nor the empty string.

    IDs are compared exactly as stored: no trimming or case folding.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(""))


def valid_target(col: Column | str = "target") -> Column:
    """The target when it is 0 or 1, else null (null, 2 and -1 are ignored)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(0, 1), c)


def quantized_cosine(shared: Column | str, deg_a: Column | str, deg_b: Column | str) -> Column:
    """q = floor(shared / sqrt(d(a) * d(b)) * 1e9 + 0.5) as bigint.

    Computed from integer counts in IEEE double precision, step by step,
    so the value is bit-identical across engines and partitionings.
    """
    s = F.col(shared) if isinstance(shared, str) else shared
    a = F.col(deg_a) if isinstance(deg_a, str) else deg_a
    b = F.col(deg_b) if isinstance(deg_b, str) else deg_b
    ratio = s.cast("double") / F.sqrt((a * b).cast("double"))
    return F.floor(ratio * F.lit(float(SIMILARITY_SCALE)) + F.lit(0.5)).cast("bigint")


def similarity_from_q(q: Column | str) -> Column:
    """Publish a quantised similarity (or a sum of them) as a double."""
    c = F.col(q) if isinstance(q, str) else q
    return c.cast("double") / F.lit(float(SIMILARITY_SCALE))


def q_from_similarity(sim: Column | str) -> Column:
    """Recover the integer q from a published similarity value."""
    c = F.col(sim) if isinstance(sim, str) else sim
    return F.floor(c * F.lit(float(SIMILARITY_SCALE)) + F.lit(0.5)).cast("bigint")


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp, independent of the
    session time zone (epoch arithmetic, not calendar truncation)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
