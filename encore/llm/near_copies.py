"""Link documents whose SimHash fingerprints differ in a few bits only.

Cut into six parts, fingerprints within three bits agree in at least three of
them. So those that agree in any three parts, some 32 bits, are compared, all
with all, in tiles of consecutive fingerprints: exclusive-or, then a count of
the bits. Within a group they are ordered by their own number of set bits, and
a pair of tiles whose numbers lie further apart than the radius is passed over
unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.shared import attach, bound_text_batches, hot_threshold, keep, text_or_empty

#: Fingerprints compared with each other at once, and those of one shared word that a task compares before it is split.
TILE = 256
SPLIT_ABOVE = 20_000
SEED = 42
#: Links gathered before they are reduced to one per fingerprint.
PENDING_LINKS = 1_000_000


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles; zero without any words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), ">u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 8192):
        ones += np.unpackbits(hashes[at : at + 8192].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def reduce_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one from each linked value to the smallest that it reaches."""
    values, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(values))
    while True:
        before = least.copy()
        lower = np.minimum(least[left], least[right])
        np.minimum.at(least, least[left], lower)
        np.minimum.at(least, least[right], lower)
        least = least[least]
        if np.array_equal(before, least):
            break
    moved = least != np.arange(len(values))
    return values[moved], values[least[moved]]


def compare_tiles(group: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same group that differ in at most `radius` bits."""
    bits = np.bitwise_count(prints).astype(np.int16)
    order = np.lexsort((bits, group))
    group, prints, bits = group[order], prints[order], bits[order]
    found_a, found_b, pending = [], [], 0
    for i in range(0, len(prints), TILE):
        end = min(i + TILE, len(prints)) - 1
        for j in range(i, len(prints), TILE):
            if group[j] > group[end]:
                break
            last = min(j + TILE, len(prints)) - 1
            if group[i] == group[last] and bits[j] - bits[end] > radius:
                break
            near = np.bitwise_count(prints[i : end + 1, None] ^ prints[None, j : last + 1]) <= radius
            near &= group[i : end + 1, None] == group[None, j : last + 1]
            x, y = np.nonzero(np.triu(near, 1) if i == j else near)
            found_a.append(prints[i + x])
            found_b.append(prints[j + y])
            pending += len(x)
            if pending > PENDING_LINKS:
                a, b = reduce_links(np.concatenate(found_a), np.concatenate(found_b))
                found_a, found_b, pending = [a], [b], 0
    none = np.zeros(0, prints.dtype)
    return reduce_links(np.concatenate([none, *found_a]), np.concatenate([none, *found_b]))


def shared_bits(radius: int) -> list[int]:
    """Masks of which fingerprints within `radius` bits agree in one at least.

    Of twice as many parts as bits may differ, half stay equal.
    """
    parts = max(1, 2 * radius)
    borders = [64 * i // parts for i in range(parts + 1)]
    bits = [(1 << end) - (1 << start) for start, end in zip(borders, borders[1:])]
    masks = [sum(chosen) for chosen in combinations(bits, max(1, radius))]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def fingerprint_links(prints: DataFrame, n_prints: int, radius: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within `radius` bits of each other; `prints` has distinct values of `print`.

    A shared word (the bits of some parts) that very many fingerprints have
    is split: they are dealt into cells by their number of set bits, and each
    cell meets those within the radius.
    """
    masks = shared_bits(radius)
    word = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), F.col("print").bitwiseAND(F.lit(mask)).alias("value")) for i, mask in enumerate(masks)]))
    entries = prints.select("print", word.alias("word"))
    words = len(masks)
    # At most a million words can exceed this.
    hot_above = max(SPLIT_ABOVE, words * n_prints // 1_000_000)
    hot = entries.groupBy("word").count().filter(F.col("count") > hot_above)
    parts = F.ceil(F.col("count") / (8 * SPLIT_ABOVE)).cast("int")
    marked = entries.join(F.broadcast(hot.select(F.col("word").alias("hot_word"), parts.alias("parts"))), F.col("word") == F.col("hot_word"), "left")
    own = F.struct(F.bit_count("print").alias("bits"), F.pmod(F.xxhash64("print"), F.coalesce("parts", F.lit(1))).cast("int").alias("part"))
    others = F.flatten(
        F.transform(
            F.sequence(F.bit_count("print") - radius, F.bit_count("print") + radius),
            lambda bits: F.transform(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1), lambda part: F.struct(bits.alias("bits"), part.alias("part"))),
        )
    )
    pairs = F.transform(others, lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    no_pair = F.array(F.lit(None).cast("struct<low: struct<bits: int, part: int>, high: struct<bits: int, part: int>>"))
    cells = marked.select("print", F.xxhash64("word").alias("word_id"), F.explode(F.when(F.col("parts").isNull(), no_pair).otherwise(pairs)).alias("cell"))
    grouped = cells.select(F.xxhash64("word_id", "cell").alias("group"), "print")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column("group").to_numpy(), b.column("print").to_numpy()) for b in batches]
        if held:
            group, prints = (np.concatenate(column) for column in zip(*held))
            a, b = compare_tiles(group, prints.view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    tasks = max(8, words * n_prints // 500_000)
    return grouped.repartition(tasks, "group").mapInArrow(link, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """The connected components of `links` (a, b): one row (node, root) for each linked value, root the smallest.

    Each round links every node's larger neighbours, then its smaller ones,
    to the smallest of them, until nothing changes. Rounds grow with the
    logarithm of the longest chain.
    """
    links = keep(links.filter("a != b").distinct())
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = keep(to_smallest(both, F.col("b") > F.col("a")))
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        smaller = keep(to_smallest(down, F.lit(True)))
        if same_rows(links, smaller):
            return smaller.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = smaller


def to_smallest(links: DataFrame, moved: Column) -> DataFrame:
    """Link each node a, and those neighbours b for which `moved` holds, to the smallest value among a and its neighbours."""
    least = keep(links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"), F.count("*").alias("n")))
    found = attach(links, least, "a", "least", "n", F.xxhash64("a", "b"), hot_threshold(least.agg(F.sum("n")).first()[0] or 0))
    own = least.select("a", F.col("least").alias("b"))
    return found.filter(moved).select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).filter("a != b").distinct()


def same_rows(x: DataFrame, y: DataFrame) -> bool:
    digest = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    return x.agg(*digest).first() == y.agg(*digest).first()


def text_hash() -> Column:
    """Tells the texts of rows with the same ID apart."""
    return F.xxhash64(text_or_empty())


def near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group documents that a chain of fingerprints at most `radius` bits apart connects.

    Returns one row per row of `docs`: doc_id, fingerprint (16 hexadecimal
    digits) and component_id, the smallest doc_id of the group. Texts with
    fewer than `shingle` words are one shingle; null, empty and blank texts
    have fingerprint zero and are grouped like any other. Repeated rows fall
    in one group. A null doc_id stays null and never names a group that has
    another ID. An empty table gives no rows; other columns are ignored.
    """
    return grouped_rows(docs, shingle, radius).drop("text_hash")


def grouped_rows(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """The result of `near_copies` with the hash of each row's text."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(text.as_py(), shingle) for text in texts], np.uint64).view(np.int64))

    bound_text_batches(docs.sparkSession)
    rows = keep(docs.select("doc_id", text_hash().alias("text_hash"), simhash(text_or_empty()).alias("print")))
    prints = keep(rows.groupBy("print").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("n")))
    roots = components(fingerprint_links(prints.select("print"), prints.count(), radius))
    rooted = prints.join(roots, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    named = keep(rooted.groupBy("root").agg(F.min("least_id").alias("component_id"), F.count("*").alias("n_prints")))
    grouped = attach(rooted.select("print", "root", "n"), named, "root", "component_id", "n_prints", F.xxhash64("print"), hot_threshold(prints.count()))
    found = attach(rows, keep(grouped), "print", "component_id", "n", F.xxhash64("doc_id", "print"), hot_threshold(rows.count()))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The document with the smallest ID of each group of near copies, all columns as they are.

    A row goes only if its own text is a copy: of rows that share an ID,
    others stay. Rows with both the same ID and a text of the same hash stay
    or go together. A row without an ID goes if its group has another with
    one, else it stays.
    """
    groups = grouped_rows(docs, shingle, radius)
    gone = groups.filter(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_gone"), "text_hash").distinct()
    copy = F.col("doc_id").eqNullSafe(F.col("_gone")) & (text_hash() == F.col("_text_hash"))
    return docs.join(gone.withColumnRenamed("text_hash", "_text_hash"), copy, "left_anti")
