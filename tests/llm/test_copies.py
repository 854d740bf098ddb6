import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from encore.llm import chunk_dedup, near_copies


def texts(spark, folder):
    return [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


@pytest.mark.parametrize("identifier", [lambda chunk: F.xxhash64(chunk), lambda chunk: F.xxhash64(chunk) % 3000])
def test_exact_copies_equal_grouping_by_text(spark, odd, monkeypatch, identifier):
    """Also where hundreds of chunks share their identifiers."""
    monkeypatch.setattr(chunk_dedup, "identifier", identifier)
    groups = {}
    for doc_id, text in texts(spark, odd):
        groups.setdefault(text or "", []).append(doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    found = chunk_dedup.exact_copies(spark.read.parquet(f"{odd}/documents.parquet"))
    assert set(map(tuple, found.collect())) == expected


def test_chunks_join_to_the_text_and_settle_after_a_change(spark):
    random_ = random.Random(3)
    text = "".join(random_.choice("abcdefgh" * 12 + " .\n") for _ in range(20_000)) + "z" * 9000
    rows = spark.createDataFrame([(text,), ("new start" + text,)], "text string").select(chunk_dedup.chunks(F.col("text")).alias("c")).collect()
    first, second = rows[0]["c"], rows[1]["c"]
    assert "".join(first) == text and max(map(len, first)) <= 2048
    assert len(set(first) - set(second)) < 0.3 * len(first)


def test_only_colliding_chunks_are_numbered(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three"), (4, "two")], "doc_id bigint, text string")
    assert chunk_dedup.shared_identifiers(docs) == {}
    monkeypatch.setattr(chunk_dedup, "identifier", lambda chunk: F.ascii(chunk).cast("bigint"))
    shared = chunk_dedup.shared_identifiers(docs)
    assert shared == {ord("t"): ["three", "two"]}
    recipes = docs.select("text", chunk_dedup.recipe(F.col("text"), shared).alias("r")).collect()
    assert {r["text"]: (r["r"]["ids"], r["r"]["numbers"]) for r in recipes} == {"one": ([ord("o")], []), "two": ([ord("t")], [1]), "three": ([ord("t")], [0])}
    assert {(r["doc_id"], r["keep_id"]) for r in chunk_dedup.exact_copies(docs).collect()} == {(1, 1), (2, 4), (3, 3), (4, 4)}


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in ids}


def test_near_copies_equal_comparing_all_pairs(spark, odd):
    prints = {i: plain_fingerprint(text or "") for i, text in texts(spark, odd)}
    expected = plain_components(prints)
    found = near_copies.near_copies(spark.read.parquet(f"{odd}/documents.parquet")).collect()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in found} == {(i, f"{p:016x}", expected[i]) for i, p in prints.items()}


@pytest.mark.parametrize("split_above", [50, 20_000])
def test_links_of_a_crowded_word_and_long_chains(spark, monkeypatch, split_above):
    """Fingerprints that share a word are split over cells; a chain of small steps is one group."""
    monkeypatch.setattr(near_copies, "SPLIT_ABOVE", split_above)
    random_ = np.random.default_rng(1)
    crowd = random_.integers(0, 1 << 20, 600).astype(np.int64) << 16
    chain = np.array([-1 ^ ((1 << n) - 1) for n in range(0, 62, 2)], np.int64)
    values = np.unique(np.concatenate([crowd, chain]))
    prints = spark.createDataFrame([(int(v),) for v in values], "print bigint").repartition(4)
    expected = plain_components({int(v): int(v) & (2**64 - 1) for v in values})
    links = near_copies.fingerprint_links(prints, len(values), 3)
    found = {r["node"]: r["root"] for r in near_copies.components(links).collect()}
    assert {v: found.get(v, v) for v in expected} == expected


def test_one_document_of_each_group_stays(make_docs):
    docs = make_docs([(3, "a b c d", "x"), (1, "a b c d", "y"), (2, "p q r s t", "x"), (None, "a b c d", "x")])
    assert sorted((r["doc_id"] or 0) for r in near_copies.one_of_each_group(docs).collect()) == [1, 2]


def test_texts_that_share_an_id_are_told_apart(make_docs):
    rows = [(1, "a b c d", "x"), (5, "a b c d", "x"), (5, "p q r s t", "x"), (None, "u v w x", "x"), (None, "a b c d", "x")]
    kept = near_copies.one_of_each_group(make_docs(rows)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, "u v w x"), (1, "a b c d"), (5, "p q r s t")]
