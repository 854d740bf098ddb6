import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from encore.llm import hash_tree, mixture


@pytest.fixture(scope="module")
def documents(spark, odd):
    return spark.read.parquet(f"{odd}/documents.parquet")


def test_slots_are_gapless_and_sizes_right(documents, monkeypatch):
    monkeypatch.setattr(hash_tree, "ROWS_PER_CELL", 10)
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in documents.collect()}
    slots = defaultdict(list)
    for r in hash_tree.place(documents).collect():
        slots[r["shard"]].append(r["slot"])
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 1, zlib.crc32(texts[r["doc_id"]]))
        assert r["grown_shard"] in (r["shard"], 16)
    assert sorted(slots) == list(range(16))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_weights_are_met_and_only_changed_subtrees_move(spark):
    tree = hash_tree.even_tree()
    heavier = [hash_tree.Leaf(x.region, x.rack, x.shard, 3.0 if x.shard == 0 else 1.0) for x in tree]
    grown = hash_tree.grow(hash_tree.grow(tree))
    rows = spark.range(40_000).select(*(hash_tree.descend(F.col("id").cast("string"), t).alias(n) for n, t in (("old", tree), ("heavy", heavier), ("grown", grown)))).collect()
    assert all(abs(n - 2500) < 250 for n in Counter(r["old"] for r in rows).values())
    assert abs(sum(r["heavy"] == 0 for r in rows) - 40_000 * 3 / 18) < 400
    assert all(r["grown"] in (r["old"], 16, 17) for r in rows)
    region, rack = {x.shard: x.region for x in tree}, {x.shard: x.rack for x in tree}
    for r in rows:
        old, new = r["old"], r["heavy"]
        assert region[new] in (region[old], region[0])
        if region[new] == region[old] and new != old:
            assert (region[new], rack[new]) == (region[0], rack[0]), "within a region, documents move into the rack that grew"
        if rack[new] == rack[old] and region[new] == region[old]:
            assert new in (old, 0), "within a rack, they move into the shard that grew"


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] >= 2 * sizes[s]}
        if not full:
            return target | {s: unit * weights[s] for s in open_}
        target |= {s: 2 * sizes[s] for s in full}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full
    return target


def test_mix_meets_its_targets(documents):
    texts = {r["doc_id"]: (r["source"], len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))) for r in documents.collect()}
    sizes, taken = Counter(), Counter()
    for source, size in texts.values():
        sizes[source] += size
    goals, rows = plain_targets(sizes), mixture.mix(documents).collect()
    for r in rows:
        source, size = texts[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size, sizes[source])
        assert r["target"] == pytest.approx(goals[source])
        assert r["taken"] in (0, size, 2 * size)
        taken[source] += r["taken"]
    largest = max(size for _, size in texts.values())
    assert all(abs(taken[s] - goals[s]) <= largest for s in sizes)
    assert sorted(rows) == sorted(mixture.mix(documents.repartition(5)).collect())


def test_mixed_documents_repeat_as_decided(documents):
    times = {r["doc_id"]: r["taken"] // r["size"] for r in mixture.mix(documents).filter("size > 0").collect()}
    found = Counter(r["doc_id"] for r in mixture.mixed_documents(documents).collect())
    assert all(found[i] == n for i, n in times.items())
