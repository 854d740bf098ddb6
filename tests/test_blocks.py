"""Tables in blocks and incremental pair counts against plain counts."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from encore.operators import added_shared
from encore.streaming.blocks import BlockTable

SCHEMA = StructType([StructField("word", StringType()), StructField("n", LongType())])


@pytest.fixture
def table(spark, tmp_path):
    total = lambda rows: rows.groupBy("word").agg(F.sum("n").alias("n"))
    return BlockTable(spark, str(tmp_path / "table"), SCHEMA, "word", total, blocks=4, most_parts=2)


def _words(spark, words):
    return spark.createDataFrame([(w, 1) for w in words], SCHEMA)


def _counts(df):
    return {r["word"]: r["n"] for r in df.collect()}


def test_batches_add_up_and_replays_change_nothing(spark, table):
    rng, seen = random.Random(1), Counter()
    states = []
    for batch in range(6):
        words = rng.choices("abcdefghij", k=8)
        seen.update(words)
        table.merge(batch, _words(spark, words))
        table.merge(batch, _words(spark, words))
        states.append(dict(seen))
        assert _counts(table.read()) == seen
        assert all(len(parts) <= 2 for parts in table.manifest()[1].values())
    assert [_counts(table.read(batch + 1)) for batch in range(6)] == states
    assert _counts(table.read(keys=_words(spark, "abz"))) == {w: seen[w] for w in "ab" if w in seen}


def test_only_touched_blocks_change(spark, table):
    table.merge(0, _words(spark, "abcdefghijklmnop"))
    before = table.manifest()[1]
    table.merge(1, _words(spark, "a"))
    table.merge(2, _words(spark, "a"))
    after = table.manifest()[1]
    assert len(before) == 4
    assert sum(before[block] != after[block] for block in before) == 1
    written = [name for name in os.listdir(f"{table.root}/parts") if name.startswith(("1-", "2-"))]
    assert [len([f for f in os.listdir(f"{table.root}/parts/{name}") if f.startswith("block=")]) for name in written] == [1, 1]


def test_a_crash_before_the_manifest_leaves_the_old_state(spark, table):
    table.merge(0, _words(spark, "ab"))
    table.merge(1, _words(spark, "bc"))
    os.remove(f"{table.root}/manifests/1/_SUCCESS")
    assert _counts(table.read()) == {"a": 1, "b": 1}
    table.merge(1, _words(spark, "bc"))
    assert _counts(table.read()) == {"a": 1, "b": 2, "c": 1}


def test_an_empty_batch_and_an_empty_table(spark, table):
    assert _counts(table.read()) == {}
    table.merge(0, _words(spark, []))
    table.merge(1, _words(spark, "a"))
    assert _counts(table.read()) == {"a": 1}


def _shared(rows):
    held = {}
    for entity, feature in rows:
        held.setdefault(entity, set()).add(feature)
    return {(a, b): len(held[a] & held[b]) for a in held for b in held if held[a] & held[b]}


@pytest.mark.parametrize("block_rows", [2, 256])
def test_added_pairs_are_the_difference(spark, block_rows):
    rng = random.Random(2)
    rows = sorted({(f"s{rng.randrange(12)}", f"u{int(rng.random() ** 3 * 9)}") for _ in range(70)})
    rng.shuffle(rows)
    known, new = rows[:35], rows[35:]
    frame = lambda part: spark.createDataFrame(part, "song string, member string")
    before, after = _shared(known), _shared(rows)
    found = added_shared(frame(new), frame(known), "song", "member", block_rows=block_rows).collect()
    assert {(r["song"], r["other_song"]): r["shared"] for r in found} == {p: n - before.get(p, 0) for p, n in after.items() if n != before.get(p, 0)}
