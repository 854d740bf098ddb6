import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from encore.llm.training_order import PADDING, WordEncoder, permute, places_and_sequences, read_slots, sequences_in_order, write_shards


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return WordEncoder(vocabulary)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_one_to_one(size):
    slots = permute(np.arange(size), size, key=5)
    assert np.array_equal(np.sort(slots), np.arange(size))
    if size > 100:
        assert not np.array_equal(slots, permute(np.arange(size), size, key=6))


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.sampled_from(" \n\tab'sé1.,\xa0漢 "), max_size=30))
@example(text="a \u00a0 \u00a0 b")
def test_word_by_word_equals_the_whole(encoder, text):
    assert np.frombuffer(encoder.encode(text), "<u2").tolist() == encoder.encoding.encode_ordinary(text)


def test_documents_come_back_whole(make_docs, odd_rows, encoder, vocabulary):
    rows = sequences_in_order(make_docs(odd_rows), vocabulary, length=64, per_shard=100).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    assert all(r["shard"] == r["slot"] // 100 for r in rows)
    for doc_id, text, _ in odd_rows:
        if doc_id in (None, 6):
            continue
        parts = sorted((r["part"], r["tokens"]) for r in rows if r["doc_id"] == doc_id)
        ids = np.frombuffer(b"".join(tokens for _, tokens in parts), "<u2")
        ids = ids[ids != PADDING].tolist()
        assert ids.pop() == encoder.end_of_text
        assert encoder.encoding.decode(ids) == (text or "")


@pytest.mark.parametrize("most_shards", [50_000, 3])
def test_shards_read_from_any_slot(spark, make_docs, odd_rows, vocabulary, tmp_path, most_shards):
    sequences = sequences_in_order(make_docs(odd_rows), vocabulary, length=64, per_shard=100, most_shards=most_shards).persist()
    expected = {r["slot"]: bytes(r["tokens"]) for r in sequences.collect()}
    write_shards(sequences, str(tmp_path / "shards"))
    read = read_slots(spark, str(tmp_path / "shards"), 150, 420).collect()
    assert {r["slot"]: bytes(r["tokens"]) for r in read} == {slot: expected[slot] for slot in range(150, 421)}
    assert read_slots(spark, str(tmp_path / "shards"), len(expected), len(expected) + 5).count() == 0


def test_order_does_not_depend_on_how_the_input_is_split(make_docs, odd_rows, vocabulary, monkeypatch):
    monkeypatch.setattr("encore.llm.training_order.DOCUMENTS_PER_PARTITION", 3)
    docs = make_docs(odd_rows)
    orders = [[(r["slot"], r["doc_id"], bytes(r["tokens"])) for r in sequences_in_order(docs.repartition(n), vocabulary, length=64).orderBy("slot").collect()] for n in (1, 5)]
    assert orders[0] == orders[1]


def test_sequences_without_stored_documents_are_the_same(spark, make_docs, odd_rows, vocabulary, monkeypatch):
    monkeypatch.setattr("encore.llm.training_order.DOCUMENTS_PER_PARTITION", 3)
    stored = []
    monkeypatch.setattr("encore.llm.training_order.keep", lambda df: stored.append(df.columns) or df.checkpoint())
    docs = make_docs(odd_rows)
    places, sequences = places_and_sequences(docs, vocabulary, length=64, per_shard=100)
    assert stored == [["doc_id", "n_sequences", "n_ids", "content"]]
    expected = sequences_in_order(docs, vocabulary, length=64, per_shard=100)
    assert sequences.collect() == expected.collect()
    assert places.collect() == expected.drop("tokens").collect()
