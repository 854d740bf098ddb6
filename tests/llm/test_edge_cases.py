"""Every operator takes odd rows, empty tables and clashing columns, with a defined result."""

import pytest

from encore.llm import chunk_dedup, decontamination, hash_tree, mixture, near_copies, private_data, quality, token_counts, toxicity, training_order


@pytest.fixture(scope="module")
def operators(make_labels, spark, vocabulary, piece_model):
    labels = make_labels([(4, 1, 0), (6, 0, 1), (6, 0, 1), (7, None, None), (99, 1, 0)])
    return {
        "sequences": lambda docs: training_order.sequences_in_order(docs, vocabulary).filter("part = 0"),
        "exact copies": chunk_dedup.exact_copies,
        "token counts": lambda docs: token_counts.count_tokens(docs, piece_model),
        "near copies": near_copies.near_copies,
        "quality": lambda docs: quality.score_quality(docs, labels),
        "private data": private_data.find_private_data,
        "shards": hash_tree.place,
        "mix": mixture.mix,
        "toxicity": lambda docs: toxicity.score_toxicity(docs, labels),
    }


NAMES = ["sequences", "exact copies", "token counts", "near copies", "quality", "private data", "shards", "mix", "toxicity"]


@pytest.mark.parametrize("name", NAMES)
def test_one_row_for_every_row(name, operators, make_docs, odd_rows):
    ids = [row["doc_id"] for row in operators[name](make_docs(odd_rows)).collect()]
    key = lambda i: (i is None, i)
    assert sorted(ids, key=key) == sorted((i for i, _, _ in odd_rows), key=key)


@pytest.mark.parametrize("name", NAMES)
def test_empty_table_gives_no_rows(name, operators, make_docs):
    assert operators[name](make_docs([])).count() == 0


def test_filters_keep_all_columns(make_docs, spark, odd_rows):
    docs, benchmark = make_docs(odd_rows), spark.createDataFrame([(1, None), (2, ""), (None, "lazy")], "item_id bigint, text string")
    assert decontamination.find_leaks(docs, benchmark).count() == 0
    assert decontamination.clean_documents(docs, benchmark).collect() == docs.collect()
    for kept in (near_copies.one_of_each_group(docs), mixture.mixed_documents(docs), decontamination.clean_documents(make_docs([]), benchmark)):
        assert kept.schema == docs.schema
        kept.count()
