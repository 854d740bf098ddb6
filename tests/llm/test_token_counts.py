import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from encore.llm.token_counts import TokenCounter, count_tokens, frequent_words, load_model


@pytest.fixture(scope="module")
def counter(piece_model):
    return TokenCounter(load_model(piece_model), {})


@settings(max_examples=500, deadline=None)
@given(text=st.text(alphabet=st.sampled_from(" \n\tthe.,é1漢▁\xa0　</s>"), max_size=40))
def test_word_by_word_equals_the_whole(counter, text):
    assert counter.count(text) == len(counter.model.encode(text))


def test_known_words_are_looked_up(piece_model):
    counter = TokenCounter(load_model(piece_model), {"frequent": 1000})
    assert counter.count("frequent words") == 1000 + len(counter.model.encode("words"))


def test_counts_equal_the_library(spark, odd, piece_model):
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    expected = {}
    for row in docs.collect():
        text = row["text"] or ""
        n = len(model.encode(text))
        expected[row["doc_id"]] = (len(text.encode()), n, n > 4096)
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in count_tokens(docs, piece_model).collect()} == expected


def test_frequent_words_come_from_the_whole_table(spark, piece_model):
    # Made-up texts, sorted so that the first source alone would fill the sample.
    docs = spark.range(3000).selectExpr("id AS doc_id", "IF(id < 1500, 'early words', 'later terms') AS text")
    words = frequent_words(docs.coalesce(1), load_model(piece_model))
    assert set(words) == {"early", "words", "later", "terms"}
