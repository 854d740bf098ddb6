import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, row int, `_copy` int, size string, print string"


@pytest.fixture(scope="session")
def vocabulary() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="session")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, source), with further columns whose names an operator might use itself."""

    def make(rows):
        return spark.createDataFrame([(i, text, None, source, None, 1, 2, "x", "y") for i, text, source in rows], SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def make_labels(spark):
    return lambda rows: spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")


@pytest.fixture(scope="session")
def odd_rows():
    """Null IDs, null, empty, blank and very long texts, repeated rows and copies."""
    long_text = "one two three four. " * 20_000
    return [
        (1, None, None),
        (2, "", "b"),
        (3, "  \t\n ", "b"),
        (4, long_text, "a"),
        (5, long_text, None),
        (6, "The quick brown fox jumps over the lazy dog.", "a"),
        (6, "The quick brown fox jumps over the lazy dog.", "a"),
        (None, "The quick brown fox jumps over the lazy dog.", "a"),
        (None, None, None),
        (7, "x" * 50_000, "c"),
        (8, "é▁ ﬁ  \U0001f600 \x00 end ", "c"),
    ]
