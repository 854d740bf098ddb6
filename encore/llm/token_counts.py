"""Count the tokens of whole texts under a SentencePiece vocabulary.

A text's count is the sum of the counts of its words, so no text has to be
encoded whole. Frequent words come from a small table that every task
receives; each worker encodes the others itself and remembers them. Words
never leave the task that read them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.shared import bound_text_batches, text_or_empty

#: Documents from which the table of frequent words is drawn, and its size. They change the speed alone.
SAMPLED_DOCUMENTS = 1000
FREQUENT_WORDS = 50_000
#: A worker forgets its own words when it holds this many.
CACHED_WORDS = 400_000
#: SentencePiece writes a space as this character, so that a text with one needs the library's own reading.
SPACE_MARK = "▁"


def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def words_are_separate(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no token of the vocabulary reaches over the start of a word, so that words can be counted one by one."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    alone = "".join(model.encode("a", out_type=str))
    # A word on its own must read as it does after a space, and the model must not drop spaces.
    return not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces) and alone == SPACE_MARK + "a" and len(model.encode(" ")) > 0


class TokenCounter:
    """Counts tokens word by word; `frequent` holds the counts of common words."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, frequent: dict[str, int]):
        self.model, self.frequent = model, frequent
        self.known = dict(frequent)
        self.separate = words_are_separate(model)

    def count(self, text: str) -> int:
        """The length of the library's own encoding of `text`.

        Runs of spaces can merge into one token, so texts with any are
        encoded whole.
        """
        if not self.separate or "  " in text or text[:1] == " " or text[-1:] == " " or SPACE_MARK in text:
            return len(self.model.encode(text))
        words = text.split(" ")
        if len(self.known) > CACHED_WORDS:
            self.known = dict(self.frequent)
        if new := list(set(words).difference(self.known)):
            self.known.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
        return sum(map(self.known.__getitem__, words))


def frequent_words(docs: DataFrame, model: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Token counts of the words that are most common in a bounded sample of texts of at most 20,000 characters.

    The texts are drawn by hash from the whole table, so that one sorted by
    source or language doesn't fill the sample with the words of a single one.
    """
    drawn = docs.filter(F.length("text") <= 20_000).orderBy(F.xxhash64("doc_id", "text"))
    sample = drawn.select("text").limit(SAMPLED_DOCUMENTS).collect()
    seen = Counter(word for row in sample for word in row["text"].split(" "))
    words = [word for word, n in seen.most_common(FREQUENT_WORDS) if n > 1]
    return dict(zip(words, map(len, model.encode(words, num_threads=1))))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of every text, without begin, end or padding tokens.

    Returns one row per row of `docs`: doc_id, n_bytes (UTF-8), n_tokens and
    over_limit (more than `limit` tokens). Null and empty texts have zero of
    each. Repeated rows are counted each, null IDs stay null, an empty table
    gives no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        proto = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    shared = spark.sparkContext.broadcast((proto, frequent_words(docs, model)))

    @F.arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        proto, frequent = shared.value
        counter = TokenCounter(sentencepiece.SentencePieceProcessor(model_proto=proto), frequent)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    bound_text_batches(spark)
    text = text_or_empty()
    counted = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), n_tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
