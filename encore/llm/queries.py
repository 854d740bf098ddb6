"""The corpus operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (
    chat_examples,
    chunk_dedup,
    decontamination,
    fill_in_middle,
    hash_tree,
    mixture,
    near_copies,
    private_data,
    quality,
    token_alignment,
    token_counts,
    toxicity,
    training_order,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token-ID sequences in training order."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as ranks:
        return training_order.sequences_in_order(table(spark, data_dir, "documents"), ranks.read())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return chunk_dedup.exact_copies(table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token count of every document, and whether it exceeds a context of 4096."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_copies_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return near_copies.near_copies(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels."""
    return quality.score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with the words that would give it away."""
    return private_data.find_private_data(table(spark, data_dir, "documents"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document in a tree of 16 shards, and its shard once there are 17."""
    return hash_tree.place(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage that a document contains."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken so that its source meets its target."""
    return mixture.mix(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels."""
    return toxicity.score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What the training examples of each conversation hold, read back from them."""
    return chat_examples.conversation_digests(chat_examples.reply_examples(turns, keep_rest=True))


def token_alignment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, and how common these overlaps are."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as json, open(tokenizer_file("piece_bpe_32k.model"), "rb") as model:
        digest = lambda groups: hashlib.sha256(groups.encode()).hexdigest()
        aligned = token_alignment.align_tokens(table(spark, data_dir, "documents"), json.read(), model.read(), digest)
    return aligned.scores().withColumnRenamed("groups", "groups_sha256")


def middles_to_fill_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle moved behind its suffix, as digests of the result and of the text rebuilt from it."""
    moved = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return moved.withColumns({"output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(restored, 256)}).drop("output")
