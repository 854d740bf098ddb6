"""Turn raw documents into training shards, stage by stage.

Each stage takes the documents that the one before it kept. Its result is
written before the next stage starts, so a lost executor or a restart costs
one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import decontamination, mixture, near_copies, toxicity, training_order
from encore.llm.queries import table, tokenizer_file
from encore.plans.workspace import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5; those with null or empty text stay."""
    return docs.filter(toxicity.toxicity(docs, table(spark, sf_dir, "labels")) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest ID."""
    return near_copies.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return decontamination.clean_documents(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, twice where it takes them twice."""
    return mixture.mixed_documents(docs)


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token-ID shards in training order, beside the checkpoints.

    Returns where each sequence lies: folder, shard, slot, doc_id, part and
    n_tokens. `training_order.read_slots` reads the folder from any slot.
    """
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as ranks:
        places, sequences = training_order.places_and_sequences(docs, ranks.read())
    folder = f"{checkpoint_dir(spark)}/shards-{uuid.uuid4().hex}"
    training_order.write_shards(sequences, folder)
    return places.select(F.lit(folder).alias("folder"), "shard", "slot", "doc_id", "part", "n_tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("token shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    The results of the stages lie in a new folder beside the checkpoints.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
