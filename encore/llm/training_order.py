"""Write a corpus as token-ID shards in a keyed random training order.

Every document becomes token IDs closed by an end-of-text ID and is cut
into sequences of fixed length. A keyed permutation gives each sequence a
slot in the training order, so no shuffle buffer is needed while reading:
shard k holds slots k * n to (k + 1) * n - 1 as records of equal size, and
a reader that stopped at any slot finds the next one by multiplication.
"""

from __future__ import annotations

import base64
import math
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.shared import bound_text_batches, keep, text_or_empty

#: Splits text into the pieces inside which the byte-pair vocabulary merges.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Fills a sequence behind its last token; no vocabulary of 16-bit IDs uses it.
PADDING = 0xFFFF
#: A worker forgets its encoded words when it holds this many.
CACHED_WORDS = 500_000
#: Here white space of any kind may merge over a space.
SPACE_IN_RUN = re.compile(r" \s")
ROUNDS = 6
#: Documents that are numbered together; more where that would take over MOST_PARTITIONS partitions.
DOCUMENTS_PER_PARTITION = 10_000
MOST_PARTITIONS = 20_000
LAYOUT = "length int, per_shard bigint"


class WordEncoder:
    """Encodes text as 16-bit token IDs, remembering the IDs of each word."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.end_of_text = len(table)
        if self.end_of_text >= PADDING:
            raise ValueError("the vocabulary does not fit 16-bit IDs")
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array("H", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """The token IDs as 16-bit integers.

        A space before anything but white space always starts a new piece,
        so words are encoded one by one, each but the first with the space
        before it. Texts with any other space are encoded whole.
        """
        if text.endswith(" ") or SPACE_IN_RUN.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        known = self.words
        for word in set(words).difference(known):
            known[word] = self._ids(" " + word)
        return self._ids(first) + b"".join(map(known.__getitem__, words))


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map each index below `size` to another one, one to one, in an order that `key` decides.

    A balanced Feistel network permutes the smallest even-bit domain that
    holds `size`; results outside go through it again until they fall
    inside.
    """
    half = max(1, math.ceil(max(1, (size - 1).bit_length()) / 2))
    mask = np.uint64((1 << half) - 1)
    shift = np.uint64(half)
    keys = np.random.SeedSequence(key).generate_state(ROUNDS, np.uint64)

    def encipher(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for round_key in keys:
            mixed = (right ^ round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << shift) | right

    slots = encipher(np.asarray(index, np.uint64))
    outside = np.flatnonzero(slots >= size)
    while outside.size:
        slots[outside] = encipher(slots[outside])
        outside = outside[slots[outside] >= size]
    return slots.astype(np.int64)


def encode_documents(docs: DataFrame, ranks: bytes, length: int) -> DataFrame:
    """One row per document: doc_id, n_sequences, n_ids, its compressed token IDs and content, a hash of these."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<n_sequences: bigint, n_ids: bigint, ids: binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, packer = WordEncoder(shared.value), zstandard.ZstdCompressor(level=3)
        end = np.array([encoder.end_of_text], "<u2").tobytes()
        for texts in batches:
            sizes, packed = [], []
            for text in texts:
                ids = encoder.encode(text.as_py()) + end
                sizes.append(len(ids) // 2)
                packed.append(packer.compress(ids))
            n_ids = np.array(sizes, np.int64)
            columns = [pa.array(-(-n_ids // length)), pa.array(n_ids), pa.array(packed, pa.binary())]
            yield pa.StructArray.from_arrays(columns, ["n_sequences", "n_ids", "ids"])

    bound_text_batches(docs.sparkSession)
    return docs.select("doc_id", encode(text_or_empty()).alias("encoded")).select("doc_id", "encoded.*", F.xxhash64("encoded.ids").alias("content"))


def in_fixed_order(encoded: DataFrame, n_documents: int) -> DataFrame:
    """Deal encoded documents into partitions and sort them there, both by their content alone."""
    partitions = min(MOST_PARTITIONS, max(1, -(-n_documents // DOCUMENTS_PER_PARTITION)))
    return encoded.repartition(partitions, "doc_id", "content").sortWithinPartitions("doc_id", "content")


def sequences_in_order(docs: DataFrame, ranks: bytes, length: int = 512, key: int = 20, per_shard: int = 8192, most_shards: int = 50_000) -> DataFrame:
    """Every sequence of `docs` with its slot in the training order, dealt out and sorted by shard.

    Returns shard, slot, doc_id, part (the sequence's number within its
    document), n_tokens and tokens: `length` little-endian 16-bit IDs,
    filled up with 0xFFFF. Null and empty texts give one sequence with the
    end-of-text ID alone. Repeated rows are separate documents with slots of
    their own; a null doc_id stays null. An empty table gives no rows. Other
    columns are ignored.

    A shard has `per_shard` slots, or more where the corpus would need over
    `most_shards` shards. The column slot carries the number used, and the
    length, in its metadata. The order depends on `key` and the documents alone,
    so another cluster or another split into files gives the same shards.
    """
    encoded = keep(in_fixed_order(encode_documents(docs, ranks, length), docs.count()))
    return _in_slots(encoded, encoded, length, key, per_shard, most_shards)


def places_and_sequences(
    docs: DataFrame, ranks: bytes, length: int = 512, key: int = 20, per_shard: int = 8192, most_shards: int = 50_000
) -> tuple[DataFrame, DataFrame]:
    """The rows of `sequences_in_order` twice: without their tokens, and whole.

    Only the documents' sizes are stored. Each use of the whole sequences
    encodes the documents again, which takes more time but less disk than
    storing them encoded. `docs` must give the same rows each time.
    """
    encoded = in_fixed_order(encode_documents(docs, ranks, length), docs.count())
    sizes = keep(encoded.drop("ids"))
    places, sequences = (_in_slots(documents, sizes, length, key, per_shard, most_shards) for documents in (sizes, encoded))
    return places, sequences


def _in_slots(documents: DataFrame, sizes: DataFrame, length: int, key: int, per_shard: int, most_shards: int) -> DataFrame:
    """Cut documents in their fixed order into sequences and deal these into shards; without ids, there are no tokens.

    sizes holds the same documents in the same partitions, stored.
    """
    found = sizes.groupBy(F.spark_partition_id().alias("partition")).agg(F.sum("n_sequences").alias("n")).orderBy("partition").collect()
    starts, total = {}, 0
    for row in found:
        starts[row["partition"]] = total
        total += row["n"]
    per_shard = max(per_shard, -(-total // most_shards))
    shared = documents.sparkSession.sparkContext.broadcast(starts)
    whole = "ids" in documents.columns
    columns = ["doc_id", "part", "n_tokens", "slot"] + ["tokens"] * whole
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        start = shared.value.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            counts = batch.column("n_sequences").to_numpy()
            n = int(counts.sum())
            document = np.repeat(np.arange(len(counts)), counts)
            part = np.arange(n) - np.repeat(np.cumsum(counts) - counts, counts)
            used = np.minimum(batch.column("n_ids").to_numpy()[document] - part * length, length)
            slots = permute(np.arange(start, start + n), total, key)
            start += n
            made = [batch.column("doc_id").take(pa.array(document)), pa.array(part, pa.int32()), pa.array(used, pa.int32()), pa.array(slots)]
            if whole:
                flat, at = np.full(n * length, PADDING, "<u2"), 0
                for packed, count in zip(batch.column("ids"), counts.tolist()):
                    ids = np.frombuffer(unpacker.decompress(packed.as_py()), "<u2")
                    flat[at : at + len(ids)] = ids
                    at += count * length
                made.append(pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * length), n, [None, pa.py_buffer(flat)]).cast(pa.binary()))
            yield pa.RecordBatch.from_arrays(made, names=columns)

    bound_text_batches(documents.sparkSession)
    made = documents.mapInArrow(cut, f"doc_id {id_type}, part int, n_tokens int, slot bigint" + ", tokens binary" * whole)
    shard = F.floor(F.col("slot") / per_shard).cast("int")
    dealt = made.withColumn("shard", shard).repartitionById(max(1, -(-total // per_shard)), F.col("shard"))
    slot = F.col("slot").alias("slot", metadata={"per_shard": per_shard, "length": length})
    return dealt.sortWithinPartitions("slot").select("shard", slot, "doc_id", "part", "n_tokens", *columns[4:])


def write_shards(sequences: DataFrame, folder: str) -> None:
    """Write each shard as one file of equal records: the sequence's bytes and a line feed.

    The files go through Spark's text writer, which commits whole tasks
    only and reaches every file system that Spark does. File names are in
    the order of the shards. A table beside them holds the sequences'
    length and the slots of a shard, which `read_slots` goes by.
    """
    layout = sequences.schema["slot"].metadata
    sequences.select(F.col("tokens").cast("string").alias("value")).write.text(f"{folder}/shards", compression="none")
    sequences.sparkSession.createDataFrame([(layout["length"], layout["per_shard"])], LAYOUT).coalesce(1).write.parquet(f"{folder}/layout")


def read_slots(spark: SparkSession, folder: str, first: int, last: int) -> DataFrame:
    """The sequences of slots `first` to `last`, from the shards that hold them: slot and tokens.

    A shard's file is handed to one task, so it must stay below 2 GB.
    """
    length, per_shard = spark.read.schema(LAYOUT).parquet(f"{folder}/layout").first()
    stride = 2 * length + 1
    shard = F.regexp_extract("path", r"part-(\d+)", 1).cast("bigint")
    files = spark.read.format("binaryFile").load(f"{folder}/shards").withColumn("start", shard * per_shard)
    wanted = files.filter((F.col("start") <= last) & (F.col("start") + per_shard > first) & (F.col("length") > 0))
    slots = F.sequence(F.greatest("start", F.lit(first)), F.least(F.col("start") + (F.col("length") / stride).cast("bigint") - 1, F.lit(last)))
    held = wanted.withColumn("slots", slots).filter(F.col("start") + F.col("length") / stride > first)
    cut = F.transform("slots", lambda slot: F.struct(slot.alias("slot"), F.substring("content", ((slot - F.col("start")) * stride + 1).cast("int"), F.lit(2 * length)).alias("tokens")))
    return held.select(F.inline(cut))
