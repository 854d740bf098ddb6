"""Align the tokens of two vocabularies over a whole corpus.

Both vocabularies cut the same bytes. Where two tokens overlap they are
linked, and an inverted index tells which documents link which pair: each
pair has a bitmap of its documents, and further bitmaps for the binary digits
of how often beyond once. Counting bits gives the number of documents and of
links of a pair without any list of links ever being moved, and the same
bitmaps bring each pair's weight back to its documents.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.shared import bound_text_batches, text_or_empty
from encore.llm.token_counts import SPACE_MARK, words_are_separate
from encore.plans.workspace import checkpoint_dir

#: A bitmap covers a block of documents. A block ends after this many documents or links.
BLOCK_DOCUMENTS = 16_384
BLOCK_LINKS = 3_000_000
BITMAP_BYTES = BLOCK_DOCUMENTS // 8
#: A worker forgets its aligned words when they take this many characters, with 50 added for each.
CACHED_CHARACTERS = 25_000_000
#: Both vocabularies start a new token at a single space before a word.
WORD_BREAK = re.compile(r"(?<=[^ ]) (?=\S)")


def byte_level_alphabet() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class TokenTable:
    """Bytes, lengths and printed IDs of a vocabulary's tokens."""

    def __init__(self, tokens: list[bytes], last: str):
        self.tokens = tokens
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        # A printed ID ends with the sign behind it: `last` closes a group, else a comma follows.
        self.inside = np.array([f"{i}," for i in range(len(tokens))], object)
        self.closing = np.array([f"{i}{last}" for i in range(len(tokens))], object)


@dataclass
class Aligned:
    """Words with their tokens aligned, as flat arrays and the end of each word in them."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    link_ends: np.ndarray
    pairs: np.ndarray
    groups: list[str]


class Aligner:
    """Aligns words under a byte-level BPE and a SentencePiece vocabulary."""

    def __init__(self, json: str, proto: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = tokenizers.Tokenizer.from_str(json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=proto)
        alphabet = byte_level_alphabet()
        special = set(self.a.get_added_tokens_decoder())
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        a_bytes = [name.encode() if i in special else bytes(map(alphabet.__getitem__, name)) for i, name in enumerate(names)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        b_bytes = [bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_MARK, " ").encode() for i, piece in enumerate(pieces)]
        self.table_a, self.table_b = TokenTable(a_bytes, "|"), TokenTable(b_bytes, ";")
        self.separate = words_are_separate(self.b)

    def words(self, text: str) -> list[str]:
        return WORD_BREAK.split(text) if self.separate else [text]

    def align(self, words: list[str]) -> Aligned:
        """Align each word with the space before it.

        A word whose tokens don't give its bytes has no tokens at all, and
        -1 groups.
        """
        spaced = [" " + word for word in words]
        ids_a = [found.ids for found in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        ids_b = self.b.encode(words, num_threads=1)
        exact = np.ones(len(words), bool)
        expected = "".join(spaced).encode()
        for ids, table in ((ids_a, self.table_a), (ids_b, self.table_b)):
            if b"".join(table.tokens[i] for found in ids for i in found) != expected:
                exact &= [b"".join(map(table.tokens.__getitem__, found)) == word.encode() for found, word in zip(ids, spaced)]
        if not exact.all():
            ids_a, ids_b = ([found if fits else [] for found, fits in zip(ids, exact)] for ids in (ids_a, ids_b))
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(words)) for ids in (ids_a, ids_b))
        a, b = (np.fromiter((i for found in ids for i in found), np.int64, int(n.sum())) for ids, n in ((ids_a, n_a), (ids_b, n_b)))
        ends_a, ends_b = np.cumsum(self.table_a.lengths[a]), np.cumsum(self.table_b.lengths[b])
        word_ends = np.append(0, ends_a)[np.cumsum(n_a)]
        # Between two neighbouring token ends lies exactly one overlap of an A and a B token.
        ends = np.union1d(ends_a, ends_b)
        pairs = (a[np.searchsorted(ends_a, ends)] << 32) | b[np.searchsorted(ends_b, ends)]
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        groups_until = np.searchsorted(shared, word_ends, "right")
        n_groups = np.where(exact, np.diff(groups_until, prepend=0), -1)
        return Aligned(n_a, n_b, n_groups, np.searchsorted(ends, word_ends, "right"), pairs, self._print(a, b, ends_a, ends_b, shared, n_a + n_b))

    def _print(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, shared: np.ndarray, counts: np.ndarray) -> list[str]:
        """The groups of each word as `a1,a2|b1;`: the IDs of either side between two shared ends."""
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        sides = ((self.table_a, a, shared[group_a] == ends_a), (self.table_b, b, shared[group_b] == ends_b)) if len(shared) else ()
        printed = np.concatenate([np.where(closes, table.closing[ids], table.inside[ids]) for table, ids, closes in sides])[order].tolist() if sides else []
        stops = np.cumsum(counts).tolist()
        return ["".join(printed[start:stop]) for start, stop in zip([0, *stops], stops)]


class Block:
    """The documents of one block, each a list of aligned words."""

    def __init__(self, aligner: Aligner):
        self.aligner = aligner
        self.forget()
        self.clear()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.cached = 0
        self.parts: list[Aligned] = []
        self.counts = np.zeros((4, 0), np.int64)

    def clear(self) -> None:
        self.documents: list[np.ndarray] = []
        self.links = 0

    def add(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str]]:
        """Take in documents: tokens on both sides, groups, links and the printed groups of each."""
        split = [self.aligner.words(text) if text else [] for text in texts]
        if new := list(dict.fromkeys(word for words in split for word in words if word not in self.known)):
            part = self.aligner.align(new)
            self.known.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
            self.groups += part.groups
            self.cached += sum(map(len, new)) + 50 * len(new)
            self.parts.append(part)
            self.counts = np.hstack([self.counts, [part.n_a, part.n_b, part.n_groups, np.diff(part.link_ends, prepend=0)]])
        for words in split:
            ids = np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))
            counts = self.counts[:, ids]
            if (counts[2] < 0).any():
                ids, counts = ids[:0], counts[:, :0]
            self.documents.append(ids)
            n_a, n_b, n_groups, n_links = counts.sum(axis=1).tolist()
            self.links += n_links
            yield n_a, n_b, n_groups, n_links, "".join(map(self.groups.__getitem__, ids.tolist()))[:-1]

    def postings(self) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """The pairs linked in this block with their bitmaps: pair, digit, documents.

        Digit 0 holds the documents that link a pair at all, digit k those
        whose number of further links has the binary digit 2^(k-1).
        """
        words = np.concatenate(self.documents) if self.documents else np.zeros(0, np.int32)
        if not self.links:
            return
        documents = np.repeat(np.arange(len(self.documents)), [len(ids) for ids in self.documents])
        pairs, number = np.unique(np.concatenate([part.pairs for part in self.parts]), return_inverse=True)
        n_links = self.counts[3]
        starts = (np.cumsum(n_links) - n_links)[words]
        n = n_links[words]
        at = np.arange(n.sum()) + np.repeat(starts - np.cumsum(n) + n, n)
        found, times = np.unique((number[at] << 14) | np.repeat(documents, n), return_counts=True)
        pair, document, beyond = found >> 14, (found & (BLOCK_DOCUMENTS - 1)).astype("<u2"), times - 1
        for digit in range(int(beyond.max()).bit_length() + 1):
            has = slice(None) if digit == 0 else (beyond >> (digit - 1)) & 1 == 1
            for linked, bitmaps in _bitmaps(pair[has], document[has]):
                yield pairs[linked], np.full(len(linked), digit), bitmaps


def _bitmaps(pair: np.ndarray, document: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Compress each pair's documents: their 16-bit numbers if those are shorter than a bitmap, else the bitmap."""
    starts = np.flatnonzero(np.diff(pair, prepend=-1))
    sizes = np.diff(np.append(starts, len(pair)))
    dense = 2 * sizes >= BITMAP_BYTES
    rows = np.repeat(dense, sizes)
    offsets = np.append(0, np.cumsum(2 * sizes[~dense])).astype(np.int32)
    listed = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(document[~rows])])
    bits = np.zeros((int(dense.sum()), BLOCK_DOCUMENTS), bool)
    bits[np.repeat(np.arange(len(bits)), sizes[dense]), document[rows]] = True
    packed = pa.array([row.tobytes() for row in np.packbits(bits, axis=1, bitorder="little")], pa.binary())
    for which, made in ((~dense, listed), (dense, packed)):
        if len(made):
            yield pair[starts[which]], made


def documents_in(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row of `bitmaps` and the document of every bit that is set."""
    sizes = np.diff(np.frombuffer(bitmaps.buffers()[1], np.int32, len(bitmaps) + 1, 4 * bitmaps.offset))
    dense = np.flatnonzero(sizes == BITMAP_BYTES)
    listed = np.flatnonzero(sizes != BITMAP_BYTES)
    numbers = b"".join(bitmaps.take(pa.array(listed)).to_pylist())
    bits = np.frombuffer(b"".join(bitmaps.take(pa.array(dense)).to_pylist()), np.uint8).reshape(-1, BITMAP_BYTES)
    row, document = np.nonzero(np.unpackbits(bits, axis=1, bitorder="little"))
    return np.append(np.repeat(listed, sizes[listed] // 2), dense[row]), np.append(np.frombuffer(numbers, "<u2"), document).astype(np.int64)


def bits_set(bitmap: Column) -> Column:
    """How many documents a bitmap holds."""
    return F.when(F.octet_length(bitmap) == BITMAP_BYTES, F.bitmap_count(bitmap)).otherwise(F.octet_length(bitmap) / 2).cast("bigint")


def links_per_document(digit: Column) -> Column:
    """How many links a bitmap's bit stands for."""
    return F.pow(F.lit(2), F.greatest(digit - 1, F.lit(0))).cast("bigint")


@dataclass
class Alignment:
    """An aligned corpus: its documents and the inverted index of linked pairs, both stored."""

    documents: DataFrame
    postings: DataFrame

    def pairs(self) -> DataFrame:
        """Every linked pair: pair, a, b, the number of documents that link it and of all its links."""
        held = bits_set(F.col("bitmap"))
        counts = self.postings.groupBy("pair").agg(
            F.sum(F.when(F.col("digit") == 0, held)).alias("documents"), F.sum(links_per_document(F.col("digit")) * held).alias("links")
        )
        return counts.select("pair", F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "documents", "links")

    def scores(self) -> DataFrame:
        """Every document with n_best, its links whose pair is the most frequent of its B token, and count_sum, the links of the corpus summed over its own."""
        most = F.max("links").over(Window.partitionBy("b"))
        weighed = self.pairs().select("pair", "links", (F.col("links") == most).alias("best"))

        def score(table: pa.Table) -> pa.Table:
            table = table.combine_chunks()
            row, document = documents_in(table["bitmap"].chunk(0))
            weight = table["weight"].to_numpy()
            n_best, count_sum = np.zeros((2, BLOCK_DOCUMENTS), np.int64)
            np.add.at(n_best, document, (weight * table["best"].to_numpy())[row])
            np.add.at(count_sum, document, (weight * table["links"].to_numpy())[row])
            held = np.flatnonzero(count_sum)
            block = np.full(len(held), table["block"][0].as_py())
            return pa.table({"block": block, "number": held, "n_best": n_best[held], "count_sum": count_sum[held]})

        found = self.postings.join(weighed, "pair").select("block", links_per_document(F.col("digit")).alias("weight"), "bitmap", "links", "best")
        scored = found.groupBy("block").applyInArrow(score, "block bigint, number bigint, n_best bigint, count_sum bigint")
        joined = self.documents.join(scored, ["block", "number"], "left").drop("block", "number")
        return joined.fillna(0, ["n_best", "count_sum"])


def align_tokens(docs: DataFrame, json: str, proto: bytes, keep_groups: Callable[[str], str] = str) -> Alignment:
    """Align a byte-level BPE vocabulary (A) with a SentencePiece one (B) on every text.

    `json` is A's tokenizer file and `proto` B's model, which reads a space
    before each text; A gets the same one. Documents have doc_id, n_a, n_b,
    n_groups, n_links and groups: the token IDs between two shared token
    ends, as in `a1,a2|b1;a3|b2,b3`. `keep_groups` turns that string into
    what is stored of it.

    Null and empty texts, and those that one of the vocabularies can't give
    back byte by byte, have no tokens: zeros and an empty string, whatever
    `keep_groups` does. Repeated rows count each, null IDs stay null, an
    empty table gives no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((json, proto))
    id_type = docs.schema["doc_id"].dataType
    fields = f"block bigint, number bigint, doc_id {id_type.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pair bigint, digit bigint, bitmap binary"

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, number = Block(Aligner(*shared.value)), TaskContext.get().partitionId() << 32
        empty = None

        def rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
            filled = {"block": pa.array(np.full(n, number)), **columns}
            return pa.RecordBatch.from_arrays([filled[f.name].cast(f.type) if f.name in filled else pa.nulls(n, f.type) for f in empty], schema=empty)

        def finished() -> Iterator[pa.RecordBatch]:
            nonlocal number
            for pair, digit, bitmap in block.postings():
                yield rows(len(pair), pair=pa.array(pair), digit=pa.array(digit), bitmap=bitmap)
            block.clear()
            number += 1
            if block.cached > CACHED_CHARACTERS:
                block.forget()

        for batch in batches:
            if empty is None:
                numbers = {name: pa.int64() for name in ("block", "number", "n_a", "n_b", "n_groups", "n_links", "pair", "digit")}
                kinds = {"doc_id": batch.schema.field("doc_id").type, "groups": pa.string(), "bitmap": pa.binary()} | numbers
                empty = pa.schema([(name, kinds[name]) for name in (field.split()[0] for field in fields.split(", "))])
            first = len(block.documents)
            counts = [(*n, keep_groups(groups) if groups else "") for *n, groups in block.add(batch.column("text").to_pylist())]
            n_a, n_b, n_groups, n_links, groups = map(pa.array, zip(*counts))
            at = pa.array(np.arange(first, first + len(counts)))
            yield rows(len(counts), number=at, doc_id=batch.column("doc_id"), n_a=n_a, n_b=n_b, n_groups=n_groups, n_links=n_links, groups=groups)
            if block.links > BLOCK_LINKS or len(block.documents) + batch.num_rows > BLOCK_DOCUMENTS:
                yield from finished()
        yield from finished() if empty is not None else ()

    bound_text_batches(spark)
    folder = f"{checkpoint_dir(spark)}/alignment-{uuid.uuid4().hex}"
    docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(index, fields).write.parquet(folder)
    stored = spark.read.schema(fields).parquet(folder)
    documents = stored.filter("pair IS NULL").select("block", "number", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")
    return Alignment(documents, stored.filter("pair IS NOT NULL").select("block", "pair", "digit", "bitmap"))
