"""Find benchmark passages in documents, also where a few characters differ.

A passage with k edits still shares most of its q-grams with the original,
and all of them lie on neighbouring diagonals: document position minus
passage position changes by one per edit at most. So shared q-grams are
counted in overlapping bands of diagonals. Where a band holds as many as k
edits must leave, a banded alignment decides. Passages shorter than a q-gram
must occur as they are written, between word borders.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.shared import bound_text_batches, keep, text_or_empty

#: Length of the compared character sequences, in bytes of normalised text; they fit one 64-bit number.
Q = 8
#: Passages are looked for in windows of this many bytes, so that a part of a long one is found too.
WINDOW = 160
#: Edits allowed per byte.
EDIT_SHARE = 0.08
#: Passages of more bytes than this are matched in several passes over the documents.
BLOCK_BYTES = 8_000_000
#: Bytes of text handled at once.
SLICE = 4_000_000
#: Shared q-grams listed at once. A text and a passage that repeat the same few have very many.
LISTED = 4_000_000
FILTER_BITS = 22
MIX = np.uint64(0x9E3779B97F4A7C15)


def normalise(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case UTF-8 bytes and drop all but letters, digits and non-ASCII; returns them and which were kept."""
    kept = LETTER[raw]
    folded = LOWER[raw]
    after_latin = np.flatnonzero(raw[:-1] == 0xC3) + 1
    capital = after_latin[(raw[after_latin] <= 0x9E) & (raw[after_latin] != 0x97)]
    folded[capital] += 0x20
    return folded[kept], kept


LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def grams(text: np.ndarray) -> np.ndarray:
    """The Q bytes from each position on as one number; shorter at the end, where zeros follow."""
    padded = np.concatenate([text, np.zeros(Q, np.uint8)])
    return np.ndarray((len(text),), "<u8", padded.tobytes(), strides=(1,))


@dataclass
class Index:
    """The q-grams of all windows of a block of benchmark passages."""

    items: list[int]
    windows: list[np.ndarray]
    grams: np.ndarray
    starts: np.ndarray
    window_of: np.ndarray
    offset_of: np.ndarray
    filter: np.ndarray
    short: ahocorasick.Automaton

    @property
    def lengths(self) -> np.ndarray:
        return np.array([len(w) for w in self.windows], np.int64)

    @property
    def budgets(self) -> np.ndarray:
        """Edits allowed in each window: the share, but never so many that no q-gram need be left."""
        return np.minimum((self.lengths * EDIT_SHARE).astype(np.int64), (self.lengths - Q) // Q)


def build_index(passages: list[tuple[int, str]]) -> Index:
    """Index passages (item, text): by q-grams, or whole where they have fewer than Q normalised bytes."""
    items, windows = [], []
    short: dict[str, list[int]] = {}
    for item, text in passages:
        plain, _ = normalise(np.frombuffer(text.encode("utf-8", "surrogatepass") + b" ", np.uint8))
        if 0 < len(plain) < Q:
            short.setdefault(text.strip().lower(), []).append(item)
        last = max(0, len(plain) - WINDOW)
        for start in sorted({*range(0, last, WINDOW // 2), last}):
            if len(plain) >= Q:
                items.append(item)
                windows.append(plain[start : start + WINDOW])
    of = np.repeat(np.arange(len(windows)), [len(w) - Q + 1 for w in windows]).astype(np.int64)
    at = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(w) - Q + 1) for w in windows)])
    every = np.concatenate([np.zeros(0, np.uint64), *(grams(w)[: len(w) - Q + 1] for w in windows)])
    order = np.argsort(every, kind="stable")
    distinct, starts = np.unique(every[order], return_index=True)
    present = np.zeros(1 << FILTER_BITS, bool)
    present[(distinct * MIX) >> np.uint64(64 - FILTER_BITS)] = True
    whole = ahocorasick.Automaton()
    for text, of_items in short.items():
        whole.add_word(text, (len(text), of_items))
    whole.make_automaton()
    return Index(items, windows, distinct, np.append(starts, len(every)), of[order], at[order], present, whole)


def short_passages(text: str, short: ahocorasick.Automaton) -> set[int]:
    """The items whose short passage stands in `text` with no letter or digit running on at its ends."""
    text = text.lower()
    runs_on = lambda at: 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
    return {item for last, (length, items) in short.iter(text) if not runs_on(last + 1 - length) and not runs_on(last + 1) for item in items}


def banded_distances(text: np.ndarray, starts: np.ndarray, windows: list[np.ndarray], width: int) -> np.ndarray:
    """The fewest edits that turn each window into a part of `text` that begins within `width` of its start.

    All pairs are aligned side by side, one window byte at a time, over the
    2 * width + 1 diagonals of the band.
    """
    offsets = np.arange(-width, width + 1)
    longest = max(map(len, windows))
    pattern = np.zeros((len(windows), longest), np.uint8)
    for i, window in enumerate(windows):
        pattern[i, : len(window)] = window
    lengths = np.array([len(w) for w in windows])
    cost = np.zeros((len(windows), len(offsets)), np.int32)
    result = np.zeros(len(windows), np.int32)
    for i in range(longest):
        at = starts[:, None] + i + offsets
        inside = (at >= 0) & (at < len(text))
        same = inside & (text[np.clip(at, 0, len(text) - 1)] == pattern[:, i, None])
        skipped = np.pad(cost[:, 1:], ((0, 0), (0, 1)), constant_values=1 << 20) + 1
        step = np.minimum(cost + ~same, skipped)
        cost = np.minimum.accumulate(step - offsets, axis=1) + offsets
        done = lengths == i + 1
        result[done] = cost[done].min(axis=1)
    return result


def find(texts: list[bytes], index: Index) -> list[dict[int, int]]:
    """For each text the benchmark items that occur in it, with the fewest edits of any window."""
    found: list[dict[int, int]] = [{} for _ in texts]
    if len(index.short):
        found = [dict.fromkeys(short_passages(text.decode("utf-8", "replace"), index.short), 0) for text in texts]
    if not index.windows:
        return found
    plain, kept = normalise(np.frombuffer(b" ".join(texts) + b" ", np.uint8))
    ends = np.cumsum([len(text) + 1 for text in texts])
    text_ends = np.cumsum(kept)[ends - 1]
    every = grams(plain)
    maybe = np.flatnonzero(index.filter[(every * MIX) >> np.uint64(64 - FILTER_BITS)])
    at = np.minimum(np.searchsorted(index.grams, every[maybe]), len(index.grams) - 1)
    real = index.grams[at] == every[maybe]
    at, positions = at[real], maybe[real]
    owner = np.searchsorted(text_ends, positions, side="right")
    whole = positions + Q <= text_ends[owner]
    at, positions, owner = at[whole], positions[whole], owner[whole]
    budgets, lengths = index.budgets, index.lengths
    reach = len(plain) + 2 * WINDOW + 2
    times = index.starts[at + 1] - index.starts[at]
    until = np.cumsum(times)
    bands, counts = np.zeros((2, 0), np.int64)
    for part in np.split(np.arange(len(at)), np.searchsorted(until, np.arange(LISTED, until[-1] if len(until) else 0, LISTED))):
        n = times[part]
        entry = np.repeat(index.starts[at[part]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        window = index.window_of[entry]
        diagonal = np.repeat(positions[part], n) - index.offset_of[entry]
        band = (diagonal + WINDOW) // np.maximum(1, budgets)[window]
        keys = (np.repeat(owner[part], n) * len(index.windows) + window) * reach + band
        more, times_more = np.unique(np.concatenate([keys, keys + 1]), return_counts=True)
        bands, place = np.unique(np.concatenate([bands, more]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, times_more]), len(bands)).astype(np.int64)
    pair, band = bands // reach, bands % reach
    owner, window = pair // len(index.windows), pair % len(index.windows)
    enough = counts >= lengths[window] - Q + 1 - Q * budgets[window]
    owner, window, band = owner[enough], window[enough], band[enough]
    widest = int(budgets.max()) + 1
    for i in range(0, len(owner), 4096):
        part = np.arange(i, min(i + 4096, len(owner)))
        # A passage found without any edit needs no further look.
        part = part[[found[text].get(index.items[w]) != 0 for text, w in zip(owner[part].tolist(), window[part].tolist())]]
        if not len(part):
            continue
        of, places = window[part], band[part] * np.maximum(1, budgets[window[part]]) - WINDOW
        edits = banded_distances(plain, places, [index.windows[w] for w in of], 2 * widest)
        for text, w, n in zip(owner[part].tolist(), of.tolist(), edits.tolist()):
            if n <= budgets[w]:
                item = index.items[w]
                found[text][item] = min(n, found[text].get(item, n))
    return found


def blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark's distinct passages in blocks of bounded size; the passages of an item stay together."""
    rows = benchmark.filter("item_id is not null and text is not null").select("item_id", "text").distinct()
    n = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    return [rows.filter(F.pmod(F.xxhash64("item_id"), F.lit(n)) == i) for i in range(n)]


def matcher(passages: DataFrame) -> tuple[Column, Broadcast]:
    """The items of one block that a text contains, as an array of (item_id, edits), and the index behind it."""
    shared = passages.sparkSession.sparkContext.broadcast(build_index(sorted(map(tuple, passages.collect()))))

    @F.arrow_udf("array<struct<item_id: bigint, edits: int>>")
    def match(texts: pa.Array) -> pa.Array:
        found: list[dict[int, int]] = []
        held, size = [], 0
        for text in texts.cast(pa.binary()).to_pylist():
            held.append(text)
            size += len(text)
            if size > SLICE:
                found += find(held, shared.value)
                held, size = [], 0
        found += find(held, shared.value) if held else []
        rows = [[{"item_id": item, "edits": n} for item, n in sorted(items.items())] for items in found]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))

    bound_text_batches(passages.sparkSession)
    return match(text_or_empty()), shared


def leaks(docs: DataFrame, benchmark: DataFrame, *columns: Column | str) -> DataFrame:
    """`columns` of each document beside the items of every block that it contains.

    Of several blocks, each is matched and its index dropped before the next
    one is collected, so no worker ever holds more than one.
    """
    parts = []
    for passages in (every := blocks(benchmark)):
        match, shared = matcher(passages)
        part = docs.select(*columns, match.alias("found")).filter(F.size("found") > 0)
        if len(every) > 1:
            part = keep(part)
            shared.unpersist()
        parts.append(part)
    return reduce(DataFrame.union, parts)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark passage found in a document.

    Case, spaces and punctuation are ignored, and up to 8 characters in 100
    may differ; passages of fewer than 8 letters must stand there as they
    are, but for case. Returns one row per document and item: doc_id, item_id
    and edits, the fewest found. Null and empty texts contain nothing; null
    passages and those without a letter or digit are passed over. Repeated
    rows are reported each, a null doc_id stays null, and an empty table on
    either side gives no rows. Other columns are ignored.
    """
    return leaks(docs, benchmark, "doc_id").select("doc_id", F.inline("found"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, all columns as they are."""
    if len(every := blocks(benchmark)) == 1:
        return docs.filter(F.size(matcher(every[0])[0]) == 0)
    text = F.md5(text_or_empty())
    gone = leaks(docs, benchmark, text.alias("_text")).select("_text").distinct()
    return docs.join(gone, text == F.col("_text"), "left_anti")
