"""Rearrange documents so that a model learns to fill in a missing middle.

Two draws from a document's ID cut its text into prefix, middle and suffix.
The draws are ranks in units (code points, words, ...), while text is cut at
code points. A skip list over the units turns one into the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.shared import bound_text_batches, text_or_empty

#: Every code point is a unit.
CODE_POINT = r"(?s:.)"
#: Units that a link of the lowest lane spans, and links that one of the next lane spans.
UNITS_PER_LINK = 64
LINKS_PER_LINK = 8


@dataclass(frozen=True)
class Markers:
    """The strings that introduce the three parts."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    @property
    def pattern(self) -> str:
        """Matches any of the markers."""
        return "|".join(map(re.escape, (self.prefix, self.suffix, self.middle)))


class SkipList:
    """Finds the code point at which the n-th unit of a text ends.

    Every lane is a list of links, each with its width in units and in code
    points. A link of one lane spans several of the lane below; the lowest
    lane leads over the text itself, whose units are matched from left to
    right. The pattern takes one character at least; one that it doesn't
    match is a unit of its own.
    """

    def __init__(self, text: str, unit: str = CODE_POINT):
        self.text = text
        one = unit if unit == CODE_POINT else f"(?:{unit}|{CODE_POINT})"
        self.unit = re.compile(one)
        widths = [match.end() - match.start() for match in re.finditer(f"(?:{one}){{1,{UNITS_PER_LINK}}}", text)]
        lane = [(UNITS_PER_LINK, width) for width in widths]
        if lane:
            lane[-1] = (self._count(len(text) - widths[-1]), widths[-1])
        self.lanes = [lane]
        while len(lane) > LINKS_PER_LINK:
            spans = [lane[i : i + LINKS_PER_LINK] for i in range(0, len(lane), LINKS_PER_LINK)]
            lane = [(sum(units for units, _ in span), sum(points for _, points in span)) for span in spans]
            self.lanes.append(lane)
        self.n_units = sum(units for units, _ in lane)

    def _count(self, start: int) -> int:
        return len(self.text) - start if self.unit.pattern == CODE_POINT else sum(1 for _ in self.unit.finditer(self.text, start))

    def end_of(self, rank: int) -> int:
        """The code points that the first `rank` units take."""
        units = points = link = 0
        for lane in reversed(self.lanes):
            while link < len(lane) and units + lane[link][0] <= rank:
                units, points, link = units + lane[link][0], points + lane[link][1], link + 1
            link *= LINKS_PER_LINK
        for _ in range(rank - units):
            points = self.unit.match(self.text, points).end()
        return points


def draws(doc_id: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 from the SHA-256 of the seed and the ID; a null ID counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(docs: DataFrame, unit: str = CODE_POINT, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1, markers: Markers = Markers()) -> DataFrame:
    """Move the middle of every text behind its suffix.

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars
    (code points) and output. The form is 'psm' (prefix, suffix, middle),
    'spm' (suffix, prefix, middle) for `suffix_first_percent` of the
    rearranged texts, or 'plain' for `plain_percent` of all, which stay as
    they are and have null widths. Null and empty texts, and those that
    hold a marker, are plain too, so `restore` can rebuild every text.

    The cuts depend on the ID and the seed alone: repeated rows get the
    same ones, and rows without an ID share theirs. An empty table gives no
    rows; other columns are ignored.
    """

    kind = pa.struct([("n", pa.int64()), ("prefix", pa.int32()), ("middle", pa.int32())])

    @F.arrow_udf("struct<n: bigint, prefix: int, middle: int>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, firsts, seconds in batches:
            rows = []
            for text, first, second in zip(texts.to_pylist(), firsts.to_pylist(), seconds.to_pylist()):
                units = SkipList(text, unit)
                low, high = sorted((first % (units.n_units + 1), second % (units.n_units + 1)))
                start = units.end_of(low)
                rows.append((units.n_units, start, units.end_of(high) - start))
            yield pa.array(rows, kind)

    bound_text_batches(docs.sparkSession)
    first, second, third, fourth = draws("doc_id", seed)
    text = F.col("text")
    rows = docs.select("doc_id", text_or_empty().alias("text"), third.alias("third"), fourth.alias("fourth"), first.alias("first"), second.alias("second"))
    found = rows.withColumn("cut", cut("text", "first", "second")).select("*", "cut.*")
    plain = (text == "") | text.rlike(markers.pattern) | (F.col("third") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("fourth") % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix = F.concat(F.lit(markers.prefix), F.substring(text, F.lit(1), F.col("prefix")))
    middle = F.concat(F.lit(markers.middle), F.substring(text, F.col("prefix") + 1, F.col("middle")))
    suffix = F.concat(F.lit(markers.suffix), F.substring(text, F.col("prefix") + F.col("middle") + 1, F.length(text)))
    output = F.when(F.col("form") == "plain", text).when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    widths = [F.when(F.col("form") != "plain", F.col(part)).cast("bigint").alias(f"{part}_chars") for part in ("prefix", "middle")]
    return found.withColumn("form", form).select("doc_id", "n", "form", *widths, output.alias("output"))


def restore(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that `fill_in_middle` turned into `output`."""
    parts = F.split(output, markers.pattern)
    order = F.when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.concat(parts[1], parts[3], parts[2]))
    return F.when(form == "plain", output).otherwise(order)
