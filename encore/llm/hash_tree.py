"""Place documents in shards by descending a weighted tree of regions, racks and shards.

At every level each child draws a number from a hash of the document's ID
and its own name, scaled by its weight, and the largest draw wins. A
child's draw does not depend on its siblings, so a change of weight moves
documents only into or out of the subtree that changed.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.shared import text_or_empty

#: Documents numbered together in one task.
ROWS_PER_CELL = 20_000


@dataclass(frozen=True)
class Leaf:
    """A shard, where it stands and how much it should hold relative to others."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_tree(regions: int = 2, racks: int = 2, shards: int = 4) -> list[Leaf]:
    """Shards numbered from 0, `shards` in each of `racks` racks in each of `regions` regions."""
    return [Leaf(f"region{i // (racks * shards)}", f"rack{i // shards}", i) for i in range(regions * racks * shards)]


def grow(tree: list[Leaf], weight: float = 1.0) -> list[Leaf]:
    """Add the next shard in a region of its own, so that no other subtree changes and documents move only to it."""
    new = 1 + max((leaf.shard for leaf in tree), default=-1)
    return [*tree, Leaf(f"region-of-{new}", f"rack-of-{new}", new, weight)]


def winner(key: Column, children: dict[str, float]) -> Column:
    """The name of the child with the largest weighted draw for `key`."""

    def draw(name: str, weight: float) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 1) / float(1 << 53)
        return F.struct((F.log(share) / weight).alias("draw"), F.lit(name).alias("name"))

    names = [draw(name, weight) for name, weight in sorted(children.items()) if weight > 0]
    return names[0]["name"] if len(names) == 1 else F.greatest(*names)["name"]


def descend(key: Column, tree: list[Leaf]) -> Column:
    """The shard in which `tree` places each `key`."""
    regions: dict[str, float] = defaultdict(float)
    racks: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    shards: dict[tuple[str, str], dict[str, float]] = defaultdict(dict)
    for leaf in tree:
        regions[leaf.region] += leaf.weight
        racks[leaf.region][leaf.rack] += leaf.weight
        shards[leaf.region, leaf.rack][str(leaf.shard)] = leaf.weight
    region = winner(key, regions)

    def case(chosen: Column, results: dict[str, Column]) -> Column:
        first, *rest = results.items()
        column = F.when(chosen == first[0], first[1])
        for name, result in rest:
            column = column.when(chosen == name, result)
        return column

    by_rack = {name: case(winner(key, inside), {rack: winner(key, shards[name, rack]) for rack in inside}) for name, inside in racks.items()}
    return case(region, by_rack).cast("int")


def place(docs: DataFrame, tree: list[Leaf] | None = None) -> DataFrame:
    """Give every document a shard and a gapless slot in it.

    Returns one row per row of `docs`: doc_id, size (UTF-8 bytes of the text
    plus one), text_crc32, law (`key`: the ID and the tree decide), shard,
    slot (from 0 within the shard) and grown_shard, the shard after `grow`.
    Null text counts as empty. Repeated rows share a shard and have slots of
    their own, and so do all rows with a null ID. An empty table gives no
    rows; other columns are ignored.
    """
    tree = tree or even_tree()
    text = text_or_empty().cast("binary")
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    cells = max(1, docs.select("doc_id").count() // (len(tree) * ROWS_PER_CELL))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        descend(key, tree).alias("shard"),
        descend(key, grow(tree)).alias("grown_shard"),
    ).withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)))
    in_cell = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size")
    numbered = placed.withColumn("in_cell", F.row_number().over(in_cell) - 1)
    counts = placed.groupBy("shard", "cell").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("cell")) - F.col("count")
    starts = counts.select("shard", "cell", before.alias("start"))
    slots = numbered.join(starts, ["shard", "cell"]).withColumn("slot", F.col("start") + F.col("in_cell"))
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
