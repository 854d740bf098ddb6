"""A keyed table that micro-batches change block by block.

Rows lie in hash blocks of their key. A batch adds one part to each block
it touches; a block that already has enough parts is combined into one. A
small manifest per batch names the parts that make up every block, so
readers see a whole state of the table or the one before it, and blocks
that a batch doesn't touch are neither read nor written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST_SCHEMA = "block int, blocks int, part string"


@dataclass
class BlockTable:
    """A table in blocks under `root`.

    `combine` merges rows of the same key and may be applied to its own
    output again. `blocks` holds for a new table; an existing one keeps its
    number. A block has up to `most_parts` parts, which readers combine.
    """

    spark: SparkSession
    root: str
    schema: StructType
    key: str
    combine: Callable[[DataFrame], DataFrame]
    blocks: int = 64
    most_parts: int = 4

    def manifest(self, before: int | None = None) -> tuple[int, dict[int, list[str]]]:
        """The number of blocks and the parts of each, as the newest batch (below `before`) left them."""
        found = [batch for batch in self._batches() if before is None or batch < before]
        if not found:
            return self.blocks, {}
        parts = defaultdict(list)
        rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/manifests/{max(found)}").collect()
        for row in rows:
            parts[row["block"]].append(row["part"])
        return rows[0]["blocks"] if rows else self.blocks, dict(parts)

    def _batches(self) -> list[int]:
        """The batches with a complete manifest."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/manifests/*/_SUCCESS")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [int(status.getPath().getParent().getName()) for status in fs.globStatus(path) or []]

    def _block(self, blocks: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(blocks)).cast("int")

    def _parts(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.root}/parts/{path}" for path in paths))

    def read(self, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The rows of the newest state (or of that before a batch), combined.

        With `keys`, only rows with these keys, from their blocks alone.
        """
        blocks, parts = self.manifest(before)
        if keys is not None:
            keys = keys.select(self.key).distinct()
            wanted = {row[0] for row in keys.select(self._block(blocks)).distinct().collect()}
            parts = {block: paths for block, paths in parts.items() if block in wanted}
        rows = self._parts([path for paths in parts.values() for path in paths])
        if keys is not None:
            rows = rows.join(keys, self.key, "left_semi")
        return self.combine(rows) if any(len(paths) > 1 for paths in parts.values()) else rows

    def merge(self, batch_id: int, rows: DataFrame) -> None:
        """Add the rows of a batch. A batch that is already in the table changes nothing."""
        if batch_id in self._batches():
            return
        blocks, parts = self.manifest(batch_id)
        placed = rows.withColumn("_block", self._block(blocks)).persist()
        try:
            touched = [row[0] for row in placed.select("_block").distinct().collect()]
            full = [block for block in touched if len(parts.get(block, ())) >= self.most_parts]
            fresh = placed.drop("_block")
            if full:
                fresh = fresh.unionByName(self._parts([path for block in full for path in parts[block]]))
            folder = f"{batch_id}-{uuid.uuid4().hex[:8]}"
            out = self.combine(fresh).select(*self.schema.fieldNames()).withColumn("block", self._block(blocks))
            out.repartition("block").write.partitionBy("block").parquet(f"{self.root}/parts/{folder}")
            for block in touched:
                kept = [] if block in full else parts.get(block, [])
                parts[block] = [*kept, f"{folder}/block={block}"]
            named = [(block, blocks, path) for block, paths in sorted(parts.items()) for path in paths]
            manifest = self.spark.createDataFrame(named, MANIFEST_SCHEMA).coalesce(1)
            manifest.write.mode("overwrite").parquet(f"{self.root}/manifests/{batch_id}")
        finally:
            placed.unpersist()
