"""Mix sources to target weights by a threshold on a hash of each document.

Each source gets a number of words to give. A document is taken when its
hash lies below its source's threshold. The threshold is found in a
histogram of words by hash; only the cell in which the budget runs out is
looked at more closely, twice. Nothing is sorted, and the same documents
are taken on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.shared import keep

#: Source weights by code point order of the names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words to take, as a share of all words, and how often a source may be repeated at most.
SHARE = 1.5
MOST_REPEATS = 2
#: Bits of the hash that each histogram resolves, and how many there are.
CELL_BITS = 10
LEVELS = 3
#: Sources up to this number are sent to every task.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def draw(doc_id: Column, text: Column) -> Column:
    """A hash from 0 to 2^30 - 1 that decides about a document."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - CELL_BITS * LEVELS)


def targets(sizes: DataFrame) -> DataFrame:
    """Share the words to take among sources by weight; `sizes` has source and source_size.

    No source gives more than MOST_REPEATS times its size. What is above is
    shared again among the others, which comes to one common level of words
    per unit of weight for all sources below their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    position = (F.row_number().over(by_name) - 1) % len(WEIGHTS)
    limited = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), position + 1)).withColumn("most", F.col("source_size") * float(MOST_REPEATS))
    limited = limited.withColumn("full_at", F.col("most") / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    given = F.sum("most").over(by_level) - F.col("most")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(by_level) + F.col("weight")
    level = (F.sum("source_size").over(everything) * SHARE - given) / open_weight
    leveled = limited.withColumn("level", level)
    common = F.min_by(F.when(F.col("level") < F.col("full_at"), F.col("level")), F.when(F.col("level") < F.col("full_at"), F.col("full_at"))).over(everything)
    target = F.least("most", F.coalesce(common * F.col("weight"), F.col("most")))
    return leveled.select("source", "source_size", target.alias("target"))


def small(table: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it is small enough."""
    return F.broadcast(table) if table.count() <= BROADCAST_SOURCES else table


def thresholds(rows: DataFrame) -> DataFrame:
    """For each source its size, target, whole repeats and the hash below which documents are taken once more.

    `rows` has source, size and draw.
    """
    goals = targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = goals.withColumn("repeats", whole).withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size")).withColumn("cell", F.lit(0).cast("bigint"))
    for step in range(LEVELS):
        state = keep(state)
        below = CELL_BITS * (LEVELS - step - 1)
        edge = small(state.select(F.col("source").alias("of"), F.col("cell").alias("edge"), "rest"))
        inside = rows.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("draw", below + CELL_BITS) == F.col("edge")))
        cells = inside.groupBy("of", "rest", F.shiftright("draw", below).alias("next")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("next"))
        ends = cells.withColumn("upto", upto).filter((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") <= F.col("rest")))
        found = ends.select("of", "next", (F.col("upto") - F.col("words")).alias("before"), "words")
        last_cell = F.col("cell") * (1 << CELL_BITS) + (1 << CELL_BITS) - 1
        state = state.join(found, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "repeats", (F.col("rest") - F.coalesce("before", F.lit(0))).alias("rest"), F.coalesce("next", last_cell).alias("cell"), F.coalesce("words", F.lit(0)).alias("edge_words")
        )
    nearer = (F.col("rest") * 2 > F.col("edge_words")).cast("bigint")
    return keep(state.select("source", "source_size", "target", "repeats", (F.col("cell") + nearer).alias("threshold")))


def decide(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The narrow table on which the mix is decided, and the thresholds."""
    rows = keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw(F.col("doc_id"), F.col("text")).alias("draw")))
    return rows, thresholds(rows)


def copies() -> Column:
    return (F.col("repeats") + (F.col("draw") < F.col("threshold")).cast("int")).cast("int")


def mix(docs: DataFrame) -> DataFrame:
    """How many words the mix takes from every document.

    Returns one row per row of `docs`: doc_id, size in words, source_size,
    target of its source and taken: no, one or two times its size. Null and
    empty texts have size 0 and take nothing. A null source is a source of
    its own, last in order. Repeated rows are taken alike. An empty table
    gives no rows; other columns are ignored.
    """
    rows, chosen = decide(docs)
    found = rows.join(small(chosen.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, all columns as they are; a document taken twice is there twice.

    Documents without words follow their hash like any other.
    """
    _, chosen = decide(docs)
    choice = small(chosen.select(F.struct("source", "repeats", "threshold").alias("_choice")))
    found = docs.join(choice, F.col("source").eqNullSafe(F.col("_choice.source")))
    again = F.col("_choice.repeats") + (draw(F.col("doc_id"), F.col("text")) < F.col("_choice.threshold")).cast("int")
    return found.select(F.inline(F.array_repeat(F.struct(*docs.columns), again.cast("int"))))
