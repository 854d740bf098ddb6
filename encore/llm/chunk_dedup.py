"""Find exact copies of documents by comparing recipes of content-defined chunks.

A text is cut where its own content says so, and each chunk is replaced by
an identifier. Long documents are then compared as short lists of
identifiers; the texts themselves never meet. One pass over the distinct
chunks finds those that share an identifier by chance, and numbers them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.shared import attach, hot_threshold, keep, text_or_empty

#: A chunk takes 64 characters and goes on to the end of the sentence or line, or to 2048 characters where none ends.
CHUNK_PATTERN = r"(?s).{1,64}(?:.{0,1984}?[.!?\n]|.{0,1984})"


def chunks(text: Column) -> Column:
    """Cut a text into chunks whose borders depend on the characters before them alone; joined they give the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def identifier(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def shared_identifiers(docs: DataFrame) -> dict[int, list[str]]:
    """The distinct chunks of `docs` that share an identifier, in order.

    Equal chunks are merged before the shuffle, so a passage that many
    documents share moves once per task. With 64-bit identifiers, a trillion
    distinct chunks are expected to give some 30,000 such pairs.
    """
    chunk = docs.select(F.explode(chunks(text_or_empty())).alias("chunk"))
    distinct = chunk.select(identifier(F.col("chunk")).alias("id"), "chunk").distinct()
    # Counting moves no text; texts are fetched for the few identifiers concerned.
    ids = [row["id"] for row in distinct.groupBy("id").count().filter("count > 1").select("id").collect()]
    rows = distinct.filter(F.col("id").isin(ids)).groupBy("id").agg(F.sort_array(F.collect_set("chunk")).alias("chunks")).collect() if ids else []
    return {row["id"]: row["chunks"] for row in rows}


def recipe(text: Column, shared: dict[int, list[str]]) -> Column:
    """The identifiers of a text's chunks in order, and the numbers of those chunks that share theirs with others."""
    cut = chunks(text)
    ids = F.transform(cut, identifier)
    if not shared:
        return F.struct(ids.alias("ids"), F.array().cast("array<int>").alias("numbers"))
    numbers = F.from_json(F.lit(json.dumps({chunk: i for same in shared.values() for i, chunk in enumerate(same)})), "map<string, int>")
    doubtful = F.filter(cut, lambda chunk: identifier(chunk).isin(list(shared)))
    return F.struct(ids.alias("ids"), F.transform(doubtful, lambda chunk: F.element_at(numbers, chunk)).alias("numbers"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group documents of identical text; the largest doc_id of each group stays.

    Returns one row per row of `docs`: doc_id, keep_id, group_size, kept and
    text_sha256 (of the UTF-8 text). Null text counts as empty, so null and
    empty texts are copies of each other. Rows that repeat a doc_id count
    separately and are kept together. A null doc_id is never kept while a
    copy has an ID; a group without any ID has a null keep_id and keeps its
    rows. An empty table gives no rows. Other columns are ignored.
    """
    text = text_or_empty()
    rows = keep(docs.select("doc_id", recipe(text, shared_identifiers(docs)).alias("recipe"), F.sha2(text.cast("binary"), 256).alias("text_sha256")))
    groups = rows.groupBy("recipe").agg(F.struct(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).alias("group"))
    weighed = groups.withColumn("weight", F.col("group.group_size"))
    spread = F.struct(F.array(F.xxhash64("doc_id", "text_sha256")).alias("ids"), F.array().cast("array<int>").alias("numbers"))
    grouped = attach(rows, weighed, "recipe", "group", "weight", spread, hot_threshold(rows.count()))
    return grouped.select("doc_id", "group.keep_id", "group.group_size", F.col("doc_id").eqNullSafe(F.col("group.keep_id")).alias("kept"), "text_sha256")
