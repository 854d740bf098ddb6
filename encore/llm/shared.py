"""Helpers that several corpus operators use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.plans.workspace import checkpoint_dir

#: Whole texts travel to Python in batches of this many rows, so that a run of very long ones still fits a worker.
TEXTS_PER_BATCH = 1000


def bound_text_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to what whole texts allow."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_PER_BATCH:
        spark.conf.set(setting, str(TEXTS_PER_BATCH))


def keep(df: DataFrame) -> DataFrame:
    """Compute `df` once and keep it in the shared checkpoint folder, where it outlives any executor."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: the remainder of the CRC-32 of its ID's decimal text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds


def attach(rows: DataFrame, table: DataFrame, key: str, value: str, weight: str, spread: Column, hot_rows: int) -> DataFrame:
    """Left join `value` from `table`, one row per `key`, without gathering the rows of a frequent key in one task.

    `weight` tells how many of `rows` share each key. Keys with more than
    `hot_rows` of them are joined by broadcast: there can be no more such
    keys than the number of rows divided by `hot_rows`. The rest meets in
    an ordinary join, for which rows already served carry the harmless key
    `spread` that deals them out evenly. A null key finds nothing.
    """
    hot = table.filter(F.col(weight) > hot_rows).select(F.col(key).alias("_hot_key"), F.col(value).alias("_hot"))
    rest = table.filter(F.col(weight) <= hot_rows).select(F.col(key).alias("_key"), F.col(value).alias("_rest"))
    served = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
    dealt = served.withColumn("_dealt", F.when(F.col("_hot_key").isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(spread))
    joined = dealt.join(rest, F.col("_dealt") == F.col("_key"), "left")
    own = F.when(F.col("_hot_key").isNotNull(), F.col("_hot")).when(F.col(key).isNotNull(), F.col("_rest"))
    return joined.select(*rows.columns, own.alias(value))


def hot_threshold(n_rows: int) -> int:
    """Rows above which a key counts as frequent; at most 1000 keys can exceed it."""
    return max(2000, n_rows // 1000)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, limit: int, characters: int) -> list[tuple[str, int]]:
    """A bounded sample of labelled texts for fitting a classifier on the driver, in a stable order.

    Takes up to `limit` labelled texts outside the held-out fold, in hash
    order of their IDs, and of these the shortest ones that have no more
    than `characters` together. So a text of any usual length can be among
    them, and the driver's memory has a bound. Null labels are left out;
    repeated labels and repeated rows count once.
    """
    usable = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (fold("doc_id", folds) != held_out))
    drawn = (
        usable.groupBy(F.col("doc_id").alias("_labelled"))
        .agg(F.max(label).alias("_label"))
        .orderBy(F.xxhash64("_labelled"), "_labelled")
        .limit(limit)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_labelled")).filter("text is not null")
    sized = found.select("doc_id", F.xxhash64("text").alias("_hash"), F.length("text").alias("_n")).distinct()
    # At most `limit` rows reach the window.
    shortest = sized.orderBy(F.xxhash64("doc_id"), "doc_id", "_hash").limit(limit)
    total = F.sum("_n").over(Window.orderBy("_n", "doc_id", "_hash"))
    chosen = F.broadcast(shortest.withColumn("_total", total).filter(F.col("_total") <= characters).select(F.col("doc_id").alias("_id"), "_hash"))
    texts = found.join(chosen, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left_semi")
    rows = texts.select("doc_id", "text", "_label").distinct().collect()
    return [(r["text"], r["_label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"]))]
