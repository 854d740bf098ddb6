"""Implicit-feedback ALS (Hu, Koren and Volinsky, ICDM 2008) through MLlib.

Members and songs enter MLlib through their dense dictionary indices
(MLlib needs 32-bit IDs) and leave it through the same dictionaries, so
ALS lists share the schema of the neighbourhood models. A saved model
is a folder holding the MLlib model and both dictionaries.
"""

from __future__ import annotations

import time
import uuid

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.vector_search import top_products
from encore.sources.schemas import DICTIONARY_SCHEMAS
from encore.sources.tables import read_table, table_exists, write_table

DEFAULT_RANK = 10
DEFAULT_MAX_ITER = 5
DEFAULT_REG_PARAM = 0.01
DEFAULT_ALPHA = 1.0
DEFAULT_SEED = 42


def fit_als(
    weighted: DataFrame,
    rank: int = DEFAULT_RANK,
    max_iter: int = DEFAULT_MAX_ITER,
    reg_param: float = DEFAULT_REG_PARAM,
    alpha: float = DEFAULT_ALPHA,
    seed: int = DEFAULT_SEED,
    user_col: str = "user_index",
    item_col: str = "song_index",
    rating_col: str = "weight",
    num_blocks: int | None = None,
) -> ALSModel:
    """Fit implicit ALS: preference 1 with confidence 1 + alpha * w for
    observed pairs, preference 0 with confidence 1 elsewhere; factors
    may be negative. The seed is always set so a fit is reproducible.

    MLlib partitions ratings into user and item blocks and solves each
    block's normal equations locally, so a song held by most members
    adds to one block's Gram matrix rather than to one task's memory.
    """
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        alpha=alpha,
        implicitPrefs=True,
        nonnegative=False,
        seed=seed,
        userCol=user_col,
        itemCol=item_col,
        ratingCol=rating_col,
        coldStartStrategy="drop",
    )
    if num_blocks is not None:
        als = als.setNumUserBlocks(num_blocks).setNumItemBlocks(num_blocks)
    return als.fit(weighted.select(user_col, item_col, F.col(rating_col).cast("float")))


#: Ratings that one block should hold, and the bounds on the number of blocks.
RATINGS_PER_BLOCK = 1_000_000
FEWEST_BLOCKS, MOST_BLOCKS = 10, 2000


def blocks_for(n_ratings: int) -> int:
    """The number of user blocks and of item blocks for a fit: in proportion to the ratings."""
    return min(MOST_BLOCKS, max(FEWEST_BLOCKS, -(-n_ratings // RATINGS_PER_BLOCK)))


def _parts(root: str) -> dict[str, str]:
    return {"model": f"{root}/model", "users": f"{root}/user_dictionary", "items": f"{root}/song_dictionary"}


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    return hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop.Path


def _newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest completely saved version under path."""
    fs, hadoop_path = _file_system(spark, path)
    if not fs.exists(hadoop_path(path)):
        return None
    for name in sorted((s.getPath().getName() for s in fs.listStatus(hadoop_path(path))), reverse=True):
        root = f"{path}/{name}"
        tables = [f"{root}/user_dictionary", f"{root}/song_dictionary", f"{root}/model/userFactors", f"{root}/model/itemFactors"]
        if fs.exists(hadoop_path(f"{root}/{COMPLETE}")) and all(table_exists(spark, table) for table in tables):
            return root
    return None


#: An empty file that is written last into each saved version.
COMPLETE = "_COMPLETE"


def saved_model_exists(spark: SparkSession, path: str) -> bool:
    """True when the folder holds a complete saved model."""
    return _newest_version(spark, path.rstrip("/")) is not None


def save_als(model: ALSModel, users: DataFrame, items: DataFrame, path: str, overwrite: bool = False) -> None:
    """Save a model with both dictionaries as a new version under path.

    Readers take the newest complete version, so they never meet a
    half-written one or a model beside the dictionaries of another. Older
    versions stay for readers that still use them; replacing a saved model
    must be requested.
    """
    spark, path = users.sparkSession, path.rstrip("/")
    if saved_model_exists(spark, path) and not overwrite:
        raise FileExistsError(f"a saved ALS model already exists at {path}")
    root = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    p = _parts(root)
    write_table(users, p["users"])
    write_table(items, p["items"])
    model.write().save(p["model"])
    fs, hadoop_path = _file_system(spark, root)
    fs.create(hadoop_path(f"{root}/{COMPLETE}"), False).close()


def load_als(spark: SparkSession, path: str) -> tuple[ALSModel, DataFrame, DataFrame]:
    """Load (model, user dictionary, song dictionary); a missing or
    incomplete model raises FileNotFoundError."""
    root = _newest_version(spark, path.rstrip("/"))
    if root is None:
        raise FileNotFoundError(f"no complete saved ALS model at {path}")
    p = _parts(root)
    model = ALSModel.load(p["model"])
    users = read_table(spark, p["users"], DICTIONARY_SCHEMAS["msno"])
    items = read_table(spark, p["items"], DICTIONARY_SCHEMAS["song_id"])
    return model, users, items


def saved_version(spark: SparkSession, path: str) -> str:
    """The name of the newest complete version saved under path."""
    root = _newest_version(spark, path.rstrip("/"))
    if root is None:
        raise FileNotFoundError(f"no complete saved ALS model at {path}")
    return root.rsplit("/", 1)[-1]


def fold_in(
    model: ALSModel,
    items: DataFrame,
    weighted: DataFrame,
    reg_param: float = DEFAULT_REG_PARAM,
    alpha: float = DEFAULT_ALPHA,
    user_col: str = "msno",
    item_col: str = "song_id",
) -> DataFrame:
    """Vectors for members the model was not fitted on: kind, id, features.

    weighted has one row per pair: user_col, item_col and weight. Each
    member's vector solves the same normal equations as a step of the fit,
    with the songs' vectors as they are. Songs without a vector don't
    count, and members without any other song get no row. The sums of the
    equations are ordinary grouped aggregates; only the small systems they
    give are solved in Python, a batch at a time.
    """
    rank = model.rank
    upper = [(i, j) for i in range(rank) for j in range(i, rank)]
    vectors = model.itemFactors.select(F.col("id").alias("idx"), F.col("features").cast("array<double>").alias("_y"))

    def products(weight: Column) -> Column:
        return F.array(*[F.sum(weight * F.col("_y")[i] * F.col("_y")[j]) for i, j in upper])

    shared = vectors.agg(products(F.lit(1.0))).first()[0]
    rows, columns = map(list, zip(*upper))

    @F.pandas_udf("array<float>")
    def solve(own: pd.Series, right: pd.Series, n: pd.Series) -> pd.Series:
        sums = np.stack(own.to_numpy()) + np.array(shared)
        left = np.empty((len(sums), rank, rank))
        left[:, rows, columns] = left[:, columns, rows] = sums
        left += reg_param * n.to_numpy()[:, None, None] * np.eye(rank)
        return pd.Series(list(np.linalg.solve(left, np.stack(right.to_numpy())[:, :, None])[:, :, 0].astype("float32")))

    confidence = F.col("weight").cast("double") * alpha
    known = weighted.join(items.select("idx", item_col), item_col).join(vectors, "idx")
    equations = known.groupBy(user_col).agg(
        products(confidence).alias("own"),
        F.array(*[F.sum((confidence + 1) * F.col("_y")[i]) for i in range(rank)]).alias("right"),
        F.count(F.lit(1)).alias("n"),
    )
    return equations.select(F.lit("user").alias("kind"), F.col(user_col).alias("id"), solve("own", "right", "n").alias("features"))


def factor_table(model: ALSModel, users: DataFrame, items: DataFrame, user_col: str = "msno", item_col: str = "song_id") -> DataFrame:
    """Factor vectors by original ID: kind ('user' or 'song'), id, features."""
    u = model.userFactors.join(users.select(F.col("idx").alias("id"), user_col), "id").select(
        F.lit("user").alias("kind"), F.col(user_col).alias("id"), "features"
    )
    i = model.itemFactors.join(items.select(F.col("idx").alias("id"), item_col), "id").select(
        F.lit("song").alias("kind"), F.col(item_col).alias("id"), "features"
    )
    return u.unionByName(i)


def _lists(model: ALSModel, items: DataFrame, wanted: DataFrame, user_col: str, item_col: str) -> DataFrame:
    """The k songs with the largest factor dot product for each member:
    user_col, item_col, score, rank. wanted has user_col, idx and k.

    k may differ much between members; songs whose vectors are too short to
    reach a member's list are skipped instead of scored.
    """
    vectors = model.userFactors.join(wanted.select(F.col("idx").alias("id"), user_col, "k"), "id")
    songs = model.itemFactors.join(items.select(F.col("idx").alias("id"), item_col), "id")
    best = top_products(
        vectors.select(F.col(user_col).alias("query"), F.col("features").alias("vector"), F.col("k").alias("m")),
        songs.select(F.col(item_col).alias("item"), F.col("features").alias("vector")),
    )
    return best.select(F.col("query").alias(user_col), F.col("item").alias(item_col), "score", F.col("rank").cast("int"))


def recommend_als(
    model: ALSModel,
    users: DataFrame,
    items: DataFrame,
    members: DataFrame | None = None,
    n: int = 20,
    user_col: str = "msno",
    item_col: str = "song_id",
) -> DataFrame:
    """Top-n songs by predicted preference (the factor dot product) for
    every member with a factor vector, or for the given members; seen
    songs are not removed. Ties rank by song ID ascending:
    user_col, item_col, score, rank."""
    if members is not None:
        users = users.join(members.select(user_col).distinct(), user_col, "left_semi")
    return _lists(model, items, users.select(user_col, "idx", F.lit(n).alias("k")), user_col, item_col)


def recommend_als_unseen(
    model: ALSModel,
    users: DataFrame,
    items: DataFrame,
    train: DataFrame,
    n: int = 20,
    user_col: str = "msno",
    item_col: str = "song_id",
) -> DataFrame:
    """Top-n lists that exclude each member's training songs.

    A member with h training songs first gets a list of n + h songs, which
    always leaves n unseen ones after the anti join.
    """
    hist = train.select(user_col, item_col)
    sizes = hist.groupBy(user_col).agg(F.count(F.lit(1)).alias("_h"))
    wanted = users.join(sizes, user_col, "left").select(user_col, "idx", (F.lit(n) + F.coalesce("_h", F.lit(0))).alias("k"))
    unseen = _lists(model, items, wanted, user_col, item_col).join(hist, [user_col, item_col], "left_anti")
    left = Window.partitionBy(user_col).orderBy("rank")
    return unseen.withColumn("rank", F.row_number().over(left)).where(F.col("rank") <= n).select(user_col, item_col, "score", "rank")


def recommend_als_lengths(
    model: ALSModel,
    users: DataFrame,
    items: DataFrame,
    lengths: DataFrame,
    user_col: str = "msno",
    item_col: str = "song_id",
) -> DataFrame:
    """Lists of a per-member length: lengths has user_col and m (> 0).
    Output user_col, m, item_col, score, rank with rank <= m."""
    per_user = lengths.groupBy(user_col).agg(F.max("m").alias("k"))
    ranked = _lists(model, items, per_user.join(users.select(user_col, "idx"), user_col), user_col, item_col)
    return ranked.join(lengths.select(user_col, "m").distinct(), user_col).where(F.col("rank") <= F.col("m")).select(
        user_col, "m", item_col, "score", "rank"
    )
