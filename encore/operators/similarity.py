"""Cosine similarity between members (or songs) and their neighbour lists.

The similarity of two entities a and b over binary vectors is
shared(a, b) / sqrt(d(a) * d(b)), where shared counts the features
(songs for members, members for songs) both hold and d is an entity's
degree. It is computed as a sparse matrix product: entities meet over a
feature and are counted per pair. No cross join is used, and pairs
sharing nothing never appear.

There are far more pairs than rows, so pairs are never shuffled. Each
entity has a home partition, which receives the list of holders of each of
the entity's features. The pairs are made, counted and cut to lists there.
What is shuffled are these lists, each once per partition that needs it.
With very many partitions, that is too often for a hot feature: an entity
then has a row of partitions, each for the pairs with one group of others.

The holders of a hot feature (a chart song held by a third of all members)
are listed in blocks of about block_rows, assigned by a hash, and its pairs
spread over the homes of all holders. The number of homes follows the number
of pairs (sum of d^2), not the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from encore.functions import quantized_cosine, q_from_similarity, similarity_from_q
from encore.operators.dictionary import number_rows

DEFAULT_BLOCK_ROWS = 256
DEFAULT_PAIR_ROWS_PER_TASK = 4_000_000
MOST_PAIR_TASKS = 50_000
#: Up to so many partitions, the list of a feature's holders is sent whole to each.
MOST_WHOLE_LISTS = 256
#: Bytes of a shuffled row without its lists, and of the neighbours kept for an entity.
ROW_BYTES, LIST_BYTES = 60, 1000


def degrees(df: DataFrame, key: str, name: str = "d") -> DataFrame:
    """Number of rows per key, with map-side partial counting."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def with_degrees(df: DataFrame, key: str, name: str = "d") -> DataFrame:
    """Attach the number of rows that share each row's key.

    The counts are checkpointed first. Joined straight to its own
    aggregate, a frequent key would keep all of its rows in one task;
    adaptive execution splits such a key only in a join of stored tables.
    """
    return df.join(degrees(df, key, name).checkpoint(), key)


def l2_normalize(df: DataFrame, by: str, other: str, weight_col: str | None = None) -> DataFrame:
    """Scale each entity's vector to unit Euclidean length.

    Without weight_col every row weighs 1, so weight = 1 / sqrt(d). The
    norm is a grouped aggregate, checkpointed and joined back, so a hot
    entity is summed with partial aggregation and its rows can be split.
    """
    w = F.lit(1.0) if weight_col is None else F.col(weight_col).cast("double")
    base = df.select(by, other, w.alias("_w"))
    norms = base.groupBy(by).agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    return (
        base.join(norms.where(F.col("_norm") > 0).checkpoint(), by)
        .select(by, other, (F.col("_w") / F.col("_norm")).alias("weight"))
    )


def _tag_blocks(df: DataFrame, entity: str, feature: str, block_rows: int) -> DataFrame:
    """Add to rows (entity, feature, _d) the feature's degree _fd and block
    count _nb, and the entity's block _blk within it."""
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_fd") / F.lit(block_rows))).cast("int")
    tagged = with_degrees(df, feature, "_fd").withColumn("_nb", blocks)
    return tagged.withColumn("_blk", F.pmod(F.xxhash64(F.col(entity)), F.col("_nb")).cast("int"))


def pair_partitions(left: DataFrame, degree_col: str = "_fd", rows_per_task: int = DEFAULT_PAIR_ROWS_PER_TASK) -> int:
    """Partitions for the pair join, sized by its output.

    Each left row meets as many rows as its feature has, which can exceed
    the input by orders of magnitude. Adaptive execution sizes partitions
    by the join's input, so the join stage gets an explicit count: at
    least the session's shuffle partitions and four tasks per core (a hot
    block never holds up the stage), and enough that each task emits
    about rows_per_task pairs, up to what one stage can schedule.
    """
    spark = left.sparkSession
    floor = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    est = left.agg(F.sum(degree_col)).first()[0] or 0
    return max(floor, min(MOST_PAIR_TASKS, -(-int(est) // rows_per_task)))


def partner_groups(left: DataFrame, partitions: int, entity_bytes: int) -> int:
    """Into how many groups to part the entities on the right, so that the
    pair join shuffles the fewest bytes.

    left is tagged as by _tag_blocks and has the entity's degree _d. More groups
    send a feature's holders to fewer homes each, but need more rows for small
    features and leave each entity's neighbours in more places.
    """
    if partitions <= MOST_WHOLE_LISTS:
        return 1
    choices = [2**i for i in range(partitions.bit_length()) if 4**i <= partitions]

    def moved(groups: int) -> Column:
        homes, others = (F.least("_fd", F.lit(n)).cast("double") for n in (-(-partitions // groups), groups))
        return ROW_BYTES * homes * others / F.col("_fd") + entity_bytes * (homes + F.greatest(others, "_nb")) + groups * LIST_BYTES / F.col("_d")

    sums = left.agg(*[F.sum(moved(groups)) for groups in choices]).first()
    return min(zip(sums, choices), key=lambda choice: choice[0] or 0)[1]


def cosine_pairs(
    df: DataFrame,
    entity: str,
    feature: str,
    other: str | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    pair_features: DataFrame | None = None,
    left_entities: DataFrame | None = None,
    partitions: int | None = None,
    degree: str | None = None,
) -> DataFrame:
    """Every ordered pair of entities sharing at least one feature, self
    pairs included: entity, other, shared, q, similarity.

    df holds one row per (entity, feature). q is the quantised cosine
    floor(shared / sqrt(d_a * d_b) * 1e9 + 0.5) and similarity = q / 1e9.

    Pairs are counted in the first entity's home, one of ``partitions``
    partitions (pair_partitions() by default), or in one of several that
    share its pairs.

    pair_features, if given, restricts which features count towards
    shared (degrees still count every feature). left_entities, if
    given, restricts the left side to those entities and the right side to
    their features, which keeps the cost proportional to them when only a
    few lists are needed. degree names a column that already holds each
    entity's number of rows; without it they are counted.
    """
    other = other or f"other_{entity}"
    if degree is None:
        base = with_degrees(df.select(entity, feature), entity, "_d")
    else:
        base = df.select(entity, feature, F.col(degree).alias("_d"))
    tagged = _tag_blocks(base, entity, feature, block_rows)
    if pair_features is not None:
        tagged = tagged.join(pair_features.select(feature).distinct(), feature, "left_semi")
    left = right = tagged
    if left_entities is not None:
        left = tagged.join(left_entities.select(entity).distinct(), entity, "left_semi")
        right = tagged.join(left.select(feature).distinct(), feature, "left_semi")
    # An entity carries its degree with it. A number and its degree fit one long, which still sorts by the number.
    numbered = isinstance(df.schema[entity].dataType, IntegerType)
    n = partitions or pair_partitions(left, rows_per_task=DEFAULT_PAIR_ROWS_PER_TASK if numbered else DEFAULT_PAIR_ROWS_PER_TASK // 2)
    key = F.shiftleft(F.col(entity).cast("bigint"), 32) + F.col("_d") if numbered else F.struct(F.col(entity).alias("e"), F.col("_d").alias("d"))

    def parts(name: str) -> tuple[Column, Column]:
        if numbered:
            return F.shiftright(name, 32).cast("int"), F.col(name).bitwiseAND(F.lit(2**32 - 1))
        return F.col(f"{name}.e"), F.col(f"{name}.d")

    groups = partner_groups(left, n, 8 if numbered else 72)
    met = _met_lists(left, right, entity, feature, key, n, groups).repartitionById(-(-n // groups) * groups, "_home")
    each = met.select("_home", "_bs", F.explode("_as").alias("_a")).select("_home", "_a", F.explode("_bs").alias("_b"))
    # All rows of a pair are in one partition, so they are counted where they are made.
    counted = each.groupBy("_home", "_a", "_b").agg(F.count(F.lit(1)).alias("shared"))
    (a, d_a), (b, d_b) = parts("_a"), parts("_b")
    pairs = counted.select(a.alias("_a"), b.alias("_b"), "shared", d_a.alias("_da"), d_b.alias("_db"))
    q = quantized_cosine("shared", "_da", "_db")
    return pairs.select(
        F.col("_a").alias(entity),
        F.col("_b").alias(other),
        "shared",
        q.alias("q"),
        similarity_from_q(q).alias("similarity"),
    )


def _met_lists(left: DataFrame, right: DataFrame, entity: str, feature: str, key: Column, partitions: int, groups: int) -> DataFrame:
    """The holders of each feature as they meet: _home, _as, _bs.

    The homes of the left side's entities are numbered, and each has a
    partition for every group of entities on the right.
    """
    place = lambda n: F.pmod(F.xxhash64(entity), F.lit(n)).cast("int")
    asking = left.groupBy(feature, place(-(-partitions // groups)).alias("_row")).agg(F.collect_list(key).alias("_as"))
    group = F.pmod(F.xxhash64(F.lit("group"), entity), F.lit(groups)).cast("int").alias("_group")
    holders = right.groupBy(feature, F.floor(F.col("_blk") / groups).alias("_blk"), group).agg(F.collect_list(key).alias("_bs"))
    return asking.join(holders, feature).select((F.col("_row") * groups + F.col("_group")).alias("_home"), "_as", "_bs")


def added_shared(
    new: DataFrame, known: DataFrame, entity: str, feature: str, other: str | None = None, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """By how much the rows of new raise the number of features that two
    entities share: entity, other, shared, for every ordered pair it changes,
    self pairs included.

    known holds the earlier rows, at least those of the features in new; no
    row is in both. Only pairs with a new row are made: the work follows new
    and the size of its features. Large features are split into blocks as in
    cosine_pairs.
    """
    other = other or f"other_{entity}"
    rows = new.select(entity, feature, F.lit(True).alias("_new")).unionByName(known.select(entity, feature, F.lit(False).alias("_new")))
    tagged = _tag_blocks(rows, entity, feature, block_rows)
    fresh = tagged.where("_new")
    n = pair_partitions(fresh)
    keys = [feature, "_bl", "_br"]
    every_block = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    left = fresh.select(feature, F.col(entity).alias("_a"), F.col("_blk").alias("_bl"), every_block.alias("_br")).repartition(n, *keys)
    right = tagged.select(feature, F.col(entity).alias("_b"), "_new", every_block.alias("_bl"), F.col("_blk").alias("_br")).repartition(n, *keys)
    # Two new rows meet in both orders by themselves; a known one is only ever on the right.
    there = F.struct(F.col("_a").alias(entity), F.col("_b").alias(other))
    back = F.struct(F.col("_b").alias(entity), F.col("_a").alias(other))
    pairs = left.join(right, keys).select(F.inline(F.when(F.col("_new"), F.array(there)).otherwise(F.array(there, back))))
    return pairs.groupBy(entity, other).agg(F.count(F.lit(1)).alias("shared"))


def top_neighbors(
    sim: DataFrame,
    entity: str,
    other: str,
    k: int,
    include_self: bool = True,
    neighbor_col: str | None = None,
) -> DataFrame:
    """Keep each entity's k best pairs by q descending, then neighbour ID
    ascending in binary order: entity, neighbor, similarity, rank.

    The self pair takes a slot unless include_self is False. The
    row_number() <= k filter is planned as a per-group limit on both
    sides of the shuffle.
    """
    neighbor_col = neighbor_col or f"neighbor_{entity}"
    if "q" not in sim.columns:
        sim = sim.withColumn("q", q_from_similarity("similarity"))
    if not include_self:
        sim = sim.where(F.col(entity) != F.col(other))
    w = Window.partitionBy(entity).orderBy(F.col("q").desc(), F.col(other).asc())
    return (
        sim.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(entity, F.col(other).alias(neighbor_col), similarity_from_q("q").alias("similarity"), "rank")
    )


def numbered_pairs(df: DataFrame, entity: str, feature: str) -> DataFrame:
    """cosine_pairs with numbers instead of IDs, for uses that don't need to
    know the entities: _e, _o, shared, q, similarity."""
    numbered = df.select(entity, feature).join(ordinal_ids(df, entity), entity).select(F.col("_id").alias("_e"), feature, "_d")
    return cosine_pairs(numbered, "_e", feature, "_o", degree="_d")


def ordinal_ids(df: DataFrame, col: str, id_col: str = "_id") -> DataFrame:
    """A number for each distinct value of col, from 0 in the binary order of
    the values, and the value's number of rows: col, id_col, _d.

    The table is stored, so every later join sees the same numbers. Pairs of
    numbers are much cheaper to shuffle and aggregate than pairs of long
    string IDs, and sorting by the number sorts by the ID.
    """
    return number_rows(degrees(df, col, "_d"), F.col(col).asc()).select(col, F.col("idx").alias(id_col), "_d")


def neighbor_table(
    df: DataFrame,
    entity: str,
    feature: str,
    k: int,
    include_self: bool = True,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    pair_features: DataFrame | None = None,
    left_entities: DataFrame | None = None,
) -> DataFrame:
    """Each entity's k most similar entities: entity, neighbor_<entity>,
    similarity, rank.

    Entities are replaced by ordinal surrogates for the pair kernel and
    the list cut, and mapped back only for the k rows kept per entity.
    left_entities, if given, computes only those entities' lists; a
    list depends only on its own entity's pairs, so they are identical
    to the rows of the full table.
    """
    ids = ordinal_ids(df, entity)
    enc = df.select(entity, feature).join(ids, entity).select(F.col("_id").alias("_e"), feature, "_d")
    left = None
    if left_entities is not None:
        left = left_entities.select(entity).distinct().join(ids, entity).select(F.col("_id").alias("_e"))
    sim = cosine_pairs(enc, "_e", feature, "_o", block_rows, pair_features, left_entities=left, degree="_d")
    lists = top_neighbors(sim, "_e", "_o", k, include_self, neighbor_col="_n")
    return _with_entities(lists, ids, entity)


def _with_entities(lists: DataFrame, ids: DataFrame, entity: str) -> DataFrame:
    """Replace the surrogates _e and _n of a neighbour table by the entities' own IDs."""
    back = ids.select(F.col("_id").alias("_e"), F.col(entity))
    back_n = ids.select(F.col("_id").alias("_n"), F.col(entity).alias(f"neighbor_{entity}"))
    return lists.join(back, "_e").join(back_n, "_n").select(entity, f"neighbor_{entity}", "similarity", "rank")


def nearest_neighbors(neighbors: DataFrame, entity: str = "msno", k: int = 20, users: DataFrame | None = None) -> DataFrame:
    """From a stored neighbour table, each entity's k nearest other
    entities: the self row is removed first, then the first k rows in
    stored rank order are kept and renumbered 1..n."""
    nb = f"neighbor_{entity}"
    if users is not None:
        neighbors = neighbors.join(users.select(entity).distinct(), entity, "left_semi")
    others = neighbors.where(F.col(entity) != F.col(nb))
    w = Window.partitionBy(entity).orderBy(F.col("rank").asc())
    return (
        others.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= k)
        .select(entity, nb, "similarity", F.col("_r").cast("int").alias("rank"))
    )


def capped_features(df: DataFrame, feature: str, max_holders: int) -> DataFrame:
    """Features held by at most max_holders entities."""
    return degrees(df, feature, "_fd").where(F.col("_fd") <= max_holders).select(feature)


def approx_neighbor_table(df: DataFrame, entity: str, feature: str, k: int) -> DataFrame:
    """Approximate top-k neighbour lists with exact similarities.

    Every holder of a feature is compared with the k holders of it that
    have the lowest degree (then the lowest ID), itself included. Cosine
    divides by the partner's degree, so these are the best k among all
    partners that share this one feature only; just as many pairs are made
    for a chart song as its listeners times k. The exact number of shared
    features is then looked up among the features of whichever side has
    fewer: the lowest holders of a short list include its chart songs.

    A partner can be missed only if it shares two features or more and is
    among the k lowest holders of none of them.
    """
    ids = ordinal_ids(df, entity)
    held = df.join(ids, entity).select(F.col("_id").alias("_e"), feature, "_d").checkpoint()
    partner = [F.col("_e").alias("_o"), F.col("_d").alias("_do")]
    lowest = Window.partitionBy(feature).orderBy(F.col("_d").asc(), F.col("_e").asc())
    low = held.withColumn("_r", F.row_number().over(lowest)).where(F.col("_r") <= k).select(feature, *partner).checkpoint()
    pairs = held.join(low, feature).select("_e", "_d", "_o", "_do")
    pairs = pairs.unionByName(held.select("_e", "_d", *partner)).distinct()
    # Nothing to count for an entity with itself, or with one feature that led to the pair.
    fewest = F.least("_d", "_do")
    known = (F.col("_e") == F.col("_o")) | (fewest == 1)
    e_is_short = F.col("_d") <= F.col("_do")
    sides = pairs.where(~known).select(
        "*", F.when(e_is_short, F.col("_e")).otherwise(F.col("_o")).alias("_short"), F.when(e_is_short, F.col("_o")).otherwise(F.col("_e")).alias("_long")
    )
    counted = (
        sides.join(held.select(F.col("_e").alias("_short"), feature), "_short")
        .join(held.select(F.col("_e").alias("_long"), feature), ["_long", feature], "left_semi")
        .groupBy("_e", "_d", "_o", "_do")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    shared = pairs.where(known).withColumn("shared", fewest).unionByName(counted)
    sim = shared.select("_e", "_o", quantized_cosine("shared", "_d", "_do").alias("q"))
    return _with_entities(top_neighbors(sim, "_e", "_o", k, neighbor_col="_n"), ids, entity)
