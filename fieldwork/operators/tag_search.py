"""Best items per user by tag weights, scored in blocks.

An item's score for a user is the sum of the user's weights over the item's
tags. Users and items are packed into blocks, one row each. Every pair of blocks
is scored where it meets and keeps the best items of each of its users. Blocks are
stored once and read for each pair, so what is written grows with the users and
items, never with their pairs.

Items with equal tags score alike for everyone. Of each set of tags only the
first ids are scored, as many as one user has rated of the set and ``k`` more;
the others can't be among anyone's best. The number of scored items therefore
goes by the different sets of tags, and a tag or set that a third of all items
carry costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fieldwork.session import stored

# Items and users of a block.
WHOLE_BLOCK = 65_536
USERS = 1_024
# Items that are scored before a user's first bound is known.
FIRST_ITEMS = 64
# Scores held at a time, and the most partitions that the blocks of users are dealt to.
CELLS = 1 << 19
MOST_TASKS = 2_000


def _flat(lists: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """All entries of a column of lists, and the length of each list."""
    return pc.list_flatten(lists).combine_chunks(), pc.fill_null(pc.list_value_length(lists), 0).to_numpy()


def _places(values: pa.Array, among: pa.Array, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where ``values`` stand in ``among``, their owners, and which of them do."""
    at = pc.index_in(values, value_set=among)
    known = at.is_valid().to_numpy(zero_copy_only=False)
    return at.drop_null().to_numpy(), owners[known], known


def _scores(weight_of: np.ndarray, tags: np.ndarray, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Items x users: the summed weights of each item's tags. Items come widest first."""
    total = np.zeros((len(starts), weight_of.shape[1]))
    for j in range(widths[0]):
        wide = np.count_nonzero(widths > j)
        total[:wide] += np.take(weight_of, tags[starts[:wide] + j], axis=0)
    return total


def _best(weight_of: np.ndarray, tags: np.ndarray, widths: np.ndarray, rated: np.ndarray, k: int,
          first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """User, item and score of each user's best ``k`` items, of equal ones the first.

    Items are met in order, so a later one must beat the user's ``k``-th best
    score. ``rated`` holds item * users + user of the pairs to leave out."""
    n = weight_of.shape[1]
    starts = np.cumsum(widths) - widths
    user, item, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    bound, low, size = np.zeros(n), 0, first
    while low < len(widths):
        wide_first = low + np.argsort(-widths[low:low + size], kind="stable")
        scores = _scores(weight_of, tags, starts[wide_first], widths[wide_first])
        better = np.flatnonzero(scores > bound)
        at, who = np.divmod(better, n)
        new, which = scores.ravel()[better], wide_first[at]
        fresh = ~np.isin(which * n + who, rated)
        user, item, score = (np.concatenate(p) for p in ((user, who[fresh]), (item, which[fresh]), (score, new[fresh])))
        order = np.lexsort((item, -score, user))
        place = np.arange(len(order)) - np.searchsorted(user[order], user[order])
        order, place = order[place < k], place[place < k]
        user, item, score = user[order], item[order], score[order]
        bound[user[place == k - 1]] = score[place == k - 1]
        low, size = low + size, min(2 * size, max(1, CELLS // n))
    return user, item, score


def _block_search(k: int, first: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function that finds the best items of one block for the users of another."""

    def parts(users: pa.Table, items: pa.Table) -> Iterator[pa.RecordBatch]:
        items = items.sort_by("item_id")
        ids = items["item_id"].combine_chunks()
        flat, widths = _flat(items["tags"])
        coded = flat.dictionary_encode()
        tags, names = coded.indices.to_numpy(), coded.dictionary
        step = max(1, min(256, 8 * CELLS // len(names)))
        for low in range(0, len(users), step):
            part = users.slice(low, step)
            known, lengths = _flat(part["known"])
            tag, owner, met = _places(known, names, np.repeat(np.arange(len(part)), lengths))
            weight_of = np.zeros((len(names), len(part)))
            weight_of[tag, owner] = _flat(part["weights"])[0].to_numpy()[met]
            seen, lengths = _flat(part["rated"])
            item, owner, _ = _places(seen, ids, np.repeat(np.arange(len(part)), lengths))
            user, item, score = _best(weight_of, tags, widths, item.astype(int) * len(part) + owner, k, first)
            yield pa.record_batch({"user_id": part["user_id"].combine_chunks().take(pa.array(user)), "item_id": ids.take(pa.array(item)),
                                   "weight": score})

    def search(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pairs:
            for i in range(len(batch)):
                users, items = (pa.Table.from_struct_array(batch[side][i].values) for side in ("users", "items"))
                yield from parts(users, items)

    return search


def items_that_count(item_tags: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """Items with their sorted tags, without those that ``k`` unrated ones of the
    same tags and smaller ids precede for every user."""
    items = stored(item_tags.where("tag is not null").groupBy("item_id").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
                    .withColumn("tags_hash", F.xxhash64("tags")), "tagged-items")
    # Sets that share a hash are counted together, which can only keep more items.
    met = stored(rated.join(items.select("item_id", "tags_hash"), "item_id").groupBy("user_id", "tags_hash").count()
                  .groupBy("tags_hash").agg(F.max("count").alias("met")), "rated-tag-sets")
    most = met.agg(F.max("met")).first()[0] or 0
    placed = items.withColumn("place", F.row_number().over(Window.partitionBy("tags").orderBy("item_id"))).where(
        F.col("place") <= k + most)
    return placed.join(met, "tags_hash", "left").where(F.col("place") <= k + F.coalesce("met", F.lit(0))).select("item_id", "tags")


def best_items(weights: DataFrame, item_tags: DataFrame, rated: DataFrame, k: int = 10, whole: int = WHOLE_BLOCK,
               first: int = FIRST_ITEMS) -> DataFrame:
    """Up to ``k`` items per user that the user has not rated, with ``weight``,
    the sum of their tags' weights, and ``rank`` from 1.

    ``weights`` has user_id, tag and a positive weight, ``item_tags`` item_id
    and tag, ``rated`` user_id and item_id. Of equal sums the smaller item_id
    ranks first; sums are compared as they are, so weights should add up
    exactly. Items that share no tag with the user are not ranked. ``whole``
    items make a block, and ``first`` of them are scored before any bound.
    """
    rated = stored(rated.select("user_id", "item_id").distinct(), "rated-items")
    items = stored(items_that_count(item_tags, rated, k), "items-that-count")
    known = weights.where("weight > 0").groupBy("user_id").agg(F.collect_list(F.struct("tag", "weight")).alias("known"))
    seen = rated.groupBy("user_id").agg(F.collect_list("item_id").alias("rated"))
    users = stored(known.join(seen, "user_id", "left").select(
        "user_id", F.col("known.tag").alias("known"), F.col("known.weight").alias("weights"), "rated"), "users-with-tags")

    def packed(rows: DataFrame, key: str, size: int, name: str) -> DataFrame:
        blocks = -(-rows.count() // size) or 1
        block: Column = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
        return rows.withColumn("block", block).repartition(min(blocks, MOST_TASKS), "block").groupBy("block").agg(
            F.collect_list(F.struct(*rows.columns)).alias(name)).select(name)

    pairs = packed(users, "user_id", USERS, "users").join(
        stored(packed(items, "item_id", whole, "items"), "item-blocks").hint("shuffle_replicate_nl"), how="cross")
    found = StructType([users.schema["user_id"], items.schema["item_id"], StructField("weight", DoubleType())])
    best = pairs.mapInArrow(_block_search(k, first), found)
    order = Window.partitionBy("user_id").orderBy(F.desc("weight"), "item_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
