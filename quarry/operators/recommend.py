"""Item-based collaborative filtering (after Sarwar et al., WWW 2001):
co-occurrence counts, cosine similarities, neighbourhood scores, top-n lists.

The item-pair step is a self-join on the user. A user's pairs grow with the
square of its ratings, so heavy users are split: users with more than
``per_task`` items get ceil(items / per_task) buckets, the left side is
hashed into a bucket and the right side is copied once per bucket. Each
(user, bucket) join task then builds about ``per_task`` x items pairs, and no
single task holds all pairs of a bulk rater. Pair counts and dot products
are combined map-side before their shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small


def current_ratings(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                    time: str = "rated_at") -> DataFrame:
    """Each (user, item)'s row with the latest time: last write wins.
    ``max_by`` over a struct is a fixed-size aggregate, so a bulk rater's
    rows are reduced map-side."""
    latest = ratings.groupBy(user, item).agg(F.max_by(F.struct(*[c for c in ratings.columns
                                                                   if c not in (user, item)]),
                                                     F.col(time)).alias("r"))
    return latest.select(user, item, "r.*").select(*ratings.columns)


def _item_pairs(rated: DataFrame, values: list[str], per_task: int) -> DataFrame:
    """(user, a, b, values of a as *_a, of b as *_b) for every pair a < b of
    items a user rated; heavy users are split over several join tasks."""
    deg = rated.groupBy("user").agg(F.count("*").alias("deg")).where(F.col("deg") > per_task).select(
        "user", F.ceil(F.col("deg") / per_task).cast("int").alias("nb"))
    tagged = rated.join(deg, "user", "left").withColumn("nb", F.coalesce("nb", F.lit(1)))
    left = tagged.select(
        "user", F.col("item").alias("a"), *[F.col(v).alias(f"{v}_a") for v in values],
        F.pmod(F.xxhash64("item"), F.col("nb")).cast("int").alias("bucket"))
    right = tagged.select(
        "user", F.col("item").alias("b"), *[F.col(v).alias(f"{v}_b") for v in values],
        F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("bucket"))
    return left.join(right, ["user", "bucket"]).where(F.col("a") < F.col("b"))


def item_cooccurrence(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                      per_task: int = 512) -> DataFrame:
    """Users who rated both items, per unordered pair a < b (re-ratings count once)."""
    rated = ratings.select(F.col(user).alias("user"), F.col(item).alias("item")).distinct()
    pairs = _item_pairs(rated, [], per_task)
    return pairs.groupBy(F.col("a").alias("item_a"), F.col("b").alias("item_b")).agg(
        F.count("*").alias("users"))


def item_cosine(current: DataFrame, user: str = "user_id", item: str = "movie_id",
                rating: str = "rating", per_task: int = 512) -> DataFrame:
    """Cosine of items' rating vectors; norms over all raters; NULL when a norm is 0."""
    rated = current.select(F.col(user).alias("user"), F.col(item).alias("item"),
                           F.col(rating).cast("double").alias("r"))
    norms = rated.groupBy("item").agg(F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("norm"))
    dots = _item_pairs(rated, ["r"], per_task).groupBy("a", "b").agg(
        F.sum(F.col("r_a") * F.col("r_b")).alias("dot"))
    n = broadcast_if_small(norms)
    na, nb = n.select(F.col("item").alias("a"), F.col("norm").alias("na")), n.select(
        F.col("item").alias("b"), F.col("norm").alias("nb"))
    j = dots.join(na, "a").join(nb, "b")
    sim = F.when((F.col("na") != 0) & (F.col("nb") != 0), F.col("dot") / (F.col("na") * F.col("nb")))
    return j.select(F.col("a").alias("item_a"), F.col("b").alias("item_b"), sim.alias("similarity"))


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))


class _Similarities:
    """One block of candidate items' similarities, as sparse rows by neighbour.

    They are added in ascending order of the neighbours. One takes 16 bytes until the
    last is there, then 12: its candidate's number in the block and its weight."""

    def __init__(self):
        self.parts, self.runs, self.size = [], [], 0

    def add(self, items: np.ndarray, neighbours: np.ndarray, weight: np.ndarray) -> None:
        first = _runs(neighbours)
        self.runs.append((neighbours[first], first + self.size))
        self.parts.append((items.copy(), weight.copy()))  # the batch they came in is freed
        self.size += len(items)

    def close(self) -> None:
        """All similarities of the block are there."""
        neighbours, first = (np.concatenate(c) for c in zip(*self.runs))
        self.neighbours, at = np.unique(neighbours, return_index=True)
        self.first = first[at]
        self.sizes = np.diff(np.append(self.first, self.size))
        self.items = np.unique(np.concatenate([np.unique(items) for items, _ in self.parts]))
        self.column, self.weight = np.empty(self.size, np.int32), np.empty(self.size)
        end = self.size
        while self.parts:
            items, weight = self.parts.pop()
            here = slice(end - len(items), end)
            self.column[here], self.weight[here] = np.searchsorted(self.items, items), weight
            end -= len(items)

    def best(self, ratings: tuple[np.ndarray, ...], n: int, step: int = 1 << 17) -> list[np.ndarray]:
        """Users, items and scores of the n best candidates per user.

        ``ratings`` has user after user, their rated items and ratings. Users are scored
        together as long as their candidates number up to ``step``, and about as many
        similarities are looked up at a time."""
        by, rated, value = ratings
        row, own = (np.where(ids[at] == rated, at, -1) for ids in (self.neighbours, self.items)
                    for at in [np.minimum(np.searchsorted(ids, rated), len(ids) - 1)])
        start, width = _runs(by), len(self.items)
        users, start = by[start], np.append(start, len(by))
        touched = np.append(0, np.cumsum(np.where(row >= 0, self.sizes[row], 0)))
        found = [(users[:0], self.items[:0], np.zeros(0))]
        group = max(1, step // width)
        for low in range(0, len(users), group):
            who = users[low:low + group]
            begin, end = start[low], start[low + len(who)]
            line = np.repeat(np.arange(len(who)) * width, np.diff(start[low:low + len(who) + 1]))
            cells = len(who) * width
            count, norm, score = np.zeros(cells, int), np.zeros(cells), np.zeros(cells)
            cuts = np.searchsorted(touched[begin:end], np.arange(touched[begin] + step, touched[end], step)) + begin
            for some in map(slice, [begin, *cuts], [*cuts, end]):
                known = np.flatnonzero(row[some] >= 0)
                at, size = self.first[row[some][known]], self.sizes[row[some][known]]
                at = np.arange(size.sum()) + np.repeat(at - (np.cumsum(size) - size), size)
                cell = self.column[at] + np.repeat(line[some.start - begin:some.stop - begin][known], size)
                w = self.weight[at]
                count += np.bincount(cell, minlength=cells)
                norm += np.bincount(cell, np.abs(w), cells)
                score += np.bincount(cell, w * np.repeat(value[some][known], size), cells)
            rated_here = own[begin:end] >= 0
            count[line[rated_here] + own[begin:end][rated_here]] = 0
            usable = (count >= 2) & (norm != 0)
            score = np.divide(score, norm, out=np.full(cells, -np.inf), where=usable).reshape(-1, width)
            order = np.argsort(-np.round(score, 9), axis=1, kind="stable")[:, :n]
            kept = np.take_along_axis(usable.reshape(-1, width), order, 1)
            found.append((np.repeat(who, kept.sum(1)), self.items[order[kept]], np.take_along_axis(score, order, 1)[kept]))
        return [np.concatenate(c) for c in zip(*found)]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Runs of rows of one block and kind: (block, whether they are similarities, rows)."""
    for batch in batches:
        block, is_sim = batch["block"].to_numpy(), batch["u"].is_null().to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((np.diff(block) != 0) | (np.diff(is_sim.astype(int)) != 0)) + 1
        for start, end in zip([0, *edges], [*edges, len(block)]):
            if end > start:
                yield int(block[start]), bool(is_sim[start]), batch.slice(start, end - start)


def _best_by_block(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """The n best candidates (``u``, ``i``, ``score``) per block and user.

    A block's similarities come first, by neighbour, then its ratings, user after user. Only
    the similarities of one block and the ratings of one batch are held at a time."""
    def columns(rows: pa.RecordBatch, names: str) -> tuple[np.ndarray, ...]:
        return tuple(rows[c].to_numpy(zero_copy_only=False) for c in names)

    def joined(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        return tuple(np.concatenate(c) for c in zip(*parts))

    def result(ratings: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        u, i, score = sims.best((*ratings[:2], np.nan_to_num(ratings[2])), n)
        return pa.RecordBatch.from_arrays([pa.array(u, kinds[0]), pa.array(i, kinds[1]), pa.array(score, pa.float64())], ["u", "i", "score"])

    current, sims, filling, open_user, kinds = None, None, False, [], None
    for block, is_sim, rows in _pieces(batches):
        kinds = rows.schema.field("u").type, rows.schema.field("i").type
        if block != current:
            if open_user and sims:
                yield result(joined(open_user))
            current, sims, filling, open_user = block, None, False, []
        if is_sim:
            if sims is None:
                sims, filling = _Similarities(), True
            sims.add(*columns(rows, "ijv"))
            continue
        if filling:
            sims.close()
            filling = False
        if sims is None:  # no candidates in this block
            continue
        ratings = columns(rows, "ujv")
        last = int(_runs(ratings[0])[-1])
        if last or (open_user and open_user[0][0][0] != ratings[0][0]):
            done = joined([*open_user, tuple(c[:last] for c in ratings)])
            open_user = []
            if len(done[0]):
                yield result(done)
        open_user.append(tuple(c[last:] for c in ratings))
    if open_user and sims:
        yield result(joined(open_user))


def recommend(current: DataFrame, similarity: DataFrame, n: int = 10, user: str = "user_id",
              item: str = "movie_id", rating: str = "rating", block_ratings: int = 20_000_000,
              block_sims: int = 2_000_000) -> DataFrame:
    """Top n unrated items per user by sum(sim * rating) / sum(|sim|) over at
    least two rated neighbours with a non-zero denominator; ties by item.

    A product of two sparse matrices in blocks: each task holds the similarities of
    one block of candidate items, lets the ratings of a block of users pass by and
    returns n rows a user. So there is never a row per rating and neighbour, and a
    task's memory follows ``block_sims`` alone. The number of blocks follows from the
    rows of both sides. A user's ratings travel to the blocks as one row, which holds
    at most the catalogue's items. Rows without a user or an item are left out."""
    spark = current.sparkSession
    sims = similarity.where("item_a IS NOT NULL AND item_b IS NOT NULL AND similarity IS NOT NULL")
    r = current.select(F.col(user).alias("u"), F.col(item).alias("j"), F.col(rating).cast("double").alias("v")).dropna(
        subset=["u", "j"])
    user_blocks = -(-r.count() // block_ratings) or 1
    item_blocks = max(2 * spark.sparkContext.defaultParallelism, -(-2 * sims.count() // block_sims))

    def block(users: Column, items: Column) -> Column:
        return (users * item_blocks + items).cast("int").alias("block")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def one_of(key: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks))

    kinds = r.schema["u"].dataType.simpleString(), r.schema["j"].dataType.simpleString()
    both = sims.select(F.inline(F.array(
        F.struct(F.col("item_a").alias("j"), F.col("item_b").alias("i"), F.col("similarity").alias("v")),
        F.struct(F.col("item_b").alias("j"), F.col("item_a").alias("i"), F.col("similarity").alias("v")))))
    rated = r.groupBy("u").agg(F.collect_list(F.struct("j", "v")).alias("rated"))
    left = rated.withColumn("q", every(item_blocks)).select(block(one_of("u", user_blocks), F.col("q")), "u", "rated")
    right = both.withColumn("p", every(user_blocks)).select(block(F.col("p"), one_of("i", item_blocks)), "i", "j", "v")
    # a partition is one block: similarities by neighbour, then the users, whose ratings are only spread out there
    blocks = (right.unionByName(left, allowMissingColumns=True).repartitionById(user_blocks * item_blocks, "block")
              .sortWithinPartitions(F.col("j").asc_nulls_last()))
    best = (blocks.select("block", "u", "i", "j", "v", F.explode_outer("rated").alias("r"))
            .select("block", "u", "i", F.coalesce("r.j", "j").alias("j"), F.coalesce("r.v", "v").alias("v"))
            .mapInArrow(lambda batches: _best_by_block(batches, n), f"u {kinds[0]}, i {kinds[1]}, score double"))
    # scores equal in exact arithmetic may differ in the last bits with the
    # summation order, so ranking compares them at 9 decimals
    w = Window.partitionBy("u").orderBy(F.round("score", 9).desc(), F.col("i"))
    ranked = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(F.col("u").alias(user), F.col("i").alias(item), "score", F.col("rank").cast("int"))


def newest_rating(current: DataFrame, user: str = "user_id", item: str = "movie_id", time: str = "rated_at") -> DataFrame:
    """Each user's newest row, ties by the largest item."""
    last = F.max(F.struct(time, item, *[c for c in current.columns if c not in (user, item, time)])).alias("r")
    return current.groupBy(user).agg(last).select(user, "r.*").select(*current.columns)


def predict(asked: DataFrame, known: DataFrame, similarity: DataFrame, user: str = "user_id", item: str = "movie_id",
            rating: str = "rating") -> DataFrame:
    """Add to the (user, item) rows of ``asked`` the score that :func:`recommend` gives
    them: ``predicted``, NULL with fewer than two neighbours or a zero denominator.

    Only the pairs of an asked item and an item known of that user are looked up,
    so the work follows the known ratings. ``asked`` has each user and item once."""
    pairs = asked.select(user, F.col(item).alias("i")).join(known.select(user, F.col(item).alias("j"), F.col(rating).alias("r")), user)
    near = pairs.select(user, "i", "r", F.least("i", "j").alias("item_a"), F.greatest("i", "j").alias("item_b")).join(
        similarity.where(F.col("similarity").isNotNull()), ["item_a", "item_b"])
    weight = F.sum(F.abs("similarity"))
    scores = near.groupBy(user, F.col("i").alias(item)).agg(
        F.when((F.count("*") >= 2) & (weight != 0), F.try_divide(F.sum(F.col("similarity") * F.col("r")), weight)).alias("predicted"))
    return asked.join(scores, [user, item], "left")


def score_text(score: Column) -> Column:
    """Score rounded half up to three decimals, written with exactly three."""
    return F.format_string("%.3f", F.round(score, 3))


def recommendation_lists(recs: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """One line per user: '[item:score,...]' in rank order (at most n entries)."""
    entries = F.array_sort(F.collect_list(F.struct("rank", F.concat_ws(":", F.col(item).cast("string"),
                                                                          score_text(F.col("score"))).alias("e"))))
    return recs.groupBy(user).agg(entries.alias("es")).select(
        user, F.concat(F.lit("["), F.array_join(F.transform("es", lambda s: s["e"]), ","), F.lit("]")).alias("list"))


def users_per_item(recs: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Reverse lookup: per item, the users it is recommended to (one row each;
    long form, so a popular item's list is never gathered into one value)."""
    return recs.select(item, user, "rank")
