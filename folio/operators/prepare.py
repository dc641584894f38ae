"""Preparation of the experiment: rated rows, active users, user sampling, cohorts and holdout.

The recipe: keep rated rows, keep users with more than ten of them, sample a fraction of users,
assign users to train / validation / test cohorts (60/20/20), and for validation and test users
hold out every second row (by ascending book id, then rating) for evaluation. The observed half
joins the training rows, so the model has some history for every evaluated user.

Plan shape, chosen for skewed data where one user may own a large share of all rows:

1. the user-level hash filters (sample) commute with everything and run in the scan stage;
2. rows are dealt once by user and block of consecutive book ids, over as many tasks as the number
   of rows asks for, and collapse there to ``(user_id, book_id, rating, count)``; a task's memory
   does not grow with the table, and no task holds all of a heavy user's rows;
3. a small per-(user, block) table gives each user's total (activity) and each block's offset, and
   the running count that numbers the rows (holdout parity) is a window over (user, block);
4. each key expands back to its ``count`` rows, so repeats are kept exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.hashing import unit_hash
from folio.operators.numbering import number_rows

USER, ITEM, RATING = "user_id", "book_id", "rating"
COHORTS = ("train", "validation", "test")
DEFAULT_WEIGHTS = (0.6, 0.2, 0.2)


def select_ratings(df: DataFrame, user: str = USER, item: str = ITEM, rating: str = RATING) -> DataFrame:
    """Keep the three model columns, renamed to ``user_id, book_id, rating``."""
    return df.select(F.col(user).alias(USER), F.col(item).alias(ITEM), F.col(rating).alias(RATING))


def drop_unrated(df: DataFrame, above: int | None = 0) -> DataFrame:
    """Keep rows with ``rating > above`` (null ratings dropped); ``above=None`` keeps every row."""
    if above is None:
        return df
    return df.where(F.col(RATING) > F.lit(above))


def rated_interactions(interactions: DataFrame, above: int | None = 0) -> DataFrame:
    """The three model columns of the rows that carry a rating, repeats kept."""
    return drop_unrated(select_ratings(interactions), above)


def user_activity(rated: DataFrame, min_count: int = 11) -> DataFrame:
    """``(user_id, cnt)`` for users with at least ``min_count`` rated rows (repeats count)."""
    return (
        rated.groupBy(USER)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") >= F.lit(min_count))
    )


def users_by_activity(activity: DataFrame) -> DataFrame:
    """``(pos, user_id, cnt)``: the global order by ascending count, ties by user id."""
    numbered = number_rows(activity.select(USER, "cnt"), ["cnt", USER], out_col="pos")
    return numbered.select(F.col("pos").cast("long").alias("pos"), USER, "cnt")


def distinct_users(rated: DataFrame) -> DataFrame:
    """The distinct users with at least one rated row: the unit of sampling."""
    return rated.select(USER).distinct()


def cohort_of(user_col, weights: Sequence[float] = DEFAULT_WEIGHTS, seed: int = 2) -> Column:
    """'train', 'validation' or 'test' from the seeded split hash and cumulative weights."""
    total = float(sum(weights))
    cut1 = weights[0] / total
    cut2 = (weights[0] + weights[1]) / total
    u = unit_hash(user_col, "split", seed)
    return F.when(u < F.lit(cut1), F.lit("train")).when(u < F.lit(cut2), F.lit("validation")).otherwise(
        F.lit("test")
    )


def sample_filter(fraction: float, seed: int = 2) -> Column | None:
    """Predicate keeping a reproducible ``fraction`` of users; None when every user is kept."""
    if fraction >= 1.0:
        return None
    return unit_hash(F.col(USER), "sample", seed) < F.lit(float(fraction))


def split_users(active_users: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS, seed: int = 2) -> DataFrame:
    """``(user_id, cohort)`` for each user of ``active_users``."""
    return active_users.select(USER, cohort_of(F.col(USER), weights, seed).alias("cohort"))


# ---------------------------------------------------------------------------------------------
# keyed core shared by the row-level operators


#: Rows that one task groups, on average. Compressed files and shuffles say little about the memory that rows take there.
ROWS_TOGETHER = 250_000


def tasks_needed(rows: DataFrame) -> int:
    """One task for every ``ROWS_TOGETHER`` of ``rows``, and at least one for each core."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_TOGETHER))


def spread(rows: DataFrame, *columns) -> DataFrame:
    """``rows`` dealt by ``columns`` over as many tasks as their number asks for."""
    return rows.repartition(tasks_needed(rows), *columns)


def _key_counts(rated: DataFrame, tasks: int | None = None) -> DataFrame:
    """``(user_id, book_id, rating, _blk, _c)``: rated rows collapsed to keys with their block of books and multiplicity."""
    rows = rated.select(USER, ITEM, RATING, F.floor(F.col(ITEM) / F.lit(BOOK_BLOCK)).alias("_blk"))
    return rows.repartition(tasks or tasks_needed(rated), USER, "_blk").groupBy(USER, ITEM, RATING, "_blk").agg(F.count(F.lit(1)).alias("_c"))


BOOK_BLOCK = 4096
#: Occurrences of one key that are made at a time.
EXPANDED = 4096


def _active_keys(rated: DataFrame, min_count: int, fraction: float = 1.0, seed: int = 2,
                 numbered: bool = False) -> DataFrame:
    """Keys of active (and sampled) users; with ``numbered`` also ``_start``, the first row number.

    A user's keys are split into blocks of ``BOOK_BLOCK`` consecutive book ids. Per-block row
    counts give each block's offset and the user's total on a small table, and the running count
    inside a block is a window over ``(user, block)``, so even a user holding a large share of all
    rows is numbered by many tasks.
    """
    keep = sample_filter(fraction, seed)
    if keep is not None:
        rated = rated.where(keep)
    tasks = tasks_needed(rated)
    keys = _key_counts(rated, tasks)
    blocks = keys.groupBy(USER, "_blk").agg(F.sum("_c").alias("_bc")).repartition(tasks, USER)
    earlier = Window.partitionBy(USER).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        blocks.withColumn("_off", F.coalesce(F.sum("_bc").over(earlier), F.lit(0)))
        .withColumn("_n", F.sum("_bc").over(Window.partitionBy(USER)))
        .where(F.col("_n") >= F.lit(min_count))
        .select(USER, "_blk", "_off", "_n")
    )
    keys = keys.join(blocks, [USER, "_blk"])
    if numbered:
        within = Window.partitionBy(USER, "_blk").orderBy(ITEM, RATING).rowsBetween(Window.unboundedPreceding, -1)
        start = F.col("_off") + F.coalesce(F.sum("_c").over(within), F.lit(0)) + F.lit(1)
        keys = keys.withColumn("_start", start)
    return keys.drop("_blk", "_off")


def _expand(keys: DataFrame) -> DataFrame:
    """One row per occurrence of each key, numbered from ``_start`` when present.

    A key's occurrences are made in chunks, so no array is as long as a key's repeats.
    """
    chunks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_c") - 1, F.lit(EXPANDED).cast("long")))
    places = F.sequence(F.col("_chunk"), F.least(F.col("_chunk") + EXPANDED, F.col("_c")) - 1)
    rows = keys.withColumn("_chunk", chunks).withColumn("_place", F.explode(places))
    if "_start" in keys.columns:
        rows = rows.withColumn("row_number", F.col("_start") + F.col("_place"))
    return rows.drop("_chunk", "_place")


def halves(keys: DataFrame) -> DataFrame:
    """Splits keys with ``_c`` occurrences numbered from ``_start`` into ``_odd`` ones and the others.

    Each half keeps its own number of occurrences in ``_c``, worked out without making any of them.
    """
    odd = F.expr("(_start + _c) div 2 - _start div 2")
    parts = F.array(F.struct(F.lit(True).alias("odd"), odd.alias("n")),
                    F.struct(F.lit(False).alias("odd"), (F.col("_c") - odd).alias("n")))
    split = keys.withColumn("_half", F.explode(parts)).where("_half.n > 0")
    return split.withColumn("_odd", F.col("_half.odd")).withColumn("_c", F.col("_half.n")).drop("_half", "_start")


def active_user_interactions(rated: DataFrame, min_count: int = 11) -> DataFrame:
    """Every rated row of users with at least ``min_count`` rated rows, repeats kept."""
    return _expand(_active_keys(rated, min_count)).select(USER, ITEM, RATING)


def sample_users(rated: DataFrame, fraction: float, min_count: int = 11, seed: int = 2) -> DataFrame:
    """All rated rows of a reproducible ``fraction`` of the active users."""
    return _expand(_active_keys(rated, min_count, fraction, seed)).select(USER, ITEM, RATING)


def cohort_rows(rated: DataFrame, min_count: int = 11, weights: Sequence[float] = DEFAULT_WEIGHTS,
                seed: int = 2, fraction: float = 1.0) -> DataFrame:
    """Every rated row of the active users with its user's cohort."""
    rows = _expand(_active_keys(rated, min_count, fraction, seed))
    return rows.select(USER, ITEM, RATING, cohort_of(F.col(USER), weights, seed).alias("cohort"))


def number_user_rows(rated: DataFrame, min_count: int = 11, fraction: float = 1.0, seed: int = 2) -> DataFrame:
    """Rated rows of active users numbered 1..n per user by ascending book id, then rating."""
    rows = _expand(_active_keys(rated, min_count, fraction, seed, numbered=True))
    return rows.select(USER, ITEM, RATING, F.col("row_number").cast("int").alias("row_number"))


def _cohort_halves(rated, min_count, weights, seed, fraction) -> DataFrame:
    keys = halves(_active_keys(rated, min_count, fraction, seed, numbered=True))
    return keys.withColumn("cohort", cohort_of(F.col(USER), weights, seed))


def holdout_half(rated: DataFrame, min_count: int = 11, weights: Sequence[float] = DEFAULT_WEIGHTS,
                 seed: int = 2, fraction: float = 1.0) -> DataFrame:
    """Validation and test users' rows, odd-numbered 'observed' and even-numbered 'heldout'."""
    rows = _expand(_cohort_halves(rated, min_count, weights, seed, fraction).where(F.col("cohort") != "train"))
    part = F.when(F.col("_odd"), F.lit("observed")).otherwise(F.lit("heldout"))
    return rows.select(USER, ITEM, RATING, "cohort", part.alias("part"))


def make_splits(rated: DataFrame, fraction: float = 1.0, min_count: int = 11,
                weights: Sequence[float] = DEFAULT_WEIGHTS, seed: int = 2) -> DataFrame:
    """The whole preparation as ``(user_id, book_id, rating, split)``, every rated row once.

    ``split`` is 'train' for rows of training users and the observed halves of the others, and
    'validation' or 'test' for the held-out halves.
    """
    rows = _expand(_cohort_halves(rated, min_count, weights, seed, fraction))
    split = F.when((F.col("cohort") == "train") | F.col("_odd"), F.lit("train")).otherwise(
        F.col("cohort")
    )
    return rows.select(USER, ITEM, RATING, split.alias("split"))


def assemble_training(splits: DataFrame) -> DataFrame:
    """Training rows: training users' rows plus the observed halves, repeats kept."""
    return splits.where(F.col("split") == "train").select(USER, ITEM, RATING)


def heldout_rows(splits: DataFrame) -> DataFrame:
    """Held-out validation and test rows with their split."""
    return splits.where(F.col("split") != "train").select(USER, ITEM, RATING, "split")
