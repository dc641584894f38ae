"""Preparation jobs over a folder of shelf tables: each takes ``(spark, root)`` and returns a DataFrame.

The splits are computed once per input and parameter set and stored, partitioned by split, under
the session's shared checkpoint folder; every later job of the experiment reads the stored rows,
so all trials and reports see exactly the same preparation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import encode, prepare, scoring
from folio.operators.prepare import DEFAULT_WEIGHTS, ITEM, RATING, USER
from folio.session import store_path
from folio.sources.stored import load_splits, replace_splits, stored
from folio.sources.tables import read_table, table_path

EVAL_SPLITS = ("validation", "test")


def _rated(spark: SparkSession, root: str) -> DataFrame:
    return prepare.rated_interactions(read_table(spark, root, "interactions"))


def stored_splits(spark: SparkSession, root: str, fraction: float = 1.0, seed: int = 2, min_count: int = 11,
                  weights: Sequence[float] = DEFAULT_WEIGHTS) -> DataFrame:
    """The experiment's splits for the interactions under ``root``, made once and stored."""
    path = store_path(spark, "splits", table_path(root, "interactions"), fraction, seed, min_count, list(weights))

    def build() -> DataFrame:
        return prepare.make_splits(_rated(spark, root), fraction, min_count, weights, seed)

    stored(spark, path, build, writer=replace_splits)
    return load_splits(spark, path)


def training_rows(splits: DataFrame) -> DataFrame:
    return prepare.assemble_training(splits)


def heldout_rows(splits: DataFrame) -> DataFrame:
    return prepare.heldout_rows(splits)


# ---------------------------------------------------------------------------------------------
# jobs


def rated_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The three model columns of interactions rows with a rating above 0."""
    return _rated(spark, root)


def user_activity(spark: SparkSession, root: str, min_count: int = 11) -> DataFrame:
    """Rated-row count of each user with at least ``min_count`` of them."""
    return prepare.user_activity(_rated(spark, root), min_count)


def active_user_interactions(spark: SparkSession, root: str, min_count: int = 11) -> DataFrame:
    """Every rated row of the active users."""
    return prepare.active_user_interactions(_rated(spark, root), min_count)


def distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """The distinct users with at least one rated row."""
    return prepare.distinct_users(_rated(spark, root))


def users_by_activity(spark: SparkSession, root: str, min_count: int = 11) -> DataFrame:
    """Active users in ascending order of rated-row count, ties by user id, numbered by ``pos``."""
    return prepare.users_by_activity(prepare.user_activity(_rated(spark, root), min_count))


def sample_users(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 2) -> DataFrame:
    """All rated rows of a reproducible fraction of the active users."""
    return prepare.sample_users(_rated(spark, root), fraction, seed=seed)


def split_users(spark: SparkSession, root: str, min_count: int = 11) -> DataFrame:
    """The cohort of every active user."""
    active = prepare.user_activity(_rated(spark, root), min_count).select(USER)
    return prepare.split_users(active)


def cohort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every rated row of the active users with the user's cohort."""
    return prepare.cohort_rows(_rated(spark, root))


def number_user_rows(spark: SparkSession, root: str) -> DataFrame:
    """Active users' rated rows numbered per user by ascending book id, then rating."""
    return prepare.number_user_rows(_rated(spark, root))


def holdout_half(spark: SparkSession, root: str) -> DataFrame:
    """Validation and test users' rows labelled 'observed' or 'heldout'."""
    return prepare.holdout_half(_rated(spark, root))


def assemble_training(spark: SparkSession, root: str) -> DataFrame:
    """Training rows: training users' rows plus observed halves."""
    return training_rows(stored_splits(spark, root))


def make_splits(spark: SparkSession, root: str, fraction: float = 1.0) -> DataFrame:
    """The stored splits ``(user_id, book_id, rating, split)``, read back from storage."""
    return stored_splits(spark, root, fraction)


def split_summary(spark: SparkSession, root: str, fraction: float = 1.0) -> DataFrame:
    """Rows and users per split label, plus the 'eligible' total, in one rollup pass."""
    splits = stored_splits(spark, root, fraction)
    summary = splits.rollup("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(USER).alias("n_users")
    )
    return summary.select(
        F.coalesce(F.col("split"), F.lit("eligible")).alias("split"), "n_rows", "n_users"
    )


def _eval_split_names(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s,) for s in EVAL_SPLITS], "split string")


def cold_heldout_report(spark: SparkSession, root: str, fraction: float = 1.0) -> DataFrame:
    """Held-out rows and users per evaluation split lost because the user or book is unseen."""
    splits = stored_splits(spark, root, fraction)
    train = training_rows(splits)
    users = train.select(USER).distinct().withColumn("_uk", F.lit(True))
    books = train.select(ITEM).distinct().withColumn("_bk", F.lit(True))
    held = heldout_rows(splits).join(users, USER, "left").join(books, ITEM, "left")
    cold = (~(F.coalesce(F.col("_uk"), F.lit(False)) & F.coalesce(F.col("_bk"), F.lit(False)))).cast("long")
    per_user = held.groupBy("split", USER).agg(F.count(F.lit(1)).alias("_n"), F.sum(cold).alias("_cold"))
    per_split = per_user.groupBy("split").agg(
        F.sum("_n").alias("heldout_rows"),
        F.sum("_cold").alias("cold_rows"),
        F.count(F.lit(1)).alias("heldout_users"),
        F.sum((F.col("_cold") == F.col("_n")).cast("long")).alias("lost_users"),
    )
    out = _eval_split_names(spark).join(per_split, "split", "left")
    return out.select("split", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                 for c in ("heldout_rows", "cold_rows", "heldout_users", "lost_users")])


def drop_cold_heldout(spark: SparkSession, root: str, fraction: float = 1.0) -> DataFrame:
    """Held-out rows whose user and book both occur in the training rows."""
    splits = stored_splits(spark, root, fraction)
    warm = encode.drop_cold(heldout_rows(splits), training_rows(splits))
    return warm.select(USER, ITEM, RATING, "split")


def matrix_shape(spark: SparkSession, root: str, fraction: float = 1.0) -> DataFrame:
    """Distinct users, distinct books and rows of the training matrix."""
    return encode.matrix_stats(training_rows(stored_splits(spark, root, fraction)))


def encode_ids(spark: SparkSession, root: str, fraction: float = 1.0) -> DataFrame:
    """Dense user and book indices fitted on the training rows."""
    return encode.encode_ids(training_rows(stored_splits(spark, root, fraction)))


def encode_ratings(spark: SparkSession, root: str, fraction: float = 1.0) -> DataFrame:
    """The training rating vocabulary; fails on held-out ratings outside it."""
    splits = stored_splits(spark, root, fraction)
    return encode.encode_ratings(training_rows(splits), heldout_rows(splits))


def sparse_matrix_coords(spark: SparkSession, root: str, fraction: float = 1.0) -> DataFrame:
    """Training and warm held-out rows as coordinates of one shared user-by-book matrix."""
    splits = stored_splits(spark, root, fraction)
    return encode.to_sparse_matrix(training_rows(splits), heldout_rows(splits))


def index_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ordered dense indices of user ids and book ids over rated rows."""
    return encode.index_by_frequency(_rated(spark, root))


def map_external_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every interactions row with the external reader and book ids."""
    return encode.map_external_ids(
        read_table(spark, root, "interactions"), read_table(spark, root, "user_map"),
        read_table(spark, root, "book_map"),
    )


def genre_subset(spark: SparkSession, root: str, genre: str = "poetry") -> DataFrame:
    """Interactions rows of books tagged with ``genre``."""
    return encode.genre_subset(
        read_table(spark, root, "interactions"), read_table(spark, root, "books"),
        read_table(spark, root, "book_map"), genre,
    )


def top_actual_items(spark: SparkSession, root: str, k: int = 500) -> DataFrame:
    """Each evaluated user's held-out books ranked by rating, ties sharing a rank, rank <= k."""
    ranked = scoring.top_actual(heldout_rows(stored_splits(spark, root)), k)
    return ranked.select(USER, "split", ITEM, RATING, F.col("rnk").cast("int").alias("rnk"))
