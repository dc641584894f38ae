"""Recommendations for the shop front: lists for every reader, related books, and the popularity yardstick."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.models import als
from folio.operators import catalog, prepare
from folio.operators import similar_books as related
from folio.operators.prepare import ITEM, USER
from folio.plans import evaluation
from folio.plans.preparation import stored_splits, training_rows
from folio.session import cut_lineage, store_path
from folio.sources.stored import stored
from folio.sources.tables import read_table, table_path


def popularity(train: DataFrame) -> DataFrame:
    """Books ``(id, features)`` whose one factor is their number of distinct readers in ``train``."""
    readers = train.select(USER, ITEM).distinct().groupBy(F.col(ITEM).alias("id")).agg(F.count("*").cast("double").alias("n"))
    return readers.select("id", F.array("n").alias("features"))


def everyone_alike(users: DataFrame) -> DataFrame:
    """Users ``(id, features)`` that score a book by its popularity alone."""
    return users.select(F.col(USER).alias("id"), F.array(F.lit(1.0)).alias("features"))


def recommend_readers(interactions: DataFrame, readers: DataFrame, k: int = 500, rank: int = 25, reg: float = 0.1,
                      max_iter: int = 5, seed: int = 2) -> DataFrame:
    """``(user_id, pos, book_id, score, source)``: up to ``k`` books for each of ``readers`` and all in ``interactions``.

    A model is fitted on all ratings of active readers and ranks the catalogue for them (source 'model'). For all
    others one popularity order serves (source 'popular'), in which the search for a reader ends after the first
    books that they do not have yet. Books with any row of a reader are left out of their list.
    """
    rated = prepare.rated_interactions(interactions)
    train = cut_lineage(prepare.active_user_interactions(rated))
    model = als.fit_als(train, rank, reg, max_iter, seed)
    active = train.select(USER).distinct()
    others = readers.select(USER).union(interactions.select(USER)).dropna().distinct().join(active, USER, "left_anti")
    seen = interactions.select(USER, ITEM)
    by_model = catalog.catalog_top_k(model.users, model.books, k, seen).withColumn("source", F.lit("model"))
    by_readers = catalog.catalog_top_k(everyone_alike(others), cut_lineage(popularity(train)), k, seen)
    return by_model.unionByName(by_readers.withColumn("source", F.lit("popular")))


def recommend_every_reader(spark: SparkSession, root: str, k: int = 500) -> DataFrame:
    """The lists of ``recommend_readers`` for every known reader, stored once for the present interactions."""
    interactions = read_table(spark, root, "interactions")
    path = store_path(spark, "reader_lists", table_path(root, "interactions"), k)
    return stored(spark, path, lambda: recommend_readers(interactions, read_table(spark, root, "user_map"), k))


def similar_books(spark: SparkSession, root: str) -> DataFrame:
    """The ten books that share most readers with each book, for "readers also rated" links."""
    return related.similar_books(prepare.rated_interactions(read_table(spark, root, "interactions")))


def popularity_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue precision and AUC of plain popularity: ``(split, metric, k, value)``, which a model must beat."""
    splits = stored_splits(spark, root)
    return evaluation.catalog_metrics_report(splits, everyone_alike(splits.select(USER).distinct()), popularity(training_rows(splits)))
