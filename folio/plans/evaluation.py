"""Evaluation of a factor model on stored splits: held-out scoring, list metrics, catalogue metrics.

Every function takes the splits ``(user_id, book_id, rating, split)`` and a factor model (users
``(id, features)``, books ``(id, features[, bias])``) and returns a DataFrame. The catalogue is
the set of books in training rows, which is also what the model knows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators import catalog, metrics, scoring
from folio.operators.prepare import ITEM, RATING, USER, assemble_training, heldout_rows, tasks_needed
from folio.session import cut_lineage

CATALOG_KS = (5, 10, 100, 500)
ALL_SPLITS = ("train", "validation", "test")


def training_catalogue(splits: DataFrame) -> DataFrame:
    """``(book_id)``: the distinct books of training rows."""
    return assemble_training(splits).select(ITEM).distinct()


def heldout_predictions(splits: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Held-out rows the model knows, with ``prediction``; repeats kept."""
    held = heldout_rows(splits)
    return scoring.predict(held, user_factors, item_factors, tasks=tasks_needed(held))


def heldout_rmse(splits: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``(split, rmse, n)`` for validation and test."""
    return metrics.rmse(heldout_predictions(splits, user_factors, item_factors))


def heldout_list_pairs(splits: DataFrame, user_factors: DataFrame, item_factors: DataFrame, k: int = 500,
                       ties: str = "keep") -> DataFrame:
    """``(user_id, split, predicted, actual)``: ranked held-out lists of the users in both lists.

    Only held-out books are ranked, so these lists say how well the model orders a user's own
    held-out books, not how well it finds them in the catalogue.
    """
    predicted = scoring.collect_ranked(
        scoring.top_predicted(heldout_predictions(splits, user_factors, item_factors), k, ties), out_col="predicted"
    )
    actual = scoring.collect_ranked(scoring.top_actual(heldout_rows(splits), k), out_col="actual")
    return scoring.pair_lists(predicted, actual)


def heldout_ranking_report(splits: DataFrame, user_factors: DataFrame, item_factors: DataFrame, k: int = 100,
                           list_k: int = 500) -> DataFrame:
    """``(split, metric, k, value)``: map, precision@k, ndcg@k and users over held-out lists."""
    return metrics.list_metrics_report(heldout_list_pairs(splits, user_factors, item_factors, list_k), k)


def catalog_positives(splits: DataFrame, catalogue: DataFrame, min_rating: int = 1) -> DataFrame:
    """``(user_id, split, book_id)``: distinct catalogue books rated at least ``min_rating``.

    Split 'train' takes the training rows; 'validation' and 'test' take the held-out rows.
    """
    train = assemble_training(splits).withColumn("split", F.lit("train"))
    rows = train.unionByName(heldout_rows(splits))
    rows = rows.where(F.col(RATING) >= F.lit(min_rating))
    return rows.join(catalogue, ITEM, "left_semi").select(USER, "split", ITEM).distinct()


def _known(positives: DataFrame, user_factors: DataFrame) -> DataFrame:
    return positives.join(user_factors.select(F.col("id").alias(USER)), USER, "left_semi")


def catalog_metrics(splits: DataFrame, user_factors: DataFrame, item_factors: DataFrame, ks: Sequence[int] = CATALOG_KS,
                    splits_wanted: Sequence[str] = ALL_SPLITS, exclude_seen: bool = False, auc: bool = True) -> DataFrame:
    """``(split, users, auc, auc_users, p<k>...)``: means over users from one pass over the catalogue.

    Ties go to the lower book id, users without positives are skipped. With ``exclude_seen`` the books of a
    user's training rows are neither ranked nor positives. Without ``auc`` that column is null, and the search for
    the rank of a positive ends when it cannot be among the first of ``ks`` any more.
    """
    catalogue = item_factors.select(F.col("id").alias(ITEM))
    positives = _known(catalog_positives(splits, catalogue), user_factors)
    positives = positives.where(F.col("split").isin(list(splits_wanted)))
    seen = None
    if exclude_seen:
        seen = assemble_training(splits).select(USER, ITEM).distinct()
        positives = positives.join(seen, [USER, ITEM], "left_anti")
    ranks = catalog.catalog_ranks(user_factors, item_factors, positives, seen, limit=None if auc else max(ks))
    per_user = catalog.ranking_metrics(ranks, item_factors.count(), ks)
    means = [F.avg(f"p{k}").alias(f"p{k}") for k in ks]
    agg = per_user.groupBy("split").agg(F.count("*").alias("users"), F.avg("auc").alias("auc"), F.count("auc").alias("auc_users"), *means)
    names = splits.sparkSession.createDataFrame([(s,) for s in splits_wanted], "split string")
    return names.join(agg, "split", "left").fillna(0, ["users", "auc_users"])


def _by_k(report: DataFrame, ks: Sequence[int]) -> DataFrame:
    values = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.col(f"p{k}").alias("precision")) for k in ks)))
    return report.select("split", values.alias("at"), "users").select("split", "at.k", "at.precision", "users")


def catalog_precision_report(splits: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                             ks: Sequence[int] = CATALOG_KS, splits_wanted: Sequence[str] = ALL_SPLITS,
                             exclude_seen: bool = False) -> DataFrame:
    """``(split, k, precision, users)``: mean precision@k against the whole catalogue; see ``catalog_metrics``."""
    return _by_k(catalog_metrics(splits, user_factors, item_factors, ks, splits_wanted, exclude_seen, auc=False), ks)


def mean_auc_report(splits: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                    splits_wanted: Sequence[str] = ALL_SPLITS) -> DataFrame:
    """``(split, auc, users)``: mean per-user catalogue AUC against each split's positives."""
    report = catalog_metrics(splits, user_factors, item_factors, (), splits_wanted)
    return report.select("split", "auc", F.col("auc_users").alias("users"))


def catalog_metrics_report(splits: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                           ks: Sequence[int] = CATALOG_KS, splits_wanted: Sequence[str] = ALL_SPLITS) -> DataFrame:
    """``(split, metric, k, value)``: catalogue precision at each k and AUC (k null) per split."""
    report = cut_lineage(catalog_metrics(splits, user_factors, item_factors, ks, splits_wanted))
    precision = _by_k(report, ks).select("split", F.lit("precision").alias("metric"), "k", F.col("precision").alias("value"))
    auc = report.select("split", F.lit("auc").alias("metric"), F.lit(None).cast("int").alias("k"), F.col("auc").alias("value"))
    return precision.unionByName(auc)


def cohort_users(splits: DataFrame, cohort: str) -> DataFrame:
    """Users of an evaluation cohort: those with held-out rows labelled ``cohort``."""
    return splits.where(F.col("split") == cohort).select(USER).distinct()


def recommend(splits: DataFrame, user_factors: DataFrame, item_factors: DataFrame, k: int = 10,
              exclude_seen: bool = False, cohort: str = "test", single: bool = False) -> DataFrame:
    """``(user_id, pos, book_id, score)``: top-k catalogue books for each user of ``cohort``.

    With ``exclude_seen`` the user's training books are left out.
    """
    users = cohort_users(splits, cohort).withColumnRenamed(USER, "id")
    uf = user_factors.join(users, "id", "left_semi")
    exclude = None
    if exclude_seen:
        exclude = assemble_training(splits).join(users.withColumnRenamed("id", USER), USER, "left_semi")
    return catalog.catalog_top_k(uf, item_factors, k, exclude, single=single)


def score_cohort_catalog(splits: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                         cohort: str = "test") -> DataFrame:
    """``(user_id, book_id, score)`` for every user of ``cohort`` and every catalogue book."""
    users = cohort_users(splits, cohort).withColumnRenamed(USER, "id")
    return catalog.score_catalog(user_factors.join(users, "id", "left_semi"), item_factors)


def with_titles(recs: DataFrame, user_map: DataFrame, book_map: DataFrame, books: DataFrame) -> DataFrame:
    """Recommendations in external ids with the book title (outer white space trimmed, null if none)."""
    users = user_map.select(F.col(USER), F.col("external_id").alias("user_external"))
    ids = book_map.select(F.col(ITEM), F.col("external_id").alias("book_external"))
    titles = books.select(F.col("external_id").alias("book_external"),
                          F.regexp_replace(F.col("title"), r"^\s+|\s+$", "").alias("title"))
    out = recs.join(users, USER, "left").join(ids, ITEM, "left").join(titles, "book_external", "left")
    return out.select("user_external", "pos", "book_external", "title", "score")
