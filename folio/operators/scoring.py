"""Scoring of given pairs with a factor model, per-user ranking and list folding.

A factor model is two DataFrames: users ``(id, features)`` and books ``(id, features[, bias])``.
Scores are dot products (plus the book bias when present), computed JVM-side with higher-order
array functions. Per-user top-k filters sit directly on ``rank``/``row_number`` windows, so Spark
applies its window group limit and trims each group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.vectors import dot
from folio.operators.prepare import ITEM, RATING, USER


def predict(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
            out_col: str = "prediction", tasks: int | None = None) -> DataFrame:
    """Score the ``(user_id, book_id)`` pairs the model knows; pairs with an unknown side drop out.

    With ``tasks`` the pairs are dealt over so many tasks for each join, whatever their compressed size.
    """
    users = user_factors.select(F.col("id").alias(USER), F.col("features").alias("_p"))
    has_bias = "bias" in item_factors.columns
    item_cols = [F.col("id").alias(ITEM), F.col("features").alias("_q")]
    if has_bias:
        item_cols.append(F.coalesce(F.col("bias"), F.lit(0.0)).cast("double").alias("_b"))
    items = item_factors.select(*item_cols)
    scored = (pairs.repartition(tasks, USER) if tasks else pairs).join(users, USER)
    scored = (scored.repartition(tasks, ITEM) if tasks else scored).join(items, ITEM)
    score = dot(F.col("_p"), F.col("_q"))
    if has_bias:
        score = score + F.col("_b")
    cols = [c for c in pairs.columns]
    return scored.select(*cols, score.alias(out_col))


def top_actual(heldout: DataFrame, k: int = 500, group=(USER, "split")) -> DataFrame:
    """Held-out rows ranked by descending rating per group, ties sharing a rank, ``rnk <= k``."""
    w = Window.partitionBy(*group).orderBy(F.col(RATING).desc())
    ranked = heldout.withColumn("rnk", F.rank().over(w))
    return ranked.where((F.col("rnk") <= F.lit(k)) & (F.col(RATING) > F.lit(0)))


def top_predicted(scored: DataFrame, k: int = 500, ties: str = "keep", group=(USER, "split"),
                  score_col: str = "prediction") -> DataFrame:
    """Scored rows ranked by descending score per group, ``rnk <= k``.

    ``ties='keep'`` shares ranks between equal scores (so more than k rows may pass);
    ``ties='break'`` numbers rows 1..n, equal scores by ascending book id, then rating.
    """
    if ties == "keep":
        w = Window.partitionBy(*group).orderBy(F.col(score_col).desc())
        rnk = F.rank().over(w)
    elif ties == "break":
        order = [F.col(score_col).desc(), F.col(ITEM).asc()]
        if RATING in scored.columns:
            order.append(F.col(RATING).asc())
        rnk = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    else:
        raise ValueError("ties must be 'keep' or 'break'")
    return scored.withColumn("rnk", rnk).where(F.col("rnk") <= F.lit(k))


def collect_ranked(ranked: DataFrame, group=(USER, "split"), out_col: str = "books") -> DataFrame:
    """One ordered list of book ids per group, by ``rnk`` then book id, repeats kept.

    The list is sorted inside the aggregate, so its order never depends on how rows arrived.
    """
    folded = ranked.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("rnk", ITEM))).alias("_r"))
    return folded.select(*group, F.transform("_r", lambda s: s[ITEM]).alias(out_col))


def pair_lists(predicted: DataFrame, actual: DataFrame, group=(USER, "split"), how: str = "inner") -> DataFrame:
    """Align each group's predicted and actual lists (columns ``predicted`` and ``actual``)."""
    return predicted.join(actual, list(group), how)
