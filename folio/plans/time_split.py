"""An experiment that respects time: train on ratings given before a date, score those given later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.models import als
from folio.operators.prepare import ITEM, RATING, USER
from folio.operators.scoring import predict
from folio.session import store_path
from folio.sources.stored import stored
from folio.sources.tables import read_table, table_path

SPLITS = ("train", "validation", "test")


def first_ratings(feed: DataFrame, min_count: int = 11) -> DataFrame:
    """``(review_id, user_id, book_id, rating, rated_at)``: the earliest rated version of each entry.

    Only readers with ``min_count`` such entries or more are kept. Repeated rows, later versions and the order of
    the feed change nothing.
    """
    version = F.struct(F.col("date_updated").alias("rated_at"), USER, ITEM, RATING)
    first = feed.where(F.col(RATING) > 0).groupBy("review_id").agg(F.min(version).alias("first"))
    entries = first.select("review_id", f"first.{USER}", f"first.{ITEM}", f"first.{RATING}", "first.rated_at")
    active = entries.groupBy(USER).count().where(F.col("count") >= min_count).select(USER)
    return entries.join(active, USER, "left_semi")


def split_by_date(entries: DataFrame, validation: str, test: str) -> DataFrame:
    """``entries`` with ``split``: 'train' before the day ``validation`` begins in UTC, 'validation' before ``test``."""
    start = {name: F.lit(f"{day}T00:00:00Z").cast("timestamp") for name, day in (("validation", validation), ("test", test))}
    rated_at = F.col("rated_at")
    return entries.withColumn("split", F.when(rated_at < start["validation"], "train").when(rated_at < start["test"], "validation").otherwise("test"))


def time_split_experiment(spark: SparkSession, root: str, validation: str = "2016-01-01", test: str = "2017-01-01",
                          rank: int = 25, reg: float = 0.1, max_iter: int = 5, seed: int = 2) -> DataFrame:
    """``(split, n_rows, n_scored, rmse, baseline_rmse)`` of ALS fitted on the ratings before ``validation``.

    Scored are the rows whose reader and book both occur in training; the baseline predicts the mean training rating.
    """
    path = store_path(spark, "time_splits", table_path(root, "shelf_events"), validation, test)
    entries = stored(spark, path, lambda: split_by_date(first_ratings(read_table(spark, root, "shelf_events")), validation, test),
                     writer=lambda df, to: df.write.mode("overwrite").partitionBy("split").parquet(to))
    train = entries.where("split = 'train'")
    mean = train.agg(F.avg(F.col(RATING).cast("double"))).first()[0]
    sizes = entries.groupBy("split").agg(F.count("*").alias("n_rows"))
    names = spark.createDataFrame([(name,) for name in SPLITS], "split string")
    if mean is None:
        return names.join(sizes, "split", "left").selectExpr(
            "split", "coalesce(n_rows, 0) n_rows", "0L n_scored", "cast(null as double) rmse", "cast(null as double) baseline_rmse")
    model = als.fit_als(train.select(USER, ITEM, RATING), rank, reg, max_iter, seed)
    scored = predict(entries.select("split", USER, ITEM, RATING), model.users, model.books)
    error, from_mean = F.col(RATING) - F.col("prediction"), F.col(RATING) - F.lit(mean)
    report = scored.groupBy("split").agg(
        F.count("*").alias("n_scored"), F.sqrt(F.avg(error * error)).alias("rmse"), F.sqrt(F.avg(from_mean * from_mean)).alias("baseline_rmse"))
    return names.join(sizes, "split", "left").join(report, "split", "left").fillna(0, ["n_rows", "n_scored"]).select(
        "split", "n_rows", "n_scored", "rmse", "baseline_rmse")
