"""Preparation on hand-built rows: activity cut, holdout parity, sampling and split laws."""

from pyspark.sql import functions as F

from folio.operators import prepare
from folio.plans import evaluation


def rows_df(spark, rows):
    return spark.createDataFrame(rows, "user_id long, book_id long, is_read int, rating int, is_reviewed int")


def hand_rows():
    rows = [(1, b, 1, 3, 0) for b in range(1, 11)] + [(1, b, 0, 0, 0) for b in range(11, 14)]
    rows += [(2, b, 1, 1 + b % 5, 0) for b in range(1, 12)]
    rows += [(3, 5, 1, None, 0)]  # a null rating is never a rated row
    return rows


def test_activity_cut_counts_rated_rows_only(spark):
    rated = prepare.rated_interactions(rows_df(spark, hand_rows()))
    active = {r["user_id"]: r["cnt"] for r in prepare.user_activity(rated).collect()}
    assert active == {2: 11}


def test_holdout_alternates_by_book(spark):
    rated = prepare.rated_interactions(rows_df(spark, hand_rows()))
    # weights that send every user to validation
    halves = prepare.holdout_half(rated, weights=(0.0, 1.0, 0.0)).collect()
    observed = sorted(r["book_id"] for r in halves if r["part"] == "observed")
    held = sorted(r["book_id"] for r in halves if r["part"] == "heldout")
    assert observed == [1, 3, 5, 7, 9, 11]
    assert held == [2, 4, 6, 8, 10]


def test_repeats_are_kept_and_numbered(spark):
    rows = [(7, b, 1, 4, 0) for b in range(1, 11)] + [(7, 3, 1, 4, 0), (7, 3, 1, 4, 0)]
    rated = prepare.rated_interactions(rows_df(spark, rows))
    numbered = prepare.number_user_rows(rated).collect()
    assert sorted(r["row_number"] for r in numbered) == list(range(1, 13))
    assert sum(1 for r in numbered if r["book_id"] == 3) == 3


def test_splits_partition_eligible_rows(spark, data_dir):
    inter = spark.read.parquet(f"{data_dir}/odd/interactions.parquet")
    rated = prepare.rated_interactions(inter)
    splits = prepare.make_splits(rated)
    eligible = prepare.active_user_interactions(rated)
    assert splits.count() == eligible.count()
    assert splits.select("user_id", "book_id", "rating").exceptAll(eligible).count() == 0
    held_users = splits.where(F.col("split") != "train").select("user_id").distinct()
    train_users = splits.where(F.col("split") == "train").select("user_id").distinct()
    assert held_users.join(train_users, "user_id", "left_anti").count() == 0


def test_smaller_sample_is_contained_in_larger(spark, data_dir):
    rated = prepare.rated_interactions(spark.read.parquet(f"{data_dir}/sf0.01/interactions.parquet"))
    small = prepare.sample_users(rated, 0.2).select("user_id").distinct()
    large = prepare.sample_users(rated, 0.5).select("user_id").distinct()
    assert small.count() > 0
    assert small.join(large, "user_id", "left_anti").count() == 0
    whole = prepare.sample_users(rated, 1.0)
    assert whole.count() == prepare.active_user_interactions(rated).count()


def test_splits_do_not_depend_on_partitioning(spark, data_dir):
    rated = prepare.rated_interactions(spark.read.parquet(f"{data_dir}/sf0.01/interactions.parquet"))
    a = prepare.make_splits(rated)
    b = prepare.make_splits(rated.repartition(13))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_halves_of_a_key_with_billions_of_rows(spark):
    keys = spark.createDataFrame([(1, 2**32 + 1, 3 * 10**9 + 1), (2, 4, 1), (3, 5, 1)], "user_id long, _start long, _c long")
    found = {(r["user_id"], r["_odd"]): r["_c"] for r in prepare.halves(keys).collect()}
    assert found == {(1, True): 1_500_000_001, (1, False): 1_500_000_000, (2, False): 1, (3, True): 1}


def test_tasks_group_few_rows_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(prepare, "ROWS_TOGETHER", 100, raising=False)
    rated = spark.createDataFrame([(u, b * 4096, 3) for u in range(60) for b in range(40)], "user_id long, book_id long, rating int")
    tasks = prepare._key_counts(rated).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 2400 and max(r["count"] for r in tasks) < 400


def test_predictions_are_dealt_by_their_number(spark, monkeypatch):
    rows = [(u, b, 3, "test") for u in range(40) for b in range(u, u + 20)]
    splits = spark.createDataFrame(rows, "user_id long, book_id long, rating int, split string")
    users, books = (splits.select(F.col(c).alias("id"), F.array(F.lit(1.0)).alias("features")).distinct() for c in ("user_id", "book_id"))
    monkeypatch.setattr(prepare, "ROWS_TOGETHER", 20)
    scored = evaluation.heldout_predictions(splits, users, books)
    tasks = scored.groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in tasks) == len(rows) and len(tasks) > 20
