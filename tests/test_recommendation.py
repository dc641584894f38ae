"""Lists for every reader, related books and the experiment split by time, on rows made up for these tests."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
from folio.plans.recommendation import recommend_readers
from folio.plans.time_split import first_ratings, split_by_date, time_split_experiment


def test_every_reader_has_a_list(spark):
    draw = random.Random(3)
    rows = [(user, book, draw.randint(1, 5)) for user in range(30) for book in draw.sample(range(50), 14)]
    rows += [(100, book, 0) for book in range(45)] + [(101, 1, 5), (101, 2, None)]
    table = spark.createDataFrame(rows, "user_id long, book_id long, rating int")
    readers = spark.createDataFrame([(5,), (200,)], "user_id long")
    found = recommend_readers(table, readers, k=20, rank=3).collect()
    active = {book for user, book, rating in rows if user < 30}
    popular = Counter(book for user, book, _ in rows if user < 30)
    order = sorted(popular, key=lambda book: (-popular[book], book))
    lists = {}
    for row in sorted(found, key=lambda r: (r["user_id"], r["pos"])):
        lists.setdefault(row["user_id"], []).append(row)
    assert lists.keys() == {*range(30), 100, 101, 200}
    for user, own in lists.items():
        seen = {book for reader, book, _ in rows if reader == user}
        books = [row["book_id"] for row in own]
        assert [row["pos"] for row in own] == [*range(1, len(own) + 1)] and len(own) == min(20, len(active - seen))
        assert len(set(books)) == len(books) and not seen & set(books)
        assert {row["source"] for row in own} == {"model" if user < 30 else "popular"}
        if user >= 100:
            assert [(row["book_id"], row["score"]) for row in own] == [(b, popular[b]) for b in order if b not in seen][:20]


def feed(versions):
    return [(entry, user, book, rating, dt.datetime.fromisoformat(when)) for entry, user, book, rating, when in versions]


SHELF = "review_id string, user_id string, book_id string, rating int, date_updated timestamp"


def test_entries_count_by_their_first_rating(spark):
    versions = [("a", "u", "x", 0, "2015-01-01"), ("a", "u", "x", 4, "2015-12-31T23:59:59"), ("a", "u", "x", 2, "2016-05-01"),
                ("b", "u", "y", 5, "2016-01-01"), ("c", "u", "z", 1, "2017-01-01"), ("d", "v", "x", 3, "2015-01-01")]
    for rows in (versions, versions[::-1] * 2):
        entries = split_by_date(first_ratings(spark.createDataFrame(feed(rows), SHELF), 3), "2016-01-01", "2017-01-01")
        assert sorted((r["review_id"], r["rating"], r["split"]) for r in entries.collect()) == [("a", 4, "train"), ("b", 5, "validation"), ("c", 1, "test")]


def test_time_split_report(spark, data_dir):
    report = {row["split"]: row for row in time_split_experiment(spark, f"{data_dir}/sf0.01").collect()}
    assert report.keys() == {"train", "validation", "test"}
    assert report["train"]["n_rows"] == report["train"]["n_scored"] > 0
    assert report["train"]["rmse"] < report["train"]["baseline_rmse"]
    assert all(row["n_scored"] <= row["n_rows"] for row in report.values())
