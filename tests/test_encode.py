"""Encoders and id mapping on small hand-built tables."""

import pytest
from pyspark.sql import functions as F

from folio.operators import encode
from folio.operators.numbering import number_rows


def test_frequency_and_dense_orders(spark):
    values = [9, 10, 2, 2, 2, 9, 10, 7]
    df = spark.createDataFrame([(v, v, 1) for v in values], "user_id long, book_id long, rating int")
    freq = encode.index_by_frequency(df, columns=("user_id",))
    assert [r["value"] for r in freq.orderBy("idx").collect()] == [2, 10, 9, 7]
    dense = encode.dense_index(df, "user_id")
    assert [r["user_id"] for r in dense.orderBy("idx").collect()] == [2, 7, 9, 10]
    assert [r["idx"] for r in dense.orderBy("idx").collect()] == [0, 1, 2, 3]


def test_rating_vocabulary_and_unseen_rating(spark):
    train = spark.createDataFrame([(1, 1, 1), (1, 2, 3), (2, 1, 5)], "user_id long, book_id long, rating int")
    held = spark.createDataFrame([(1, 3, 4)], "user_id long, book_id long, rating int")
    vocab = encode.encode_ratings(train)
    assert {r["rating"]: r["idx"] for r in vocab.collect()} == {1: 0, 3: 1, 5: 2}
    with pytest.raises(ValueError):
        encode.encode_ratings(train, held)


def test_global_numbering_spans_partitions(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr("id * 3 % 5000 AS v")
    out = number_rows(df, ["v"], out_col="pos", num_partitions=5)
    rows = out.orderBy("v").collect()
    assert [r["pos"] for r in rows] == list(range(1, 5001))


def test_drop_cold_needs_both_sides(spark):
    train = spark.createDataFrame([(1, 10, 4), (2, 20, 3)], "user_id long, book_id long, rating int")
    held = spark.createDataFrame([(1, 20, 5, "test"), (1, 30, 5, "test"), (3, 10, 2, "test"), (2, 10, 1, "test")],
                                 "user_id long, book_id long, rating int, split string")
    warm = {(r["user_id"], r["book_id"]) for r in encode.drop_cold(held, train).collect()}
    assert warm == {(1, 20), (2, 10)}


def test_map_ids_keeps_unmapped_rows(spark):
    inter = spark.createDataFrame([(1, 5, 1, 4, 0), (1, 5, 1, 4, 0), (99, 6, 0, 0, 0)],
                                  "user_id long, book_id long, is_read int, rating int, is_reviewed int")
    users = spark.createDataFrame([(1, "a")], "user_id long, external_id string")
    books = spark.createDataFrame([(5, "500")], "book_id long, external_id string")
    out = encode.map_external_ids(inter, users, books).collect()
    assert len(out) == 3
    assert sorted((r["user_external"] or "", r["book_external"] or "") for r in out) == [("", ""), ("a", "500"),
                                                                                         ("a", "500")]


def test_genre_match_ignores_case_and_spaces(spark):
    books = spark.createDataFrame([("100", [" Poetry ", "x"]), ("200", ["POETRY"]), ("300", None), ("400", ["poet"])],
                                  "external_id string, genres array<string>")
    bmap = spark.createDataFrame([(1, "100"), (2, "200"), (3, "300"), (4, "400")], "book_id long, external_id string")
    ids = {r["book_id"] for r in encode.genre_books(books, bmap, "  poeTRY").collect()}
    assert ids == {1, 2}


def test_numbering_keeps_extra_columns_and_has_no_gaps(spark):
    rows = spark.range(200_000).withColumn("extra", F.rand(3))
    numbered = number_rows(rows, ["id"], "pos", num_partitions=7)
    wrong = numbered.where("pos <> id + 1").count()
    assert wrong == 0 and numbered.select("pos").distinct().count() == 200_000
