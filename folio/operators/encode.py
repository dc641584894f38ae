"""Encoders, cold-row handling, id mapping and catalogue subsets.

Dense indices are fitted on training rows only and applied to every split, so held-out rows of
users or books never seen in training drop out instead of receiving an index of their own.
Indices are assigned by range partitioning plus per-partition offsets (see ``numbering``), never
by a single-partition window and never on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.operators.numbering import number_rows
from folio.operators.prepare import ITEM, RATING, USER


def dense_index(values: DataFrame, column: str, idx_col: str = "idx") -> DataFrame:
    """``(column, idx)``: the distinct values of ``column`` numbered 0..n-1 in ascending order."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    out = number_rows(distinct, [column], out_col=idx_col, start=0)
    return out.select(column, F.col(idx_col).cast("int").alias(idx_col))


def encode_ids(train: DataFrame) -> DataFrame:
    """``(kind, id, idx)``: dense user and book indices fitted on training rows, ascending id order."""
    users = dense_index(train, USER).select(F.lit("user").alias("kind"), F.col(USER).alias("id"), "idx")
    books = dense_index(train, ITEM).select(F.lit("book").alias("kind"), F.col(ITEM).alias("id"), "idx")
    return users.unionByName(books)


def id_vocab(index: DataFrame, kind: str, id_col: str, idx_col: str) -> DataFrame:
    """One side of an ``encode_ids`` table renamed for joining."""
    return index.where(F.col("kind") == kind).select(F.col("id").alias(id_col), F.col("idx").alias(idx_col))


def encode_ratings(train: DataFrame, *others: DataFrame) -> DataFrame:
    """``(rating, idx)``: sorted distinct training ratings numbered 0..m-1.

    Raises ``ValueError`` when any rating in ``others`` is missing from the vocabulary.
    """
    vocab = dense_index(train.where(F.col(RATING).isNotNull()), RATING)
    for other in others:
        unseen = other.select(RATING).distinct().join(vocab, RATING, "left_anti")
        bad = [r[0] for r in unseen.limit(5).collect()]
        if bad:
            raise ValueError(f"ratings {bad} do not occur in the training rows")
    return vocab


def index_by_frequency(rated: DataFrame, columns=(USER, ITEM)) -> DataFrame:
    """``(column, value, freq, idx)``: idx 0 for the most frequent value of each column.

    Equal frequencies are ordered by the value's decimal text, so 10 precedes 9, as a string
    indexer ordering by frequency would.
    """
    out = None
    for column in columns:
        freq = rated.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("freq"))
        freq = freq.where(F.col("value").isNotNull())
        numbered = number_rows(freq, [F.col("freq").desc(), F.col("value").cast("string")], out_col="idx", start=0)
        part = numbered.select(F.lit(column).alias("column"), F.col("value").cast("long").alias("value"),
                               "freq", F.col("idx").cast("int").alias("idx"))
        out = part if out is None else out.unionByName(part)
    return out


def drop_cold(heldout: DataFrame, train: DataFrame) -> DataFrame:
    """Held-out rows whose user and whose book both occur in the training rows."""
    users = train.select(USER).distinct()
    books = train.select(ITEM).distinct()
    return heldout.join(users, USER, "left_semi").join(books, ITEM, "left_semi")


def matrix_stats(rows: DataFrame) -> DataFrame:
    """``(n_users, n_books, n_rows)``: the shape and size of the matrix ``rows`` describe."""
    return rows.agg(
        F.count_distinct(USER).alias("n_users"),
        F.count_distinct(ITEM).alias("n_books"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def to_sparse_matrix(train: DataFrame, heldout: DataFrame) -> DataFrame:
    """``(split, user_idx, book_idx, value)`` for training and warm held-out rows.

    Users and books are indexed in ascending id order and ratings in ascending value order, all
    fitted on training rows; held-out rows without a user or book index are dropped. Raises when a
    held-out rating is outside the training vocabulary.
    """
    index = encode_ids(train)
    users = id_vocab(index, "user", USER, "user_idx")
    books = id_vocab(index, "book", ITEM, "book_idx")
    ratings = encode_ratings(train, heldout).withColumnRenamed("idx", "value")
    rows = train.withColumn("split", F.lit("train")).select(USER, ITEM, RATING, "split").unionByName(
        heldout.select(USER, ITEM, RATING, "split")
    )
    coords = rows.join(users, USER).join(books, ITEM).join(ratings, RATING)
    return coords.select("split", "user_idx", "book_idx", F.col("value").cast("int").alias("value"))


def map_ids(df: DataFrame, id_map: DataFrame, column: str, map_id: str = None, external: str = "external_id",
            out_col: str | None = None) -> DataFrame:
    """Attach ``id_map``'s external id for ``column`` (left join: unknown ids give null)."""
    map_id = map_id or column
    out_col = out_col or f"{column}_external"
    mapping = id_map.select(F.col(map_id).alias(column), F.col(external).alias(out_col))
    return df.join(mapping, column, "left")


def map_external_ids(interactions: DataFrame, user_map: DataFrame, book_map: DataFrame) -> DataFrame:
    """Every interactions row with ``user_external`` and ``book_external`` (null when unmapped)."""
    out = map_ids(interactions, user_map, USER, out_col="user_external")
    out = map_ids(out, book_map, ITEM, out_col="book_external")
    return out.select(USER, ITEM, "is_read", RATING, "is_reviewed", "user_external", "book_external")


def _clean_tag(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def genre_books(books: DataFrame, book_map: DataFrame, genre: str) -> DataFrame:
    """``book_id`` of books with a shelf tag equal to ``genre``, ignoring case and outer spaces."""
    wanted = genre.strip().lower()
    tagged = books.where(F.exists(F.col("genres"), lambda g: _clean_tag(g) == F.lit(wanted)))
    return tagged.select("external_id").join(book_map.select(ITEM, "external_id"), "external_id").select(ITEM)


def genre_subset(interactions: DataFrame, books: DataFrame, book_map: DataFrame, genre: str) -> DataFrame:
    """Every interactions row (all columns, repeats kept) whose book carries ``genre``."""
    return interactions.join(genre_books(books, book_map, genre), ITEM, "left_semi").select(*interactions.columns)
