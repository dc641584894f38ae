"""Data-quality reports, sketch-based estimates and the shelf feed conversion.

Reports start from one partially aggregated pass (``groupBy`` over every column with a count), so
exact repeats collapse before any shuffle and every later count is a small aggregate over the
distinct rows weighted by their multiplicity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import prepare
from folio.operators.prepare import ITEM, RATING, USER
from folio.sources.tables import read_table

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def _check_rows(df: DataFrame, pairs: list[tuple[str, Column]]) -> DataFrame:
    """One ``(check, n)`` row per named aggregate of ``df``."""
    agg = df.agg(*[c.cast("long").alias(name) for name, c in pairs])
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).alias("n")) for name, _ in pairs]))
    return agg.select(rows.alias("_r")).select("_r.check", "_r.n")


def _weighted(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("_c"))), F.lit(0))


def has_text(c: Column) -> Column:
    """True when ``c`` holds a character other than white space (null stays null)."""
    return F.regexp_like(c, F.lit(r"[^ \t\n\r\f\x0B]"))


def _bad_flag(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(0, 1)


def interaction_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """``(check, n)`` counts of nulls, unrated and bad values, repeats and unknown ids."""
    inter = read_table(spark, root, "interactions")
    # each pair of a reader and a book is in one task, so its rows and the pair itself are counted there
    distinct_rows = prepare.spread(inter, USER, ITEM).groupBy(*inter.columns).agg(F.count(F.lit(1)).alias("_c"))
    simple = [
        ("rows", F.sum("_c")),
        ("null_rating", _weighted(F.col(RATING).isNull())),
        ("null_is_read", _weighted(F.col("is_read").isNull())),
        ("null_is_reviewed", _weighted(F.col("is_reviewed").isNull())),
        ("unrated", _weighted(F.col(RATING) == 0)),
        ("bad_rating", _weighted(F.col(RATING).isNotNull() & ((F.col(RATING) < 0) | (F.col(RATING) > 5)))),
        ("bad_flag", _weighted(_bad_flag("is_read") | _bad_flag("is_reviewed"))),
        ("repeated_rows", F.sum("_c") - F.count(F.lit(1))),
    ]
    pairs = distinct_rows.groupBy(USER, ITEM).agg(*[n.alias(name) for name, n in simple])
    counts = _check_rows(pairs, [(name, F.sum(name)) for name, _ in simple] + [("repeated_pairs", F.sum("rows") - F.count(F.lit(1)))])
    unknown = []
    for name, column, table in (("unknown_users", USER, "user_map"), ("unknown_books", ITEM, "book_map")):
        per_id = pairs.groupBy(column).agg(F.sum("rows").alias("_c"))
        known = read_table(spark, root, table).select(column)
        unknown.append(_check_rows(per_id.join(known, column, "left_anti"), [(name, _weighted(F.lit(True)))]))
    return counts.unionByName(unknown[0]).unionByName(unknown[1])


def shelf_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """``(check, n)`` counts of repeats, superseded versions, unknown ids and inconsistent times."""
    feed = read_table(spark, root, "shelf_events")
    distinct_rows = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_c"))
    simple = _check_rows(distinct_rows, [
        ("rows", F.sum("_c")),
        ("repeated_rows", F.sum("_c") - F.count(F.lit(1))),
        ("updated_before_added", _weighted(F.col("date_updated") < F.col("date_added"))),
        ("read_before_started", _weighted(F.col("read_at") < F.col("started_at"))),
        ("blank_reviews", _weighted(F.col("review_text").isNotNull() & ~has_text(F.col("review_text")))),
    ])
    versions = distinct_rows.select("review_id", "date_updated").distinct()
    per_entry = versions.groupBy("review_id").agg(F.count(F.lit(1)).alias("_v"))
    superseded = _check_rows(per_entry, [("superseded", F.sum("_v") - F.count(F.lit(1)))])
    users = read_table(spark, root, "user_map").select(F.col("external_id").alias("user_id"))
    books = read_table(spark, root, "book_map").select(F.col("external_id").alias("book_id"))
    unknown_readers = _check_rows(distinct_rows.join(users, "user_id", "left_anti"),
                              [("unknown_readers", _weighted(F.lit(True)))])
    unknown_books = _check_rows(distinct_rows.join(books, "book_id", "left_anti"),
                            [("unknown_books", _weighted(F.lit(True)))])
    return simple.unionByName(superseded).unionByName(unknown_readers).unionByName(unknown_books)


def latest_versions(feed: DataFrame) -> DataFrame:
    """One row per ``review_id``: its version with the latest ``date_updated``.

    ``max_by`` aggregates partially, so an entry rewritten many times, or a reader with a huge
    shelf, is reduced in pieces before the shuffle.
    """
    cols = [c for c in feed.columns if c != "review_id"]
    latest = feed.groupBy("review_id").agg(F.max_by(F.struct(*cols), F.col("date_updated")).alias("_v"))
    return latest.select("review_id", *[F.col(f"_v.{c}").alias(c) for c in cols])


def feed_to_interactions(feed: DataFrame, user_map: DataFrame, book_map: DataFrame) -> DataFrame:
    """Latest version per entry with numeric ids; entries with an unmapped reader or book drop out."""
    latest = latest_versions(feed)
    users = user_map.select(F.col("external_id").alias("_ux"), F.col(USER).alias("_uid"))
    books = book_map.select(F.col("external_id").alias("_bx"), F.col(ITEM).alias("_bid"))
    out = latest.join(users, latest[USER] == users["_ux"]).join(books, latest[ITEM] == books["_bx"])
    reviewed = F.coalesce(has_text(F.col("review_text")), F.lit(False))
    return out.select(
        "review_id", F.col("_uid").alias(USER), F.col("_bid").alias(ITEM),
        F.col("is_read").cast("int").alias("is_read"), F.col(RATING), reviewed.cast("int").alias("is_reviewed"),
    )


def shelf_feed_to_interactions(spark: SparkSession, root: str) -> DataFrame:
    """``(review_id, user_id, book_id, is_read, rating, is_reviewed)`` from the shelf feed."""
    return feed_to_interactions(read_table(spark, root, "shelf_events"), read_table(spark, root, "user_map"),
                                read_table(spark, root, "book_map"))


# ---------------------------------------------------------------------------------------------
# estimates


def distinct_readers_per_book(rated: DataFrame) -> DataFrame:
    """``(book_id, readers_est)``: distinct users per book.

    Counted exactly in two partially aggregated steps (distinct pairs, then a count per book):
    per-book HyperLogLog sketches accurate to a few per cent cost kilobytes per book, more than
    the distinct pairs themselves, and a popular book is still counted in many tasks.
    """
    pairs = rated.select(ITEM, USER).distinct()
    return pairs.groupBy(ITEM).agg(F.count(F.lit(1)).cast("double").alias("readers_est"))


def approx_distinct_readers_per_book(spark: SparkSession, root: str) -> DataFrame:
    return distinct_readers_per_book(prepare.rated_interactions(read_table(spark, root, "interactions")))


def approx_matrix_shape(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimates of distinct users and books with rated rows, and the exact row count."""
    rated = prepare.rated_interactions(read_table(spark, root, "interactions"))
    return rated.agg(
        F.approx_count_distinct(USER, rsd).cast("double").alias("users_est"),
        F.approx_count_distinct(ITEM, rsd).cast("double").alias("books_est"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_activity_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of per-user rated-row counts (rank error at most 1/accuracy)."""
    rated = prepare.rated_interactions(read_table(spark, root, "interactions"))
    counts = rated.groupBy(USER).agg(F.count(F.lit(1)).alias("cnt"))
    qs = F.percentile_approx("cnt", list(QUANTILES), accuracy)
    values = counts.agg(qs.alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_v").alias("value"))
    return values.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").cast("double").alias("q"), F.col("_p.value").cast("long").alias("value"))


def popular_books(rated: DataFrame, n: int = 100) -> DataFrame:
    """``(book_id, cnt_est)``: the ``n`` books with the most rated rows, ties to the lower id.

    Per-book counts are one partially aggregated pass whose size is bounded by the catalogue;
    the top ``n`` is taken per partition and merged, never sorted globally.
    """
    counts = rated.groupBy(ITEM).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc(), F.col(ITEM).asc()).limit(n)
    return top.select(ITEM, F.col("_n").cast("double").alias("cnt_est"))


def approx_popular_books(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return popular_books(prepare.rated_interactions(read_table(spark, root, "interactions")), n)
