"""Scans of the shelf tables and one-off format conversions.

All readers take explicit paths. Parquet scans keep Spark's column pruning and predicate pushdown:
callers select and filter on the returned DataFrame and Catalyst pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The numeric shelf export: one row per shelving.
INTERACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("is_read", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("is_reviewed", T.IntegerType()),
    ]
)

USER_MAP_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("external_id", T.StringType())]
)

BOOK_MAP_SCHEMA = T.StructType(
    [T.StructField("book_id", T.LongType()), T.StructField("external_id", T.StringType())]
)

SHELF_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("book_id", T.StringType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("is_read", T.BooleanType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("date_added", T.TimestampType()),
        T.StructField("date_updated", T.TimestampType()),
        T.StructField("read_at", T.TimestampType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

BOOKS_SCHEMA = T.StructType(
    [
        T.StructField("external_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField(
            "authors",
            T.ArrayType(
                T.StructType(
                    [T.StructField("author_id", T.StringType()), T.StructField("role", T.StringType())]
                )
            ),
        ),
        T.StructField("language_code", T.StringType()),
        T.StructField("publication_year", T.IntegerType()),
        T.StructField("num_pages", T.IntegerType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
    ]
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset per table) under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet dataset."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_interactions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "interactions")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = INTERACTIONS_SCHEMA) -> DataFrame:
    """Scan headered CSV with a given schema; ``schema=None`` infers types (slow, one extra pass)."""
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("mode", "PERMISSIVE").csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan line-delimited JSON (for example a genre subset) with an explicit schema."""
    return spark.read.schema(schema).json(path)


def convert_to_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One-off conversion of a scanned table (for example the CSV export) to Parquet."""
    df.write.mode(mode).parquet(path)
