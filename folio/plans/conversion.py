"""Format conversions of the shelf tables: headered CSV to Parquet, and JSON genre files.

Shelf exports arrive as headered CSV and trial subsets as line-delimited JSON; both are read with
explicit schemas (no inference pass) and converted once to Parquet for columnar scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.operators.encode import genre_subset
from folio.session import store_path
from folio.sources.tables import INTERACTIONS_SCHEMA, convert_to_parquet, read_csv, read_json, read_table, table_path


def export_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV export."""
    df.write.mode("overwrite").option("header", True).csv(path)


def convert_csv_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Export interactions as headered CSV, read the CSV back with its schema, convert it to Parquet.

    Returns the converted table, which holds exactly the rows of the original interactions.
    """
    base = store_path(spark, "csv_conversion", table_path(root, "interactions"))
    export_csv(read_table(spark, root, "interactions"), f"{base}/csv")
    convert_to_parquet(read_csv(spark, f"{base}/csv", INTERACTIONS_SCHEMA), f"{base}/parquet", mode="overwrite")
    return spark.read.parquet(f"{base}/parquet")


def genre_subset_json(spark: SparkSession, root: str, genre: str = "poetry") -> DataFrame:
    """Write one genre's interactions as line-delimited JSON and read them back with the schema."""
    base = store_path(spark, "genre_json", table_path(root, "interactions"), genre)
    subset = genre_subset(read_table(spark, root, "interactions"), read_table(spark, root, "books"),
                          read_table(spark, root, "book_map"), genre)
    subset.write.mode("overwrite").json(f"{base}/json")
    return read_json(spark, f"{base}/json", INTERACTIONS_SCHEMA)
