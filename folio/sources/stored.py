"""Stored tables: splits, factor tables and append-only metric tables.

Splits are written once, partitioned by ``split``, so every trial and every report reads the same
rows (and partition pruning gives a split without scanning the others). Factor tables are plain
Parquet ``(id, features[, bias])`` so any job can score with them without the training code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import is_complete


def save_splits(splits: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``(user_id, book_id, rating, split)`` partitioned by ``split``."""
    splits.write.mode(mode).partitionBy("split").parquet(path)


def replace_splits(splits: DataFrame, path: str) -> None:
    """Write splits to a folder this library owns, replacing a half-written earlier attempt."""
    save_splits(splits, path, mode="overwrite")


def load_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read stored splits back with the column order they were made with."""
    return spark.read.parquet(path).select("user_id", "book_id", "rating", "split")


def stored(spark: SparkSession, path: str, build, writer=None) -> DataFrame:
    """Return the table at ``path``, building and writing it first when no finished copy exists.

    ``build()`` returns the DataFrame to store; ``writer(df, path)`` writes it (plain Parquet by
    default). A half-written copy from a stopped run is overwritten.
    """
    if not is_complete(spark, path):
        df = build()
        if writer is None:
            df.write.mode("overwrite").parquet(path)
        else:
            writer(df, path)
    return spark.read.parquet(path)


def save_factors(factors: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a factor table ``(kind, id, features[, bias])``, partitioned by ``kind``."""
    factors.write.mode(mode).partitionBy("kind").parquet(path)


def load_factors(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    cols = ["kind", "id", "features"] + (["bias"] if "bias" in df.columns else [])
    return df.select(*cols)


def factor_side(factors: DataFrame, kind: str) -> DataFrame:
    """One side (``'user'`` or ``'book'``) of a stored factor table as ``(id, features[, bias])``."""
    cols = ["id", "features"] + (["bias"] if "bias" in factors.columns else [])
    return factors.where(F.col("kind") == kind).select(*cols)
