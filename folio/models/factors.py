"""Factor models as DataFrames, and the small linear-algebra helpers the trainers share."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class FactorModel:
    """User factors ``(id, features)`` and book factors ``(id, features[, bias])`` keyed by raw ids."""

    users: DataFrame
    books: DataFrame

    def as_table(self) -> DataFrame:
        """``(kind, id, features[, bias])`` with kind 'user' or 'book'."""
        users = self.users.select(F.lit("user").alias("kind"), "id", "features")
        if "bias" in self.books.columns:
            users = users.withColumn("bias", F.lit(None).cast(self.books.schema["bias"].dataType))
            books = self.books.select(F.lit("book").alias("kind"), "id", "features", "bias")
        else:
            books = self.books.select(F.lit("book").alias("kind"), "id", "features")
        return users.unionByName(books)


def gram_sums(vec: Column, rank: int, prefix: str = "g") -> list[Column]:
    """Sum aggregates of the upper triangle of ``vec vec'`` (row-major), for partial aggregation."""
    return [F.sum(vec[i] * vec[j]).alias(f"{prefix}{i}_{j}") for i in range(rank) for j in range(i, rank)]


def weighted_sums(vec: Column, weight: Column, rank: int, prefix: str = "v") -> list[Column]:
    return [F.sum(vec[i] * weight).alias(f"{prefix}{i}") for i in range(rank)]


def solve_regularised(rank: int, reg: float):
    """A pandas UDF solving ``(G + reg * n * I) x = v`` for a batch of users.

    Inputs: the upper-triangle Gram entries as an array, ``v`` as an array and ``n``.
    """

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def solve(gram: pd.Series, rhs: pd.Series, n: pd.Series) -> pd.Series:
        g = np.stack([np.asarray(x, dtype=np.float64) for x in gram.to_numpy()])
        v = np.stack([np.asarray(x, dtype=np.float64) for x in rhs.to_numpy()])
        iu = np.triu_indices(rank)
        a = np.zeros((len(g), rank, rank))
        a[:, iu[0], iu[1]] = g
        a[:, iu[1], iu[0]] = g
        a += (reg * n.to_numpy(np.float64))[:, None, None] * np.eye(rank)[None, :, :]
        x = np.linalg.solve(a, v[:, :, None])[:, :, 0]
        return pd.Series(list(x))

    return solve
