"""Column expressions over factor vectors stored as ``array<double>`` or ``array<float>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length arrays, accumulated in double precision."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def from_columns(prefix: str, rank: int) -> Column:
    """Pack scalar columns ``<prefix>0 ..`` back into an array."""
    return F.array(*[F.col(f"{prefix}{d}") for d in range(rank)])
