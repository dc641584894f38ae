"""Seeded, partition-independent hashes used for sampling, splitting and initialisation.

``unit_hash`` gives every id a number in [0, 1) that depends only on the id, a salt and a seed, so
user sampling and cohort assignment are reproducible whatever the partitioning (unlike
``randomSplit``), and a smaller sample is always contained in a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_hash(id_col, salt: str, seed: int = 2) -> Column:
    """First 8 hex digits of md5('<salt>:<seed>:<id>') read as unsigned, divided by 2^32."""
    text = F.concat(F.lit(f"{salt}:{seed}:"), _col(id_col).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)


def uniform_hash(*cols, seed: int = 2) -> Column:
    """A fast uniform number in [0, 1) from the 64-bit xxhash of ``cols`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    # keep the low 53 bits so the double is exact, then scale to [0, 1)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def unit_hash_sql(id_expr: str, salt: str, seed: int = 2, dialect: str = "spark") -> str:
    """The same hash as SQL text, for Spark SQL or DuckDB."""
    if dialect == "duckdb":
        return (
            f"(CAST('0x' || substr(md5('{salt}:{seed}:' || CAST({id_expr} AS VARCHAR)), 1, 8) "
            f"AS BIGINT) / 4294967296)"
        )
    return (
        f"(CAST(conv(substr(md5(concat('{salt}:{seed}:', CAST({id_expr} AS STRING))), 1, 8), 16, 10) "
        f"AS BIGINT) / 4294967296)"
    )
