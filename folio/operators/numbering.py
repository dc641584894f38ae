"""Global dense numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here rows are
range-partitioned on the ordering keys, numbered inside each partition, and shifted by the row
counts of the partitions before them. Only one small table (one row per partition) is combined
across partitions, so the work stays spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import cut_lineage


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(df: DataFrame, order_by, out_col: str = "pos", start: int = 1,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = start, start+1, ... following ``order_by`` over the whole DataFrame.

    ``order_by`` must identify rows uniquely (for example a distinct id, or a count plus an id),
    so the numbering is deterministic and survives recomputation after an executor loss.
    """
    order = [_as_col(c) for c in order_by]
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # stored once: counting and numbering must see the same ranges
    ranged = cut_lineage(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
    )
    # one row per partition: a proven bound, so broadcasting it is safe
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, F.col("_offset") + F.col("_local") + F.lit(start))
        .drop("_pid", "_local", "_offset")
    )
