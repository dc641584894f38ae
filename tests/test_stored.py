"""Stored tables follow the rows they were made from, and leftovers of stopped writes do no harm."""

import os
from folio.session import store_path, stream_path


def test_a_replaced_table_gets_new_folders(spark, scratch_dir):
    path = f"{scratch_dir}/interactions.parquet"
    spark.range(3).write.parquet(path)
    first, stream = store_path(spark, "splits", path, 0.1), stream_path(spark, "feed", path)
    assert store_path(spark, "splits", path, 0.1) == first != store_path(spark, "splits", path, 0.2)
    spark.range(500).write.mode("overwrite").parquet(path)
    assert store_path(spark, "splits", path, 0.1) != first
    assert stream_path(spark, "feed", path) == stream
