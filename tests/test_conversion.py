"""Exact round trips through CSV and JSON."""

import os

from folio.plans import conversion, preparation


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_every_row(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    out = conversion.convert_csv_to_parquet(spark, root)
    assert same(out, spark.read.parquet(f"{root}/interactions.parquet"))


def test_json_genre_round_trip(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    assert same(conversion.genre_subset_json(spark, root), preparation.genre_subset(spark, root))
