"""folio: collaborative-filtering experiments on user-book shelf data, as Spark jobs.

The package is a set of plain functions that take and return DataFrames:

- ``folio.sources``    reading and writing the shelf tables (Parquet, CSV, JSON, stored splits,
                       factor tables, metric tables)
- ``folio.functions``  column expressions shared by the jobs (seeded unit hashes, vector math)
- ``folio.operators``  preparation, encoding, scoring, ranking and metric operators
- ``folio.models``     explicit-feedback ALS and distributed pairwise-ranking (BPR) training
- ``folio.plans``      end-to-end experiments and reports composed from the operators
- ``folio.streaming``  Structured Streaming ingestion and running aggregates of the shelf feed
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Serialise this package's functions by value inside Python tasks.

    Grouped pandas functions (catalogue scoring, negative sampling, small solves) then run on
    executors that do not have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
