import pytest


@pytest.fixture()
def save(spark, scratch_dir):
    """Stores rows as a table of a corpus folder and returns the folder."""

    def write(name: str, rows: list, schema: str) -> str:
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
        return scratch_dir

    return write
