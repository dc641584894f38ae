"""The quality report on hand-built rows."""

from folio.operators import prepare
from folio.plans import quality


def test_report_deals_rows_by_their_number(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(prepare, "ROWS_TOGETHER", 10, raising=False)
    rows = [(u, b, 1, b % 6, 0) for u in range(20) for b in range(30)]
    rows += [(0, 0, 1, 0, 0), (0, 1, 0, None, 0), (99, 1, 2, 7, None), (99, 77, None, 1, 0)]
    spark.createDataFrame(rows, "user_id long, book_id long, is_read int, rating int, is_reviewed int").write.parquet(f"{tmp_path}/interactions.parquet")
    spark.createDataFrame([(u, f"u{u}") for u in range(20)], "user_id long, external_id string").write.parquet(f"{tmp_path}/user_map.parquet")
    spark.createDataFrame([(b, f"b{b}") for b in range(30)], "book_id long, external_id string").write.parquet(f"{tmp_path}/book_map.parquet")
    report = quality.interaction_quality_report(spark, str(tmp_path))
    assert {r["check"]: r["n"] for r in report.collect()} == {
        "rows": 604, "null_rating": 1, "null_is_read": 1, "null_is_reviewed": 1, "unrated": 101, "bad_rating": 1, "bad_flag": 1,
        "repeated_rows": 1, "repeated_pairs": 2, "unknown_users": 2, "unknown_books": 1,
    }
    # 604 rows in tens
    assert ", 61), REPARTITION_BY_NUM" in report._jdf.queryExecution().toString()
