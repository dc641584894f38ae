"""Expected-result SQL (DuckDB dialect) for the final tables of the streaming jobs.

A stream's final table must equal a batch statement over everything that arrived; these state it.
"""

STREAM_SHELF_INGEST_SQL = """
SELECT user_id, book_id, review_id, is_read, rating, review_text, date_added, date_updated, read_at, started_at
FROM (SELECT DISTINCT * FROM shelf_events)
"""

MERGE_SHELF_UPDATES_SQL = """
SELECT review_id, user_id, book_id, is_read, rating, review_text, date_added, date_updated, read_at, started_at
FROM shelf_events
QUALIFY ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY date_updated DESC) = 1
"""

STREAM_READER_ACTIVITY_SQL = """
WITH latest AS (
  SELECT * FROM shelf_events
  QUALIFY ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY date_updated DESC) = 1
)
SELECT user_id, COUNT(*) AS n_entries, COUNT(*) FILTER (WHERE rating > 0) AS n_rated,
       COUNT(*) FILTER (WHERE rating > 0) > 10 AS active
FROM latest GROUP BY user_id
"""

STREAM_DAILY_SHELF_ACTIVITY_SQL = r"""
WITH v AS (SELECT DISTINCT * FROM shelf_events)
SELECT CAST(timezone('UTC', date_updated) AS DATE) AS day, COUNT(*) AS versions,
       COUNT(DISTINCT user_id) AS readers, COUNT(*) FILTER (WHERE rating > 0) AS rated,
       COUNT(*) FILTER (WHERE review_text IS NOT NULL AND regexp_matches(review_text, '[^ \t\n\r\f\x0B]')) AS reviews
FROM v GROUP BY 1
"""
