"""Expected-result SQL (DuckDB dialect) for the quality reports, the feed conversion and CSV ingestion."""

INTERACTION_QUALITY_REPORT_SQL = """
SELECT 'rows' AS "check", COUNT(*) AS n FROM interactions
UNION ALL SELECT 'null_rating', COUNT(*) FILTER (WHERE rating IS NULL) FROM interactions
UNION ALL SELECT 'null_is_read', COUNT(*) FILTER (WHERE is_read IS NULL) FROM interactions
UNION ALL SELECT 'null_is_reviewed', COUNT(*) FILTER (WHERE is_reviewed IS NULL) FROM interactions
UNION ALL SELECT 'unrated', COUNT(*) FILTER (WHERE rating = 0) FROM interactions
UNION ALL SELECT 'bad_rating', COUNT(*) FILTER (WHERE rating IS NOT NULL AND (rating < 0 OR rating > 5)) FROM interactions
UNION ALL SELECT 'bad_flag', COUNT(*) FILTER (WHERE (is_read IS NOT NULL AND is_read NOT IN (0, 1))
                                             OR (is_reviewed IS NOT NULL AND is_reviewed NOT IN (0, 1))) FROM interactions
UNION ALL SELECT 'repeated_rows', (SELECT COUNT(*) FROM interactions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM interactions))
UNION ALL SELECT 'repeated_pairs', (SELECT COUNT(*) FROM interactions)
                                   - (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, book_id FROM interactions))
UNION ALL SELECT 'unknown_users', COUNT(*) FROM interactions WHERE user_id NOT IN (SELECT user_id FROM user_map)
UNION ALL SELECT 'unknown_books', COUNT(*) FROM interactions WHERE book_id NOT IN (SELECT book_id FROM book_map)
"""

SHELF_FEED_QUALITY_SQL = r"""
SELECT 'rows' AS "check", COUNT(*) AS n FROM shelf_events
UNION ALL SELECT 'repeated_rows', (SELECT COUNT(*) FROM shelf_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shelf_events))
UNION ALL SELECT 'superseded', (SELECT COUNT(*) FROM (SELECT DISTINCT review_id, date_updated FROM shelf_events))
                               - (SELECT COUNT(DISTINCT review_id) FROM shelf_events)
UNION ALL SELECT 'unknown_readers', COUNT(*) FROM shelf_events WHERE user_id NOT IN (SELECT external_id FROM user_map)
UNION ALL SELECT 'unknown_books', COUNT(*) FROM shelf_events WHERE book_id NOT IN (SELECT external_id FROM book_map)
UNION ALL SELECT 'updated_before_added', COUNT(*) FILTER (WHERE date_updated < date_added) FROM shelf_events
UNION ALL SELECT 'read_before_started', COUNT(*) FILTER (WHERE read_at < started_at) FROM shelf_events
UNION ALL SELECT 'blank_reviews', COUNT(*) FILTER (WHERE review_text IS NOT NULL
                                                  AND NOT regexp_matches(review_text, '[^ \t\n\r\f\x0B]')) FROM shelf_events
"""

SHELF_FEED_TO_INTERACTIONS_SQL = r"""
WITH latest AS (
  SELECT * FROM shelf_events
  QUALIFY ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY date_updated DESC) = 1
)
SELECT l.review_id, u.user_id, b.book_id, CAST(l.is_read AS INTEGER) AS is_read, l.rating,
       CASE WHEN l.review_text IS NOT NULL AND regexp_matches(l.review_text, '[^ \t\n\r\f\x0B]') THEN 1 ELSE 0 END
         AS is_reviewed
FROM latest l JOIN user_map u ON l.user_id = u.external_id JOIN book_map b ON l.book_id = b.external_id
"""

INGEST_SHELF_CSV_SQL = r"""
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM csv_lines
), kept AS (
  SELECT * FROM lines
  WHERE NOT regexp_matches(line, '^ *$')
    AND trim(line, ' ') <> 'user_id,book_id,is_read,rating,is_reviewed'
), fields AS (
  SELECT file_name, line_no, string_split(line, ',') AS f FROM kept
), cleaned AS (
  SELECT file_name, line_no,
         list_transform(f, lambda x: regexp_replace(trim(x, ' '), '^"(.*)"$', '\1')) AS f
  FROM fields WHERE len(f) = 5
), typed AS (
  SELECT file_name, line_no,
         TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS book_id,
         TRY_CAST(f[3] AS INTEGER) AS is_read, TRY_CAST(f[4] AS INTEGER) AS rating,
         TRY_CAST(f[5] AS INTEGER) AS is_reviewed, f
  FROM cleaned
  WHERE list_bool_and(list_transform(f, lambda x: regexp_matches(x, '^[0-9]+$')))
)
SELECT file_name, line_no, user_id, book_id, is_read, rating, is_reviewed FROM typed
WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND is_read IN (0, 1) AND is_reviewed IN (0, 1)
  AND rating BETWEEN 0 AND 5
"""
