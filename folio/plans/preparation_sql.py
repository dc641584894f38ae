"""Expected-result SQL (DuckDB dialect) for the preparation jobs, over views named after the tables.

Each constant states what one job returns in plain SQL; the tests run it in DuckDB and compare
with the Spark job's rows. The SQL is deliberately direct (global windows, plain joins): it is a
statement of the result, not a plan for large data.
"""

# seeded unit hash of a user id, as in folio.functions.hashing.unit_hash
_SPLIT_HASH = "(CAST('0x' || substr(md5('split:2:' || CAST(user_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296)"
_SAMPLE_HASH = "(CAST('0x' || substr(md5('sample:2:' || CAST(user_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296)"

PREPARED_CTES = f"""
WITH rated AS (
  SELECT user_id, book_id, rating FROM interactions WHERE rating > 0
), active AS (
  SELECT user_id, COUNT(*) AS cnt FROM rated GROUP BY user_id HAVING COUNT(*) > 10
), numbered AS (
  SELECT r.user_id, r.book_id, r.rating,
         CASE WHEN {_SPLIT_HASH} < 0.6 THEN 'train'
              WHEN {_SPLIT_HASH} < 0.8 THEN 'validation' ELSE 'test' END AS cohort,
         ROW_NUMBER() OVER (PARTITION BY r.user_id ORDER BY r.book_id, r.rating) AS rn
  FROM rated r SEMI JOIN active a ON r.user_id = a.user_id
), splits AS (
  SELECT user_id, book_id, rating,
         CASE WHEN cohort = 'train' OR rn % 2 = 1 THEN 'train' ELSE cohort END AS split
  FROM numbered
), train AS (
  SELECT user_id, book_id, rating FROM splits WHERE split = 'train'
), heldout AS (
  SELECT user_id, book_id, rating, split FROM splits WHERE split <> 'train'
)
"""

RATED_INTERACTIONS_SQL = "SELECT user_id, book_id, rating FROM interactions WHERE rating > 0"

USER_ACTIVITY_SQL = PREPARED_CTES + "SELECT user_id, cnt FROM active"

ACTIVE_USER_INTERACTIONS_SQL = PREPARED_CTES + "SELECT user_id, book_id, rating FROM rated SEMI JOIN active USING (user_id)"

DISTINCT_USERS_SQL = "SELECT DISTINCT user_id FROM interactions WHERE rating > 0"

USERS_BY_ACTIVITY_SQL = PREPARED_CTES + (
    "SELECT ROW_NUMBER() OVER (ORDER BY cnt, user_id) AS pos, user_id, cnt FROM active"
)

SAMPLE_USERS_SQL = PREPARED_CTES + (
    f"SELECT user_id, book_id, rating FROM rated SEMI JOIN active USING (user_id) WHERE {_SAMPLE_HASH} < 0.1"
)

SPLIT_USERS_SQL = PREPARED_CTES + (
    f"SELECT user_id, CASE WHEN {_SPLIT_HASH} < 0.6 THEN 'train' "
    f"WHEN {_SPLIT_HASH} < 0.8 THEN 'validation' ELSE 'test' END AS cohort FROM active"
)

COHORT_ROWS_SQL = PREPARED_CTES + "SELECT user_id, book_id, rating, cohort FROM numbered"

NUMBER_USER_ROWS_SQL = PREPARED_CTES + "SELECT user_id, book_id, rating, CAST(rn AS INTEGER) AS row_number FROM numbered"

HOLDOUT_HALF_SQL = PREPARED_CTES + (
    "SELECT user_id, book_id, rating, cohort, "
    "CASE WHEN rn % 2 = 1 THEN 'observed' ELSE 'heldout' END AS part FROM numbered WHERE cohort <> 'train'"
)

ASSEMBLE_TRAINING_SQL = PREPARED_CTES + "SELECT user_id, book_id, rating FROM train"

MAKE_SPLITS_SQL = PREPARED_CTES + "SELECT user_id, book_id, rating, split FROM splits"

SPLIT_SUMMARY_SQL = PREPARED_CTES + """
SELECT split, COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS n_users FROM splits GROUP BY split
UNION ALL
SELECT 'eligible', COUNT(*), COUNT(DISTINCT user_id) FROM splits
"""

DROP_COLD_HELDOUT_SQL = PREPARED_CTES + """
SELECT h.user_id, h.book_id, h.rating, h.split FROM heldout h
WHERE h.user_id IN (SELECT user_id FROM train) AND h.book_id IN (SELECT book_id FROM train)
"""

MATRIX_SHAPE_SQL = PREPARED_CTES + (
    "SELECT COUNT(DISTINCT user_id) AS n_users, COUNT(DISTINCT book_id) AS n_books, COUNT(*) AS n_rows FROM train"
)

ENCODE_IDS_SQL = PREPARED_CTES + """
SELECT 'user' AS kind, user_id AS id, CAST(ROW_NUMBER() OVER (ORDER BY user_id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id FROM train)
UNION ALL
SELECT 'book', book_id, CAST(ROW_NUMBER() OVER (ORDER BY book_id) - 1 AS INTEGER)
FROM (SELECT DISTINCT book_id FROM train)
"""

ENCODE_RATINGS_SQL = PREPARED_CTES + """
SELECT rating, CAST(ROW_NUMBER() OVER (ORDER BY rating) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT rating FROM train)
"""

SPARSE_MATRIX_COORDS_SQL = PREPARED_CTES + """
, uidx AS (SELECT user_id, ROW_NUMBER() OVER (ORDER BY user_id) - 1 AS i FROM (SELECT DISTINCT user_id FROM train))
, bidx AS (SELECT book_id, ROW_NUMBER() OVER (ORDER BY book_id) - 1 AS i FROM (SELECT DISTINCT book_id FROM train))
, ridx AS (SELECT rating, ROW_NUMBER() OVER (ORDER BY rating) - 1 AS i FROM (SELECT DISTINCT rating FROM train))
, rows_ AS (SELECT user_id, book_id, rating, 'train' AS split FROM train UNION ALL SELECT * FROM heldout)
SELECT r.split, CAST(u.i AS INTEGER) AS user_idx, CAST(b.i AS INTEGER) AS book_idx, CAST(x.i AS INTEGER) AS value
FROM rows_ r JOIN uidx u USING (user_id) JOIN bidx b USING (book_id) JOIN ridx x USING (rating)
"""

COLD_HELDOUT_REPORT_SQL = f"""
WITH rated AS (
  SELECT user_id, book_id, rating FROM interactions WHERE rating > 0
), active AS (
  SELECT user_id FROM rated GROUP BY user_id HAVING COUNT(*) > 10
), numbered AS (
  SELECT r.user_id, r.book_id, r.rating,
         CASE WHEN {_SPLIT_HASH} < 0.6 THEN 'train'
              WHEN {_SPLIT_HASH} < 0.8 THEN 'validation' ELSE 'test' END AS cohort,
         ROW_NUMBER() OVER (PARTITION BY r.user_id ORDER BY r.book_id, r.rating) AS rn
  FROM rated r SEMI JOIN active a ON r.user_id = a.user_id
), splits AS (
  SELECT user_id, book_id, rating,
         CASE WHEN cohort = 'train' OR rn % 2 = 1 THEN 'train' ELSE cohort END AS split
  FROM numbered
), train AS (SELECT * FROM splits WHERE split = 'train'),
held AS (
  SELECT h.split, h.user_id,
         CASE WHEN h.user_id IN (SELECT user_id FROM train) AND h.book_id IN (SELECT book_id FROM train)
              THEN 0 ELSE 1 END AS cold
  FROM splits h WHERE h.split <> 'train'
), per_user AS (
  SELECT split, user_id, COUNT(*) AS n, SUM(cold) AS c FROM held GROUP BY split, user_id
), names AS (SELECT 'validation' AS split UNION ALL SELECT 'test')
SELECT names.split,
       COALESCE(SUM(n), 0)::BIGINT AS heldout_rows, COALESCE(SUM(c), 0)::BIGINT AS cold_rows,
       COUNT(p.user_id)::BIGINT AS heldout_users,
       COALESCE(SUM(CASE WHEN c = n THEN 1 ELSE 0 END), 0)::BIGINT AS lost_users
FROM names LEFT JOIN per_user p USING (split) GROUP BY names.split
"""

INDEX_BY_FREQUENCY_SQL = """
WITH rated AS (SELECT user_id, book_id FROM interactions WHERE rating > 0),
f AS (
  SELECT 'user_id' AS "column", user_id AS value, COUNT(*) AS freq FROM rated GROUP BY user_id
  UNION ALL
  SELECT 'book_id', book_id, COUNT(*) FROM rated GROUP BY book_id
)
SELECT "column", value, freq,
       CAST(ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY freq DESC, CAST(value AS VARCHAR)) - 1 AS INTEGER) AS idx
FROM f
"""

MAP_EXTERNAL_IDS_SQL = """
SELECT i.user_id, i.book_id, i.is_read, i.rating, i.is_reviewed,
       u.external_id AS user_external, b.external_id AS book_external
FROM interactions i LEFT JOIN user_map u ON i.user_id = u.user_id LEFT JOIN book_map b ON i.book_id = b.book_id
"""

GENRE_SUBSET_SQL = r"""
SELECT i.* FROM interactions i
WHERE i.book_id IN (
  SELECT m.book_id FROM books b JOIN book_map m ON b.external_id = m.external_id
  WHERE list_contains(list_transform(b.genres, lambda g: lower(regexp_replace(g, '^\s+|\s+$', '', 'g'))), 'poetry')
)
"""

TOP_ACTUAL_ITEMS_SQL = PREPARED_CTES + """
SELECT user_id, split, book_id, rating, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT *, RANK() OVER (PARTITION BY user_id, split ORDER BY rating DESC) AS rnk FROM heldout
) WHERE rnk <= 5 AND rating > 0
"""
