"""Expected-result SQL (DuckDB dialect) for the recommendation jobs that state their result exactly."""

from folio.plans.preparation_sql import PREPARED_CTES

SIMILAR_BOOKS_SQL = """
WITH shelves AS (
  SELECT DISTINCT user_id, book_id FROM interactions WHERE rating > 0
), readers AS (
  SELECT book_id, COUNT(*) AS n FROM shelves GROUP BY book_id
), pairs AS (
  SELECT a.book_id, b.book_id AS similar_id, COUNT(*) AS common
  FROM shelves a JOIN shelves b ON a.user_id = b.user_id AND a.book_id <> b.book_id
  GROUP BY a.book_id, b.book_id HAVING COUNT(*) >= 2
), scored AS (
  SELECT p.book_id, p.similar_id, p.common, p.common / (x.n + y.n - p.common) AS similarity
  FROM pairs p JOIN readers x ON p.book_id = x.book_id JOIN readers y ON p.similar_id = y.book_id
)
SELECT book_id, CAST(ROW_NUMBER() OVER (PARTITION BY book_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS pos,
       similar_id, common, similarity
FROM scored QUALIFY pos <= 10
"""

POPULARITY_BASELINE_SQL = PREPARED_CTES + """
, popular AS (
  SELECT book_id, COUNT(DISTINCT user_id) AS n FROM train GROUP BY book_id
), ranked AS (
  SELECT book_id, n, ROW_NUMBER() OVER (ORDER BY n DESC, book_id) AS pos,
         RANK() OVER (ORDER BY n) - 1 AS below, COUNT(*) OVER (PARTITION BY n) AS tied, COUNT(*) OVER () AS books
  FROM popular
), positives AS (
  SELECT DISTINCT s.user_id, s.split, r.* FROM splits s JOIN ranked r ON s.book_id = r.book_id
), users AS (
  SELECT user_id, split, COUNT(*) AS p, ANY_VALUE(books) AS books, SUM(below + (tied + 1) / 2.0) AS ranks,
         COUNT(*) FILTER (pos <= 5) / 5 AS p5, COUNT(*) FILTER (pos <= 10) / 10 AS p10,
         COUNT(*) FILTER (pos <= 100) / 100 AS p100, COUNT(*) FILTER (pos <= 500) / 500 AS p500
  FROM positives GROUP BY user_id, split
), means AS (
  SELECT split, AVG(p5) AS p5, AVG(p10) AS p10, AVG(p100) AS p100, AVG(p500) AS p500,
         AVG((ranks - p * (p + 1) / 2.0) / (p * (books - p))) FILTER (books > p) AS auc
  FROM users GROUP BY split
)
SELECT split, 'precision' AS metric, k, CASE k WHEN 5 THEN p5 WHEN 10 THEN p10 WHEN 100 THEN p100 ELSE p500 END AS value
FROM means, (VALUES (5), (10), (100), (500)) AS ks(k)
UNION ALL
SELECT split, 'auc', NULL, auc FROM means
"""
