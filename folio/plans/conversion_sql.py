"""Expected-result SQL (DuckDB dialect) for the conversion jobs: both are exact round trips."""

from folio.plans.preparation_sql import GENRE_SUBSET_SQL

CONVERTED_INTERACTIONS_SQL = "SELECT user_id, book_id, is_read, rating, is_reviewed FROM interactions"

GENRE_SUBSET_JSON_SQL = GENRE_SUBSET_SQL
