"""Column names and declared schemas of the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

BEER_KEY = ("brewery_name", "beer_name", "state", "beer_style")
# Beer statistics shown on the site at scrape time. Numeric values stored as strings.
BEER_STAT_FIELDS = ("abv", "avg_rating", "num_ratings", "bros", "weighted_ba_score")
SUBSCORES = ("look", "smell", "taste", "feel", "overall")
REVIEW_FIELDS = (*BEER_KEY, *BEER_STAT_FIELDS, "ba_score", *SUBSCORES, "text")

TOP_TERM_COLUMNS = tuple(f"top{rank}" for rank in range(1, 8))
SIMILAR_ID_COLUMNS = tuple(f"similar{rank}" for rank in range(1, 6))
CATALOG_FIELDS = ("beer_id", *BEER_KEY, *TOP_TERM_COLUMNS, *SIMILAR_ID_COLUMNS)


def _to_ddl(columns: Iterable[str], sql_type: str) -> str:
    return ", ".join(f"{name} {sql_type}" for name in columns)


REVIEW_SCHEMA = (
    f"{_to_ddl(BEER_KEY + BEER_STAT_FIELDS, 'string')}, ba_score double, "
    f"{_to_ddl(SUBSCORES, 'string')}, text string"
)
CATALOG_SCHEMA = f"beer_id bigint, {_to_ddl(BEER_KEY + TOP_TERM_COLUMNS, 'string')}, {_to_ddl(SIMILAR_ID_COLUMNS, 'bigint')}"

TABLE_SCHEMAS = {
    "beer_reviews": f"review_id bigint, {REVIEW_SCHEMA}, scraped_at timestamp_ntz",
    "review_dump": "line_id bigint, dump_file string, line string",
    "site_pages": (
        "capture_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string"
    ),
    "beer_catalog": CATALOG_SCHEMA,
    "catalog_updates": f"update_id bigint, published_at timestamp_ntz, {CATALOG_SCHEMA}",
    "search_queries": (
        "query_id bigint, session_id bigint, typed_at timestamp_ntz, q string, picked_label string"
    ),
    "result_requests": (
        "request_id bigint, session_id bigint, requested_at timestamp_ntz, beer_id bigint"
    ),
    "taste_queries": "taste_id bigint, text string",
    "stop_words": "word string",
    "noun_lexicon": "noun string, irregular_forms array<string>",
    "word_stems": "word string, stem string",
}


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise a `ValueError` listing all required columns that are missing from `df`."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{dataset_name} must have the column(s) {', '.join(missing)}")
