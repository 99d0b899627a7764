"""DuckDB SQL equivalents of the review queries. Expects a view named after each input table."""

BEER_KEY_SQL = "brewery_name, beer_name, state, beer_style"


def same_beer(left: str, right: str) -> str:
    """Return a null-safe join condition on the beer key for two table aliases."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in BEER_KEY_SQL.split(", ")
    )


def parse_decimal_sql(expr: str) -> str:
    """Return SQL that casts `expr` to DOUBLE if it is a plain decimal string, or null otherwise."""
    return rf"CASE WHEN regexp_full_match({expr}, '[0-9]+(\.[0-9]+)?') THEN ({expr})::DOUBLE END"


BEER_STATS = f"""
SELECT {BEER_KEY_SQL}, count(*) AS review_count, avg({parse_decimal_sql("trim(avg_rating, ' ')")}) AS mean_rating,
       coalesce(review_count > 20 AND round(mean_rating, 9) >= 3, false) AS eligible,
       max(scraped_at) AS last_scraped_at
FROM beer_reviews GROUP BY {BEER_KEY_SQL}
"""

ELIGIBLE_BEERS = f"""
SELECT row_number() OVER (ORDER BY brewery_name NULLS FIRST, beer_name NULLS FIRST,
                                   state NULLS FIRST, beer_style NULLS FIRST) - 1 AS beer_id,
       {BEER_KEY_SQL}, review_count, mean_rating
FROM ({BEER_STATS}) WHERE eligible
"""

IDS_BY_STYLE = f"""
SELECT row_number() OVER (ORDER BY beer_style NULLS FIRST, brewery_name NULLS FIRST,
                                   beer_name NULLS FIRST, state NULLS FIRST) - 1 AS beer_id,
       {BEER_KEY_SQL}, review_count, mean_rating
FROM ({BEER_STATS})
"""

BEST_BEERS_BY_STYLE = f"""
WITH scored AS (
    SELECT b.beer_style, b.beer_id, b.beer_name, b.brewery_name,
           count(*) AS scores, avg(ba_score) AS mean_score
    FROM ({ELIGIBLE_BEERS}) b JOIN beer_reviews r ON {same_beer("b", "r")}
    WHERE isfinite(ba_score) AND ba_score BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT beer_style,
       row_number() OVER (PARTITION BY beer_style
                          ORDER BY round(mean_score, 9) DESC, beer_id)::INT AS rank,
       beer_id, beer_name, brewery_name, scores, mean_score
FROM scored QUALIFY rank <= 10
"""

EXPORT_REVIEWS_CSV = """
SELECT row_number() OVER (ORDER BY review_id) - 1 AS row_no, * FROM beer_reviews
"""

EXPORT_REVIEWS_JSON = "SELECT * EXCLUDE (review_id, scraped_at) FROM beer_reviews"

COLLECT_BEER_REVIEWS = """
WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY brewery_name, beer_name, state
                                  ORDER BY review_id) - 1) // 25 AS bundle_no
    FROM beer_reviews WHERE text IS NOT NULL
)
SELECT brewery_name, beer_name, state, bundle_no, list(text ORDER BY review_id) AS reviews
FROM placed GROUP BY ALL
UNION ALL
SELECT brewery_name, beer_name, state, 0, [] FROM beer_reviews
GROUP BY brewery_name, beer_name, state HAVING count(text) = 0
"""

VALIDATE_REVIEW_FIELDS = f"""
WITH cells AS (
    SELECT field, CASE field WHEN 'num_ratings' THEN replace(trim(raw, ' '), ',', '')
                             ELSE trim(raw, ' ') END AS cleaned
    FROM beer_reviews UNPIVOT INCLUDE NULLS (raw FOR field IN (
        abv, avg_rating, num_ratings, bros, weighted_ba_score, look, smell, taste, feel, overall))
), typed AS (
    SELECT field, coalesce(cleaned, '') IN ('', '-', '?') AS missing, {parse_decimal_sql("cleaned")} AS value
    FROM cells
)
SELECT field, count(*) FILTER (missing) AS n_missing, count(value) AS n_numeric,
       count(*) FILTER (NOT missing AND value IS NULL) AS n_invalid,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM typed GROUP BY field
"""

REPEATED_REVIEW_COUNTS = f"""
SELECT {BEER_KEY_SQL}, count(*) AS review_count,
       count(DISTINCT nullif(text, '')) + count(*) - count(nullif(text, '')) AS distinct_count,
       review_count > 20 AND distinct_count <= 20 AS passes_by_copies
FROM beer_reviews GROUP BY {BEER_KEY_SQL} HAVING distinct_count < review_count
"""

REVIEW_FOOTERS = r"""
WITH parts AS (
    SELECT review_id, contains(text, chr(160)) AS is_full,
           CASE WHEN is_full
                THEN regexp_extract(string_split(text, chr(160))[-1],
                                    '(?s)^([0-9][0-9,]{0,8}) characters([^, ]+), (.*)$',
                                    ['digits', 'handle', 'rest'])
                ELSE regexp_extract(text, '(?s)^()([^, ]+), (.*)$', ['digits', 'handle', 'rest'])
           END AS footer,
           CASE WHEN regexp_full_match(footer['rest'], '[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}')
                THEN try_strptime(footer['rest'], '%b %d, %Y')::DATE END AS review_date
    FROM beer_reviews
)
SELECT review_id,
       CASE WHEN is_full OR review_date IS NOT NULL THEN nullif(footer.handle, '') END AS reviewer,
       nullif(replace(footer.digits, ',', ''), '')::INT AS stated_length, review_date
FROM parts
"""
