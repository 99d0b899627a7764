"""DuckDB batch queries that define the expected final output of each streaming job."""

from maltlens.plans.catalog.sql import LATEST_RECORDS, VALID_LINKS
from maltlens.plans.reviews.sql import BEER_STATS, BEER_KEY_SQL
from maltlens.plans.search.sql import LABELS
from maltlens.plans.text.sql import TEXT_CTES

STREAM_BEER_STATS = BEER_STATS

STREAM_PUBLISH_CATALOG = LATEST_RECORDS

STREAM_TERM_COUNTS = f"""{TEXT_CTES}
SELECT {BEER_KEY_SQL}, term, count(*) AS n, count(DISTINCT review_id) AS reviews FROM tokens GROUP BY ALL
"""

STREAM_HOURLY_RECOMMENDATIONS = f"""
SELECT date_trunc('hour', requested_at) AS hour_start, target_id AS beer_id,
       count(DISTINCT request_id) AS shown, count(DISTINCT session_id) AS sessions
FROM result_requests JOIN ({VALID_LINKS}) USING (beer_id) GROUP BY hour_start, target_id
"""

STREAM_PICK_REQUESTS = f"""
SELECT DISTINCT query_id, request_id, r.beer_id,
       CASE WHEN request_id IS NOT NULL
            THEN label IS NOT DISTINCT FROM picked_label END AS label_agrees
FROM search_queries s
LEFT JOIN result_requests r
       ON s.session_id = r.session_id
      AND requested_at BETWEEN typed_at AND typed_at + INTERVAL 5 MINUTE
LEFT JOIN ({LABELS}) c ON r.beer_id = c.beer_id
WHERE picked_label IS NOT NULL
"""

STREAM_SEARCH_ATTEMPTS = """
WITH marked AS (
    SELECT *, coalesce(typed_at > lag(typed_at) OVER typing + INTERVAL 30 SECOND, true) AS is_new
    FROM (SELECT DISTINCT * FROM search_queries WHERE session_id IS NOT NULL)
    WINDOW typing AS (PARTITION BY session_id ORDER BY typed_at, query_id)
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY session_id ORDER BY typed_at, query_id) AS attempt
    FROM marked
)
SELECT session_id, min(typed_at) AS started_at, max(typed_at) AS ended_at, count(*) AS keystrokes,
       last(q ORDER BY typed_at, query_id) AS last_q, count(picked_label) > 0 AS picked
FROM numbered GROUP BY session_id, attempt
"""
