"""DuckDB SQL equivalents of the search queries. Expects a view named after each input table.

DuckDB's case conversion maps each character to a single character. Of Unicode's multi-character
case mappings, only the sharp s is handled here.
"""

LABELS = (
    "SELECT *, concat_ws(' - ', beer_name, brewery_name) AS label FROM beer_catalog"
)

_DISTINCT_SEARCHES = "SELECT DISTINCT query_id, q FROM search_queries"
_MATCH_CONDITION = "contains(lower(label), lower(q))"
_MATCH_TIER = """
CASE WHEN starts_with(lower(label), lower(q)) THEN 1 WHEN contains(label, q) THEN 2 ELSE 3 END
"""

NAME_INDEX = f"""
SELECT beer_id, row_number() OVER (ORDER BY beer_id) - 1 AS pos, beer_name, brewery_name, label,
       upper(replace(label, chr(223), 'ss')) AS label_upper
FROM ({LABELS})
"""

LABEL_LIST_WITH_GAPS = f"""
SELECT beer_id AS from_id, beer_id AS to_id, label, false AS is_gap FROM ({LABELS})
UNION ALL
SELECT lag(beer_id, 1, -1) OVER (ORDER BY beer_id) + 1 AS first_free, beer_id - 1, 'error', true
FROM beer_catalog WHERE beer_id >= 0 QUALIFY first_free < beer_id
"""

RESOLVE_PICKED_LABELS = f"""
SELECT query_id, picked_label, coalesce(min(beer_id), -1) AS beer_id,
       count(DISTINCT beer_id) AS matches
FROM search_queries LEFT JOIN ({LABELS}) ON label = picked_label
WHERE picked_label IS NOT NULL GROUP BY query_id, picked_label
"""

SEARCH_CANDIDATES = f"""
WITH names AS (
    SELECT 'beer' AS branch, beer_name AS name, beer_id, label FROM ({LABELS})
    UNION ALL SELECT 'brewery', brewery_name, beer_id, label FROM ({LABELS})
), found AS (
    SELECT * FROM ({_DISTINCT_SEARCHES}) JOIN names ON name >= q WHERE length(q) >= 3
    QUALIFY row_number() OVER (PARTITION BY query_id, branch ORDER BY name, beer_id) <= 10
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY branch, name, beer_id)::INT AS pos,
       branch, beer_id, label
FROM found
"""

SUGGEST_BEERS = rf"""
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY {_MATCH_TIER}, pos)::INT AS rank,
       {_MATCH_TIER} AS tier,
       first(c.beer_id) OVER (PARTITION BY query_id, label ORDER BY pos) AS beer_id,
       label, regexp_replace(label, regexp_escape(q), '<strong>\0</strong>', 'gi') AS highlighted
FROM ({SEARCH_CANDIDATES}) c JOIN ({_DISTINCT_SEARCHES}) USING (query_id)
WHERE {_MATCH_CONDITION} QUALIFY rank <= 10
"""

SUGGEST_FROM_LABEL_LIST = f"""
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY {_MATCH_TIER}, beer_id)::INT AS rank,
       {_MATCH_TIER} AS tier, beer_id, label
FROM ({_DISTINCT_SEARCHES}) JOIN ({LABELS}) ON {_MATCH_CONDITION} WHERE q <> '' QUALIFY rank <= 10
"""

MISSED_SEARCHES = f"""
WITH unanswered AS (
    SELECT q, count(*) AS searches FROM ({_DISTINCT_SEARCHES}) ANTI JOIN ({SUGGEST_BEERS}) USING (query_id)
    WHERE length(q) >= 3 GROUP BY q
)
SELECT q, searches, count(*) AS matching_records,
       first(beer_id ORDER BY {_MATCH_TIER}, beer_id) AS best_beer_id
FROM unanswered JOIN ({LABELS}) ON {_MATCH_CONDITION} GROUP BY q, searches
"""
