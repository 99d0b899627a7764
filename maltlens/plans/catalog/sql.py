"""DuckDB reference queries for the serving store jobs, run on views named after the tables."""

from maltlens.plans.reviews.sql import same_beer

_TARGET_IDS = "[similar1, similar2, similar3, similar4, similar5]"

VALID_LINKS = f"""
SELECT DISTINCT * FROM (SELECT beer_id, unnest({_TARGET_IDS}) AS target_id FROM beer_catalog)
WHERE target_id <> beer_id AND target_id IN (SELECT beer_id FROM beer_catalog)
"""

_RECORD_VERSIONS = (
    "SELECT * FROM beer_catalog UNION ALL BY NAME SELECT * FROM catalog_updates"
)
_LATEST_FIRST_ORDER = "published_at DESC NULLS LAST, update_id DESC"

LATEST_RECORDS = f"""
SELECT * FROM ({_RECORD_VERSIONS})
QUALIFY row_number() OVER (PARTITION BY beer_id ORDER BY {_LATEST_FIRST_ORDER}) = 1
"""

PUBLISH_CATALOG = f"SELECT * EXCLUDE (published_at) FROM ({LATEST_RECORDS})"

RESULTS_PAGES = f"""
WITH requests AS (SELECT DISTINCT request_id, beer_id FROM result_requests),
links AS (
    SELECT request_id, unnest([1, 2, 3, 4, 5]) AS slot, unnest({_TARGET_IDS}) AS beer_id
    FROM requests JOIN beer_catalog USING (beer_id)
), slots AS (
    SELECT request_id, 0 AS slot, beer_id FROM requests
    UNION ALL SELECT * FROM links WHERE beer_id IS NOT NULL
)
SELECT request_id, slot, s.beer_id, c.beer_id IS NOT NULL AS found, beer_name, brewery_name,
       beer_style, top1, top2, top3, top4, top5, top6, top7
FROM slots s LEFT JOIN beer_catalog c ON s.beer_id = c.beer_id
"""

REQUESTS_AS_SERVED = f"""
WITH seen AS (
    SELECT request_id, r.beer_id AS asked_id, v.*
    FROM result_requests r LEFT JOIN ({_RECORD_VERSIONS}) v
      ON r.beer_id = v.beer_id AND coalesce(published_at <= requested_at, true)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {_LATEST_FIRST_ORDER}) = 1
)
SELECT request_id, asked_id AS beer_id,
       CASE WHEN s.update_id IS NOT NULL THEN 'update'
            WHEN s.beer_id IS NOT NULL THEN 'catalog' ELSE 'none' END AS source,
       s.update_id, s.beer_name, s.brewery_name,
       s.beer_id IS NOT NULL AND NOT ({same_beer("s", "f")}) AS reassigned
FROM seen s LEFT JOIN ({LATEST_RECORDS}) f ON s.beer_id = f.beer_id
"""

RECOMMENDATION_EXPOSURE = f"""
WITH links AS ({VALID_LINKS})
SELECT beer_id,
       (SELECT count(*) FROM links WHERE target_id = c.beer_id) AS listed_by,
       (SELECT count(DISTINCT request_id) FROM result_requests r
        WHERE r.beer_id = c.beer_id) AS requested,
       (SELECT count(DISTINCT request_id) FROM result_requests JOIN links USING (beer_id)
        WHERE target_id = c.beer_id) AS shown
FROM beer_catalog c
"""

DEMAND_BESIDE_EXPOSURE = f"""
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY requested DESC, beer_id) - 1 AS by_demand,
              row_number() OVER (ORDER BY shown DESC, beer_id) - 1 AS by_exposure
    FROM ({RECOMMENDATION_EXPOSURE})
)
SELECT a.by_demand AS pos, a.beer_id AS requested_id, a.requested, b.beer_id AS shown_id, b.shown
FROM placed a JOIN placed b ON a.by_demand = b.by_exposure
"""

CATALOG_LINK_FAULTS = f"""
WITH slots AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS slot, unnest({_TARGET_IDS}) AS target_id FROM beer_catalog
)
SELECT s.beer_id, slot, target_id,
       CASE WHEN target_id IS NULL THEN 'empty'
            WHEN target_id = s.beer_id THEN 'self'
            WHEN t.beer_id IS NULL THEN 'dangling'
            WHEN min(slot) OVER (PARTITION BY s.beer_id, target_id) < slot THEN 'repeated'
            WHEN {same_beer("s", "t")} THEN 'same_beer' END AS fault
FROM slots s LEFT JOIN beer_catalog t ON target_id = t.beer_id QUALIFY fault IS NOT NULL
"""

MUTUAL_RECOMMENDATION_GROUPS = f"""
WITH RECURSIVE links AS ({VALID_LINKS}),
mutual AS (SELECT * FROM links INTERSECT SELECT target_id, beer_id FROM links),
reached(beer_id, other_id) AS (
    SELECT beer_id, beer_id FROM beer_catalog
    UNION SELECT r.beer_id, target_id FROM reached r JOIN mutual m ON other_id = m.beer_id
)
SELECT beer_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY beer_id
"""
