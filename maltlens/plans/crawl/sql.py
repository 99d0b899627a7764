"""DuckDB SQL that selects the latest valid capture of each URL from the `site_pages` view."""

LATEST_PAGES = r"""
WITH usable AS (
    SELECT * FROM site_pages WHERE http_status = 200 AND html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1
)
SELECT url,
       coalesce(nullif(regexp_extract(
           url, '^https://reviews\.example/(home|directory|list|brewery|beer)/', 1), ''),
           'other') AS kind,
       capture_id, captures, html
FROM (SELECT url, count(*) AS captures FROM site_pages GROUP BY url) LEFT JOIN usable USING (url)
"""
