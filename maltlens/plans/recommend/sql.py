"""Brute-force nearest-neighbour queries in DuckDB SQL, over views named after the input tables."""

from maltlens.plans.text.sql import TEXT_CTES

TFIDF_NEIGHBOURS = f"""{TEXT_CTES}, directions AS (
    SELECT beer_id, term_id, weight / sqrt(sum(weight * weight) OVER (PARTITION BY beer_id)) AS part
    FROM weights WHERE weight > 0
), products AS (
    SELECT a.beer_id, b.beer_id AS neighbour_id, sum(a.part * b.part) AS product
    FROM directions a JOIN directions b USING (term_id) GROUP BY ALL
), others AS (
    SELECT a.beer_id, b.beer_id AS neighbour_id FROM beers a JOIN beers b ON a.beer_id <> b.beer_id
)
SELECT beer_id,
       row_number() OVER (PARTITION BY beer_id
                          ORDER BY round(coalesce(product, 0), 9) DESC, neighbour_id)::INT AS rank,
       neighbour_id, coalesce(product, 0) AS cosine
FROM others LEFT JOIN products USING (beer_id, neighbour_id) QUALIFY rank <= 5
"""

VECTOR_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), measured AS (
    SELECT vec_id, v, nullif(sqrt(list_dot_product(v, v)), 0) AS size FROM usable
), pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id,
           coalesce(list_dot_product(a.v, b.v) / (a.size * b.size), 0) AS cosine
    FROM measured a JOIN measured b ON a.vec_id <> b.vec_id
)
SELECT vec_id,
       row_number() OVER (PARTITION BY vec_id
                          ORDER BY round(cosine, 9) DESC, neighbour_id)::INT AS rank,
       neighbour_id, cosine
FROM pairs QUALIFY rank <= 5
"""
