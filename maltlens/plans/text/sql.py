"""DuckDB SQL equivalents of the text queries. Expects a view named after each input table."""

from maltlens.plans.reviews.sql import ELIGIBLE_BEERS, BEER_KEY_SQL, same_beer

# Shared WITH clause for the queries below, covering tokenization through TF-IDF weighting.
TEXT_CTES = rf"""
WITH pieces AS (
    SELECT review_id, {BEER_KEY_SQL},
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                              'abcdefghijklmnopqrstuvwxyz'),
                              '[^[:punct:][:space:]\x{{A0}}]+') AS pieces
    FROM beer_reviews
), words_and_numerals AS (
    SELECT * FROM (SELECT review_id, {BEER_KEY_SQL}, unnest(pieces) AS word,
                          generate_subscripts(pieces, 1) AS place, len(pieces) AS total
                   FROM pieces)
    WHERE place <= total - 5 AND word NOT IN (SELECT word FROM stop_words)
), words AS (
    SELECT * FROM words_and_numerals WHERE NOT regexp_full_match(word, '[1-9]?[0-9]')
), irregular AS (
    SELECT unnest(irregular_forms) AS word, noun FROM noun_lexicon
), distinct_words AS (
    SELECT word, count(*) AS n FROM words GROUP BY word
), candidates AS (
    SELECT word, word AS noun FROM distinct_words
    UNION ALL SELECT word, noun FROM irregular
    UNION ALL
    SELECT word, left(word, length(word) - length(ending)) || singular
    FROM (SELECT word FROM distinct_words ANTI JOIN irregular USING (word))
    JOIN (VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'),
                 ('shes', 'sh'), ('men', 'man'), ('ies', 'y')) endings(ending, singular)
      ON ends_with(word, ending)
), lemmas AS (
    SELECT word, coalesce(first(noun ORDER BY length(noun), noun), word) AS lemma, n
    FROM distinct_words
    LEFT JOIN (SELECT * FROM candidates SEMI JOIN noun_lexicon USING (noun)) USING (word)
    GROUP BY word, n
), tokens AS (
    SELECT review_id, {BEER_KEY_SQL}, place, lemma AS term FROM words JOIN lemmas USING (word)
), beers AS ({ELIGIBLE_BEERS}
), counts AS (
    SELECT beer_id, term, count(*) AS n FROM tokens t JOIN beers b ON {same_beer("t", "b")}
    GROUP BY ALL
), vocabulary AS (
    SELECT (row_number() OVER (ORDER BY sum(n) DESC, term) - 1)::INT AS term_id, term,
           sum(n)::BIGINT AS total_count, count(*) AS doc_count,
           ln(((SELECT count(*) FROM beers) + 1) / (count(*) + 1)) AS idf
    FROM counts GROUP BY term QUALIFY term_id < 7500
), weights AS (
    SELECT beer_id, term_id, term, n AS tf,
           n / sqrt(sum(n * n) OVER (PARTITION BY beer_id)) AS tf_norm, tf_norm * idf AS weight
    FROM counts JOIN vocabulary USING (term)
)
"""

REVIEW_WORDS = f"""{TEXT_CTES}
SELECT review_id, coalesce(string_agg(word, ' ' ORDER BY place), '') AS words,
       count(word)::INT AS n_words
FROM beer_reviews LEFT JOIN words USING (review_id) GROUP BY review_id
"""

REVIEW_TOKENS = f"""{TEXT_CTES}
SELECT review_id, coalesce(string_agg(term, ' ' ORDER BY place), '') AS tokens,
       count(term)::INT AS n_tokens
FROM beer_reviews LEFT JOIN tokens USING (review_id) GROUP BY review_id
"""

WORD_LEMMAS = f"{TEXT_CTES} SELECT * FROM lemmas"

FIT_VOCABULARY = f"{TEXT_CTES} SELECT * FROM vocabulary"

TFIDF_WEIGHTS = f"{TEXT_CTES} SELECT * FROM weights"

BUILD_BEER_DOCUMENTS = f"""{TEXT_CTES}
SELECT {BEER_KEY_SQL}, term, coalesce(n, 0) AS n, review_count, mean_rating
FROM beers LEFT JOIN counts USING (beer_id)
"""

STEMMED_BEER_DOCUMENTS = f"""{TEXT_CTES}
SELECT brewery_name, beer_name, state, coalesce(s.stem, word) AS stem, count(*) AS n
FROM words_and_numerals LEFT JOIN word_stems s USING (word) GROUP BY ALL
"""

CORPUS_COUNTS = f"""{TEXT_CTES}
SELECT (SELECT count(*) FROM beer_reviews) AS reviews,
       (SELECT count(*) FROM (SELECT DISTINCT {BEER_KEY_SQL} FROM beer_reviews)) AS beers,
       (SELECT count(*) FROM beers) AS eligible_beers,
       (SELECT coalesce(sum(review_count), 0)::BIGINT FROM beers) AS eligible_reviews,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS tokens,
       (SELECT count(DISTINCT term) FROM counts) AS distinct_terms,
       (SELECT coalesce(sum(tf), 0)::BIGINT FROM weights) AS vocabulary_tokens
"""

TOP_TERMS = f"""{TEXT_CTES}
SELECT beer_id, beer_name,
       row_number() OVER (PARTITION BY beer_id ORDER BY round(weight, 9) DESC, term)::INT AS rank,
       term, weight
FROM weights JOIN beers USING (beer_id) WHERE weight > 0 QUALIFY rank <= 7
"""

STYLE_TOP_TERMS = f"""{TEXT_CTES}, means AS (
    SELECT beer_style, term, sum(weight) / members AS mean_weight, members
    FROM weights
    JOIN (SELECT *, count(*) OVER (PARTITION BY beer_style) AS members FROM beers) USING (beer_id)
    GROUP BY beer_style, term, members
)
SELECT beer_style,
       row_number() OVER (PARTITION BY beer_style
                          ORDER BY round(mean_weight, 9) DESC, term)::INT AS rank,
       term, mean_weight, members AS beers
FROM means WHERE mean_weight > 0 QUALIFY rank <= 7
"""

TERM_POSTINGS = f"""{TEXT_CTES}
SELECT term_id, beer_id // 65536 AS segment, list(beer_id ORDER BY beer_id) AS beer_ids,
       list(weight ORDER BY beer_id) AS weights
FROM weights WHERE weight > 0 GROUP BY ALL
"""

TRANSPOSE_TERM_MATRIX = f"""{TEXT_CTES}
SELECT term_id, term, (SELECT count(*) FROM beers) AS n_beers,
       coalesce(list(beer_id ORDER BY beer_id) FILTER (weight > 0), []) AS beer_ids,
       coalesce(list(weight ORDER BY beer_id) FILTER (weight > 0), []) AS weights
FROM weights GROUP BY term_id, term
"""
