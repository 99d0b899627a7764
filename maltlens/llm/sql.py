"""Reference implementations of the corpus queries in DuckDB SQL, over the same tables."""

import string

_LOWERCASE_TEXT_EXPR = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

EXACT_DEDUP = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_EXPR} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""

SUBSTRING_DEDUP = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *,
           size = 20 AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS later
    FROM windows
), covered AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_DECONTAMINATION = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_EXPR} AS words, least(len(words), 10) AS size
    FROM benchmark WHERE size > 0
), phrases AS (
    SELECT item_id, size,
           unnest([words[n + 1 : n + size] FOR n IN range(len(words) - size + 1)]) AS phrase
    FROM items
), split AS (
    SELECT doc_id, {_WORDS_EXPR} AS words FROM documents
), places AS (
    SELECT doc_id, place, list(word) OVER ahead AS following
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS covered
    FROM (SELECT *, following[1 : size] AS phrase FROM places, (SELECT DISTINCT size FROM items))
    JOIN phrases USING (size, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT covered) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

LINE_DEDUP = """
WITH lines AS (
    SELECT doc_id, generate_subscripts(split, 1) AS place, unnest(split) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS split FROM documents)
), judged AS (
    SELECT doc_id, place,
           row_number() OVER (PARTITION BY trimmed ORDER BY doc_id, place) > 1 AS removed
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
          FROM lines)
    WHERE trimmed <> ''
), kept AS (
    SELECT doc_id, count(removed) AS n_lines, count(*) FILTER (removed) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NOT TRUE), '')
               AS text
    FROM lines LEFT JOIN judged USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, n_lines, n_removed, sha256(text) AS kept_sha256, text FROM kept
"""
