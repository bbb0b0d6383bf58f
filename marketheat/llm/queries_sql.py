"""Brute-force DuckDB reference queries for the corpus operations that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _words(text_expr: str) -> str:
    return rf"regexp_extract_all(coalesce({text_expr}, ''), '[^\x20\x09-\x0D]+')"


_TERMS_EXPR = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

PASSAGE_REMOVAL_SQL = f"""
WITH texts AS (SELECT doc_id, {_words("text")} AS words FROM documents),
placed AS MATERIALIZED (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER fifty = 50 THEN md5(string_agg(word, ' ') OVER fifty) END
              AS passage
    FROM placed
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_later
    FROM windows),
covered AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_words(f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')")} AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text)
                            AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(size - 2, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""

BM25_TOP_K_SQL = f"""
WITH counts AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n
    FROM (SELECT doc_id, unnest({_TERMS_EXPR}) AS term FROM documents) GROUP BY doc_id, term),
totals AS (SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS terms FROM counts),
weighted AS (
    SELECT *, 10 + 90 * n * documents // terms AS norm,
           CAST(floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))
                AS BIGINT) AS weight
    FROM counts, totals),
scores AS (
    SELECT item_id, doc_id,
           CAST(sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm))) AS BIGINT) AS score
    FROM (SELECT DISTINCT item_id, unnest({_TERMS_EXPR}) AS term FROM benchmark)
    JOIN weighted USING (term) GROUP BY ALL HAVING score > 0)
SELECT item_id,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10"""

BENCHMARK_HITS_SQL = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_TERMS_EXPR} AS words FROM documents),
windows AS (
    SELECT item_id, words[start : start + 9] AS run
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start
          FROM (SELECT item_id, {_TERMS_EXPR} AS words FROM benchmark))),
placed AS (
    SELECT doc_id, place, list(word) OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + size)) AS hit
    FROM (SELECT doc_id, place, size, ahead[:size] AS run
          FROM placed, (SELECT DISTINCT len(run) AS size FROM windows) WHERE len(ahead) >= size)
    JOIN windows USING (run))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

BENCHMARK_LEAKAGE_SQL = f"""
WITH items AS MATERIALIZED (SELECT item_id, {_TERMS_EXPR} AS words FROM benchmark),
meetings AS (
    SELECT item_id, doc_id, start, position - start AS shift,
           start - row_number() OVER (PARTITION BY item_id, doc_id, position - start ORDER BY start)
               AS stretch
    FROM (SELECT item_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS start
          FROM items)
    JOIN (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS position
          FROM (SELECT doc_id, {_TERMS_EXPR} AS words FROM documents)) USING (word)),
runs AS MATERIALIZED (
    SELECT item_id, doc_id, min(start) AS start, min(start) + shift AS position, count(*) AS length
    FROM meetings GROUP BY item_id, doc_id, shift, stretch),
leaked AS (
    SELECT item_id, count(DISTINCT place) AS places
    FROM (SELECT item_id, unnest(range(start, start + length)) AS place
          FROM runs JOIN items USING (item_id) WHERE length >= least(len(words), 10))
    GROUP BY item_id)
SELECT item_id, n_words, coalesce(places, 0) AS n_leaked, coalesce(length, 0) AS longest,
       start, doc_id, position
FROM (SELECT item_id, len(words) AS n_words FROM items)
LEFT JOIN leaked USING (item_id) LEFT JOIN runs USING (item_id)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY length DESC, start, doc_id, position) = 1
"""
