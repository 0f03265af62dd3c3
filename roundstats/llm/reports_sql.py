"""DuckDB SQL for the reports that SQL can state, without regard to cost. The tests run both and compare."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS words"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"
)
_WORD_AND_PLACE = "len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place"

BACKOFF_SCORES_SQL = f"""
WITH words AS (SELECT doc_id, {_WORD_AND_PLACE} FROM (SELECT doc_id, {_ALPHANUMERIC_WORDS} FROM documents)),
grams AS (
    SELECT *, lag(word) OVER text AS previous, lag(word, 2) OVER text AS earlier FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
elsewhere AS (
    SELECT doc_id, place, count(*) OVER () - n_words AS total,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS one,
        count(previous) OVER (PARTITION BY word, previous)
            - count(previous) OVER (PARTITION BY word, previous, doc_id) AS two,
        count(earlier) OVER (PARTITION BY word, previous, earlier)
            - count(earlier) OVER (PARTITION BY word, previous, earlier, doc_id) AS three
    FROM grams),
scores AS (
    SELECT doc_id, one, least(place, 3) - sign(one) - sign(two) - sign(three) AS steps_back,
        CASE WHEN three > 0 THEN three / lag(two) OVER text WHEN two > 0 THEN two / lag(one) OVER text
            WHEN one > 0 THEN one / total ELSE 1 / (total + 1) END AS frequency
    FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(frequency) AS n_words, count(*) FILTER (steps_back > 0) AS n_backed_off,
    count(*) FILTER (one = 0) AS n_unknown, coalesce(sum(log10(frequency * pow(0.4, steps_back))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} FROM documents),
items AS (SELECT row_number() OVER () AS item, item_id, {_ALPHANUMERIC_WORDS} FROM benchmark),
window_words AS (
    SELECT *, unnest(range(greatest(place - length, 0), least(place, n_words - length + 1))) AS window_start
    FROM (SELECT item, item_id, least(len(words), 10) AS length, {_WORD_AND_PLACE} FROM items)),
occurrences AS (
    SELECT doc_id, item_id, list(d.place) AS places
    FROM (SELECT doc_id, {_WORD_AND_PLACE} FROM texts) d JOIN window_words w USING (word)
    GROUP BY doc_id, item, item_id, length, window_start, d.place - w.place HAVING count(*) = length),
hits AS (
    SELECT doc_id, list_unique(flatten(list(places))) AS n, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM occurrences GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0)::BIGINT AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_COPIES_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, {_WORD_AND_PLACE} FROM (SELECT doc_id, {_SPACED_WORDS} FROM documents))
    QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
sets AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS origin FROM sizes UNION SELECT other, origin FROM reachable JOIN links USING (doc_id))
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""
