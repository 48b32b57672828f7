"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BASIC_TEXT_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS words
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE words IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY 1
), counted AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           coalesce(n, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counted
"""

BACKOFF_SCORES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS w3, generate_subscripts(words, 1) AS place FROM split
), ngrams AS (
    SELECT *, lag(w3) OVER onward AS w2, lag(w3, 2) OVER onward AS w1
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
           count(w3) OVER (PARTITION BY w3) - count(w3) OVER (PARTITION BY w3, doc_id) AS c1,
           count(w2) OVER (PARTITION BY w2, w3)
               - count(w2) OVER (PARTITION BY w2, w3, doc_id) AS c2,
           count(w1) OVER (PARTITION BY w1, w2, w3)
               - count(w1) OVER (PARTITION BY w1, w2, w3, doc_id) AS c3
    FROM ngrams
), scored AS (
    SELECT doc_id, place,
           CASE WHEN c3 > 0 THEN 3 WHEN c2 > 0 THEN 2 WHEN c1 > 0 THEN 1 ELSE 0 END AS matched,
           CASE matched WHEN 3 THEN c3 / lag(c2) OVER onward WHEN 2 THEN c2 / lag(c1) OVER onward
                        WHEN 1 THEN c1 / c0 ELSE 0.5 / greatest(c0, 1) END AS share
    FROM elsewhere WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_words,
       coalesce(sum(log10(share * pow(0.4, least(place, 3) - greatest(matched, 1)))), 0)
           AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity,
       count(*) FILTER (matched = 0) AS n_unknown, count(*) FILTER (matched = 1) AS n_unigrams,
       count(*) FILTER (matched = 2) AS n_bigrams, count(*) FILTER (matched = 3) AS n_trigrams
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""
