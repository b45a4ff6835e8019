"""DuckDB SQL equivalents of the corpus queries that have exact results."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_TERMS_EXPR = rf"regexp_extract_all(translate(text, {_ASCII_LOWER_ARGS}), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

EXACT_DUPLICATES = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(content) AS text_sha256
FROM contents WINDOW best AS (PARTITION BY content ORDER BY length DESC, doc_id NULLS LAST)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages),
typed AS (SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM original AS revisits FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, original, NULL) AS refers_to
FROM typed
"""

QUALITY_VERDICTS = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body, {_WORDS_EXPR} AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
phrases AS (
    SELECT doc, place, word || ' ' || lead(word) OVER text_order || ' ' || lead(word, 2) OVER text_order AS phrase
    FROM placed WINDOW text_order AS (PARTITION BY doc ORDER BY place)),
repeats AS (FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1),
covered AS (
    SELECT doc, count(DISTINCT place) AS n FROM (SELECT doc, unnest(range(place, place + 3)) AS place FROM repeats)
    GROUP BY doc),
counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len(regexp_extract_all(body, '[^\pL\pM\x20\x09-\x0D]')) AS n_non_letters
    FROM docs LEFT JOIN covered USING (doc))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= n_lines AND 10 * n_symbols <= n_words
           AND 5 * n_capitals <= 2 * word_chars AND 2 * n_non_letters <= word_chars
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM counts
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS_EXPR} AS words
    FROM (SELECT doc_id, translate(text, {_ASCII_LOWER_ARGS}) AS text FROM documents)),
placed AS (SELECT doc, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
              AS shingle
    FROM placed),
shingles AS (SELECT DISTINCT doc, shingle FROM windows WHERE place <= greatest(n_words - 5, 0)),
sizes AS (SELECT doc, count(*) AS size FROM shingles GROUP BY doc),
common AS (SELECT a.doc, b.doc AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT common.doc, other FROM common JOIN sizes a ON a.doc = common.doc JOIN sizes b ON b.doc = other
    WHERE 100 * n >= 75 * (a.size + b.size - n)),
reached(doc, id) AS (SELECT doc, doc_id FROM docs UNION SELECT other, id FROM reached JOIN links USING (doc))
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM docs LEFT JOIN sizes USING (doc) JOIN (SELECT doc, min(id) AS component_id FROM reached GROUP BY doc) USING (doc)
"""

BENCHMARK_MATCHES = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_TERMS_EXPR} AS terms, len(terms) AS n FROM documents WHERE n > 0),
totals AS (SELECT count(*) AS n_docs, sum(n) AS n_terms FROM docs),
asked AS (SELECT DISTINCT item_id, unnest({_TERMS_EXPR}) AS term FROM benchmark),
counts AS (
    SELECT doc, doc_id, n, term, count(*) AS tf FROM (SELECT doc, doc_id, n, unnest(terms) AS term FROM docs)
    WHERE term IN (SELECT term FROM asked) GROUP BY ALL),
shares AS (
    SELECT doc, doc_id, term,
           floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
               * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * n_docs) // n_terms))) AS share
    FROM counts, totals),
scores AS (SELECT item_id, doc, doc_id, sum(share)::BIGINT AS score FROM asked JOIN shares USING (term) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST)::INTEGER AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
