WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, place, [word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text] AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM runs WHERE run[3] IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
        range(3) AS steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, source, regexp_replace(lower(regexp_replace(line, '[^\pL\pM\pN]+', '', 'g')), '\pN+', '0', 'g') AS form
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE form <> ''
), judged AS (
    SELECT doc_id, form, count(DISTINCT doc_id) OVER (PARTITION BY lines.source, form) AS sharing,
        sharing > 20 OR (sharing >= 5 AND sharing > 0.3 * host_documents) AS removed
    FROM lines
    JOIN (SELECT source, count(*) AS host_documents FROM docs GROUP BY source) hosts
        ON lines.source IS NOT DISTINCT FROM hosts.source
), losses AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed_lines,
        2 * sum(if(removed, 0, length(form))) < sum(length(form)) AS depleted
    FROM judged
    GROUP BY doc_id
), measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS filled,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_removed_lines, 0) AS n_removed_lines,
        coalesce(depleted, false) AS depleted
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, len(filled) - len(list_distinct(filled)) AS n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT (base_failed OR depleted) AS kept,
    n_removed_lines, depleted
FROM measured
