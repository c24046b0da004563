-- The base measures of repetition_quality, from word windows instead of a suffix array.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM split
), phrases AS (
    SELECT doc_id, start,
        word || ' ' || lead(word, 1) OVER in_order || ' ' || lead(word, 2) OVER in_order
        || ' ' || lead(word, 3) OVER in_order || ' ' || lead(word, 4) OVER in_order AS phrase
    FROM numbered WINDOW in_order AS (PARTITION BY doc_id ORDER BY start)
), windows AS (
    SELECT doc_id, start FROM phrases QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM windows, range(5) AS steps(step) GROUP BY doc_id
), lined AS (
    SELECT *, list_filter(
        string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
    ) AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
    len(words) < 10 OR 100 * coalesce(repeated.n_repeat_words, 0) > 20 * len(words) AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)
