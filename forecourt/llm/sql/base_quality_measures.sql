-- uses: document_words
-- The leading columns of quality_verdicts.
WITH windows AS (
    SELECT row_no, unnest(generate_series(1, len(words) - 2)) AS place,
           unnest(list_zip(words, words[2:], words[3:], true)) AS phrase
    FROM document_words
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1), range(3) AS steps(step)
    GROUP BY row_no
), lined AS (
    SELECT *, [line FOR line IN split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(r.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(r.n_repeat_words, 0) > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats r USING (row_no)
