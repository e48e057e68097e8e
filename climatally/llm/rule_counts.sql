-- uses: document_words
-- The counts and the base rules. The adaptive verdict rests on sketches and is not restated.
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words
),
windows AS (
    SELECT doc_id, place, word, lead(word) OVER onward AS second_word,
        lead(word, 2) OVER onward AS third_word
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeated_windows AS (
    SELECT doc_id, place
    FROM windows
    WHERE third_word IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second_word, third_word) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated_windows)
    GROUP BY doc_id
),
lined AS (
    SELECT *,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM document_words
),
counts AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM lined LEFT JOIN repeats USING (doc_id)
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM counts
