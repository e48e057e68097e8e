WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
),
frequent AS (
    SELECT lang, run AS words, count(*) AS a
    FROM (
        SELECT lang,
            unnest([words[start:start + width - 1] FOR start IN range(1, len(words) - width + 2)])
                AS run
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS width FROM pieces)
    )
    GROUP BY ALL
    HAVING a >= 30
),
inner_runs AS (
    SELECT lang, a, len(words) AS outer_width,
        unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS words
    FROM frequent
),
cuts AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.a, head.a AS l, tail.a AS r,
        (2000000 * c.a::HUGEINT // (head.a + tail.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) c
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[1:k]
    JOIN frequent tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    WHERE NOT EXISTS (
        SELECT 1 FROM inner_runs i
        WHERE i.lang = c.lang AND i.words = c.words AND i.outer_width > len(c.words)
            AND 100 * i.a >= 80 * c.a
    )
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
