-- uses: aid_rows
WITH entries AS (
    SELECT *,
        sum(whole_nok) OVER (PARTITION BY year ORDER BY entry_id) AS running_nok,
        sum(whole_nok) OVER (PARTITION BY year) AS year_nok
    FROM (
        SELECT DISTINCT year, entry_id, agreement_number, floor(disbursed_nok)::BIGINT AS whole_nok
        FROM aid_rows
        WHERE climate_weight > 0 AND disbursed_nok >= 1
    )
),
draws AS (
    SELECT year, year_nok, unnest(generate_series(1, 100))::INTEGER AS draw_no
    FROM (SELECT DISTINCT year, year_nok FROM entries)
)
SELECT d.year, d.draw_no, e.entry_id, e.agreement_number, e.whole_nok,
    d.year_nok::BIGINT AS year_nok
FROM draws d
ASOF JOIN entries e ON d.year = e.year AND d.year_nok * (2 * d.draw_no - 1) <= e.running_nok * 200
