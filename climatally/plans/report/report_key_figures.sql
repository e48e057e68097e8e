-- uses: report_total_series, report_share_of_all_aid
-- uses: report_type_amounts, report_type_pct_of_climate, report_type_pct_of_earmarked
WITH totals AS (SELECT * FROM report_total_series QUALIFY year = max(year) OVER ()),
by_objective AS (
    SELECT '_mnok' AS suffix, * FROM report_type_amounts
    UNION ALL SELECT '_pct_of_climate', * FROM report_type_pct_of_climate
    UNION ALL SELECT '_pct_of_earmarked', * FROM report_type_pct_of_earmarked
),
figures AS (
    SELECT 'latest_year' AS metric, year, year::DOUBLE AS value FROM totals
    UNION ALL
    SELECT metric, year, round_even((mnok / 1000)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE
    FROM (
        SELECT unnest(['total_bn', 'earmarked_bn', 'multilateral_bn']) AS metric, year,
            unnest([total_mnok, earmarked_mnok, multilateral_mnok]) AS mnok
        FROM totals
    )
    UNION ALL
    SELECT 'pct_of_all_aid', year, round_even(aid_pct, 0)
    FROM report_share_of_all_aid QUALIFY year = max(year) OVER ()
    UNION ALL
    SELECT if(label = 'Tilpasning', 'adaptation', 'mitigation') || suffix, year,
        round_even(value, 0)
    FROM by_objective QUALIFY year = max(year) OVER (PARTITION BY suffix)
)
SELECT *,
    replace(regexp_replace(value::DECIMAL(38, 1)::VARCHAR, '[.]0$', ''), '.', ',') AS value_text
FROM figures
