-- uses: build_all_tables
WITH figures AS (
    SELECT year,
        max(value) FILTER (sheet = 1 AND row_order = 1)
            + max(value) FILTER (sheet = 1 AND row_order = 2) AS earmarked_aid,
        max(value) FILTER (sheet = 1 AND row_order = 3) AS imputed_aid,
        max(value) FILTER (sheet = 1 AND row_order = 4) AS total_aid,
        max(value) FILTER (sheet = 4 AND row_order = 4) AS aid_by_type,
        max(value) FILTER (sheet = 6 AND row_order = 1)
            + max(value) FILTER (sheet = 6 AND row_order = 2) AS finance_by_channel,
        max(value) FILTER (sheet = 7 AND row_order = 1)
            + max(value) FILTER (sheet = 7 AND row_order = 2) AS finance_by_objective,
        max(value) FILTER (sheet = 8 AND row_order = 4) AS finance_by_type
    FROM build_all_tables
    GROUP BY year
),
sides (check_name, year, left_mnok, right_mnok) AS (
    SELECT 'aid_total_complete', year, total_aid, earmarked_aid + imputed_aid FROM figures
    UNION ALL SELECT 'aid_types_add_up', year, aid_by_type, earmarked_aid FROM figures
    UNION ALL SELECT 'finance_overlap', year, finance_by_objective, finance_by_type FROM figures
    UNION ALL
    SELECT 'finance_types_cover_channels', year, finance_by_type, finance_by_channel FROM figures
)
SELECT *,
    CASE
        WHEN left_mnok IS NULL OR right_mnok IS NULL THEN 'unknown'
        WHEN check_name LIKE 'aid%' AND abs(left_mnok - right_mnok) <= 0.001 THEN 'pass'
        WHEN check_name LIKE 'finance%' AND left_mnok >= right_mnok - 0.001 THEN 'pass'
        ELSE 'fail'
    END AS outcome
FROM sides
