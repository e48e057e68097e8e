-- uses: aid_rows, fund_finance_rows
SELECT year,
    coalesce(sum(net * climate_weight) FILTER (is_aid), 0) AS net_mnok,
    coalesce(sum(net * climate_weight) FILTER (is_kept), 0) AS kept_net_mnok,
    coalesce(sum(gross * climate_weight) FILTER (is_kept), 0) AS kept_gross_mnok,
    kept_gross_mnok + coalesce(sum(gross * climate_weight) FILTER (NOT is_aid), 0) AS finance_mnok
FROM (
    SELECT *, true AS is_aid, agreement_number <> 'CAP-22/00000099' AS is_kept FROM aid_rows
    UNION ALL SELECT *, false, false FROM fund_finance_rows
)
GROUP BY year
