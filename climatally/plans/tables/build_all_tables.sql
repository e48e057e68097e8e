-- uses: oda_climate, oda_climate_type_2levs, oda_climate_type_2levs_pst
-- uses: oda_climate_type_3levs, oda_climate_type_3levs_pst
-- uses: climate_finance, climate_finance_type_2levs, climate_finance_type_3levs
SELECT 'oda_climate' AS table_name, 1 AS sheet, * FROM oda_climate
UNION ALL SELECT 'oda_climate_type_2levs', 2, * FROM oda_climate_type_2levs
UNION ALL SELECT 'oda_climate_type_2levs_pst', 3, * FROM oda_climate_type_2levs_pst
UNION ALL SELECT 'oda_climate_type_3levs', 4, * FROM oda_climate_type_3levs
UNION ALL SELECT 'oda_climate_type_3levs_pst', 5, * FROM oda_climate_type_3levs_pst
UNION ALL SELECT 'climate_finance', 6, * FROM climate_finance
UNION ALL SELECT 'climate_finance_type_2levs', 7, * FROM climate_finance_type_2levs
UNION ALL SELECT 'climate_finance_type_3levs', 8, * FROM climate_finance_type_3levs
