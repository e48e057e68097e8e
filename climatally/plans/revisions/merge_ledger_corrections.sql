-- uses: winning_corrections
SELECT *, NULL::BIGINT AS correction_id
FROM aid_ledger WHERE entry_id NOT IN (SELECT entry_id FROM winning_corrections)
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, issued_at) FROM winning_corrections WHERE change_type = 'upsert'
