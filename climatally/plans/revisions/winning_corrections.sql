SELECT * FROM ledger_corrections
WHERE change_type IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY issued_at DESC, correction_id DESC) = 1
