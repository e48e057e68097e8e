"""The ledger enriched with climate columns, plus its filtered views, summary and public extract."""
