-- uses: balance_backfill
SELECT * FROM balance_backfill
