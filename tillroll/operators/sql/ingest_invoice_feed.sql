-- Feed rows enriched by the ledger rules on the combined ledger (copies ranked after earlier rows).
SELECT feed_id, batch_no, customer_key, description_clean, invoice_ts, status, duplicate_rank, is_canonical,
       gross, return_value
FROM combined WHERE feed_id IS NOT NULL
