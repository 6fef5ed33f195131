-- Ledger with each line's customer segment (guest label when the key has no customer row).
SELECT ledger.* EXCLUDE (source_row_preserved),
       coalesce(scored.segment, 'Guest / Unidentified') AS customer_segment,
       ledger.source_row_preserved
FROM ledger LEFT JOIN scored ON ledger.customer_key = scored.customer_key
