-- The customer table rebuilt over the combined ledger.
SELECT * FROM combined_rfm
