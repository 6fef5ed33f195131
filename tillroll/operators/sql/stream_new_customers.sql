-- Identified customers first seen in the feed.
WITH f AS (
    SELECT * FROM invoice_feed
    WHERE customer_id IS NOT NULL
      AND customer_id NOT IN (SELECT customer_id FROM invoice_lines WHERE customer_id IS NOT NULL)
), fb AS (SELECT customer_id, min(batch_no) AS first_batch FROM f GROUP BY customer_id)
SELECT f.customer_id, fb.first_batch, min(f.received_at) AS first_seen_at,
       CAST(count(*) AS BIGINT) AS lines_in_first_batch
FROM f JOIN fb ON f.customer_id = fb.customer_id AND f.batch_no = fb.first_batch
GROUP BY f.customer_id, fb.first_batch
