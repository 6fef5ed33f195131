-- Per feed batch: issue counts and rows already seen earlier in the combined ledger.
SELECT batch_no, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE missing_customer) AS BIGINT) AS missing_customer,
       CAST(count(*) FILTER (WHERE missing_description) AS BIGINT) AS missing_description,
       CAST(count(*) FILTER (WHERE missing_date) AS BIGINT) AS missing_date,
       CAST(count(*) FILTER (WHERE cancelled) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE is_return) AS BIGINT) AS is_return,
       CAST(count(*) FILTER (WHERE zero_price) AS BIGINT) AS zero_price,
       CAST(count(*) FILTER (WHERE negative_price) AS BIGINT) AS negative_price,
       CAST(count(*) FILTER (WHERE duplicate_rank > 1) AS BIGINT) AS repeats
FROM combined WHERE feed_id IS NOT NULL GROUP BY batch_no
